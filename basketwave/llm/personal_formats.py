"""PII formats: how each is detected, validated and permuted into another valid value."""

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from itertools import accumulate
from string import ascii_lowercase, digits
from typing import NamedTuple

from basketwave.llm.feistel import FeistelPermutation

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
# Valid area, group and serial numbers of US Social Security numbers.
_SSN_FIELD_DOMAINS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid area codes, exchange codes and line numbers of the North American Numbering Plan (NANP).
_PHONE_FIELD_DOMAINS = (range(200, 1000), range(200, 1000), range(10_000))
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Country codes, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Country calling codes, keyed by the typical digit count of their national numbers.
_CALLING_CODES_BY_LENGTH = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 61 351 380 420 421",
    10: "7 30 44 52 57 63 90 91",
}
_ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_EMAIL_ALPHABETS = {
    character: alphabet
    for alphabet in (digits, ascii_lowercase, _ACCENTED_LETTERS)
    for character in alphabet
}


class PiiFormat(NamedTuple):
    """A PII format whose ``permute`` returns the pseudonym for a match, or ``None`` if the match is invalid.

    For values written in groups, the pattern may over-match into the following words. ``lengths`` returns
    the candidate lengths of the actual value.
    """

    kind: str
    pattern: re.Pattern
    permute: Callable[[re.Match, FeistelPermutation], str | None]
    lengths: Callable[[str], Iterable[int]]

    def readings(self, found: re.Match) -> Iterator[re.Match]:
        """Return the prefixes of a match that are candidate values, most likely first."""
        ends = (found.start() + length for length in self.lengths(found[0]))
        return filter(
            None,
            (self.pattern.fullmatch(found.string, found.start(), end) for end in ends),
        )


def _get_full_length(text: str) -> list[int]:
    return [len(text)]


def _find_group_ends(text: str) -> dict[int, int]:
    """Return the end offset of each alphanumeric group, keyed by the cumulative count of alphanumeric characters."""
    groups = list(re.finditer("[A-Z0-9]+", text))
    return dict(
        zip(
            accumulate(len(group[0]) for group in groups),
            (group.end() for group in groups),
        )
    )


def _get_iban_lengths(text: str) -> list[int]:
    """Return candidate lengths, the country's own first, so a longer candidate cannot pass the checksum by chance."""
    group_ends = _find_group_ends(text)
    sizes = sorted(
        group_ends,
        key=lambda size: (text[:2] in _IBAN_COUNTRIES_BY_LENGTH.get(size, ""), size),
        reverse=True,
    )
    return [group_ends[size] for size in sizes]


def _get_phone_lengths(text: str) -> list[int]:
    """Return candidate lengths: the country's typical length, or else up to a space after dot- or dash-separated groups.

    The full match is the fallback when the typical length does not apply.
    """
    group_ends = _find_group_ends(text)
    number = _extract_digits(text)
    for national_length, codes in _CALLING_CODES_BY_LENGTH.items():
        for code in codes.split():
            if (
                number.startswith(code)
                and (total_digits := len(code) + national_length + ("(0)" in text))
                in group_ends
            ):
                return [group_ends[total_digits]]
    prefix_match = re.match(r".*?\d[.-]\d+(?= )", text)
    return [prefix_match.end(), len(text)] if prefix_match else [len(text)]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, new_digits: Iterable[str]) -> str:
    replacements = iter(new_digits)
    return re.sub("[0-9]", lambda _: next(replacements), text)


def _permute_digits(number: str, permutation: FeistelPermutation, tweak: str) -> str:
    return "".join(permutation.of_fields(number, [digits] * len(number), tweak))


def _permute_fields(
    fields: list[str], domains: Iterable, permutation: FeistelPermutation, tweak: str
) -> str | None:
    """Permute and concatenate numeric fields, preserving their widths. Return ``None`` if any is outside its domain."""
    values, domains = list(map(int, fields)), list(domains)
    if not all(value in domain for value, domain in zip(values, domains)):
        return None
    permuted_values = permutation.of_fields(values, domains, tweak)
    return "".join(
        str(permuted).zfill(len(field))
        for permuted, field in zip(permuted_values, fields)
    )


def _compute_luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36)) for character in account.replace(" ", "") + country
    )
    return f"{98 - int(number) * 100 % 97:02d}"


def _permute_card_number(
    found: re.Match, permutation: FeistelPermutation
) -> str | None:
    number = _extract_digits(found[0])
    if number[-1] != _compute_luhn_digit(number[:-1]):
        return None
    payload = number[0] + _permute_digits(number[1:-1], permutation, f"card{number[0]}")
    return _replace_digits(found[0], payload + _compute_luhn_digit(payload))


def _permute_iban(found: re.Match, permutation: FeistelPermutation) -> str | None:
    country = found[0][:2]
    check_digits = found[0][2:4]
    account = found[0][4:]
    if check_digits != _compute_iban_check_digits(country, account):
        return None
    account = _replace_digits(
        account,
        _permute_digits(_extract_digits(account), permutation, f"iban{country}"),
    )
    return country + _compute_iban_check_digits(country, account) + account


def _permute_ssn(found: re.Match, permutation: FeistelPermutation) -> str | None:
    new_digits = _permute_fields(
        found[0].split("-"), _SSN_FIELD_DOMAINS, permutation, "ssn"
    )
    return new_digits and _replace_digits(found[0], new_digits)


def _permute_ip_address(found: re.Match, permutation: FeistelPermutation) -> str | None:
    octets = found[0].split(".")
    new_digits = _permute_fields(
        octets,
        (_OCTET_RANGES_BY_WIDTH[len(octet)] for octet in octets),
        permutation,
        "ipv4",
    )
    return new_digits and _replace_digits(found[0], new_digits)


def _permute_nanp_phone(found: re.Match, permutation: FeistelPermutation) -> str | None:
    """Permute a NANP phone number. With a ``+1`` prefix, it is accepted even if its area or exchange code is invalid."""
    number = _extract_digits(found[0])
    fields, domains = [number[-10:-7], number[-7:-4], number[-4:]], _PHONE_FIELD_DOMAINS
    if found[0].startswith("+"):
        domains = [
            domain if int(field) in domain else range(domain.start)
            for field, domain in zip(fields, domains)
        ]
    new_digits = _permute_fields(fields, domains, permutation, "phone1")
    return new_digits and _replace_digits(found[0], number[:-10] + new_digits)


def _permute_international_phone(
    found: re.Match, permutation: FeistelPermutation
) -> str | None:
    number = _extract_digits(found[0])
    if not 9 <= len(number) <= 15:
        return None
    return _replace_digits(
        found[0],
        number[:3] + _permute_digits(number[3:], permutation, f"phone{number[:3]}"),
    )


def _permute_email(found: re.Match, permutation: FeistelPermutation) -> str:
    prefix, _, tld = found[0].rpartition(".")
    char_pattern = f"[A-Za-z0-9{_ACCENTED_LETTERS}{_ACCENTED_LETTERS.upper()}]"
    characters = [character.lower() for character in re.findall(char_pattern, prefix)]
    replacements = iter(
        permutation.of_fields(
            characters,
            [_EMAIL_ALPHABETS[character] for character in characters],
            "email",
        )
    )
    prefix = re.sub(
        char_pattern,
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        prefix,
    )
    return f"{prefix}.{tld}"


def _permute_date(
    found: re.Match, permutation: FeistelPermutation, lowest_day: int = 1
) -> str | None:
    month_names = next(
        (names for names in (_MONTHS, _SHORT_MONTHS) if found["month"] in names), None
    )
    month_number = (
        month_names.index(found["month"]) + 1 if month_names else int(found["month"])
    )
    try:
        value = date(int(found["year"]), month_number, int(found["day"]))
    except ValueError:
        return None
    if value.toordinal() not in _DATE_ORDINALS or value.day < lowest_day:
        return None
    while (
        value := date.fromordinal(
            *permutation.of_fields([value.toordinal()], [_DATE_ORDINALS], "date")
        )
    ).day < lowest_day:
        continue
    width = (
        1
        if month_names and found["day"][0] != "0"
        else min(len(found["day"]), len(found["month"]))
    )
    month = (
        month_names[value.month - 1] if month_names else str(value.month).zfill(width)
    )
    text = found[0]
    parts = {
        "year": str(value.year),
        "month": month,
        "day": str(value.day).zfill(width),
    }
    for name in sorted(parts, key=found.start, reverse=True):
        text = (
            text[: found.start(name) - found.start()]
            + parts[name]
            + text[found.end(name) - found.start() :]
        )
    return text


def _permute_day_first_date(
    found: re.Match, permutation: FeistelPermutation
) -> str | None:
    """Permute a day-first date. Ambiguous dates are parsed month-first, so the pseudonym's day must be above 12."""
    return _permute_date(found, permutation, lowest_day=13)


def _build_format(
    kind: str, pattern: str, permute: Callable, lengths: Callable = _get_full_length
) -> PiiFormat:
    bounded_pattern = re.compile(
        rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern})(?![A-Za-z0-9]|\.\d)", re.ASCII
    )
    return PiiFormat(kind, bounded_pattern, permute, lengths)


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})[.]?"
_LATIN_ALNUM_CHARS = "A-Za-z0-9À-ÖØ-öø-ɏ"
_IBAN_PATTERN = (
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
)
_CARD_PATTERN = r"\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"

# Listed in priority order: when matches overlap, the earlier format takes precedence.
PII_FORMATS = (
    _build_format(
        "email",
        rf"[{_LATIN_ALNUM_CHARS}][{_LATIN_ALNUM_CHARS}_.%+-]{{0,63}}+@(?:[{_LATIN_ALNUM_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _permute_email,
    ),
    _build_format("iban", _IBAN_PATTERN, _permute_iban, _get_iban_lengths),
    _build_format(
        "phone",
        r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        _permute_international_phone,
        _get_phone_lengths,
    ),
    _build_format(
        "date",
        rf"{_YEAR}(?P<mark>[-/]){_MONTH}(?P=mark){_DAY}(?:T\d\d)?",
        _permute_date,
    ),
    _build_format("date", rf"{_DAY}\.{_MONTH}\.{_YEAR}", _permute_date),
    _build_format(
        "date", rf"{_MONTH}(?P<mark>[-/]){_DAY}(?P=mark){_YEAR}", _permute_date
    ),
    _build_format(
        "date",
        rf"{_DAY}(?P<mark>[-/]){_MONTH}(?P=mark){_YEAR}",
        _permute_day_first_date,
    ),
    _build_format("date", rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}", _permute_date),
    _build_format("date", rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}", _permute_date),
    # Major card networks' numbers start with 3 to 6, so prefer them over a match that starts with a year.
    _build_format("card", f"(?=[3-6])(?:{_CARD_PATTERN})", _permute_card_number),
    _build_format("card", _CARD_PATTERN, _permute_card_number),
    _build_format("ssn", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    _build_format(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _permute_nanp_phone,
    ),
    _build_format("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
)
