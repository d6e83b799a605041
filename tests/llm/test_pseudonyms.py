"""All keys, numbers, dates and addresses in this module are synthetic test data."""

import ipaddress
import re
from datetime import datetime

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from basketwave.llm.feistel import FeistelPermutation
from basketwave.llm.personal_formats import PII_FORMATS
from basketwave.llm.pseudonyms import _replace_pii, pseudonymize, depseudonymize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text, table

VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("phone", "+1 (212) 555-0147"),
    ("phone", "212.555.0147"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("date", "29/02/1984"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "078-05-1120"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "+1 (017) 555-0147"),
    ("ipv4", "192.0.2.17"),
    ("email", "Jo.Doe_7@mail.example.com"),
]
PII_LOOKALIKES = (
    "4111111111111112 DE88370400440532013000 666-05-1120 1983-02-29 256.1.1.1 1.2.3.4.5 3.4111111111111111 "
    "x2125550147 017-555-0147 12.5 @a"
)


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_permutation_is_bijective_and_round_trips(size):
    permuted = [
        FeistelPermutation("key").of_number(number, size, "t") for number in range(size)
    ]
    assert sorted(permuted) == list(range(size))
    assert [
        FeistelPermutation("key", backwards=True).of_number(value, size, "t")
        for value in permuted
    ] == list(range(size))


def test_pseudonyms_preserve_format_and_referential_integrity(spark):
    texts = [f"😀 see {value}, then ({value})." for _, value in VALUES]
    docs_df = table(spark, enumerate(texts))
    pseudonymized_df = pseudonymize(docs_df, "first key")
    first_key_rows = collect_by_id(pseudonymized_df)
    second_key_rows = collect_by_id(pseudonymize(docs_df, b"second key"))
    for n, (kind, value) in enumerate(VALUES):
        row, replaced = first_key_rows[n], first_key_rows[n].spans[0].pseudonym
        assert (
            replaced != value
            and shape(replaced) == shape(value)
            and row.text == texts[n].replace(value, replaced) != second_key_rows[n].text
        )
        assert [(span.kind, row.text[span.start : span.end]) for span in row.spans] == [
            (kind, replaced)
        ] * 2

    replaced = [first_key_rows[n].spans[0].pseudonym for n in range(6)]
    assert replaced[0] == replaced[1].replace("-", "")
    assert re.sub(r"\D", "", replaced[2])[1:] == replaced[3].replace(".", "")
    assert replaced[4].split("-") == replaced[5].split(".")[::-1]
    # Only valid values are detected, so the round trip also shows that the pseudonyms are valid.
    assert dict(depseudonymize(pseudonymized_df, "first key").collect()) == dict(
        enumerate(texts)
    )


def test_adjusts_span_offsets_after_month_names_and_fully_scans_long_text(spark):
    text = f"Born 3 May 1970, not September 21, 1999. {generate_text(0, 200_000)} 192.0.2.17"
    pseudonymized_df = pseudonymize(table(spark, [(None, text)] * 2), "key")
    first, second = pseudonymized_df.collect()
    assert first == second and [span.kind for span in first.spans] == [
        "date",
        "date",
        "ipv4",
    ]
    assert all(
        first.text[span.start : span.end] == span.pseudonym for span in first.spans
    )
    assert depseudonymize(pseudonymized_df, "key").first().text == text


def test_ignores_non_pii_text_and_unselected_kinds(spark):
    texts = [*EDGE_CASE_TEXTS, PII_LOOKALIKES, "9" * 100_000, "a." * 50_000 + "@"]
    actual = collect_by_id(pseudonymize(table(spark, enumerate(texts)), "key"))
    assert [(actual[n].text, actual[n].n_pii) for n in range(len(texts))] == [
        (text, 0) for text in texts
    ]
    assert (
        pseudonymize(
            table(spark, [(1, "192.0.2.17 1984-02-29")]), "key", kinds=["date"]
        )
        .first()
        .n_pii
        == 1
    )


def test_empty_input_and_invalid_arguments(spark):
    docs_df = table(spark, [])
    assert pseudonymize(docs_df, "key").collect() == []
    with pytest.raises(ValueError, match="unknown kind"):
        pseudonymize(docs_df, "key", kinds=["name"])
    with pytest.raises(ValueError, match="empty"):
        pseudonymize(docs_df, "")


def is_valid_iban(text):
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def is_luhn_valid(text):
    digits = [int(digit) for digit in reversed(text.replace(" ", ""))]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


PII_VALIDATORS = {
    "BE68 5390 0754 7034": is_valid_iban,
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": is_valid_iban,
    "LC55 HEMM 0001 0001 0012 0012 0002 3015": is_valid_iban,
    "GB82 WEST 1234 5698 7654 32": is_valid_iban,
    "4111 1111 1111 1111": is_luhn_valid,
    "+44 20 7946 0958": re.compile(r"\+44 2\d \d{4} \d{4}").fullmatch,
    "+33 1 99 00 12 34": re.compile(r"\+33 1( \d\d){4}").fullmatch,
    "+49 30-2312-5000": re.compile(r"\+49 3\d-\d{4}-\d{4}").fullmatch,
    "müller@example.com": re.compile(
        r"(?!mül)[a-z][à-þ][a-z]{4}@[a-z]{7}\.com"
    ).fullmatch,
    "192.0.2.17": ipaddress.IPv4Address,
    "Jan 5, 1984": lambda text: datetime.strptime(text, "%b %d, %Y"),
    "May 5 1984": lambda text: datetime.strptime(text, "%B %d %Y"),
    "05-03-1984": lambda text: datetime.strptime(text, "%m-%d-%Y"),
    "25-03-1984": lambda text: datetime.strptime(text, "%d-%m-%Y"),
}
CONTEXT_TOKENS = st.lists(
    st.sampled_from(["BANK", "EUR", "people", "é", "A1"])
    | st.integers(0, 2100).map(str),
    max_size=3,
)


@settings(max_examples=1000, deadline=None, database=None)
@given(CONTEXT_TOKENS, st.sampled_from(list(PII_VALIDATORS)), CONTEXT_TOKENS)
def test_pseudonym_is_valid_and_independent_of_context(before, value, after):
    # Three adjacent context tokens can themselves form a phone number.
    assume(
        not any(
            _replace_pii(" ".join(context), PII_FORMATS, FeistelPermutation("key"))[1]
            for context in (before, after)
        )
    )
    pseudonym, _ = _replace_pii(value, PII_FORMATS, FeistelPermutation("key"))
    assert pseudonym != value and PII_VALIDATORS[value](pseudonym)
    text, _ = _replace_pii(
        " ".join([*before, value, *after]), PII_FORMATS, FeistelPermutation("key")
    )
    assert text == " ".join([*before, pseudonym, *after])
