"""Format-preserving pseudonymization of personally identifiable information (PII).

Card numbers, IBANs, Social Security and phone numbers, IPv4 addresses, dates and email addresses are
validated and then permuted, under a secret key, among the valid values of their format. A value maps to
the same pseudonym in every document regardless of punctuation, and distinct values never collide.
No lookup table is needed, so the job is a single scan without a shuffle.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.llm import words
from basketwave.llm.feistel import FeistelPermutation
from basketwave.llm.personal_formats import PII_FORMATS, PiiFormat
from basketwave.llm.tasks import map_rows

PII_KINDS = frozenset(pii_format.kind for pii_format in PII_FORMATS)

_PII_PREFILTER_PATTERN = re.compile("[0-9@]")
_SPAN_SCHEMA = "struct<kind: string, start: long, end: long, pseudonym: string>"


def pseudonymize(
    docs: DataFrame, key: str | bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace PII with pseudonyms, returning doc_id, text, ``spans`` and the span count ``n_pii`` for each input row.

    Each span holds its kind, its start and end as code point offsets into the new text, and the pseudonym.
    Matches that fail validation, such as a wrong check digit or an impossible date, are left unchanged. Null
    text stays null and, like empty text, has no spans. Texts are never truncated, and duplicate rows produce
    duplicate results. Other columns are ignored, and empty input yields empty output.

    When valid values overlap, the one whose format comes first in ``PII_FORMATS`` is replaced, and within a
    format the leftmost. An IBAN or phone number ends at its country's length. For countries with no typical
    phone number length, digits that follow a space are indistinguishable from a final group and treated as one.
    """
    return _rewrite_documents(docs, FeistelPermutation(key), kinds)


def depseudonymize(
    docs: DataFrame, key: str | bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key. Dates keep their value but may gain or lose a leading zero."""
    return _rewrite_documents(
        docs, FeistelPermutation(key, backwards=True), kinds
    ).select("doc_id", "text")


def _rewrite_documents(
    docs: DataFrame, permutation: FeistelPermutation, kinds: Collection[str]
) -> DataFrame:
    if unknown_kinds := set(kinds) - PII_KINDS:
        raise ValueError(
            f"unknown kind(s) of personal data: {', '.join(sorted(unknown_kinds))}"
        )
    formats = [pii_format for pii_format in PII_FORMATS if pii_format.kind in kinds]

    def rewrite_rows(rows):
        for doc_id, text in rows:
            may_contain_pii = text and _PII_PREFILTER_PATTERN.search(text)
            yield doc_id, *(
                _replace_pii(text, formats, permutation)
                if may_contain_pii
                else (text, [])
            )

    texts_df = docs.select(words.doc_id(), F.col("text").cast("string").alias("text"))
    rewritten_df = map_rows(
        texts_df, rewrite_rows, f"doc_id long, text string, spans array<{_SPAN_SCHEMA}>"
    )
    return rewritten_df.withColumn("n_pii", F.size("spans").cast("long"))


def _replace_pii(
    text: str, formats: Sequence[PiiFormat], permutation: FeistelPermutation
) -> tuple[str, list[tuple]]:
    matched_mask = bytearray(len(text))
    replacements = []
    for pii_format in formats:
        search_pos = 0
        while match := pii_format.pattern.search(text, search_pos):
            search_pos = match.start() + 1
            for candidate in pii_format.readings(match):
                start, end = candidate.span()
                if not any(matched_mask[start:end]) and (
                    pseudonym := pii_format.permute(candidate, permutation)
                ):
                    matched_mask[start:end], search_pos = b"\1" * (end - start), end
                    replacements.append((start, end, pii_format.kind, pseudonym))
                    break
    segments, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(replacements):
        segments += [text[prev_end:start], pseudonym]
        spans.append((kind, start + shift, start + shift + len(pseudonym), pseudonym))
        prev_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*segments, text[prev_end:]]), spans
