"""Column expressions and patterns for documents and words, shared by all operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def doc_id() -> Column:
    """Return the document ID cast to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(text()).alias("text_hash")


def normalize_whitespace(column: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, which are the common case."""
    return F.regexp_replace(
        column, rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))", " "
    )


def matches(column: Column, pattern: str) -> Column:
    """Count the matches of ``pattern``, as a bigint."""
    return F.regexp_count(column, F.lit(pattern)).cast("long")
