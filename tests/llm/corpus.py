"""Small synthetic corpora and reference implementations of helpers shared by the operators."""

import os
import random
import re

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that operators use internally and that may also appear in their input.
CONFLICTING_COLUMNS = "kept key size row range content text_hash copies length node part host payload _salt a.b".split()

# Edge cases covering nulls, whitespace, control characters, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "nul\x00byte and\x1cseparator",
    "no break space   here\u0085 　 ",
    "Éé İstanbul ΟΔΟΣ 東京 😀 é ́.",
    "it's  two   spaces ,dots...\n\n <|endoftext|> 'll.\r\nend. ",
]


def data_folder(scale_factor="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, alphabet="abcdefghiklmnoprstu", lengths=(2, 8)):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = generate_text(rng.random(), 1)
    return " ".join(tokens)


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame from null-padded rows, with ``CONFLICTING_COLUMNS`` added."""
    n_columns = schema.count(",") + 1
    df = spark.createDataFrame(
        [(*row, *[None] * (n_columns - len(row))) for row in rows], schema
    )
    return (
        df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
        .checkpoint()
    )


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
