"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each result
is materialized as Parquet under ``spark.checkpoint.dir`` and read back by the next stage.
All stages process texts of any length without truncation and return empty output for empty input. All but
the last preserve extra columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.llm import exact_dedup, jaccard_join, mixing, packing, quality
from basketwave.llm.queries import MIX_OPTIONS, PACKING_VOCABULARY, read_documents
from basketwave.llm.tokenizing import get_tokenizer_path
from basketwave.session import build_session
from basketwave.sources.folders import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and null ids are allowed.
    Quality signal thresholds are inclusive, and duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the smallest id for each text.

    Null and empty texts are treated as equal. Null ids sort last, and duplicate rows collapse to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, clustering documents by Jaccard similarity of five-word shingles.

    Documents match at 80% similarity or higher. Null and empty texts never match and are kept. Each cluster
    keeps the document with the smallest id (nulls last), and duplicate rows collapse to one.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; a document sampled twice produces two rows.

    Null and empty texts are never sampled, and a null source counts as a separate source. Documents are
    sampled whole, ties are broken by the smaller id, and duplicate rows are treated as separate documents.
    """
    return mixing.mix_sources(docs, **MIX_OPTIONS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence id and offset.

    Use ``packing.assemble_sequences`` to concatenate the pieces into sequences.
    A null or empty text yields only the end token, and long texts are split into 2048-token pieces.
    Duplicate rows and rows with a null id each produce their own pieces. Extra columns are dropped.
    """
    pieces = packing.split_into_pieces(docs, get_tokenizer_path(PACKING_VOCABULARY))
    packed = packing.pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("jaccard_join", deduplicate_fuzzy),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
