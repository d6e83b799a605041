"""Queries that run the corpus operators with production settings, each over a full table in a dataset directory."""

import hashlib
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.llm import (
    exact_dedup,
    jaccard_join,
    language,
    main_text,
    manifest,
    mixing,
    packing,
    pseudonyms,
    quality,
    secret_scan,
    vector_codes,
    warc,
)
from basketwave.llm.token_store import TokenStore
from basketwave.llm.tokenizing import get_tokenizer_path
from basketwave.sources.folders import new_scratch_path

MIX_OPTIONS = {"weights": (5, 2, 1), "volume": 1.5, "max_epochs": 2}
PACKING_VOCABULARY = "word_bpe_49k.json"
STORE_VOCABULARY = "byte_bpe_50k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.basketwave.pseudonyms.secret"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def read_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the web pages table: page_id, url, html."""
    return spark.read.parquet(f"{sf_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the embeddings table: vec_id, embedding, label."""
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the documents."""
    docs = read_documents(spark, sf_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the base rules and its peer group's thresholds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    evaluated_df = quality.evaluate_quality(read_documents(spark, sf_dir))
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.split_into_pieces(
        read_documents(spark, sf_dir), get_tokenizer_path(PACKING_VOCABULARY)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in ``spark.basketwave.pseudonyms.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anybody can undo these pseudonyms",
            stacklevel=2,
        )
    return pseudonyms.pseudonymize(
        read_documents(spark, sf_dir), key or "a public key for trial runs"
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document retained from its group of exact duplicates."""
    return exact_dedup.exact_duplicates(read_documents(spark, sf_dir)).drop("text_hash")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory, then read back each page's metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read_pages(spark, sf_dir), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url", "date")
    )
    return warc.resolve_revisits(records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to", "problem"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(read_pages(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to a data mix 1.5 times the corpus size, capped at two epochs."""
    plan = mixing.plan_mix(read_documents(spark, sf_dir), **MIX_OPTIONS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store in the shared scratch directory, then read back each one's metadata and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(read_documents(spark, sf_dir), get_tokenizer_path(STORE_VOCABULARY))
    return store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates, at 85% Jaccard similarity of four-word shingles."""
    docs = read_documents(spark, sf_dir)
    return jaccard_join.find_near_duplicates(
        docs, shingle_words=4, percent=85, count_links=False
    ).drop("text_hash")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's Merkle leaf in the corpus manifest, its inclusion proof, its source's subroot and the root."""
    return manifest.build_manifest(read_documents(spark, sf_dir)).proofs()


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product-quantize vectors (16 subspaces, 64 centroids each); return codes, vector and label errors, and a codebook digest."""
    vectors = read_embeddings(spark, sf_dir)
    codebooks = vector_codes.train_codebooks(
        vectors, parts=16, entries=64, rounds=2, scale=256
    )
    encoded_df = vector_codes.with_label_errors(
        vector_codes.encode_vectors(vectors, codebooks, keep=("label",))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    hex_code = F.lower(F.hex("code")).alias("code")
    return encoded_df.select(
        "vec_id",
        hex_code,
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong secret matches, plus all spans, including linked weak matches."""
    secrets_df = secret_scan.find_secrets(read_documents(spark, sf_dir))
    strong_kinds = (rule.kind for rule in secret_scan.RULES if rule.strong)
    return secrets_df.select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in strong_kinds
        ),
        F.sha2(
            secret_scan.format_spans(F.filter("spans", lambda span: span.strong)), 256
        ).alias("base_sha256"),
        secret_scan.format_spans(F.col("spans")).alias("spans"),
    )


def documents_without_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all documents with each span reported by :func:`secret_spans` masked."""
    return secret_scan.mask_secrets(read_documents(spark, sf_dir))
