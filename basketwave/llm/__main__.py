"""Run a corpus job and save its result: ``python -m basketwave.llm <job> <tables folder> <new output folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketwave.llm import queries, vector_codes
from basketwave.llm.manifest import Manifest, build_manifest
from basketwave.llm.token_store import TokenStore
from basketwave.llm.tokenizing import get_tokenizer_path
from basketwave.llm.warc import write_archives
from basketwave.session import build_session
from basketwave.sources.folders import save

JOBS = {
    "languages": queries.document_languages,
    "quality": queries.quality_verdicts,
    "pack": queries.packed_pieces,
    "pseudonymize": queries.pseudonymized_documents,
    "exact-duplicates": queries.exact_duplicate_groups,
    "near-duplicates": queries.near_duplicate_components,
    "main-text": queries.page_texts,
    "mix": queries.source_mix,
    "proofs": queries.document_proofs,
    "secrets": queries.secret_spans,
    "mask-secrets": queries.documents_without_secrets,
}


def _write_warc_archives(spark: SparkSession, options: argparse.Namespace) -> None:
    write_archives(queries.read_pages(spark, options.tables), options.output)


def _write_token_store(spark: SparkSession, options: argparse.Namespace) -> None:
    tokenizer_path = get_tokenizer_path(queries.STORE_VOCABULARY)
    TokenStore(spark, options.output).write(
        queries.read_documents(spark, options.tables), tokenizer_path
    )


def _write_manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    docs_df = queries.read_documents(spark, options.tables)
    manifest = (
        Manifest.load(spark, options.manifest).updated(docs_df)
        if options.manifest
        else build_manifest(docs_df)
    )
    manifest.save(options.output)


def _verify_manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    manifest = Manifest.load(spark, options.manifest)
    root_digest = manifest.root() if options.root is None else options.root.lower()
    if not manifest.hashes_to(root_digest):
        raise SystemExit(
            f"the leaves in {options.manifest} do not lead to the root {root_digest}"
        )
    diff_df = manifest.differences(queries.read_documents(spark, options.tables))
    if diff_count := save(diff_df, options.output).count():
        raise SystemExit(
            f"{diff_count} document(s) differ from the manifest; see {options.output}"
        )


def _write_vector_codes(spark: SparkSession, options: argparse.Namespace) -> None:
    embeddings_df = queries.read_embeddings(spark, options.tables)
    codebooks = vector_codes.train_codebooks(embeddings_df)
    vector_codes.encode_vectors(embeddings_df, codebooks).write.parquet(
        f"{options.output}/codes"
    )
    codebooks.save(spark, f"{options.output}/codebooks.json")


# Jobs that write their own output instead of returning a single DataFrame.
WRITERS = {
    "warc": _write_warc_archives,
    "tokens": _write_token_store,
    "manifest": _write_manifest,
    "verify": _verify_manifest,
    "vector-codes": _write_vector_codes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="basketwave.llm", description="Corpus jobs on Spark."
    )
    parser.add_argument("job", choices=[*JOBS, *WRITERS])
    parser.add_argument(
        "tables",
        help="folder that holds documents.parquet, pages.parquet or embeddings.parquet",
    )
    parser.add_argument(
        "output", help="new folder for the job's files or Parquet table"
    )
    parser.add_argument(
        "--manifest",
        help="an earlier manifest's folder, to verify against or to update",
    )
    parser.add_argument(
        "--root",
        help="for verify: the trusted root digest, by default the manifest's own",
    )
    options = parser.parse_args(argv)
    if options.job == "verify" and not options.manifest:
        parser.error("verify needs --manifest")
    if options.job in WRITERS:
        WRITERS[options.job](build_session(), options)
    else:
        JOBS[options.job](build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
