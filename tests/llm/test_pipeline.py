from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from basketwave.llm import queries, queries_sql
from basketwave.llm.__main__ import main
from basketwave.sources.folders import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    data_folder,
    apply_random_edits,
    generate_text,
    table,
)


def test_each_stage_outputs_expected_documents(spark):
    clean_rows = [(n, generate_text(n, 150), "en", f"s{n % 3}") for n in range(60)]
    low_quality_rows = [
        (100, None),
        (101, "too short"),
        (102, generate_text(102, 150).replace(" ", "### "), "en", "s0"),
    ]
    duplicates = [(200, clean_rows[0][1].replace(" ", "\t"), None, None), clean_rows[1]]
    near_duplicates = [(300, apply_random_edits(clean_rows[2][1], 0, 2), "en", "s1")]
    docs_df, stage_counts = (
        table(spark, [*clean_rows, *low_quality_rows, *duplicates, *near_duplicates]),
        [],
    )
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        stage_counts.append(Counter(row.doc_id for row in docs_df.collect()))

    filtered, exact_deduped, near_deduped, mixed, packed = stage_counts
    assert filtered == Counter([*range(60), 1, 200, 300])
    assert exact_deduped == Counter([*range(60), 300])
    assert near_deduped == Counter(range(60))
    actual = [
        sum(count for doc_id, count in mixed.items() if doc_id % 3 == source)
        for source in range(3)
    ]
    assert actual == [40, 33, 17]
    assert packed == mixed


def test_each_stage_handles_null_ids_null_text_and_long_text(spark):
    rows = [(n, generate_text(n, 150), "en", "s") for n in range(1, 5)]
    docs_df = table(
        spark,
        [
            *rows,
            (None, generate_text(0, 150)),
            (7, generate_text(7, 100_000), "en", "s"),
            (8, None),
            (9, ""),
        ],
    )
    filtered, exact_deduped, near_deduped, mixed, packed = (
        Counter(
            doc_id
            for (doc_id,) in stage(spark, docs_df, "unused").select("doc_id").collect()
        )
        for _, stage in corpus_pipeline.STAGES
    )
    assert filtered == Counter([1, 2, 3, 4, None, 7])
    assert exact_deduped == filtered + Counter(
        [8]
    ) and near_deduped == filtered + Counter([8, 9])
    assert set(mixed) == set(filtered) and max(mixed.values()) == 2
    assert packed.pop(7) > 48 and packed == Counter([1, 2, 3, 4, None, 8, 9])


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact duplicates", "archived pages"],
)
def test_query_matches_reference_sql(spark, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_folder()}/{name}.parquet").create_view(name)
        assert Counter(map(tuple, query(spark, data_folder()).collect())) == Counter(
            conn.sql(sql).fetchall()
        )


@pytest.mark.parametrize(
    ("job", "files"),
    [("warc", "*.warc.gz"), ("tokens", "shards/*.dac"), ("mix", "*.parquet")],
)
def test_cli_writes_each_output_format(spark, tmp_path, job, files):
    main([job, data_folder("sf0.001"), str(tmp_path / job)])
    assert list((tmp_path / job).glob(files))
