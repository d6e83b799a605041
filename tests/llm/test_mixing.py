import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from basketwave.llm.mixing import mix_sources, plan_mix, compute_source_targets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
    generate_text,
    split,
    table,
)


def reference_capped_shares(sizes, volume=1.5, max_epochs=2):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, remaining_budget = {}, volume * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize("volume", [0.2, 1.5, 3])
def test_targets_match_iterative_redistribution(spark, volume):
    rng = random.Random(volume)
    sizes = {
        source: int(rng.lognormvariate(7, 1.5))
        for source in [*"abcdefgZé", "￿", "😀", "", None]
    } | {"b0": 0}
    targets_df = compute_source_targets(
        spark.createDataFrame(sizes.items(), "source string, source_size long"),
        (5, 2, 1),
        volume,
        2,
    )
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        reference_capped_shares(sizes, volume)
    )


def test_assigns_weights_in_code_point_order_with_many_sources(spark):
    rng = random.Random(0)
    sizes = {
        f"{rng.choice('a,é😀')}{n}.example": int(rng.lognormvariate(7, 3))
        for n in range(20_000)
    }
    targets_df = compute_source_targets(
        spark.createDataFrame(sizes.items(), "source string, source_size long"),
        (5, 2, 1),
        1.5,
        2,
    )
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        reference_capped_shares(sizes)
    )


@pytest.mark.parametrize(
    "weights", [(), (1, -1), (1, float("nan")), {"a": float("inf")}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        compute_source_targets(
            spark.sql("SELECT 'a' AS source, 1L AS source_size"), weights, 1, 2
        )


def test_sampling_matches_cumulative_sum_in_exponential_key_order(spark):
    def sampling_key(doc_id):
        id_hash = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        uniform = (
            xxhash.xxh64_intdigest((3).to_bytes(4, "little"), id_hash) % 2**52 + 0.5
        ) / 2**52
        return -math.log(uniform) / (1 + doc_id % 5)

    rng = random.Random(1)
    rows = [
        (
            n,
            generate_text(n, rng.randint(1, 40)),
            None,
            rng.choice(["a", "b", "b", "c", None]),
        )
        for n in range(600)
    ]
    sizes = Counter()
    cumulative_sizes = Counter()
    expected = {}
    for _, text, _, source in rows:
        sizes[source] += len(split(text))
    targets = reference_capped_shares(sizes)
    for doc_id, text, _, source in sorted(rows, key=lambda row: sampling_key(row[0])):
        epochs, remainder = divmod(targets[source], sizes[source])
        expected[doc_id] = epochs + (
            cumulative_sizes[source] + len(split(text)) / 2 < remainder
        )
        cumulative_sizes[source] += len(split(text))
    plan_df = plan_mix(
        table(spark, rows),
        (5, 2, 1),
        volume=1.5,
        quality=1 + F.col("doc_id") % 5,
        seed=3,
    )
    assert dict(plan_df.select("doc_id", "copies").collect()) == expected


def test_sources_meet_targets_with_full_epochs_first(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(n, rng.randint(1, 60)),
            None,
            rng.choice(["a", "b", "b", "c", "c", "c", None]),
        )
        for n in range(900)
    ]
    rows += [(-1 - n, text, None, "b") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (5000, None, None, "void")
    ]
    docs_df = table(spark, rows)
    plan_df = plan_mix(docs_df, (5, 2, 1), volume=1.2)
    assert_native_plan(plan_df)
    actual = collect_by_id(plan_df)
    assert {doc_id: row.size for doc_id, row in actual.items()} == {
        row[0]: len(split(row[1])) for row in rows
    }
    for source in ("a", "b", "c", None):
        source_rows = [
            row for row in actual.values() if row.source == source and row.size
        ]
        epochs = source_rows[0].target // source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 30
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}
    assert all(row.copies == 0 for row in actual.values() if not row.size)
    assert (
        collect_by_id(plan_mix(docs_df.repartition(5), (5, 2, 1), volume=1.2)) == actual
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'one' AS text", "'s' AS source"
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 1 WHEN 1 THEN 4 END")
    plan_df = plan_mix(docs_df, {"s": 1}, volume=0.05, quality=quality)
    sample_counts = dict(plan_df.groupBy(F.col("doc_id") % 3).sum("copies").collect())
    assert sample_counts[0] + sample_counts[1] == 1500 and sample_counts[2] == 0
    assert sample_counts[1] / sample_counts[0] == pytest.approx(3.8, rel=0.2)


def test_mix_repeats_rows_as_planned(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, "a b", "en", "x"),
        (1, "a b", "en", "x"),
        (None, long_text, None, None),
        (3, "c", "en", "unwanted"),
        (4, None, "en", "x"),
    ]
    docs_df = table(spark, rows)
    mixed_df = mix_sources(docs_df, {"x": 1, None: 1}, volume=5)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:4] for row in mixed_df.collect()) == {rows[0]: 4, rows[2]: 2}


def test_empty_input(spark):
    assert mix_sources(table(spark, []), (1,)).collect() == []
