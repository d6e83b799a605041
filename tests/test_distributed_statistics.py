"""Compare distributed medians, weighted cutoffs and crosstabs with brute-force results."""

import random
import statistics
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketwave.operators.crosstab import crosstab
from basketwave.operators.ranks import compute_weighted_cutoffs, compute_medians


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return [
        [5.0],
        [1.0, 2.0],
        [7.0] * 9,
        [-3.0, -0.0, 0.0, 1e-300, 1e300],
        [1 + rng.random() / 1e6 for _ in range(400)],
        [float(rng.randint(-3, 3)) for _ in range(101)],
        *([rng.gauss(0, 100) for _ in range(size)] for size in range(3, 40)),
    ]


def test_medians_are_exact(spark, groups):
    arrow_table = pa.Table.from_pylist(
        [{"key": key, "x": x} for key, values in enumerate(groups) for x in values]
    )
    actual = dict(
        map(
            tuple,
            compute_medians(spark.createDataFrame(arrow_table), ["key"], "x").collect(),
        )
    )
    assert actual == {
        key: statistics.median(values) for key, values in enumerate(groups)
    }


def test_weighted_cutoffs_are_exact(spark, groups):
    rng = random.Random(4)
    weighted = [[(x, rng.randint(1, 9)) for x in values] for values in groups]
    arrow_table = pa.Table.from_pylist(
        [
            {"key": key, "x": x, "w": w}
            for key, pairs in enumerate(weighted)
            for x, w in pairs
        ]
    )
    cutoffs_df = compute_weighted_cutoffs(
        spark.createDataFrame(arrow_table),
        ["key"],
        "x",
        F.col("w"),
        {"top": lambda share: share < 0.25},
    )

    def compute_top_quartile_cutoff(pairs):
        total_weight = sum(w for _, w in pairs)
        return min(
            x
            for x, _ in pairs
            if sum(w for other, w in pairs if other > x) / total_weight < 0.25
        )

    assert dict(map(tuple, cutoffs_df.collect())) == dict(
        enumerate(map(compute_top_quartile_cutoff, weighted))
    )


@pytest.mark.parametrize(
    "matrix_entries", [5, 1_000_000], ids=["split batches", "whole batches"]
)
def test_crosstab_matches_brute_force_pair_aggregation(
    spark, monkeypatch, matrix_entries
):
    monkeypatch.setattr(
        "basketwave.operators.crosstab.MAX_MATRIX_ENTRIES", matrix_entries
    )
    rng = random.Random(5)

    def make_sparse_vector(field, labels):
        return [
            {field: label, "amount": float(rng.randint(-2, 5))}
            for label in rng.sample(labels, rng.randint(0, 3))
        ]

    rows = [
        {
            "key": rng.choice([1, 2, None]),
            "down": make_sparse_vector("a", ["x", "y", "", None]),
            "across": make_sparse_vector("b", [1, 2, 3, 4]),
        }
        for _ in range(300)
    ] + [{"key": 3, "down": None, "across": []}]
    pair_counts, amounts = Counter(), Counter()
    for row in rows:
        for left, right in product(row["down"] or [], row["across"]):
            cell = row["key"], left["a"], right["b"]
            pair_counts[cell] += 1
            amounts[cell] += left["amount"] * right["amount"]

    cells = crosstab(
        spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(3),
        ["key"],
        ["amount"],
    ).collect()
    assert {row[:3]: row[3:] for row in cells} == {
        cell: (count, amounts[cell]) for cell, count in pair_counts.items()
    }
