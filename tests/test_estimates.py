"""Compare estimates with exact results, both below and well above the size at which sketches start sampling."""

import math
from datetime import date

import pytest

from basketwave.analyses.estimates import BuyerSketches, estimate_filter_similarity
from basketwave.queries import estimates
from basketwave.queries.estimates_sql import (
    EXACT_FILTER_OVERLAP,
    EXACT_ROLLING_BUYERS,
    SORTED_TRIP_SPENDS,
)
from tests.compare import assert_same_rows, data_folder, run_sql
from tests.tables import rows_of


def test_rolling_buyers_are_exact_for_small_panel(spark, awkward_folder):
    expected = run_sql(EXACT_ROLLING_BUYERS, awkward_folder)
    assert_same_rows(estimates.approx_rolling_buyers(spark, awkward_folder), expected)


def test_rolling_buyers_deduplicate_households_for_large_panel(spark, tmp_path):
    # Each month has 200,000 buyers, half of whom also bought the month before.
    purchases_df = spark.range(600_000).selectExpr(
        "id % 200000 + id DIV 200000 * 100000 AS hhkey",
        "add_months(DATE'2023-01-15', int(id DIV 200000)) AS movedate",
        "11L AS id_axis",
        "1L AS position_number",
    )
    sketches = BuyerSketches(spark, str(tmp_path))
    sketches.store(purchases_df)
    initial_counts = rows_of(
        sketches.rolling_buyers(2, date(2023, 3, 1)), "month_end", "buyers_raw"
    )
    assert [buyers for _, buyers in initial_counts] == pytest.approx(
        [200_000, 300_000, 300_000], rel=0.04
    )
    sketches.store(purchases_df.repartition(3))
    assert (
        rows_of(sketches.rolling_buyers(2, date(2023, 3, 1)), "month_end", "buyers_raw")
        == initial_counts
    )


@pytest.mark.parametrize("generated", [False, True])
def test_trip_spend_quantiles_are_within_rank_error(spark, awkward_folder, generated):
    folder = data_folder("sf0.1") if generated else awkward_folder
    spends_by_group = {
        tuple(row.values())[:3]: row["spends"]
        for row in run_sql(SORTED_TRIP_SPENDS, folder).to_pylist()
    }
    rows = estimates.approx_trip_spend_quantiles(spark, folder).collect()
    assert {row[:3]: row.n_trips for row in rows} == {
        key: len(spends) for key, spends in spends_by_group.items()
    }
    for row in rows:
        spends = spends_by_group[row[:3]]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_bound = spends[
                max(math.floor((quantile - 0.002) * row.n_trips) - 1, 0)
            ]
            upper_bound = spends[
                min(math.ceil((quantile + 0.002) * row.n_trips), row.n_trips - 1)
            ]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_similarity_is_exact_for_small_filters(spark, awkward_folder):
    expected = run_sql(EXACT_FILTER_OVERLAP, awkward_folder)
    assert_same_rows(estimates.approx_filter_overlap(spark, awkward_folder), expected)


def test_similarity_is_exact_for_large_identical_or_disjoint_filters(spark):
    members_df = spark.sql(
        """SELECT 1L AS request_id, id AS hhkey FROM range(0, 300000, 1, 2)
           UNION ALL SELECT 2, 299999 - id % 300000 FROM range(0, 600000, 1, 7)
           UNION ALL SELECT 3, id FROM range(150000, 450000)
           UNION ALL SELECT 4, -1"""
    )
    similarity = {
        row[:2]: row.similarity
        for row in estimate_filter_similarity(members_df).collect()
    }
    assert (similarity[1, 2], similarity[1, 4], len(similarity)) == (1, 0, 6)
    assert similarity[1, 3] == pytest.approx(1 / 3, abs=0.02)
