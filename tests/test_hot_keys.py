"""Tests for hot key salting, using a skewed panel where one household accounts for half of all trips."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from basketwave import Calendar, Period, market_kpis, position_kpis
from basketwave.operators.hot_keys import HotKeys
from basketwave.operators.joins import join_on
from basketwave.operators.lines import build_projected_lines
from basketwave.operators.purchases import find_hot_months
from basketwave.plans.facts import build_position_facts
from tests.compare import assert_same_rows, get_physical_plan, get_shuffle_stats
from tests.tables import warehouse, weight

JANUARY = Period(date(2023, 1, 1), 1)
MONTH_CALENDAR = Calendar.of(JANUARY)
TRIPS, HOUSEHOLDS = 40_000, 500


@pytest.fixture
def tables(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    purchases_df = spark.range(TRIPS, numPartitions=4).selectExpr(
        "id AS id_rec",
        "DATE'2023-01-01' + int(id % 31) AS movedate",
        f"if(id % 2 = 0, 0, id DIV 2 % {HOUSEHOLDS}) AS hhkey",
        "id AS id_shop",
        *(
            f"1 AS {name}"
            for name in ("article", "number", "id_panel", "id_axis", "position_number")
        ),
        *(f"1 + id % 7 AS {name}" for name in ("valuetot", "volumeto", "rwcompen")),
        "'' AS autolabel",
        "NULL AS recordau",
    )
    weights = [
        weight(hhkey, JANUARY.start, 1 + hhkey % 3) for hhkey in range(HOUSEHOLDS)
    ]
    weights.append(weight(0, JANUARY.start, 5.0, dt_end=date(2023, 1, 10)))
    articles = [
        {"article": 1, "reporting_from": JANUARY.start, "to_date": JANUARY.last_day}
    ]
    base_tables = warehouse(spark, weights_monthly=weights, articles=articles)
    return base_tables.replacing(
        movements=purchases_df, movement_panel=purchases_df, axis_movement=purchases_df
    )


@pytest.fixture
def unsalted(monkeypatch):
    def run_without_salting(job):
        with monkeypatch.context() as patch:
            patch.setattr(HotKeys, "among", lambda df, keys: HotKeys(tuple(keys), {}))
            return job()

    return run_without_salting


def test_salts_only_hot_household_month(tables):
    (num_salts,) = find_hot_months(tables["movements"]).salts.values()
    assert 12 <= num_salts <= 20
    uniform_tables = tables.replacing(movements=tables["movements"].filter("hhkey > 0"))
    assert "salt" not in get_physical_plan(
        position_kpis(uniform_tables, MONTH_CALENDAR, panel=1).table
    )
    assert find_hot_months(tables["movements"].limit(0)).salts == {}


def test_salting_reduces_partition_skew_in_trip_weight_join(tables, unsalted):
    def build_report():
        return position_kpis(tables, MONTH_CALENDAR, panel=1).table

    def get_max_partition_share(df):
        sizes = max(
            (
                sizes
                for keys, sizes in get_shuffle_stats(df)
                if keys[:2] == ["hhkey", "month_start"]
            ),
            key=sum,
        )
        return max(sizes) / sum(sizes)

    salted_df = build_report()
    unsalted_df = unsalted(build_report)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        get_max_partition_share(unsalted_df) > 0.45
        and get_max_partition_share(salted_df) < 0.25
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda tables: position_kpis(tables, MONTH_CALENDAR, panel=None).table,
        lambda tables: market_kpis(
            tables, MONTH_CALENDAR, panel=1, universe=tables["articles"]
        ).table,
        lambda tables: build_position_facts(tables, JANUARY, 1),
        lambda tables: build_projected_lines(tables, 1),
    ],
    ids=["all panels", "market", "facts", "lines"],
)
def test_salting_preserves_results(tables, unsalted, job):
    salted_df = job(tables)
    assert "salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, unsalted(lambda: job(tables)))


def test_salted_left_join_keeps_null_and_unmatched_hot_keys(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "nullif(id % 3, 0) AS key")
    lookup_df = spark.sql(
        "VALUES (1L, 'a'), (1L, 'b'), (NULL, 'c'), (7L, 'd') AS t(key, name)"
    )
    hot_keys = HotKeys.among(skewed_df, ["key"])
    assert len(hot_keys.salts) == 3
    joined_df = hot_keys.join(
        skewed_df, lookup_df, ["id"], using=lambda *args: join_on(*args, "left")
    )
    assert_same_rows(
        joined_df, join_on(skewed_df, F.broadcast(lookup_df), ["key"], "left")
    )


def test_rejects_mismatched_join_key_types_that_hash_differently(spark):
    df = spark.range(3).toDF("key")
    with pytest.raises(TypeError, match="key"):
        HotKeys(("key",), {1: 2}).join(df, df.selectExpr("int(key) AS key"), ["key"])
