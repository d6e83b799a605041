"""Tests for KPI runs on panels small enough to verify by hand. A weight of 1 is projected to 1 in all tests."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from basketwave import (
    Calendar,
    Period,
    UnitFactors,
    Warehouse,
    market_kpis,
    position_kpis,
    with_ratios,
)
from basketwave.operators.articles import build_article_universe
from basketwave.operators.hot_keys import HotKeys
from basketwave.operators.weights import compute_wave_weights
from basketwave.plans.group_report import build_group_overview
from basketwave.sources.schemas import MissingColumnsError
from tests.compare import assert_same_rows, get_physical_plan
from tests.tables import purchases, rows_of, table, warehouse, weight

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))
MONTH_CALENDAR = Calendar.of(Period(JANUARY, 1))
QUARTER_CALENDAR = Calendar.of(Period(MARCH, 3))
ALWAYS_VALID_RANGE = {"reporting_from": date(2000, 1, 1), "to_date": date(2099, 12, 31)}


def make_purchase(hhkey, day, **overrides):
    return {"hhkey": hhkey, "movedate": JANUARY.replace(day=day), **overrides}


def test_wave_weight_averages_over_full_period(spark):
    weights = [
        weight(1, JANUARY, 1.0, rwbasis="S9"),
        weight(1, MARCH, 2.0),
        weight(2, MARCH, 3.0, rwbasis=None),
        weight(2, MARCH, None, rwbasis="S2"),
        weight(3, MARCH, 6.0, dt_end=date(2023, 4, 30)),
    ]
    tables = warehouse(spark, weights_monthly=weights)
    wave_weights_df = compute_wave_weights(
        tables["weights_monthly"], tables["panels"], QUARTER_CALENDAR
    )
    assert rows_of(wave_weights_df, "hhkey", "rwbasis", "weight_wave") == [
        (1, "S1", 1.0),
        (2, "S2", 1.0),
    ]


def test_basket_counts_as_one_trip_and_population_includes_non_buyers(spark):
    purchase_data = purchases(
        make_purchase(1, 1, rwcompen=1.0),
        make_purchase(1, 1, rwcompen=3.0),
        make_purchase(1, 31, id_shop=None, rwcompen=2.0),
    )
    tables = warehouse(
        spark,
        weights_monthly=[weight(1, JANUARY, 2.0), weight(2, JANUARY, 2.0)],
        **purchase_data,
    )
    (row,) = with_ratios(position_kpis(tables, MONTH_CALENDAR, panel=1).table).collect()
    assert (row.value, row.trips_raw, row.trips, row.buyers_raw, row.population) == (
        120,
        2,
        8,
        1,
        4,
    )
    assert row.volume_su == pytest.approx(row.volume_gl / 1000)
    # 50% penetration at a mean of one trip per household gives k = 1; doubling trips raises penetration to 2/3.
    assert row.penetration == pytest.approx(200 / 3)
    assert row.value == pytest.approx(
        row.population * row.penetration / 100 * row.frequency * row.spend_per_trip
    )


def test_purchase_without_panel_row_counts_only_in_raw_metrics(spark):
    tables = warehouse(
        spark,
        weights_monthly=[weight(1, JANUARY)],
        **purchases(make_purchase(1, 5)) | {"movement_panel": []},
    )
    (row,) = position_kpis(tables, MONTH_CALENDAR, panel=1).table.collect()
    assert (row.trips_raw, row.buyers_raw) == (1, 1)
    assert (row.value, row.trips_fullmass, row.buyers_rp) == (None, None, None)


def test_ignores_weights_starting_before_period(spark):
    weights = [
        weight(1, JANUARY, 5.0, dt_end=date(2023, 2, 28)),
        weight(1, FEBRUARY, 1.0),
    ]
    tables = warehouse(
        spark,
        weights_monthly=weights,
        **purchases({"hhkey": 1, "movedate": date(2023, 2, 9)}),
    )
    result = position_kpis(tables, Calendar.rolling([FEBRUARY], [1, 2]), panel=1).table
    assert rows_of(result, "duration", "value", "trips_raw", "trips_fullmass") == [
        (1, 10, 1, 1),
        (2, 60, 1, 3),
    ]


def test_open_ended_weight_applies_to_purchases_but_not_population(spark):
    weights = [weight(1, JANUARY, 5.0, dt_end=date.max), weight(1, FEBRUARY, 3.0)]
    tables = warehouse(
        spark,
        weights_monthly=weights,
        **purchases({"hhkey": 1, "movedate": date(2023, 3, 31)}),
    )
    for calendar in (QUARTER_CALENDAR, Calendar.every(3)):
        assert rows_of(
            position_kpis(tables, calendar, panel=1).table, "value", "population"
        ) == [(50, 1)]


def test_duplicate_articles_multiply_market_value_in_all_panels_run(spark):
    panels = [{"id_panel": panel, "projectc": 1000.0} for panel in (1, 2)]
    weights = [weight(1, JANUARY), weight(1, JANUARY, id_panel=2)]
    tables = warehouse(
        spark,
        panels=panels,
        weights_monthly=weights,
        **purchases(make_purchase(1, 5), make_purchase(1, 6, article=2)),
    )
    universe_df = table(spark, "articles", [{"article": 1, **ALWAYS_VALID_RANGE}] * 3)
    result = market_kpis(tables, MONTH_CALENDAR, panel=None, universe=universe_df).table
    assert rows_of(result, "id_panel", "value", "trips_raw") == [
        (1, 30, 1),
        (2, None, 1),
    ]


def test_duplicates_multiply_totals_without_join_explosion(spark):
    # A regular join of four tables with 100,000 duplicates each would produce 10**20 fact rows.
    tables = warehouse(
        spark, weights_monthly=[weight(1, JANUARY)], **purchases(make_purchase(1, 5))
    )
    table_names = ("movements", "movement_panel", "axis_movement", "weights_monthly")
    duplicated_tables = tables.replacing(
        **{
            name: tables[name].selectExpr("*", "explode(sequence(1, 100000))")
            for name in table_names
        }
    )
    (row,) = position_kpis(duplicated_tables, MONTH_CALENDAR, panel=1).table.collect()
    assert (row.value, row.trips_raw, row.trips_fullmass) == pytest.approx((1e21, 1, 1))


@pytest.mark.parametrize("detected", [True, False])
def test_skewed_household_trips_are_split_across_tasks(spark, monkeypatch, detected):
    if not detected:
        monkeypatch.setattr(HotKeys, "among", lambda df, keys: HotKeys(tuple(keys), {}))
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = warehouse(
        session, weights_monthly=[weight(1, JANUARY)], **purchases(make_purchase(1, 5))
    )
    skewed_tables = {
        name: tables[name].withColumn("id_rec", F.expr("explode(sequence(1, 50000))"))
        for name in ("movements", "movement_panel", "axis_movement")
    }
    skewed_tables["movements"] = skewed_tables["movements"].withColumn(
        "id_shop", F.col("id_rec")
    )
    result = position_kpis(
        tables.replacing(**skewed_tables), MONTH_CALENDAR, panel=1
    ).table
    assert [(row.value, row.trips_raw, row.buyers_raw) for row in result.collect()] == [
        (500_000, 50_000, 1)
    ]
    assert ("salt" if detected else "SortMergeJoin(skew=true)") in get_physical_plan(
        result
    )


def test_corrected_panel_buyers_are_allocated_across_household_groups(spark):
    positions = [
        {
            "id_axis": 41,
            "position_number": 2,
            "autolabel": "",
            "hhkey": 1,
            "dt_record": JANUARY,
        },
        {
            "id_axis": 41,
            "position_number": 3,
            "autolabel": "",
            "hhkey": 2,
            "dt_record": FEBRUARY,
        },
    ]
    purchase_data = purchases(
        *(make_purchase(hhkey, day, rwcompen=2.0) for hhkey in (1, 2) for day in (3, 4))
    )
    weights = [
        weight(1, JANUARY, 1.0),
        weight(2, JANUARY, 2.0),
        weight(3, JANUARY, 3.0),
    ]
    tables = warehouse(
        spark, weights_monthly=weights, axis_household=positions, **purchase_data
    )
    result = position_kpis(
        tables, MONTH_CALENDAR, panel=1, household_axis=tables["axis_household"]
    ).table
    unassigned_row, assigned_row = rows_of(
        result, "position_number_hh", "buyers_rp", "population"
    )
    assert unassigned_row == pytest.approx((None, 8 / 3, 5))
    assert assigned_row == pytest.approx((2, 4 / 3, 1))


def test_repeat_rate_requires_two_trips_and_continuous_weight(spark, caplog):
    purchase_data = purchases(
        make_purchase(1, 3),
        make_purchase(1, 3, id_shop=2),
        make_purchase(2, 3),
        make_purchase(2, 3),
        make_purchase(3, 3),
        make_purchase(3, 4),
    )
    weight_by_hhkey = {1: 1.0, 2: 3.0, 3: 0.0}
    continuous_weights = [
        weight(hhkey, JANUARY, weight_by_hhkey[hhkey], dt_end=date(2023, 3, 31))
        for hhkey in weight_by_hhkey
    ]
    monthly_weights = [weight(hhkey, JANUARY) for hhkey in (1, 2, 3)]
    tables = warehouse(
        spark,
        weights_monthly=monthly_weights,
        weights_continuous=continuous_weights,
        **purchase_data,
    )
    with caplog.at_level(logging.INFO, "basketwave"):
        run = position_kpis(
            tables, Calendar.rolling([MARCH], [3, 6]), panel=1, repeat_rate=True
        )
    assert rows_of(run.table, "duration", "repeat_rate_cs") == [(3, 25), (6, None)]
    assert [(record.levelname, record.message) for record in caplog.records] == [
        ("INFO", "2023-01-01 to 2023-03-31 has 3 continuous weight rows"),
        ("WARNING", "2022-10-01 to 2023-03-31 has 0 continuous weight rows"),
    ]


def test_standard_units_use_configured_factor(spark):
    articles = [
        {"article": 1, **ALWAYS_VALID_RANGE, "suinstan": "0.5"},
        {"article": 2, **ALWAYS_VALID_RANGE, "suinstan": "N/A"},
    ]
    purchase_data = purchases(
        make_purchase(1, 3, article=1),
        make_purchase(1, 3, article=2),
        make_purchase(1, 3, article=3),
    )
    tables = warehouse(
        spark, weights_monthly=[weight(1, JANUARY)], articles=articles, **purchase_data
    )
    for units, expected in (
        (UnitFactors(volume="suinstan"), 750),
        (UnitFactors(packs="suinstan"), 1000),
    ):
        result = position_kpis(tables, MONTH_CALENDAR, panel=1, units=units).table
        assert rows_of(result, "volume_gl", "volume_su") == [(1500, expected)]
    with pytest.raises(ValueError, match="unknown unit factor"):
        UnitFactors(volume="imputati")


def test_empty_period_preserves_output_columns(spark):
    tables = warehouse(spark, weights_monthly=[weight(1, JANUARY)])
    position_df = position_kpis(tables, MONTH_CALENDAR, panel=1).table
    market_df = market_kpis(
        tables, MONTH_CALENDAR, panel=1, packing_codes=[1], product_groups=["dairy"]
    ).table
    for result in (position_df, market_df):
        assert result.collect() == []
        assert {"value", "buyers_rp", "population"} <= set(result.columns)


def test_multi_period_run_matches_single_period_run(spark, awkward_folder):
    tables = Warehouse.from_folder(spark, awkward_folder)
    multi_period_df = position_kpis(
        tables, Calendar.rolling([JANUARY, FEBRUARY, MARCH], [1, 3, 12]), panel=None
    ).table
    single_period_df = position_kpis(tables, QUARTER_CALENDAR, panel=2).table
    assert_same_rows(
        multi_period_df.filter(
            "id_panel = 2 AND month_end = DATE'2023-03-01' AND duration = 3"
        ),
        single_period_df,
    )


def test_resolves_product_groups_from_lookup_table(spark):
    articles_df = table(
        spark,
        "articles",
        [{"article": n, "id_pg": f"g{n}", "imputati": 1} for n in (1, 2, 3)],
    )
    lookup_df = spark.sql(
        "VALUES ('g1', 'dairy'), ('g2', 'laundry') AS t(id_pg, product_group)"
    )
    assert rows_of(
        build_article_universe(articles_df, [1], ["dairy"], lookup_df), "article"
    ) == [(1,)]


def test_trip_counts_once_per_mapped_product_group(spark):
    group_codes = {1: "milk", 2: "milk", 3: "shake", 4: "unlisted", 5: None}
    articles = [
        {"article": article, "id_pg": code, "imputati": 1, **ALWAYS_VALID_RANGE}
        for article, code in group_codes.items()
    ]
    basket = purchases(
        *(make_purchase(1, 5, article=article) for article in group_codes)
    )
    tables = warehouse(
        spark, weights_monthly=[weight(1, JANUARY), weight(2, JANUARY)], **basket
    )
    tables = tables.replacing(
        articles=table(spark, "articles", articles).drop("product_group")
    )
    lookup_df = spark.sql(
        "VALUES ('milk', 'dairy'), ('shake', 'dairy'), ('shake', 'drinks') AS t(id_pg, product_group)"
    )
    report_df = build_group_overview(
        tables, MONTH_CALENDAR, panel=1, packing_codes=[1], group_names=lookup_df
    )
    columns = "product_group", "value", "trips_raw", "population", "value_share"
    assert rows_of(report_df, *columns) == [
        ("dairy", 30, 1, 2, 75),
        ("drinks", 10, 1, 2, 25),
    ]


def test_rejects_incomplete_market_definition(spark):
    tables = warehouse(spark)
    with pytest.raises(ValueError, match="packing codes and product groups"):
        market_kpis(tables, MONTH_CALENDAR, panel=1, packing_codes=[1])
    with pytest.raises(MissingColumnsError, match="to_date"):
        market_kpis(
            tables, MONTH_CALENDAR, panel=1, universe=tables["articles"].drop("to_date")
        )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_folder, capsys):
    position_kpis(
        Warehouse.from_folder(spark, awkward_folder), QUARTER_CALENDAR, panel=1
    ).table.explain("formatted")
    scans = [
        node for node in capsys.readouterr().out.split("\n\n") if "ReadSchema" in node
    ]
    # axis_movement is scanned again to build its Bloom filter; the plan lists that scan under both filtered tables.
    for name, expected_count in {
        "movements": 1,
        "movement_panel": 1,
        "axis_movement": 3,
    }.items():
        table_scans = [node for node in scans if f"/{name}.parquet" in node]
        assert len(table_scans) == expected_count and all(
            "GreaterThanOrEqual(movedate,2023-01-01)" in scan for scan in table_scans
        )
        assert not [
            column
            for column in ("recordau", "loaded_at", "article")
            if column in "".join(table_scans)
        ]
    assert all("EqualTo(id_panel,1)" in scan for scan in scans if "id_panel" in scan)


def test_identically_bucketed_purchase_tables_join_without_shuffle(
    spark, awkward_folder
):
    tables = Warehouse.from_folder(spark, awkward_folder)
    table_names = ("movements", "movement_panel", "axis_movement")
    for name in table_names:
        tables[name].write.bucketBy(8, "id_rec", "movedate").saveAsTable(
            f"bucketed_{name}"
        )
    bucketed_tables = tables.replacing(
        **{name: spark.table(f"bucketed_{name}") for name in table_names}
    )
    result = position_kpis(bucketed_tables, QUARTER_CALENDAR, panel=1).table
    assert not [
        node
        for node in get_physical_plan(result).splitlines()
        if "Exchange" in node and "id_rec" in node
    ]
    assert_same_rows(result, position_kpis(tables, QUARTER_CALENDAR, panel=1).table)
