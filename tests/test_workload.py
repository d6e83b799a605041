"""Check that shuffle partition counts scale with row counts and that repartitioning does not change results."""

import re
from datetime import date

import pytest

from basketwave import Calendar, Period, position_kpis
from basketwave.analyses import shopping
from basketwave.analyses.buyers import compute_buyer_flows, get_yearly_sample
from basketwave.models.dirichlet import compute_brand_norms
from basketwave.operators.axes import estimate_buyer_workload, get_position_purchases
from basketwave.operators.periods import month_range
from basketwave.operators.purchases import PURCHASE_KEYS, TRIP_KEYS
from basketwave.operators.weights import HOUSEHOLD_PERIOD_KEYS
from basketwave.operators.workload import Workload
from basketwave.plans.monthly_tables import HouseholdMonths
from basketwave.queries.directory import STANDARD_REPORTS
from basketwave.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, get_physical_plan
from tests.tables import warehouse, weight

HOUSEHOLDS, ITEMS = 20, 2400
MONTHS = month_range(date(2022, 1, 1), date(2023, 12, 1))
YEARLY_CALENDAR = Calendar.of(Period.year(2022), Period.year(2023))


@pytest.fixture
def tables(spark):
    """Build a warehouse with 100 items per month, each in the category and in one of three brands."""
    items = spark.range(ITEMS, numPartitions=2).selectExpr(
        "id AS id_rec",
        "add_months(DATE'2022-01-01', int(id DIV 100)) + int(id % 7) AS movedate",
        f"id % {HOUSEHOLDS} AS hhkey",
        "id % 3 AS id_shop",
        *(f"1 AS {name}" for name in ("article", "number", "id_panel", "id_axis")),
        *(f"1 + id % 7 AS {name}" for name in ("valuetot", "volumeto", "rwcompen")),
        "'' AS autolabel",
    )
    axis = items.selectExpr(
        "*",
        "explode(array(1, 101 + pmod(hash(id_rec), 1 + hhkey % 3))) AS position_number",
    )
    households = range(HOUSEHOLDS)
    base_tables = warehouse(
        spark,
        weights_monthly=[
            weight(hhkey, month, 1 + hhkey % 3)
            for hhkey in households
            for month in MONTHS
        ],
        weights_continuous=[
            weight(hhkey, p.start, dt_end=p.last_day)
            for hhkey in households
            for p in YEARLY_CALENDAR.listed
        ],
    )
    return base_tables.replacing(
        movements=items, movement_panel=items, axis_movement=axis
    )


@pytest.fixture
def shops(spark):
    """Build a shop axis that maps each shop to the total position and to its own position."""
    positions = "explode(array(1, 2 + id)) AS position_number"
    return spark.range(3).selectExpr(
        "31L AS id_axis", positions, "'' AS autolabel", "id AS id_shop"
    )


@pytest.fixture
def groups(tables):
    """Build a household axis that maps each household to the total position and to one of two groups."""
    position_exprs = (
        "41L AS id_axis",
        "explode(array(1, 2 + hhkey % 2)) AS position_number",
        "'' AS autolabel",
    )
    return tables["weights_monthly"].selectExpr(
        *position_exprs, "hhkey", "dt_start AS dt_record"
    )


@pytest.fixture
def standard_report(spark, tables, monkeypatch):
    """Run a standard report on the test tables, with their three brands registered in `axis_data`."""
    brands = spark.range(101, 104).selectExpr(
        "1L AS id_axis",
        "id AS position_number",
        "2 AS level",
        "'show' AS hide_concat",
        "'brand' AS value_group_name",
    )
    monkeypatch.setattr(
        Warehouse, "from_folder", lambda *_: tables.replacing(axis_data=brands)
    )
    return lambda name: STANDARD_REPORTS[name](spark, "")


def max_shuffle_partitions(df, *keys):
    """Return the largest explicit partition count among shuffles on exactly these keys, or 0 if there is none."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    partition_counts = re.findall(
        rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(df),
    )
    return max(map(int, partition_counts), default=0)


def find_default_sized_shuffles(df, key):
    """Return the plan's shuffles whose keys include `key` and that use the session's default partition count."""
    default_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return re.findall(
        rf"Exchange hashpartitioning\(.*\b{key}#.*, {default_partitions}\), ",
        get_physical_plan(df),
    )


def test_skips_repartition_for_small_or_skewed_input(spark, rows_per_task):
    uniform_df = spark.range(20_000)
    skewed_df = spark.range(20_000).selectExpr("id % 2 * id AS id")
    workload = Workload.of(uniform_df)
    assert workload.gather(uniform_df, "id") is uniform_df
    rows_per_task(1000)
    assert max_shuffle_partitions(workload.gather(uniform_df, "id"), "id") == 20
    assert workload.gather(skewed_df, "id") is skewed_df


def test_rolling_period_partitions_scale_with_row_count_and_overlap(
    tables, rows_per_task
):
    calendar = Calendar.rolling(MONTHS[11:], [1, 12])
    baseline_df = position_kpis(tables, calendar, panel=1).table
    rows_per_task(480)
    repartitioned_df = position_kpis(
        tables, calendar, panel=1, positions=iter([1, 101, 102, 103])
    ).table
    assert (
        max_shuffle_partitions(repartitioned_df, *PURCHASE_KEYS)
        == max_shuffle_partitions(repartitioned_df, "hhkey", "month_start")
        == 10
    )
    assert max_shuffle_partitions(repartitioned_df, "hhkey") == 27
    assert_same_rows(repartitioned_df, baseline_df)


def test_partitions_scale_with_distinct_shop_positions(tables, shops, rows_per_task):
    rows_per_task(480)
    report = position_kpis(
        tables, YEARLY_CALENDAR, panel=1, shop_axis=shops.union(shops)
    ).table
    assert max_shuffle_partitions(report, *PURCHASE_KEYS) == 10
    assert (
        max_shuffle_partitions(report, "hhkey", "month_start")
        == max_shuffle_partitions(report, "hhkey")
        == 20
    )


def test_household_axis_partitions_scale_with_axis_row_count(
    tables, groups, rows_per_task
):
    rows_per_task(80)
    assert (
        max_shuffle_partitions(
            position_kpis(
                tables, YEARLY_CALENDAR, panel=1, household_axis=groups
            ).table,
            "hhkey",
            "dt_record",
        )
        == 12
    )


def test_large_report_sizes_all_household_shuffles_explicitly(
    tables, shops, groups, rows_per_task
):
    def build_report():
        return position_kpis(
            tables,
            YEARLY_CALENDAR,
            panel=1,
            shop_axis=shops,
            household_axis=groups,
            repeat_rate=True,
        ).table

    baseline_df = build_report()
    rows_per_task(53)
    repartitioned_df = build_report()
    assert find_default_sized_shuffles(repartitioned_df, "hhkey") == []
    assert (
        max_shuffle_partitions(repartitioned_df, *TRIP_KEYS),
        max_shuffle_partitions(repartitioned_df, *HOUSEHOLD_PERIOD_KEYS),
    ) == (91, 10)
    assert_same_rows(repartitioned_df, baseline_df)


@pytest.mark.parametrize(("id_shop", "tasks"), [("id", 10), ("0", 0)])
def test_skewed_month_is_repartitioned_by_trip_unless_trips_are_skewed(
    spark, tables, rows_per_task, id_shop, tasks
):
    items = spark.range(ITEMS, 3 * ITEMS).selectExpr(
        "id AS id_rec",
        "DATE'2022-01-01' AS movedate",
        f"{id_shop} AS id_shop",
        *(
            f"1 AS {name}"
            for name in ("hhkey", "article", "number", "valuetot", "volumeto")
        ),
    )
    rows_per_task(480)
    assert (
        max_shuffle_partitions(
            position_kpis(
                tables.replacing(movements=items), YEARLY_CALENDAR, panel=1
            ).table,
            *TRIP_KEYS,
        )
        == tasks
    )


def test_partitions_scale_with_stored_household_month_row_count(
    tables, rows_per_task, tmp_path
):
    rows_per_task(480)
    months = HouseholdMonths(tables, str(tmp_path), panel=1)
    months.refresh()
    rows_per_task(months.table.read().count() // 12 + 1)
    assert max_shuffle_partitions(months.kpis(YEARLY_CALENDAR).table, "hhkey") == 12


def test_partitions_scale_with_product_of_article_and_shop_positions(
    spark, tables, shops, rows_per_task
):
    version_exprs = (
        "1L AS article",
        "DATE'2022-01-01' AS reporting_from",
        "DATE'2099-12-31' AS to_date",
    )
    article_axis = spark.range(3).selectExpr(
        "21L AS id_axis", "id AS position_number", "'' AS autolabel", *version_exprs
    )
    rows_per_task(480)
    report = position_kpis(
        tables, YEARLY_CALENDAR, panel=1, article_axis=article_axis, shop_axis=shops
    ).table
    assert (
        max_shuffle_partitions(report, *PURCHASE_KEYS),
        max_shuffle_partitions(report, "hhkey"),
    ) == (30, 60)


def test_brand_norm_partitions_scale_with_purchase_count(spark, tables, rows_per_task):
    brands = spark.range(101, 104).selectExpr(
        "1L AS id_axis", "id AS position_number", "2 AS level"
    )
    rows_per_task(240)
    purchases_df = get_position_purchases(tables["movements"], tables["axis_movement"])
    assert (
        max_shuffle_partitions(
            compute_brand_norms(purchases_df, get_yearly_sample(tables, 1), brands),
            *PURCHASE_KEYS,
        )
        == 20
    )


@pytest.mark.parametrize(
    "name", ["brand_benchmarks", "frequency_distribution", "penetration_forecast"]
)
def test_buyer_trip_aggregation_partitions_scale_with_row_count(
    standard_report, rows_per_task, name
):
    baseline_df = standard_report(name)
    rows_per_task(480)
    repartitioned_df = standard_report(name)
    assert max_shuffle_partitions(repartitioned_df, "hhkey", "report_year") == 10
    assert [
        shuffle
        for shuffle in find_default_sized_shuffles(repartitioned_df, "hhkey")
        if "position_number" in shuffle
    ] == []
    assert_same_rows(repartitioned_df, baseline_df)


def test_skewed_household_is_aggregated_before_shuffle(spark, rows_per_task):
    uniform_df, skewed_df = (
        spark.range(20_000).selectExpr(f"{hhkey} AS hhkey")
        for hhkey in ("id", "id % 2 * id")
    )
    rows_per_task(1000)
    assert (
        estimate_buyer_workload(uniform_df, uniform_df),
        estimate_buyer_workload(skewed_df, uniform_df),
    ) == (Workload(20_000), Workload(0))


def test_conversion_partitions_scale_with_all_purchases_and_positions(
    tables, shops, rows_per_task, monkeypatch
):
    partition_counts = []
    materialize = shopping.materialize

    def materialize_spy(df, purpose):
        partition_counts.append(
            (
                max_shuffle_partitions(df, *PURCHASE_KEYS),
                max_shuffle_partitions(df, "hhkey", "report_year"),
            )
        )
        return materialize(df, purpose)

    monkeypatch.setattr(shopping, "materialize", materialize_spy)
    inputs = (
        tables["movements"],
        tables["axis_movement"],
        shops,
        get_yearly_sample(tables, 1),
    )
    baseline_df = shopping.conversion(*inputs)
    rows_per_task(480)
    assert_same_rows(shopping.conversion(*inputs), baseline_df)
    assert partition_counts == [(0, 0), (15, 15)]


def test_buyer_flows_are_unchanged_by_repartitioning(tables, rows_per_task):
    def build_report():
        duplicated_dfs = (
            tables[name].union(tables[name]) for name in ("movements", "axis_movement")
        )
        return compute_buyer_flows(
            get_position_purchases(*duplicated_dfs), get_yearly_sample(tables, 1)
        )

    baseline_df = build_report()
    rows_per_task(480)
    repartitioned_df = build_report()
    assert max_shuffle_partitions(repartitioned_df, *PURCHASE_KEYS) == 20
    assert_same_rows(repartitioned_df, baseline_df)


@pytest.mark.parametrize(
    "name",
    ["buyer_flows", "brand_gain_loss", "cumulative_penetration", "brand_loyalty"],
)
def test_buyer_purchase_aggregation_partitions_scale_with_row_count(
    standard_report, rows_per_task, name
):
    baseline_df = standard_report(name)
    rows_per_task(480)
    repartitioned_df = standard_report(name)
    assert max_shuffle_partitions(repartitioned_df, "hhkey", "report_year") == (
        20 if name == "brand_loyalty" else 10
    )
    assert [
        shuffle
        for shuffle in find_default_sized_shuffles(repartitioned_df, "hhkey")
        if "position_number" in shuffle
    ] == []
    assert_same_rows(repartitioned_df, baseline_df)
