"""Queries for KPIs by product position and their intermediate results."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.functions.text import quote_identifier
from basketwave.operators import kpi
from basketwave.operators.articles import UnitFactors
from basketwave.operators.axes import AXIS_KEYS, POSITION_KEYS
from basketwave.operators.catalogue import NAME
from basketwave.operators.filters import condition_members, get_rule_members
from basketwave.operators.households import HouseholdSegmentation, prune_snapshots
from basketwave.operators.joins import explode_copies
from basketwave.operators.labels import in_registry_layout, with_labels
from basketwave.operators.periods import Calendar, Period, month_range
from basketwave.operators.weights import (
    PANEL_PERIOD_KEYS,
    get_snapshot_dates,
    compute_wave_weights,
)
from basketwave.plans.category_axes import build_category_axes
from basketwave.plans.facts import build_position_facts
from basketwave.plans.filter_views import FilterViews
from basketwave.plans.kpi_run import KpiRun, position_kpis
from basketwave.plans.month_store import MonthStore
from basketwave.plans.report_batch import (
    BatchResult,
    run_report_batch,
    run_report_layouts,
)
from basketwave.queries.defaults import (
    MAIN_PANEL,
    MONTH_CALENDAR,
    QUARTER_ENDS,
    REPORT_YEAR,
    REPORTED_POSITIONS,
    URBAN_CONDITION,
    YEAR_CALENDAR,
)
from basketwave.sources.folders import materialize, new_scratch_path
from basketwave.sources.warehouse import Warehouse

# Standard reports publish to a dedicated schema to avoid overwriting client views.
_OWN_SCHEMA = "basketwave_reports"


def _run_yearly_kpis(tables: Warehouse, **options) -> KpiRun:
    return position_kpis(tables, YEAR_CALENDAR, panel=MAIN_PANEL, **options)


def _compute_yearly_kpis(tables: Warehouse, **options) -> DataFrame:
    return _run_yearly_kpis(tables, **options).table.drop(*PANEL_PERIOD_KEYS)


def _compute_monthly_kpis(tables: Warehouse) -> DataFrame:
    run = position_kpis(
        tables, MONTH_CALENDAR, panel=MAIN_PANEL, positions=(1, 2, 3), repeat_rate=True
    )
    return run.table.drop(*PANEL_PERIOD_KEYS)


def _get_urban_households(tables: Warehouse) -> DataFrame:
    return condition_members(
        prune_snapshots(tables["households"], YEAR_CALENDAR), {1: URBAN_CONDITION}
    )


def weight_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's average weight over the year and its latest stratum."""
    tables = Warehouse.from_folder(spark, data_dir)
    wave_weights = compute_wave_weights(
        tables.of_panel("weights_monthly", MAIN_PANEL), tables["panels"], YEAR_CALENDAR
    )
    return wave_weights.select("hhkey", "rwbasis", "weight_wave", "projected")


def household_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting household's demographic positions as of its last weighted month of the year."""
    tables = Warehouse.from_folder(spark, data_dir)
    households = get_snapshot_dates(
        tables.of_panel("weights_monthly", MAIN_PANEL), YEAR_CALENDAR
    ).drop(*PANEL_PERIOD_KEYS)
    return explode_copies(
        HouseholdSegmentation.by_axis(tables["axis_household"])
        .during(YEAR_CALENDAR)
        .assign(households),
        "hhkey",
    )


def axis_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's weighted purchase line items joined to their product positions."""
    return build_position_facts(
        Warehouse.from_folder(spark, data_dir), REPORT_YEAR, MAIN_PANEL
    )


def stratum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer correction inputs: trips, buyers and population per position and weighting stratum."""
    count_columns = [
        "trips_raw",
        "trips_wave",
        "trips_fullmass",
        "buyers_raw",
        "buyers_wave",
        "population",
    ]
    return _run_yearly_kpis(Warehouse.from_folder(spark, data_dir)).strata.select(
        *AXIS_KEYS, "rwbasis", *count_columns
    )


def penetration_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected buyers per position and stratum, along with the correction rule used."""
    return _run_yearly_kpis(Warehouse.from_folder(spark, data_dir)).strata.select(
        *AXIS_KEYS, "rwbasis", "branch", "buyers_rp"
    )


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each position's continuously reporting buyers who bought it on more than one trip."""
    cells = _run_yearly_kpis(
        Warehouse.from_folder(spark, data_dir), repeat_rate=True
    ).cells
    return cells.filter("buyers_total_cs IS NOT NULL").select(
        *AXIS_KEYS, *kpi.REPEAT_BUYER_COLUMNS, "repeat_rate_cs"
    )


def kpi_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly value, volumes, trips, corrected buyers and population per product position."""
    return _compute_yearly_kpis(Warehouse.from_folder(spark, data_dir))


def derived_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`kpi_by_position` with penetration, frequency, spend, volume and price ratios."""
    return kpi.with_ratios(kpi_by_position(spark, data_dir))


def kpi_single_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one month's KPIs and repeat rate for the first three positions of each product axis."""
    return _compute_monthly_kpis(Warehouse.from_folder(spark, data_dir))


def kpi_from_month_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the single-month report from month-partitioned tables, scanning only that month's files."""
    tables = Warehouse.from_folder(spark, data_dir)
    store = MonthStore(spark, new_scratch_path(spark, "month-store"))
    store.load(
        tables,
        names=["movements", "movement_panel", "axis_movement", "weights_monthly"],
    )
    return _compute_monthly_kpis(store.tables(tables))


def kpi_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs per product position by retail channel and chain."""
    tables = Warehouse.from_folder(spark, data_dir)
    return _compute_yearly_kpis(tables, shop_axis=tables["axis_members"])


def kpi_by_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs per product position by pack size and price tier."""
    tables = Warehouse.from_folder(spark, data_dir)
    return _compute_yearly_kpis(tables, article_axis=tables["axis_members"])


def kpi_by_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs per product position by demographic group."""
    tables = Warehouse.from_folder(spark, data_dir)
    return _compute_yearly_kpis(tables, household_axis=tables["axis_household"])


def kpi_for_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs for urban households."""
    tables = Warehouse.from_folder(spark, data_dir)
    return _compute_yearly_kpis(
        tables, household_filter=_get_urban_households(tables)
    ).drop("id_flt")


def kpi_for_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs for urban households, publishing the filter as a view and reading it from the catalog."""
    households_table = f"parquet.{quote_identifier(f'{data_dir}/households.parquet')}"
    views = FilterViews(
        spark, new_scratch_path(spark, "filter-views"), [_OWN_SCHEMA], households_table
    )
    views.publish_condition(_OWN_SCHEMA, "Urban", URBAN_CONDITION)
    urban_households = views.members_of(views.names().select(*NAME).collect())
    return _compute_yearly_kpis(
        Warehouse.from_folder(spark, data_dir), household_filter=urban_households
    ).drop("id_flt")


def kpi_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs for every valid filter request in a single pass over the purchases."""
    tables = Warehouse.from_folder(spark, data_dir)
    members = get_rule_members(
        prune_snapshots(tables["households"], YEAR_CALENDAR), tables["filter_requests"]
    )
    kpis = _compute_yearly_kpis(
        tables, household_filter=members.withColumnRenamed("request_id", "id_flt")
    )
    return kpis.selectExpr("id_flt AS request_id", *AXIS_KEYS, *kpi.MEASURES)


def kpi_standard_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs with volume converted to standard units using the product group's factor."""
    return _compute_yearly_kpis(
        Warehouse.from_folder(spark, data_dir), units=UnitFactors(volume="pgsufac1")
    )


def kpi_all_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs by product, article, shop and urban household group, with standard units and repeat rate."""
    tables = Warehouse.from_folder(spark, data_dir)
    return _compute_yearly_kpis(
        tables,
        article_axis=tables["axis_members"],
        shop_axis=tables["axis_members"],
        household_axis=tables["axis_household"],
        household_filter=_get_urban_households(tables),
        units=UnitFactors(volume="pgsufac1"),
        repeat_rate=True,
    )


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`kpi_by_position` with position names and levels."""
    tables = Warehouse.from_folder(spark, data_dir)
    return with_labels(_compute_yearly_kpis(tables), tables["axis_data"])


def kpi_labels_show_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly KPIs in the registry's fixed layout, zero-filling positions with no purchases."""
    tables = Warehouse.from_folder(spark, data_dir)
    kpis = materialize(
        _compute_yearly_kpis(tables, positions=REPORTED_POSITIONS), "kpis"
    )
    return in_registry_layout(kpis, tables["axis_data"], positions=REPORTED_POSITIONS)


def kpi_rolling_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over rolling 1-, 3- and 12-month periods from 2020 to 2024 in one job."""
    months = month_range(date(2020, 1, 1), date(2024, 12, 1))
    periods = [
        Period(month_end, duration)
        for duration in (1, 3, 12)
        for month_end in months[duration - 1 :]
    ]
    run = position_kpis(
        Warehouse.from_folder(spark, data_dir), Calendar.of(*periods), panel=MAIN_PANEL
    )
    return run.table.drop("id_panel")


def kpi_all_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per panel and calendar year, using each panel's own weights and projection."""
    run = position_kpis(
        Warehouse.from_folder(spark, data_dir), Calendar.every(12), panel=None
    )
    return run.table.select(
        "id_panel", F.year("month_end").alias("report_year"), *run.keys, *run.measures
    )


def _quarterly_batch_options(tables: Warehouse) -> dict[str, object]:
    return {
        "panel": MAIN_PANEL,
        "durations": [12],
        "positions": REPORTED_POSITIONS,
        "shop_axis": tables["axis_members"],
        "household_axis": tables["axis_household"],
        "repeat_rate": True,
    }


def run_standard_batch(
    tables: Warehouse, output: str, month_ends: list[date] = QUARTER_ENDS
) -> BatchResult:
    """Run the quarterly batch of rolling 12-month reports by product, shop and household position."""
    return run_report_batch(
        tables, output, month_ends=month_ends, **_quarterly_batch_options(tables)
    )


def kpi_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_standard_batch` with a new output folder and read back its 15 reports."""
    return run_standard_batch(
        Warehouse.from_folder(spark, data_dir), new_scratch_path(spark, "reports")
    ).reports


def kpi_batch_show_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quarterly batch in three fixed layouts that list every product, shop or household position."""
    tables = Warehouse.from_folder(spark, data_dir)
    folder = new_scratch_path(spark, "layouts")
    output_paths = {
        axis_type: f"{folder}/full_axis={axis_type}"
        for axis_type in ("product", "shop", "household")
    }
    batches = run_report_layouts(
        tables,
        output_paths,
        month_ends=QUARTER_ENDS,
        **_quarterly_batch_options(tables),
    )
    tagged_reports = (
        batch.reports.select(F.lit(axis_type).alias("full_axis"), "*")
        for axis_type, batch in batches.items()
    )
    return reduce(DataFrame.union, tagged_reports)


def category_axis_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register a product axis per product group, and return the axis rows with their labels."""
    category_axes = build_category_axes(
        Warehouse.from_folder(spark, data_dir), new_scratch_path(spark, "category-axes")
    )
    return category_axes.axis.join(
        category_axes.registry.drop("hide_concat"), POSITION_KEYS
    )
