"""Market structure reports over the full history, and the materialized monthly tables that support them."""

from pyspark.sql import DataFrame, SparkSession

from basketwave.analyses import market, promotions
from basketwave.operators.lines import build_projected_lines
from basketwave.operators.periods import Calendar
from basketwave.plans.kpi_run import position_kpis
from basketwave.plans.monthly_tables import HouseholdMonths, MonthlyTotals
from basketwave.queries.defaults import MAIN_PANEL, QUARTER_ENDS, YEAR_CALENDAR
from basketwave.sources.folders import new_scratch_path
from basketwave.sources.warehouse import Warehouse

_FIRST_DELIVERY = "loaded_at < TIMESTAMP_NTZ'2024-07-01 00:00:00'"


def _load_projected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_projected_lines(Warehouse.from_folder(spark, data_dir), MAIN_PANEL)


def _build_household_months(spark: SparkSession, data_dir: str) -> HouseholdMonths:
    rollup = HouseholdMonths(
        Warehouse.from_folder(spark, data_dir),
        new_scratch_path(spark, "household-months"),
        MAIN_PANEL,
    )
    rollup.refresh()
    return rollup


def household_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return weighted purchases aggregated by household, month and position."""
    return _build_household_months(spark, data_dir).read()


def kpi_from_stored_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly and rolling 12-month KPIs from the household-month rollup without rescanning purchases."""
    return (
        _build_household_months(spark, data_dir)
        .kpis(Calendar.rolling(QUARTER_ENDS, [3, 12]))
        .table.drop("id_panel")
    )


def late_purchase_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly totals of purchases loaded before July 2024, merge later arrivals, and return the restatements."""
    tables = Warehouse.from_folder(spark, data_dir)
    totals = MonthlyTotals(
        tables, new_scratch_path(spark, "monthly-totals"), MAIN_PANEL
    )
    totals.merge(tables["movements"].filter(_FIRST_DELIVERY), "first")
    totals.merge(tables["movements"].filter(f"NOT ({_FIRST_DELIVERY})"), "second")
    return totals.restatements("second")


def kpi_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each position's year-over-year growth into population, penetration, frequency and spend per trip."""
    kpi_run = position_kpis(
        Warehouse.from_folder(spark, data_dir), Calendar.every(12), panel=MAIN_PANEL
    )
    return market.compute_growth_indexes(kpi_run.table)


def household_profile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each demographic group's share of a position's value and buyers against its population share."""
    tables = Warehouse.from_folder(spark, data_dir)
    kpi_run = position_kpis(
        tables, YEAR_CALENDAR, panel=MAIN_PANEL, household_axis=tables["axis_household"]
    )
    return market.compute_profile_indexes(kpi_run.cells)


def position_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's quarterly category share by channel and chain."""
    tables = Warehouse.from_folder(spark, data_dir)
    return market.compute_quarterly_shares(
        build_projected_lines(tables, MAIN_PANEL), tables["axis_members"]
    )


def top_articles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by sales value for each position and year."""
    return market.get_top_articles(_load_projected_lines(spark, data_dir), 10)


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's monthly price index from matched articles to exclude product mix effects."""
    return market.price_index(_load_projected_lines(spark, data_dir))


def extreme_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier households that cause KPI spikes, with quarterly value over ten times the position's median."""
    return market.find_outlier_buyers(
        _load_projected_lines(spark, data_dir), times_median=10
    )


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's monthly value sold on promotion and the total discount amount."""
    return promotions.compute_deal_sales(
        Warehouse.from_folder(spark, data_dir), MAIN_PANEL
    )
