"""Data quality checks to run on the loaded data before a batch."""

from pyspark.sql import DataFrame, SparkSession

from basketwave.analyses import audits
from basketwave.operators.periods import Calendar, get_available_periods
from basketwave.operators.weights import compute_wave_weights
from basketwave.plans.kpi_run import get_continuous_weights
from basketwave.plans.month_store import MonthStore
from basketwave.queries.defaults import DURATIONS, MAIN_PANEL, QUARTER_ENDS
from basketwave.sources.folders import new_scratch_path
from basketwave.sources.warehouse import Warehouse


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting periods available for the loaded purchases."""
    return get_available_periods(
        Warehouse.from_folder(spark, data_dir)["movements"], DURATIONS
    )


def continuous_sample_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which panels and batch periods have the continuous weights required for repeat rates."""
    tables = Warehouse.from_folder(spark, data_dir)
    calendar = Calendar.rolling(QUARTER_ENDS, DURATIONS)
    return audits.compute_continuous_sample_sizes(
        get_continuous_weights(tables, calendar, panel=None), tables["panels"], calendar
    )


def weights_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly weights that would double-count, drop or distort a household's purchases."""
    return audits.audit_weights(
        Warehouse.from_folder(spark, data_dir)["weights_monthly"]
    )


def article_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose purchases are dropped or duplicated by missing or overlapping catalogue versions."""
    tables = Warehouse.from_folder(spark, data_dir)
    return audits.audit_article_versions(tables["movements"], tables["articles"])


def purchase_dropout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main panel's weighted and dropped purchases per month, with the reason for each drop."""
    tables = Warehouse.from_folder(spark, data_dir)
    movement_panel, weights = (
        tables.of_panel(name, MAIN_PANEL)
        for name in ("movement_panel", "weights_monthly")
    )
    return audits.summarize_purchase_outcomes(
        tables["movements"], movement_panel, weights
    )


def axis_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, orphan rows (no matching purchase) and registry status per product position."""
    tables = Warehouse.from_folder(spark, data_dir)
    return audits.audit_product_axis(
        tables["axis_movement"], tables["movements"], tables["axis_data"]
    )


def panel_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population and effective sample size per stratum, panel and batch period."""
    tables = Warehouse.from_folder(spark, data_dir)
    calendar = Calendar.rolling(QUARTER_ENDS, DURATIONS)
    return audits.compute_stratum_sizes(
        compute_wave_weights(tables["weights_monthly"], tables["panels"], calendar)
    )


def panel_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each panel's monthly size and count the households that joined, returned or stopped reporting."""
    return audits.turnover(Warehouse.from_folder(spark, data_dir)["weights_monthly"])


def panel_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated tables into a month-partitioned store and return its control totals."""
    store = MonthStore(spark, new_scratch_path(spark, "month-store"))
    store.load(Warehouse.from_folder(spark, data_dir))
    return store.control_sheet()
