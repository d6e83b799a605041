"""KPI queries for a whole market, defined by an article universe rather than a product axis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import percent
from basketwave.operators.articles import (
    UnitFactors,
    build_article_universe,
    compute_unit_factors,
    join_article_versions,
)
from basketwave.operators.periods import PERIOD_KEYS, Calendar, month_range
from basketwave.operators.purchases import PURCHASE_KEYS
from basketwave.operators.weights import PANEL_PERIOD_KEYS
from basketwave.plans.facts import build_market_facts
from basketwave.plans.kpi_run import market_kpis
from basketwave.plans.market_exports import (
    summarize_exports,
    build_retailer_report,
    write_filter_exports,
)
from basketwave.queries.defaults import (
    MAIN_PANEL,
    MONTH_CALENDAR,
    PACKED_CODES,
    PRODUCT_GROUPS,
    REPORT_YEAR,
    RURAL_CONDITION,
    URBAN_CONDITION,
    YEAR_CALENDAR,
)
from basketwave.sources.folders import new_scratch_path
from basketwave.sources.warehouse import Warehouse

_MARKET = {
    "panel": MAIN_PANEL,
    "packing_codes": PACKED_CODES,
    "product_groups": PRODUCT_GROUPS,
}


def universe_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's weighted purchase line items for the standard market."""
    tables = Warehouse.from_folder(spark, data_dir)
    return build_market_facts(
        tables,
        REPORT_YEAR,
        MAIN_PANEL,
        build_article_universe(tables["articles"], PACKED_CODES, PRODUCT_GROUPS),
    )


def universe_kpi_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one month's KPI totals for the standard market."""
    return market_kpis(
        Warehouse.from_folder(spark, data_dir), MONTH_CALENDAR, **_MARKET
    ).table.drop(*PANEL_PERIOD_KEYS)


def universe_kpi_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly retailer report: the standard market's KPIs and ratios by channel and chain."""
    tables = Warehouse.from_folder(spark, data_dir)
    return build_retailer_report(
        tables, YEAR_CALENDAR, shop_axis=tables["axis_members"], **_MARKET
    ).drop(*PERIOD_KEYS)


def universe_kpi_custom_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly KPIs for a custom universe of articles with a non-null wash load count."""
    tables = Warehouse.from_folder(spark, data_dir)
    universe = tables["articles"].filter("dwl_washload_num IS NOT NULL")
    return market_kpis(
        tables, YEAR_CALENDAR, panel=MAIN_PANEL, universe=universe
    ).table.drop(*PANEL_PERIOD_KEYS)


def article_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly corrected buyers and penetration per article in the standard market."""
    cells = market_kpis(
        Warehouse.from_folder(spark, data_dir),
        YEAR_CALENDAR,
        by_article=True,
        **_MARKET
    ).cells
    penetration = percent("buyers_rp", "population").alias("penetration")
    return cells.select(
        "article",
        F.col("buyers_raw").cast("bigint"),
        "buyers_wave",
        "buyers_rp",
        penetration,
    )


def _write_exports(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    tables = Warehouse.from_folder(spark, data_dir)
    calendar = Calendar.rolling(
        month_range(date(2023, 3, 1), date(2023, 12, 1), step=3), [12]
    )
    filters = {"rural": RURAL_CONDITION, "urban": URBAN_CONDITION}
    return write_filter_exports(
        tables, folder, calendar, filters, shop_axis=tables["axis_members"], **_MARKET
    )


def universe_kpi_filter_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rural and urban retailer reports for four rolling 12-month periods, one CSV per filter and period."""
    return _write_exports(spark, data_dir, new_scratch_path(spark, "exports"))


def kpi_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the :func:`universe_kpi_filter_exports` files into one table with a column per metric and period."""
    folder = new_scratch_path(spark, "exports")
    _write_exports(spark, data_dir, folder)
    return summarize_exports(spark, folder, new_scratch_path(spark, "digest")).pivot


def purchase_su_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's standard-unit conversion factors for volume and packs, packs only and volume only."""
    tables = Warehouse.from_folder(spark, data_dir)
    factor_configs = [
        UnitFactors(volume="dwl_washload_num", packs="suinstan"),
        UnitFactors(packs="custfac1"),
        UnitFactors(volume="custfac2"),
    ]
    purchases = join_article_versions(
        tables["movements"], compute_unit_factors(tables["articles"], *factor_configs)
    )
    return purchases.select(
        "su_volume",
        "su_packs",
        *PURCHASE_KEYS,
        "hhkey",
        "su_factor_vol",
        "su_factor_volpacks"
    )
