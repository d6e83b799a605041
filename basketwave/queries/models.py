"""Reports based on statistical models fitted to the panel data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketwave.models.clusters import (
    to_household_axis,
    shopper_types,
    build_spend_profiles,
)
from basketwave.models.dirichlet import compute_brand_norms
from basketwave.models.elasticity import estimate_price_elasticities
from basketwave.models.income import impute_income
from basketwave.models.lifetime import forecast_buyer_lifetimes
from basketwave.models.penetration import estimate_bootstrap_error, forecast_penetration
from basketwave.models.propensity import score_repeat_propensity
from basketwave.models.raking import rake, build_raking_input
from basketwave.operators.weights import PANEL_PERIOD_KEYS
from basketwave.plans.kpi_run import position_kpis
from basketwave.queries.buyers import (
    load_purchases_and_sample,
    estimate_yearly_workload,
)
from basketwave.queries.defaults import MAIN_PANEL, REPORT_YEAR, YEAR_CALENDAR
from basketwave.sources.folders import new_scratch_path
from basketwave.sources.warehouse import Warehouse

SHOPPER_TYPE_AXIS = 42


def penetration_bootstrap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each position's yearly penetration by bootstrapping."""
    return estimate_bootstrap_error(
        *load_purchases_and_sample(Warehouse.from_folder(spark, data_dir))
    )


def penetration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each position's full-year penetration from data through June and return it with the actual value."""
    tables = Warehouse.from_folder(spark, data_dir)
    return forecast_penetration(
        *load_purchases_and_sample(tables), estimate_yearly_workload(tables)
    )


def brand_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's yearly penetration and frequency with the Dirichlet norms for its market share."""
    tables = Warehouse.from_folder(spark, data_dir)
    return compute_brand_norms(
        *load_purchases_and_sample(tables),
        tables["axis_data"],
        estimate_yearly_workload(tables)
    )


def continuous_weight_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake the report year's continuous sample weights to match the full panel by stratum and shopper age."""
    households = build_raking_input(
        Warehouse.from_folder(spark, data_dir), REPORT_YEAR, MAIN_PANEL
    )
    return rake(households, ["rwbasis", "age_band"], sweeps=25)


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households into five shopper types by their share of spend per product group."""
    tables = Warehouse.from_folder(spark, data_dir)
    profiles = build_spend_profiles(tables["movements"], tables["articles"])
    return shopper_types(
        profiles, new_scratch_path(spark, "shopper-types"), clusters=5
    ).households


def kpi_by_shopper_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report year's KPIs by product position and shopper type from :func:`household_clusters`."""
    tables = Warehouse.from_folder(spark, data_dir)
    axis = to_household_axis(
        household_clusters(spark, data_dir),
        tables["weights_monthly"],
        SHOPPER_TYPE_AXIS,
    )
    return position_kpis(
        tables, YEAR_CALENDAR, panel=MAIN_PANEL, household_axis=axis
    ).table.drop(*PANEL_PERIOD_KEYS)


def repeat_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each buyer of a position in the report year repurchases by the end of next June."""
    tables = Warehouse.from_folder(spark, data_dir)
    return score_repeat_propensity(
        tables["movements"], tables["axis_movement"], REPORT_YEAR.month_end.year
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of each position's volume with respect to its average price, controlling for trend."""
    tables = Warehouse.from_folder(spark, data_dir)
    return estimate_price_elasticities(
        tables["movements"], tables["axis_movement"], origin=date(2020, 1, 1)
    )


def income_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's income band, imputing missing values so income filters can include non-respondents."""
    tables = Warehouse.from_folder(spark, data_dir)
    return impute_income(tables["households"], tables["movements"], tables["articles"])


def buyer_lifetime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase rate, churn probability, and next-year trips and spend for each buyer and position."""
    tables = Warehouse.from_folder(spark, data_dir)
    return forecast_buyer_lifetimes(
        tables["movements"], tables["axis_movement"], tables["weights_monthly"]
    )
