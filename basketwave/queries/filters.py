"""Household filter reports: membership, catalogue registration and publishing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from basketwave.operators.axes import AXIS_KEYS
from basketwave.operators.catalogue import NAME
from basketwave.operators.filters import get_rule_members, filter_valid_rules
from basketwave.operators.households import compute_filter_sizes
from basketwave.operators.kpi import MEASURES
from basketwave.operators.weights import compute_wave_weights
from basketwave.plans.filter_checks import check_conditions
from basketwave.plans.filter_store import FilterStore
from basketwave.plans.kpi_run import market_kpis, position_kpis
from basketwave.queries.defaults import (
    CLIENTS,
    MAIN_PANEL,
    PACKED_CODES,
    PRODUCT_GROUPS,
    YEAR_CALENDAR,
)
from basketwave.sources.folders import new_scratch_path
from basketwave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Sample analyst conditions: two valid, one with no matches, one with an unknown column and one with a syntax error.
ANALYST_CONDITIONS = {
    1: "community_size <> 'village' AND net_income IN ('band 8', 'band 9')",
    2: "maternity LIKE '%infant' OR NOT (age_of_housewife <> '20 to 29')",
    3: "federal_okrug = 'Nowhere'",
    4: "garden_size = 'large'",
    5: "community_size = = 'village'",
}


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household snapshots that match each valid filter request."""
    tables = Warehouse.from_folder(spark, data_dir)
    return get_rule_members(tables["households"], tables["filter_requests"])


def filter_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid filter's household count and population for the report year, at month and year grain."""
    tables = Warehouse.from_folder(spark, data_dir)
    households = YEAR_CALENDAR.clip(tables["households"], "dt_record")
    requests = tables["filter_requests"]
    wave_weights = compute_wave_weights(
        tables.of_panel("weights_monthly", MAIN_PANEL), tables["panels"], YEAR_CALENDAR
    )
    return compute_filter_sizes(
        filter_valid_rules(requests, households),
        get_rule_members(households, requests),
        wave_weights,
    )


def filter_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create a catalogue id for every filter request."""
    requests = Warehouse.from_folder(spark, data_dir)["filter_requests"]
    store = FilterStore(spark, new_scratch_path(spark, "filters"), CLIENTS)
    return store.register(requests).select("request_id", *NAME, "status", "id_flt")


def filter_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, register and store the requested filters, and return the status of each request."""
    tables = Warehouse.from_folder(spark, data_dir)
    store = FilterStore(spark, new_scratch_path(spark, "filters"), CLIENTS)
    return store.publish(tables["filter_requests"], tables["households"])


def filter_free_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate free-form SQL filter conditions, and count and store their matches."""
    households = Warehouse.from_folder(spark, data_dir)["households"]
    return check_conditions(
        households, ANALYST_CONDITIONS, new_scratch_path(spark, "condition-members")
    )


def filter_publish_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, register and store the filters requested as SQL conditions."""
    tables = Warehouse.from_folder(spark, data_dir)
    store = FilterStore(spark, new_scratch_path(spark, "filters"), CLIENTS)
    store.adopt(tables["filter_requests"])
    return store.publish_conditions(tables["filter_conditions"], tables["households"])


def filter_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all filters as of the end of 2023, refresh them from all snapshots, and return the stored members."""
    tables = Warehouse.from_folder(spark, data_dir)
    store = FilterStore(spark, new_scratch_path(spark, "filters"), CLIENTS)
    initial_snapshots = tables["households"].filter("dt_record < DATE'2024-01-01'")
    store.publish(tables["filter_requests"], initial_snapshots)
    store.publish_conditions(tables["filter_conditions"], initial_snapshots)
    for failure in (
        store.refresh(tables["households"]).filter("status = 'failed'").collect()
    ):
        log.warning(
            "%s of %s could not be refreshed and keeps its list",
            failure.flt_name,
            failure.client_schema,
        )
    return store.all_members()


def kpi_published_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested filters, then compute the report year's position and market KPIs for each stored filter."""
    tables = Warehouse.from_folder(spark, data_dir)
    store = FilterStore(spark, new_scratch_path(spark, "filters"), CLIENTS)
    store.publish(tables["filter_requests"], tables["households"])
    filter_names = store.names()
    kpi_kwargs = {
        "panel": MAIN_PANEL,
        "household_filter": store.members_of(
            filter_names.select(*NAME).collect(), "list_key"
        ),
    }
    position_df = position_kpis(tables, YEAR_CALENDAR, **kpi_kwargs).table.selectExpr(
        "*", "'position' AS report"
    )
    market_df = market_kpis(
        tables,
        YEAR_CALENDAR,
        packing_codes=PACKED_CODES,
        product_groups=PRODUCT_GROUPS,
        **kpi_kwargs
    ).table
    reports_df = position_df.unionByName(
        market_df.selectExpr("*", "'market' AS report"), allowMissingColumns=True
    )
    named_reports_df = reports_df.withColumnRenamed("id_flt", "list_key").join(
        filter_names, "list_key"
    )
    return named_reports_df.select(*NAME, "id_flt", "report", *AXIS_KEYS, *MEASURES)
