"""Approximate queries for quick checks."""

from pyspark.sql import DataFrame, SparkSession

from basketwave.analyses.estimates import (
    BuyerSketches,
    estimate_filter_similarity,
    estimate_trip_spend_quantiles,
)
from basketwave.operators.axes import get_position_purchases
from basketwave.operators.filters import get_rule_members
from basketwave.operators.periods import get_latest_month
from basketwave.sources.folders import new_scratch_path
from basketwave.sources.warehouse import Warehouse


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct panel buyers per position over rolling 12-month windows, as a sample size check."""
    tables = Warehouse.from_folder(spark, data_dir)
    sketches = BuyerSketches(spark, new_scratch_path(spark, "buyer-sketches"))
    sketches.store(get_position_purchases(tables["movements"], tables["axis_movement"]))
    return sketches.rolling_buyers(12, get_latest_month(tables["movements"]))


def approx_trip_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of spend per trip for each channel, chain and year."""
    tables = Warehouse.from_folder(spark, data_dir)
    return estimate_trip_spend_quantiles(
        tables["movements"], tables["axis_members"], percentiles=(50, 90, 99)
    )


def approx_filter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of the households selected by each pair of requested filters."""
    tables = Warehouse.from_folder(spark, data_dir)
    return estimate_filter_similarity(
        get_rule_members(tables["households"], tables["filter_requests"])
    )
