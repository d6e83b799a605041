"""Fast approximate metrics from fixed-size sketches, for checks that do not need exact results.

Sets of households are summarised as theta sketches, which keep the 2**13 smallest hashes of a set.
They are exact up to that many households, have a standard error of 1.1 % above that, and support
union and intersection.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.functions.dates import month_of, months_spanned
from basketwave.operators.axes import POSITION_KEYS
from basketwave.operators.purchases import TRIP_KEYS, deduplicate_purchases
from basketwave.sources.folders import materialize
from basketwave.sources.stored_table import StoredTable

_SKETCH_LG_NOM_ENTRIES = 13

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _household_sketch_agg() -> Column:
    return F.expr(f"theta_sketch_agg(hhkey, {_SKETCH_LG_NOM_ENTRIES}) AS sketch")


class BuyerSketches:
    """Persisted theta sketches of buyers per position and month, for distinct counts over any range of months."""

    _SCHEMA = "month_start date, id_axis bigint, position_number bigint, sketch binary"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, self._SCHEMA, "year(month_start)")

    def store(self, position_purchases: DataFrame) -> None:
        """Append sketches per month and position. Households count once, so replaying purchases does not affect counts."""
        self.table.append(
            position_purchases.groupBy(
                month_of("movedate").alias("month_start"), *POSITION_KEYS
            ).agg(_household_sketch_agg())
        )

    def rolling_buyers(self, window_months: int, last_month: date | None) -> DataFrame:
        """Estimate unweighted buyers per position for each rolling ``window_months`` window ending by ``last_month``."""
        window_ends = months_spanned(
            "month_start", F.add_months("month_start", window_months - 1)
        )
        return (
            self.table.read()
            .withColumn("month_end", F.explode(window_ends))
            .filter(F.col("month_end") <= last_month)
            .groupBy("month_end", *POSITION_KEYS)
            .agg(
                F.expr(
                    f"theta_sketch_estimate(theta_union_agg(sketch, {_SKETCH_LG_NOM_ENTRIES})) AS buyers_raw"
                )
            )
        )


def estimate_trip_spend_quantiles(
    movements: DataFrame, shop_axis: DataFrame, percentiles: tuple[int, ...]
) -> DataFrame:
    """Count trips with non-null spend and estimate their spend percentiles per year and shop position, unweighted."""
    purchases = deduplicate_purchases(movements.dropna(subset=["valuetot", "id_shop"]))
    trips = purchases.groupBy(*TRIP_KEYS).agg(F.sum("valuetot").alias("spend"))
    quantiles = F.percentile_approx(
        "spend", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        trips.join(shop_axis.select("id_shop", *POSITION_KEYS).distinct(), "id_shop")
        .groupBy(F.year("movedate").alias("report_year"), *POSITION_KEYS)
        .agg(
            F.count("*").alias("n_trips"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def estimate_filter_similarity(members: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the household sets for every pair of non-empty filters.

    The households are scanned once to build one sketch per filter; only the sketches are compared.
    """
    sketches = materialize(
        members.groupBy("request_id").agg(_household_sketch_agg()), "filter-sketches"
    )
    filter_pairs = (
        sketches.agg(F.sort_array(F.collect_list("request_id")).alias("ids"))
        .selectExpr("ids", "posexplode(ids) AS (place, request_id)")
        .repartition(members.sparkSession.sparkContext.defaultParallelism, "request_id")
        .selectExpr(
            "request_id",
            "explode(slice(ids, place + 2, size(ids))) AS other_request_id",
        )
    )
    other_sketches = sketches.selectExpr(
        "request_id AS other_request_id", "sketch AS other"
    )
    # Size the union to hold both sketches, so it samples at the same rate as the intersection.
    similarity_sql = f"""theta_sketch_estimate(theta_intersection(sketch, other))
        / theta_sketch_estimate(theta_union(sketch, other, {_SKETCH_LG_NOM_ENTRIES + 2})) AS similarity"""
    return (
        filter_pairs.join(sketches, "request_id")
        .join(other_sketches, "other_request_id")
        .selectExpr("request_id", "other_request_id", similarity_sql)
    )
