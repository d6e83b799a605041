"""Streaming jobs that build trips, buyer histories and weighted purchases from purchase items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.operators.arrivals import MovementBatch
from basketwave.operators.axes import POSITION_KEYS, get_position_purchases
from basketwave.operators.joins import explode_copies
from basketwave.operators.purchases import (
    PURCHASE_KEYS,
    TRIP_KEYS,
    deduplicate_purchases,
)
from basketwave.operators.workload import Workload
from basketwave.streaming.job import HistoryJob


class Trips(HistoryJob):
    """Aggregates a stream of movements into shopping trips. Items are deduplicated, and late items update their trip."""

    KEYS = TRIP_KEYS
    SCHEMA = """hhkey bigint, movedate date, id_shop bigint,
        n_items bigint, raw_value double, packs double, last_loaded_at timestamp_ntz"""
    ENTRY_SCHEMA = """id_rec bigint, hhkey bigint, movedate date, id_shop bigint,
        valuetot double, number double, loaded_at timestamp_ntz"""

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select("id_rec", *TRIP_KEYS, "valuetot", "number", "loaded_at")

    def updates(self, entries_df: DataFrame, workload: Workload) -> DataFrame:
        items_df = deduplicate_purchases(
            workload.gather(entries_df, *PURCHASE_KEYS), earliest="batch"
        )
        return items_df.groupBy(*TRIP_KEYS).agg(
            F.count("*").alias("n_items"),
            F.sum("valuetot").alias("raw_value"),
            F.sum("number").alias("packs"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.max("batch").alias("batch"),
        )


class RepeatBuyers(HistoryJob):
    """Tracks the trip count and first, second and last trip dates per position and household from a stream of movements.

    Each batch reads only its own months of the axis. A small batch shuffles only the axis rows for its purchases.
    """

    KEYS = [*POSITION_KEYS, "hhkey"]
    SCHEMA = """id_axis bigint, position_number bigint, hhkey bigint,
        n_trips bigint, first_date date, repeat_date date, last_date date"""
    ENTRY_SCHEMA = "hhkey bigint, movedate date, id_shop bigint, id_axis bigint, position_number bigint"

    def __init__(self, axis: DataFrame, folder: str) -> None:
        super().__init__(axis.sparkSession, folder)
        self._axis = axis.select(*PURCHASE_KEYS, *POSITION_KEYS)

    def entries(self, batch_df: DataFrame) -> DataFrame:
        purchases_df = batch_df.select("id_rec", *TRIP_KEYS).filter(
            "movedate IS NOT NULL"
        )
        return get_position_purchases(
            purchases_df, MovementBatch.of(purchases_df).narrow(self._axis)
        ).select(*TRIP_KEYS, *POSITION_KEYS)

    def updates(self, entries_df: DataFrame, workload: Workload) -> DataFrame:
        trips_df = (
            workload.gather(entries_df, *self.KEYS)
            .groupBy(*TRIP_KEYS, *POSITION_KEYS)
            .agg(F.min("batch").alias("batch"))
        )
        # Pre-aggregate by day so that each buyer's window partition is bounded by the number of days.
        daily_trips_df = trips_df.groupBy(*self.KEYS, "movedate").agg(
            F.count("*").alias("shops"), F.max("batch").alias("batch")
        )
        with_first_day_df = daily_trips_df.withColumn(
            "first_day", F.min("movedate").over(Window.partitionBy(*self.KEYS))
        )
        return with_first_day_df.groupBy(*self.KEYS).agg(
            F.sum("shops").alias("n_trips"),
            F.min("movedate").alias("first_date"),
            F.expr(
                "min(if(movedate > first_day OR shops > 1, movedate, NULL)) AS repeat_date"
            ),
            F.max("movedate").alias("last_date"),
            F.max("batch").alias("batch"),
        )


class CompensatedPurchases(HistoryJob):
    """Left-joins purchases to their panel rows in any arrival order. ``matched`` is false until a panel row arrives.

    The job counts the occurrences of each purchase and of each of its compensation weights. Duplicate
    joined rows are stored once, with their count in ``copies``.
    """

    KEYS = PURCHASE_KEYS
    SCHEMA = """id_rec bigint, movedate date, hhkey bigint, valuetot double,
        rwcompen double, compensated_value double, matched boolean, copies double"""
    ENTRY_SCHEMA = "id_rec bigint, movedate date, hhkey bigint, valuetot double, is_purchase boolean, rwcompen double"

    @staticmethod
    def both(
        movements_df: DataFrame, movement_panel_df: DataFrame, panel: int
    ) -> DataFrame:
        """Union the two streams into the job's input so that a single checkpoint tracks both."""
        purchases_df = movements_df.selectExpr(
            *PURCHASE_KEYS, "hhkey", "valuetot", "true AS is_purchase"
        )
        panel_df = movement_panel_df.filter(F.col("id_panel") == panel)
        weights_df = panel_df.selectExpr(
            *PURCHASE_KEYS, "rwcompen", "false AS is_purchase"
        )
        return purchases_df.unionByName(weights_df, allowMissingColumns=True)

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def updates(self, entries_df: DataFrame, workload: Workload) -> DataFrame:
        agg_exprs = {name: F.max(name) for name in ("hhkey", "valuetot", "batch")}
        counts_df = (
            workload.gather(entries_df, *PURCHASE_KEYS)
            .groupBy(*PURCHASE_KEYS, "is_purchase", "rwcompen")
            .agg(
                F.expr("double(count(*)) AS n"),
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
        )
        agg_exprs |= {
            "purchase_rows": F.expr("max(if(is_purchase, n, 0))"),
            "matched": F.expr("bool_or(NOT is_purchase)"),
        }
        enriched_df = counts_df.withColumns(
            {
                name: expr.over(Window.partitionBy(*PURCHASE_KEYS))
                for name, expr in agg_exprs.items()
            }
        )
        # Emit one joined row per weight. An unmatched purchase yields one row with a null weight.
        joined_df = enriched_df.filter("purchase_rows > 0 AND matched != is_purchase")
        output_exprs = (
            "valuetot * rwcompen AS compensated_value",
            "matched",
            "purchase_rows * if(matched, n, 1) AS copies",
        )
        return joined_df.selectExpr(
            *PURCHASE_KEYS, "hhkey", "valuetot", "rwcompen", *output_exprs, "batch"
        )

    def result(self) -> DataFrame:
        joined_df = super().result()
        # Exploding copies requires a shuffle, so apply it only to duplicated rows.
        return (
            joined_df.filter("copies = 1")
            .drop("copies")
            .union(explode_copies(joined_df.filter("copies > 1"), *PURCHASE_KEYS))
        )
