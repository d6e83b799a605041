"""Maintain current household filter membership from a stream of household snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.operators.filters import rules_met
from basketwave.streaming.job import StatefulJob


class FilterMembers(StatefulJob):
    """Tracks the households that match each valid request on their latest snapshot date, regardless of arrival order.

    The state holds the latest date on which a household matched each rule, plus its latest snapshot
    date under a null ``request_id``. That row acts as a tombstone for rules the household no longer
    matches and prevents an older snapshot from restoring those memberships. Requests are read when
    the job starts.
    """

    KEYS = ["request_id", "hhkey"]
    SCHEMA = "request_id bigint, hhkey bigint, dt_record date"

    def __init__(self, requests_df: DataFrame, folder: str) -> None:
        super().__init__(requests_df.sparkSession, folder)
        self._requests = requests_df

    def updates(self, stream_df: DataFrame) -> DataFrame:
        matches_df = rules_met(stream_df, self._requests).selectExpr(
            "*", "explode(concat(met, array(NULL))) AS request_id"
        )
        return matches_df.groupBy(*self.KEYS).agg(F.max("dt_record").alias("dt_record"))

    def result(self) -> DataFrame:
        # Dates never decrease, so rows with a household's latest date are current regardless of which batch wrote them.
        changes_df = self.changes().withColumn(
            "last_seen", F.max("dt_record").over(Window.partitionBy("hhkey"))
        )
        return (
            changes_df.filter("dt_record = last_seen AND request_id IS NOT NULL")
            .drop("batch", "last_seen")
            .distinct()
        )
