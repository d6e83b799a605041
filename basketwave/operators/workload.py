"""Scale the number of shuffle partitions with the row count to keep per-task memory bounded.

Adaptive query execution (AQE) sizes tasks by compressed input bytes, and never creates more tasks than
``spark.sql.shuffle.partitions``. Panel rows compress very well and then fan out into positions and periods,
so such a task can grow to gigabytes. Workloads small enough for one task per core are left to Spark.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from basketwave.operators.hot_keys import HotKeys
from basketwave.operators.joins import join_on

# Keeps a task's hash tables and sort buffers to a few hundred megabytes in total.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True, order=True)
class Workload:
    """The estimated number of ``rows`` in a processing step. Affects only task sizing, never results."""

    rows: float

    @classmethod
    def of(cls, *tables: DataFrame) -> Self:
        """Create a workload from the total row count of the tables, which should be plain scans."""
        return cls(sum(table.count() for table in tables))

    def __mul__(self, fan_out: float) -> Self:
        return type(self)(self.rows * fan_out)

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` if the workload is large; otherwise return ``df`` unchanged."""
        num_partitions = self._tasks(df.sparkSession)
        return df.repartition(num_partitions, *keys) if num_partitions else df

    def partition(self, df: DataFrame, *keys: str) -> DataFrame:
        """Like :meth:`spread`, but also repartition small workloads, letting Spark choose their partition count."""
        return (
            self.spread(df, *keys)
            if self._tasks(df.sparkSession)
            else df.repartition(*keys)
        )

    def gather(self, df: DataFrame, *keys: str) -> DataFrame:
        """Apply :meth:`spread` before an aggregation, which would otherwise hash a whole input split in each task.

        If sampling finds a hot key, ``df`` is returned unchanged so that partial aggregation runs before the shuffle.
        """
        return self.unless_hot(df, *keys).spread(df, *keys)

    def unless_hot(self, df: DataFrame, *keys: str) -> Self:
        """Return this workload, or one that leaves sizing to Spark if it is large and sampling ``df`` finds a hot key."""
        return (
            type(self)(0)
            if self._tasks(df.sparkSession) and HotKeys.among(df, keys).salts
            else self
        )

    def join(self, left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner join on ``keys`` after applying :meth:`spread` to both sides."""
        return join_on(self.spread(left, *keys), self.spread(right, *keys), keys)

    def _tasks(self, spark: SparkSession) -> int | None:
        num_partitions = math.ceil(self.rows / ROWS_PER_TASK)
        default_partitions = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        return num_partitions if num_partitions > default_partitions else None


UNKNOWN_WORKLOAD = Workload(0)
