"""Salted joins for skewed keys, such as the months of a household with very many purchases.

Hot keys are detected by sampling. Their rows are distributed over enough salt values to keep each split
small, and matching rows on the other side are replicated for every salt. All other rows join normally,
and with no hot keys the query plan is that of an unsalted join.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.operators.joins import join_on, disable_broadcast

_SAMPLE_FRACTION = 1 / 32
# Hashing assigns splits to tasks unevenly, so keep them several times smaller than an average partition.
_SPLITS_PER_TASK = 4
# Fewer sampled rows than this are weak evidence of skew and would not overload a task.
_MIN_SPLIT_SIZE = 32


@dataclass(frozen=True)
class HotKeys:
    """Salting configuration: ``salts`` maps the hash of each hot value of ``keys`` to its salt count.

    Sampling affects only task balance. The join result is the same for any choice of hot keys and salts.
    """

    keys: tuple[str, ...]
    salts: dict[int, int]

    @classmethod
    def among(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys in one scan of the key columns. There are at most four per shuffle partition."""
        num_splits = _SPLITS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample = df.sample(_SAMPLE_FRACTION, seed=0).select(
            F.xxhash64(*keys).alias("key")
        )
        counts = dict(
            sample.rollup("key").count().orderBy(F.desc("count")).take(num_splits + 1)
        )
        split_size = max(counts.pop(None, 0) / num_splits, _MIN_SPLIT_SIZE)
        return cls(
            tuple(keys),
            {
                key: math.ceil(count / split_size)
                for key, count in counts.items()
                if count > split_size
            },
        )

    def join(
        self,
        skewed_df: DataFrame,
        other_df: DataFrame,
        salt_columns: Sequence[str],
        extra_keys: Sequence[str] = (),
        using: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = join_on,
    ) -> DataFrame:
        """Run a salted sort-merge join of ``skewed_df`` with ``other_df``, which has few rows per hot key.

        ``salt_columns`` distinguish the rows within a hot key. The salt is derived from their hash, so
        partitioning is deterministic across task retries. ``using`` may be any inner or left join.
        """
        join_keys = [*self.keys, *extra_keys]
        if not self.salts:
            return using(skewed_df, disable_broadcast(other_df), join_keys)
        if skewed_df.select(*self.keys).dtypes != other_df.select(*self.keys).dtypes:
            raise TypeError(
                f"both sides must have the same types of {', '.join(self.keys)}, or their hashes differ"
            )
        salted = self._with_salts(skewed_df).withColumn(
            "salt", F.pmod(F.hash(*salt_columns), "salts")
        )
        replicated = self._with_salts(other_df).withColumn(
            "salt", F.expr("explode(sequence(0, salts - 1))")
        )
        return using(
            salted.drop("salts"),
            disable_broadcast(replicated.drop("salts")),
            [*join_keys, "salt"],
        ).drop("salt")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        table = pa.table(
            {
                "hot_key": list(self.salts),
                "salts": pa.array(self.salts.values(), pa.int32()),
            }
        )
        salt_counts = F.broadcast(df.sparkSession.createDataFrame(table))
        return (
            df.join(salt_counts, F.xxhash64(*self.keys) == F.col("hot_key"), "left")
            .drop("hot_key")
            .fillna({"salts": 1})
        )
