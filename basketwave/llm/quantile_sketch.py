"""A mergeable quantile sketch stored as rows of counts in geometrically growing buckets.

This is the relative-error sketch of Masson, Rim and Lee (DDSketch, 2019). Sketches merge by summing
counts, so the result does not depend on partitioning or merge order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
MIN_INDEXABLE_VALUE = 1e-4

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch per group, as rows of keys, bucket and count. Values up to ``MIN_INDEXABLE_VALUE`` count as zero."""
    bucket = F.ceil(
        F.log(F.greatest(value / MIN_INDEXABLE_VALUE, F.lit(1.0))) / math.log(_GAMMA)
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one column per requested quantile, accurate to within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = F.when(
        F.col("bucket") > 0,
        2 * MIN_INDEXABLE_VALUE / (1 + _GAMMA) * F.pow(_GAMMA, "bucket"),
    ).otherwise(0.0)
    quantile_cols = [
        F.min(F.when(F.col("reached") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
