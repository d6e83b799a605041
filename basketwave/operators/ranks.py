"""Exact medians and weighted cutoffs for groups too large to sort in one task.

A category's total position contains every buyer, so ranking within a position would put them all in
one partition. Instead, values are aggregated into narrow histogram bands, the bands are ranked, and
only the distinct values in a band containing a cutoff are ranked individually.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import ratio

_BANDS_PER_DOUBLING = 256
_LOWEST_EXPONENT = -1075


def _band(value_col: str) -> Column:
    """Return a log-scale band index that is non-decreasing in the value. Bands are 0.3% wide at any magnitude."""
    magnitude = f"floor((log2(abs({value_col})) - ({_LOWEST_EXPONENT})) * {_BANDS_PER_DOUBLING})"
    return F.expr(f"coalesce(bigint(signum({value_col})) * {magnitude}, 0)")


def compute_weighted_cutoffs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column,
    predicates: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the lowest value per group that satisfies each predicate, with one column per name in ``predicates``.

    Each predicate receives the share of the group's positive ``weight`` held by strictly greater
    values, and must be true from 0 up to some threshold below 1. Keys and values must not be null.
    ``df`` is read twice.
    """
    banded = df.select(
        *keys, value_col, weight.alias("mass"), _band(value_col).alias("band")
    )
    group_window = Window.partitionBy(*keys)
    higher_bands_window = group_window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("mass").alias("band_mass"))
        .withColumn("above", F.zeroifnull(F.sum("band_mass").over(higher_bands_window)))
        .withColumn("total", F.sum("band_mass").over(group_window))
    )
    share_at_top = ratio("above", "total")
    share_at_bottom = ratio(F.col("above") + F.col("band_mass"), "total")
    cutoff_bands = bands.filter(
        reduce(
            or_,
            (
                predicate(share_at_top) & ~predicate(share_at_bottom)
                for predicate in predicates.values()
            ),
        )
    )

    higher_values_window = (
        Window.partitionBy(*keys, "band")
        .orderBy(F.desc(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        banded.join(cutoff_bands, [*keys, "band"])
        .groupBy(*keys, "band", value_col)
        .agg(
            F.sum("mass").alias("mass"),
            F.max("above").alias("above"),
            F.max("total").alias("total"),
        )
        .withColumn(
            "share",
            ratio(
                F.col("above") + F.zeroifnull(F.sum("mass").over(higher_values_window)),
                "total",
            ),
        )
    )
    cutoff_aggs = (
        F.min(F.when(predicate(F.col("share")), F.col(value_col))).alias(name)
        for name, predicate in predicates.items()
    )
    return candidates.groupBy(*keys).agg(*cutoff_aggs)


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values when the count is even."""
    predicates = {
        "upper": lambda share: share < 0.5,
        "lower": lambda share: share <= 0.5,
    }
    return compute_weighted_cutoffs(
        df, keys, value_col, F.lit(1), predicates
    ).selectExpr(*keys, "(lower + upper) / 2 AS median")
