"""Global ordering without a single-partition sort: sampled range partitioning and distributed prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwave.operators.joins import join_on, disable_broadcast

RANGE_BYTES = 1 << 26

# Range boundaries are embedded in the query plan as literals, so their number must be bounded.
_MAX_RANGES = 1 << 13
_SAMPLES_PER_RANGE = 24
_HASH_SPACE = 1 << 40


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_ranges(df: DataFrame, content: Column, range_bytes: int) -> int:
    """Estimate, in one scan, the number of ranges needed for each to hold about ``range_bytes`` of ``content``.

    The result is at least the number of shuffle partitions, and exceeds 8,192 only if that setting does.
    Once the cap is reached, the ranges grow instead and their sorts spill to disk.
    """
    total_bytes = df.agg(F.sum(F.octet_length(content))).first()[0] or 0
    return max(
        get_shuffle_partitions(df), min(-(-total_bytes // range_bytes), _MAX_RANGES)
    )


def hash_sample_predicate(fraction: Column | float, *columns: Column | str) -> Column:
    """Return a deterministic predicate that selects about ``fraction`` of the values of ``columns``."""
    return (
        F.pmod(F.xxhash64(*columns, F.lit("sample")), F.lit(_HASH_SPACE))
        < fraction * _HASH_SPACE
    )


def range_partition_id(
    df: DataFrame, key: Column, num_ranges: int, sample_by: Sequence[Column | str]
) -> Column:
    """Return an expression assigning each row to one of at most ``num_ranges`` balanced, zero-based ranges of ``key``.

    The key must be numeric or a string without commas. Equal keys share a range, and nulls sort last.
    Boundaries come from about 24 keys per range, sampled by the hash of ``sample_by``. They only affect
    balance, and because they are literals in the plan they do not change when a task is retried.
    """
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sample_df = df.filter(
        hash_sample_predicate(min(1.0, sample_size / max(df.count(), 1)), *sample_by)
    ).select(key.alias("key"))
    # Cap the sample, since many rows can share a sampled hash (null ids, for example).
    sample_rows = sample_df.distinct().orderBy(F.xxhash64("key")).take(2 * sample_size)
    sample = sorted(row.key for row in sample_rows if row.key is not None)
    boundaries = (
        sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})
        if sample
        else []
    )
    if not boundaries:
        return F.lit(0)
    boundary_array = F.split(F.lit(",".join(map(str, boundaries))), ",").cast(
        f"array<{sample_df.dtypes[0][1]}>"
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def binary_search_step(state: Column, step: Column) -> Column:
        candidate = state["passed"] + step
        can_advance = (candidate <= len(boundaries)) & (
            state["key"].isNull()
            | (F.get(boundary_array, candidate - 1) <= state["key"])
        )
        return F.when(can_advance, state.withField("passed", candidate)).otherwise(
            state
        )

    return F.aggregate(
        steps, F.struct(key.alias("key"), F.lit(0).alias("passed")), binary_search_step
    )["passed"]


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over the preceding rows of the same group, ordered by ``order_by``.

    Groups are range-partitioned on the first ordering column, so a group of any size is spread across all
    tasks; only its per-range subtotals are shuffled to a single task. ``df`` is read several times and
    should be materialized.
    """
    range_id = range_partition_id(
        df, F.col(order_by[0]), 4 * get_shuffle_partitions(df), order_by
    )
    ranged_df = df.withColumns({"_band": range_id, "_amount": amount.cast("long")})
    range_keys = [*partition_by, "_band"]

    def exclusive_sum(
        column: str, partition_cols: Sequence[Column | str], *order_cols: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - F.col(column)

    subtotals = ranged_df.groupBy(*range_keys).agg(F.sum("_amount").alias("_subtotal"))
    range_offsets = subtotals.select(
        *range_keys, exclusive_sum("_subtotal", partition_by, "_band").alias("_base")
    )
    local_sum = exclusive_sum(
        "_amount", range_keys, *(F.col(column).asc_nulls_last() for column in order_by)
    )
    joined_df = join_on(
        ranged_df, disable_broadcast(range_offsets), range_keys, null_safe=True
    )
    return joined_df.withColumn(output_col, F.col("_base") + local_sum).drop(
        "_band", "_amount", "_base"
    )
