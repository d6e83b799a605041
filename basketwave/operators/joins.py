"""Common join helpers for panel data.

Duplicates are significant: a purchase delivered twice and listed three times on an axis counts six times.
A row-level join would shuffle all duplicates to one task and fan them out there. Instead, each side is
first reduced to distinct rows with a ``copies`` count, which Spark aggregates map-side before the
shuffle, and the join multiplies these counts.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_CHUNK_SIZE = 1024


def deduplicate_with_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``columns`` and count rows in ``copies``, a double because products can overflow a bigint."""
    return df.groupBy(*columns).agg(F.expr("double(count(*)) AS copies"))


def copy_count_sql(df: DataFrame) -> str:
    """Return SQL for each row's multiplicity: ``copies`` if the column exists, otherwise 1."""
    return "copies" if "copies" in df.columns else "1D"


def explode_copies(df: DataFrame, *keys: str) -> DataFrame:
    """Repeat each row ``copies`` times. ``keys`` are high-cardinality columns to repartition by.

    Rows with very large counts are first split into chunks, which are distributed across tasks.
    """
    # Chunks are tiny until exploded, so AQE would coalesce their partitions without an explicit partition count.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_size_sql = f"greatest({_MIN_CHUNK_SIZE}, ceil(sqrt(copies)))"
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(0, bigint(copies) - 1, {chunk_size_sql})) AS run_start",
        )
        .repartition(num_partitions, *keys, "run_start")
        .selectExpr(
            "*",
            f"explode(array_repeat(true, int(least({chunk_size_sql}, copies - run_start)))) AS copy",
        )
        .drop("copies", "run_start", "copy")
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra ``condition``, keeping the left side's key columns.

    With ``null_safe``, null keys match each other, as required between aggregates where null is a group.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    predicates = [
        F.expr(
            " AND ".join(
                f"{key} {equality_op} {right_key}"
                for key, right_key in right_keys.items()
            )
        )
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(right_keys), reduce(and_, predicates), how
    ).drop(*right_keys.values())


def join_counted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Join to a right side that has a ``copies`` column, multiplying the counts of the matched rows."""
    joined = join_on(
        left,
        right.withColumnRenamed("copies", "matches"),
        keys,
        how,
        condition=condition,
    )
    return joined.withColumn(
        "copies", F.expr(f"{copy_count_sql(left)} * coalesce(matches, 1)")
    ).drop("matches")


def join_by_lookup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    slot: Column,
    columns: Sequence[str],
    partitioner: Callable[[DataFrame, str], DataFrame] = lambda df, key: df.repartition(
        key
    ),
) -> DataFrame:
    """Inner join on ``key`` and an integer ``slot`` without shuffling a left side already partitioned by ``key``.

    Spark shuffles on all equi-join keys. To avoid this, the right side's ``columns`` are collected into
    one array per key, sorted by slot, alongside a ``starts`` array of slot offsets. Each left row reads
    its entries by index, without a search. Each key must have a bounded number of right rows and a
    narrow range of slots. ``partitioner`` must match the left side's partitioning.
    """
    # A filter on slot would be pushed down into the right side, preventing plan reuse with its other consumers.
    entries = F.sort_array(
        F.collect_list(F.when(F.isnotnull("slot"), F.struct("slot", *columns)))
    )
    grouped = (
        partitioner(right.withColumn("slot", slot.cast("int")), key)
        .groupBy(key)
        .agg(entries.alias("entries"))
    )
    # A slot's first entry gives the start offset for that slot and any empty slots immediately before it.
    offsets_lambda = "(entry, at) -> array_repeat(at + 1, if(at = 0, 1, entry.slot - entries[at - 1].slot))"
    offsets_sql = f"array_append(flatten(transform(entries, {offsets_lambda})), size(entries) + 1) AS starts"
    lookup = grouped.selectExpr("*", "get(entries, 0).slot AS first_slot", offsets_sql)
    joined = left.join(disable_broadcast(lookup), key).withColumn(
        "place", slot.cast("int") - F.col("first_slot")
    )
    slice_sql = "slice(entries, get(starts, place), get(starts, place + 1) - get(starts, place)) AS own"
    # A non-outer explode would make Spark evaluate the lookup again in the join condition.
    exploded = joined.selectExpr(*left.columns, slice_sql).selectExpr(
        *left.columns, "inline_outer(own)"
    )
    return exploded.filter("slot IS NOT NULL").drop("slot")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a DataFrame that grows with the panel is never broadcast.

    Spark estimates size from compressed files, and key columns compress so well that millions of rows
    can look small. A sort-merge join spills to disk instead of running out of memory.
    """
    return df.hint("merge")
