"""Skew-resistant joins for applying filter verdicts and group aggregates back to rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwave.llm import words
from basketwave.llm.ordering import get_shuffle_partitions
from basketwave.operators.arrivals import MAX_BROADCAST_KEYS
from basketwave.operators.joins import join_on, disable_broadcast
from basketwave.sources.folders import generate_unique_name


def salted_left_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Null-safe left join to a ``table`` with one row per key, salting hot keys across all tasks.

    A ``table`` row is replicated only for the salts that occur with its key, so rare keys add no
    overhead. ``salt_by`` should vary among rows with the same join key. ``df`` is read twice, unless
    ``outline`` supplies a cheaper DataFrame with the same keys and ``salt_by`` values.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(4 * get_shuffle_partitions(df)))
    salted_keys_df = (
        (df if outline is None else outline)
        .select(*keys, salt.alias("_salt"))
        .distinct()
    )
    salted_lookup_df = disable_broadcast(
        join_on(salted_keys_df, disable_broadcast(table), keys, null_safe=True)
    )
    return join_on(
        df.withColumn("_salt", salt),
        salted_lookup_df,
        [*keys, "_salt"],
        "left",
        null_safe=True,
    ).drop("_salt")


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Return whether a materialized table of a few bigint columns is small enough to broadcast. Triggers a count."""
    return keys_df.count() <= MAX_BROADCAST_KEYS


def filter_by_keys(
    df: DataFrame, key_cols: Sequence[Column], keys_df: DataFrame, how: str
) -> DataFrame:
    """Null-safe semi or anti join of a wide ``df`` with a materialized table of bigint keys.

    A small ``keys_df`` is broadcast to avoid shuffling the wide rows.
    """
    aliases = [generate_unique_name("key").replace("-", "_") for _ in key_cols]
    right_df = (
        F.broadcast(keys_df.toDF(*aliases))
        if fits_broadcast(keys_df)
        else disable_broadcast(keys_df.toDF(*aliases).distinct())
    )
    return df.join(
        right_df,
        [key_col.eqNullSafe(F.col(alias)) for key_col, alias in zip(key_cols, aliases)],
        how,
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that ``verdicts`` (doc_id, text_hash, kept) does not reject.

    Rows with the same id and text but conflicting verdicts are deduplicated to one row.
    """
    key_names = ["doc_id", "text_hash"]
    key_cols = [words.doc_id(), words.text_hash()]
    accepted_df = filter_by_keys(
        docs, key_cols, verdicts.filter("NOT kept").select(*key_names), "left_anti"
    )
    conflict_flags_df = verdicts.groupBy(*key_names).agg(
        (F.min("kept") != F.max("kept")).alias("split")
    )
    conflicting_keys_df = conflict_flags_df.filter("split").select(*key_names)
    if conflicting_keys_df.isEmpty():
        return accepted_df
    duplicates_df = filter_by_keys(
        docs, key_cols, conflicting_keys_df, "left_semi"
    ).select(*key_cols, F.struct("*").alias("row"))
    deduplicated_df = duplicates_df.groupBy(*key_names).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return accepted_df.union(deduplicated_df.select("row.*"))
