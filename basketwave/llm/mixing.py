"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source gets a word budget, which is first filled with as many full epochs as fit. The remainder is
filled by weighted sampling without replacement: documents are sorted by an exponential random key divided
by their quality, and selected until their cumulative size reaches the budget.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwave.llm import words
from basketwave.llm.lookups import salted_left_join
from basketwave.llm.ordering import with_exclusive_prefix_sum
from basketwave.operators.joins import disable_broadcast
from basketwave.sources.folders import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-6
_NUM_DRAW_VALUES = 1 << 52
_DOCUMENT_KEYS = ["doc_id", "text_hash", "source"]


def score_prose_quality() -> Column:
    """Return a cheap quality weight: 1 for plain prose, falling to 0.5 when 2% of characters are markup symbols."""
    text = words.text()
    return 1 / (
        1
        + 50
        * words.matches(text, words.SYMBOL_PATTERN)
        / F.greatest(F.octet_length(text), F.lit(1))
    )


def compute_source_targets(
    sizes_df: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to (source, source_size) rows: each source's share of ``volume`` times the total word count.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight until
    all are within the cap. Scales to one source per web host: no step moves all sources into a single task.
    """
    weighted_df = materialize(_with_weight(sizes_df, weights), "source-weights")
    uncapped_target = F.col("weight") * _solve_words_per_weight(
        weighted_df, volume, max_epochs
    )
    target = F.least(F.col("source_size") * float(max_epochs), uncapped_target)
    return weighted_df.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, source, size, source_size, target, copies, taken and text_hash for each row of ``docs``.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a list that is
    cycled over the sources in code point order. Null is a separate source and sorts last. ``quality`` is
    a positive sampling weight per document; null and non-positive values are clamped to a tiny minimum.

    Documents are never split, so a source misses its target by at most half a document. A text that is
    null or has no words has size 0 and is never sampled. Duplicate rows are separate documents with the
    same sampling key. The mix is deterministic for a given seed, with ties going to the smaller id.
    Other columns are ignored, and empty input produces empty output.
    """
    quality_score = F.nanvl(
        (score_prose_quality() if quality is None else quality).cast("double"),
        F.lit(0.0),
    )
    uniform = (
        F.pmod(F.xxhash64(words.doc_id(), F.lit(seed)), F.lit(_NUM_DRAW_VALUES)) + 0.5
    ) / _NUM_DRAW_VALUES
    sampling_key = -F.log(uniform) / F.greatest(quality_score, F.lit(_MIN_QUALITY))
    word_count = words.matches(words.text(), words.WORD_PATTERN)
    keyed_df = materialize(
        docs.select(
            *_document_key_columns(),
            word_count.alias("size"),
            sampling_key.alias("key")
        ),
        "mix-keys",
    )

    sizes_df = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = compute_source_targets(sizes_df, weights, volume, max_epochs)
    cumulative_df = with_exclusive_prefix_sum(
        keyed_df, "before", F.col("size"), ["key", "doc_id", "text_hash"], ["source"]
    )
    joined_df = salted_left_join(
        materialize(cumulative_df, "mix-order"), targets_df, ["source"], "doc_id"
    )

    full_epochs = F.floor(F.try_divide("target", "source_size"))
    is_sampled = F.col("before") + F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = F.when(F.col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(
        0
    )
    sampled_words = (copies * F.col("size")).alias("taken")
    return joined_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words,
        "text_hash",
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Apply ``plan_mix`` to ``docs``, emitting each row, with all its columns, once per planned copy."""
    plan_df = plan_mix(docs, weights, **options)
    copies_df = plan_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    rows_df = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
    # Joining on a single non-null string key lets the window below reuse the join's partitioning.
    join_key = F.to_json(F.struct(*_DOCUMENT_KEYS))
    rows_df, copies_df = (
        df.withColumn("identity", join_key).drop(*_DOCUMENT_KEYS)
        for df in (rows_df, copies_df)
    )
    sampled_df = rows_df.join(
        disable_broadcast(copies_df.filter("copies > 0")), "identity"
    )
    row_num = F.row_number().over(Window.partitionBy("identity").orderBy("rows"))
    repeat_counts_df = sampled_df.select(
        "row",
        F.floor((F.col("copies") + F.col("rows") - row_num) / F.col("rows")).alias(
            "times"
        ),
    )
    return repeat_counts_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))
    ).select("row.*")


def _document_key_columns() -> list[Column]:
    return [
        words.doc_id(),
        words.text_hash(),
        F.col("source").cast("string").alias("source"),
    ]


def _with_weight(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError("give at least one weight, each finite and none below zero")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), weight)
            for source, weight in zip(weights, values)
        ]
        return sizes_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    # Hex-encoded UTF-8 sorts in code point order and is a string that can be used for range partitioning.
    encoded_df = materialize(
        sizes_df.withColumn("spelling", F.hex("source")), "source-sizes"
    )
    ranked_df = with_exclusive_prefix_sum(encoded_df, "place", F.lit(1), ["spelling"])
    return ranked_df.select(
        *sizes_df.columns,
        F.lit(values)[(F.col("place") % len(values)).cast("int")].alias("weight")
    )


def _solve_words_per_weight(
    weighted_df: DataFrame, volume: float, max_epochs: float
) -> float:
    """Return the words per unit of weight at which redistribution from capped sources converges.

    Each iteration collects only integer totals, at most two rows per distinct weight, so reruns are deterministic.
    """
    words_per_weight = 0.0
    aggregations = (F.count("*").alias("sources"), F.sum("source_size").alias("size"))
    while True:
        is_capped = (
            F.col("source_size") * float(max_epochs)
            < F.col("weight") * words_per_weight
        )
        groups = (
            weighted_df.groupBy("weight", is_capped.alias("full"))
            .agg(*aggregations)
            .collect()
        )
        capped_words = math.fsum(
            max_epochs * group.size for group in groups if group.full
        )
        remaining_words = volume * sum(group.size for group in groups) - capped_words
        uncapped_weight = math.fsum(
            group.weight * group.sources for group in groups if not group.full
        )
        if not (
            uncapped_weight and remaining_words / uncapped_weight > words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight
