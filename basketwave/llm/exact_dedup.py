"""Sort-based exact deduplication on the full text.

Normalised texts are range-partitioned on sampled splitters, Spark's external sort makes equal texts
adjacent, and each row is compared in full with the previous one. Equality is never decided by hash alone.
A splitter may fall inside a large duplicate group, spreading it over many partitions; only the first
row of each partial run is compared again to merge the runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwave.llm import words
from basketwave.llm.lookups import filter_by_verdicts
from basketwave.llm.ordering import RANGE_BYTES, range_partition_id, estimate_num_ranges
from basketwave.sources.folders import materialize

_SPLITTER_BYTES = 24


def exact_duplicates(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and text_hash for each row of ``docs``.

    Texts are duplicates if they are identical after collapsing each run of whitespace to one space;
    nothing is trimmed, and null text is treated as empty. Exactly one row per group is kept, even if that
    row is itself repeated: the one with the smallest id, nulls last. Texts of any length are compared
    in full. Other columns are ignored, and empty input gives empty output.

    ``range_bytes`` is the approximate amount of text sorted per task and does not affect the result.
    """
    runs = materialize(_find_sorted_runs(docs, range_bytes), "sorted-runs")
    # Safe to broadcast: at most two runs per range cross a boundary, so this side is bounded by the task count.
    joined = runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    )
    return joined.select(
        "doc_id",
        F.coalesce("group_id", "run_id").alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        (F.col("opens") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all columns and the original text."""
    return filter_by_verdicts(docs, exact_duplicates(docs))


def _find_sorted_runs(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Label each row with its run of equal texts. Only the first row of a run that may span ranges retains its text."""
    content = words.normalize_whitespace(words.text()).cast("binary")
    rows = docs.select(words.doc_id(), words.text_hash(), content.alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    # Keying on prefix plus digest keeps splitters short while still separating texts with a common prefix.
    prefix_hex = F.rpad(
        F.hex(F.substring("content", 1, _SPLITTER_BYTES)), 2 * _SPLITTER_BYTES, "0"
    )
    content_key = F.concat(prefix_hex, "text_sha256")

    num_ranges = estimate_num_ranges(docs, words.text(), range_bytes)
    keyed = rows.withColumn(
        "key", F.concat(content_key, _to_sortable_string(F.col("doc_id")))
    )
    range_id = range_partition_id(
        keyed, F.col("key"), num_ranges, ["doc_id", "text_hash"]
    )
    for name, suffix in (
        ("lowest", F.lit("")),
        ("highest", F.lit("~")),
        ("range", _to_sortable_string(F.col("doc_id"))),
    ):
        rows = rows.withColumn("key", F.concat(content_key, suffix)).withColumn(
            name, range_id
        )
    rows = rows.withColumn("cut", F.col("lowest") != F.col("highest")).drop(
        "key", "lowest", "highest"
    )

    sorted_window = Window.partitionBy("range").orderBy(
        "content", F.col("doc_id").asc_nulls_last()
    )
    cumulative_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    return (
        rows.repartitionById(num_ranges, "range")
        .withColumn(
            "opens", ~F.col("content").eqNullSafe(F.lag("content").over(sorted_window))
        )
        .withColumn("run", F.count_if("opens").over(cumulative_window))
        .withColumn("content", F.when(F.col("opens") & F.col("cut"), F.col("content")))
        .withColumns(
            {
                "run_id": F.min("doc_id").over(run_window),
                "run_size": F.count("*").over(run_window),
            }
        )
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """For each run that may span ranges, return its group's id and size, and whether it is the group's first run."""
    group_window = Window.partitionBy("content")
    return runs.filter("opens AND cut").select(
        "range",
        "run",
        F.min("run_id").over(group_window).alias("group_id"),
        F.sum("run_size").over(group_window).alias("whole_size"),
        (F.col("range") == F.min("range").over(group_window)).alias("leads"),
    )


def _to_sortable_string(number: Column) -> Column:
    """Encode a bigint as a string that sorts in numeric order, nulls last."""
    unsigned = number.bitwiseXOR(F.lit(-(1 << 63)))
    return F.coalesce(F.lpad(F.hex(unsigned), 16, "0"), F.lit("null"))
