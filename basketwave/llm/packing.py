"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

The planner implements best-fit decreasing, but assigns whole runs of equal-length pieces to whole runs
of equally full sequences, so its cost depends on the sequence length rather than the corpus size. Pieces
are then joined to their slots on their rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.llm import words
from basketwave.llm.ordering import with_exclusive_prefix_sum
from basketwave.llm.tasks import map_batches
from basketwave.llm.tokenizing import TOKEN_ID_DTYPE, get_encoder
from basketwave.operators.joins import join_on, disable_broadcast
from basketwave.sources.folders import materialize


class SlotAllocation(NamedTuple):
    """Assigns ``count`` equal-length pieces, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Compute a best-fit decreasing plan from a mapping of piece length to piece count."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan, next_sequence_id = [], 0
    # Runs of sequences as (free space, first sequence id, sequence count), sorted fullest first.
    runs: list[tuple[int, int, int]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_id, num_sequences = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_id = next_sequence_id
                num_sequences = max(1, remaining // (capacity // length))
                next_sequence_id += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    histogram[length] - remaining,
                    num_filled * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            remaining -= num_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_id, num_filled))
            if num_filled < num_sequences:
                insort(
                    runs,
                    (free_space, first_id + num_filled, num_sequences - num_filled),
                )
    return plan


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into rows of doc_id, piece, start, length and ids (little-endian unsigned 32-bit).

    ``end_id`` is appended to every document, so a null or empty text yields a single one-token piece. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. Every row is treated as
    a separate document, even if it is a duplicate or has a null id. Other columns are ignored.
    """

    def tokenize_and_split(batches):
        for batch in batches:
            token_ids, doc_offsets = get_encoder(tokenizer_path).encode(
                batch["text"], end_id
            )
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_index = (
                np.arange(len(doc_index))
                - (np.cumsum(piece_counts) - piece_counts)[doc_index]
            )
            piece_offsets = np.append(
                doc_offsets[doc_index] + piece_index * capacity, len(token_ids)
            )
            buffers = [
                None,
                pa.py_buffer(piece_offsets * TOKEN_ID_DTYPE.itemsize),
                pa.py_buffer(token_ids),
            ]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            )
            yield batch["doc_id"].take(
                doc_index
            ), piece_index, piece_index * capacity, np.diff(piece_offsets), token_bytes

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(words.doc_id(), words.text()), tokenize_and_split, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and length, preserving other columns.

    Sequences are numbered from 0 and filled without gaps. Equal-length pieces are assigned slots in order
    of a hash of doc_id and piece number, so the result is deterministic. Empty input yields empty output.
    """
    indexed_df = pieces.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("it")
    )
    materialized_df = materialize(indexed_df, "pieces", "zstd")
    lengths_df = materialized_df.select(
        "row", "it.length", F.xxhash64("it.doc_id", "it.piece").alias("turn")
    )
    plan = plan_slots(dict(lengths_df.groupBy("length").count().collect()), capacity)
    plan_columns = np.array(plan, np.int64).reshape(-1, len(SlotAllocation._fields)).T
    slots_df = pieces.sparkSession.createDataFrame(
        pa.table(list(plan_columns), names=SlotAllocation._fields)
    )

    ranked_df = with_exclusive_prefix_sum(
        lengths_df, "rank", F.lit(1), ["turn", "row"], ["length"]
    )
    slot_index = F.col("rank") - F.col("first_rank")
    # Safe to broadcast: each length adds at most three runs of sequences, so capacity alone bounds the plan size.
    joined_df = join_on(
        ranked_df,
        F.broadcast(slots_df),
        ["length"],
        condition=slot_index.between(0, F.col("count") - 1),
    )
    assignments_df = joined_df.select(
        "row",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (
            F.col("first_offset") + slot_index % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )
    passthrough_cols = [
        F.col("it")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    ]
    return materialized_df.join(disable_broadcast(assignments_df), "row").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, length, ids, and the pieces' doc_ids and offsets."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    piece_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return sequences_df.select(
        "sequence_id", "length", token_ids.alias("ids"), *piece_cols
    )
