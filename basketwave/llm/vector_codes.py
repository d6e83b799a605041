"""Product quantisation of embeddings to one byte per subvector, with codebooks trained by Lloyd's algorithm.

Each iteration scans all vectors once. A task builds k-d trees over blocks of subvectors, assigns them
with :func:`~basketwave.llm.dual_tree.assign`, and emits only a sum and a count per centroid, so vectors
are never shuffled. Components are fixed-point integers, so results are identical across partitionings and retries.
"""

import json
import math
import statistics
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.llm.dual_tree import Assignment, KdTree, assign
from basketwave.llm.lookups import fits_broadcast, salted_left_join
from basketwave.llm.tasks import Columns, map_batches
from basketwave.operators.joins import join_on
from basketwave.sources.folders import Location, materialize

_BLOCK_COMPONENTS = 1 << 20
_LEAF_SIZE = 16
_ENTRIES_SCHEMA = "array<array<array<double>>>"


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. ``entries[part, index]`` is a centroid, with x stored as floor(``scale`` * x)."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        """The dimensionality of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct a vector from its code, using the midpoint of each component's quantisation step."""
        return (
            self.entries[np.arange(len(code)), list(code)].ravel() + 0.5
        ) / self.scale

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new JSON file. Stored codes cannot be decoded without it."""
        content = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        Location.at(spark, path).write_text(json.dumps(content))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load codebooks written by :meth:`save`."""
        content = json.loads(Location.at(spark, path).read_text())
        return cls(
            np.array(content["entries"], np.int64).reshape(content["shape"]),
            content["scale"],
        )


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Split ``vectors`` (vec_id, embedding) into ``parts`` equal subspaces and train a codebook for each.

    Centroids are seeded from the vectors with the smallest ids; null ids sort last and ties are broken
    by embedding. Each iteration assigns every subvector to its nearest centroid (lowest index on a tie)
    and updates the centroid to the floored mean; empty clusters keep their centroid. Duplicate rows all
    count. Vectors that :func:`encode_vectors` cannot encode are ignored; if lengths differ, the most
    common length among the seeds is used. With fewer than ``entries`` vectors the codebooks are smaller,
    and empty input gives empty codebooks.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "a code needs at least one part, and a byte tells 1 to 256 entries apart"
        )
    finite_df = _filter_finite_vectors(vectors)
    size = F.size("embedding")

    def take_seeds(condition: Column) -> list[list[float]]:
        seed_rows = (
            finite_df.filter(condition)
            .orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .take(entries)
        )
        return [row.embedding for row in seed_rows]

    seeds = take_seeds((size % parts == 0) & _is_encodable(size, scale))
    dimensions = statistics.mode(map(len, seeds)) if seeds else 0
    if any(len(seed) != dimensions for seed in seeds):
        seeds = take_seeds(_is_encodable(F.lit(dimensions), scale))
    initial_centroids = _to_fixed_point(np.array(seeds), scale).reshape(
        len(seeds), parts, dimensions // parts
    )
    codebooks = Codebooks(initial_centroids.transpose(1, 0, 2), scale)
    for _ in range(rounds if seeds else 0):
        codebooks = _run_kmeans_iteration(
            codebooks,
            finite_df.filter(_is_encodable(F.lit(dimensions), scale)).select(
                "embedding"
            ),
        )
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Encode each vector, returning vec_id, the ``keep`` columns, its ``code`` and the squared ``error``.

    A code has one byte per subvector. Rows are dropped if the vector is null or has a null or non-finite
    component. Code and error are null if the vector is empty, does not match the codebooks' dimensionality,
    or is so large that the error could overflow a bigint (components beyond 740,000, for 64 dimensions at
    scale 256). Duplicate rows get identical codes. Other columns are ignored; empty input gives empty output.
    """
    finite_df = _filter_finite_vectors(vectors, *keep)
    masked_df = finite_df.withColumn(
        "embedding",
        F.when(
            _is_encodable(F.lit(codebooks.dimensions), codebooks.scale),
            F.col("embedding"),
        ),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, subvectors, assignments in _assign_batches(codebooks, batches):
            codes = pa.array([], pa.binary())
            errors = pa.array([], pa.int64())
            if assignments:
                nearest = np.stack([assignment.nearest for assignment in assignments])
                centroids = np.take_along_axis(
                    codebooks.entries, nearest[:, :, None], axis=1
                ).transpose(0, 2, 1)
                codes = pa.array(map(bytes, nearest.T.astype(np.uint8)), pa.binary())
                errors = pa.array(((subvectors - centroids) ** 2).sum(axis=(0, 1)))
            is_encoded = block["embedding"].is_valid().to_numpy(zero_copy_only=False)
            indices = pa.array(np.cumsum(is_encoded) - 1, mask=~is_encoded)
            yield *block.drop_columns("embedding").columns, codes.take(
                indices
            ), errors.take(indices)

    return map_batches(
        masked_df,
        encode_batches,
        f"{finite_df.drop('embedding').schema.toNullable().toDDL()}, code binary, error long",
    )


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the ``embedding`` reconstructed from ``code``, as in :meth:`Codebooks.decode`. Null codes decode to null."""
    midpoints = F.from_json(
        F.lit(json.dumps(((codebooks.entries + 0.5) / codebooks.scale).tolist())),
        _ENTRIES_SCHEMA,
    )

    def lookup_centroid(codebook: Column, part_index: Column) -> Column:
        return codebook[
            F.conv(F.hex(F.substring("code", part_index + 1, F.lit(1))), 16, 10).cast(
                "int"
            )
        ]

    return codes.withColumn(
        "embedding", F.flatten(F.transform(midpoints, lookup_centroid))
    )


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the total error per ``label``. Null labels form one group.

    The total is null if it overflows a bigint or the label has no encoded vectors.
    """
    codes = materialize(codes, "vector-codes")
    totals = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    if fits_broadcast(totals):
        return join_on(codes, F.broadcast(totals), ["label"], "left", null_safe=True)
    return salted_left_join(codes, totals, ["label"], "vec_id")


def _filter_finite_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    df = vectors.select(
        "vec_id", *keep, F.col("embedding").cast("array<double>").alias("embedding")
    )
    # array_contains returns null when there is no match and the array contains a null, so those rows are dropped too.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains("embedding", value)
        for value in (math.nan, math.inf, -math.inf)
    )
    return df.filter(~(has_nan | has_pos_inf | has_neg_inf))


def _is_encodable(dimensions: Column, scale: int) -> Column:
    """Check that the vector has the given length and its squared distance to any encodable vector fits a bigint."""
    max_magnitude = (
        F.greatest(F.array_max("embedding"), -F.array_min("embedding")) * scale + 1
    )
    return (F.size("embedding") == dimensions) & (
        F.pow(2 * max_magnitude, 2) * dimensions < 2.0**63
    )


def _to_fixed_point(components: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(components * scale).astype(np.int64)


def _assign_batches(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[Assignment]]]:
    """Yield size-bounded blocks of rows with their fixed-point subvectors and one assignment per subspace.

    The subvectors are indexed by (part, component, vector).
    """
    parts, entries, subvector_dim = codebooks.entries.shape
    centroid_trees = (
        [KdTree(codebook.T, 1) for codebook in codebooks.entries] if entries else []
    )
    block_size = _BLOCK_COMPONENTS // max(codebooks.dimensions, 1) + 1
    for block in (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        embeddings = block["embedding"].drop_null()
        fixed_point = _to_fixed_point(
            embeddings.flatten().to_numpy(), codebooks.scale
        ).reshape(len(embeddings), parts, subvector_dim)
        subvectors = np.ascontiguousarray(fixed_point.transpose(1, 2, 0))
        pairs = zip(subvectors, centroid_trees) if len(embeddings) else ()
        yield block, subvectors, [
            assign(KdTree(points, _LEAF_SIZE), tree) for points, tree in pairs
        ]


def _run_kmeans_iteration(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one Lloyd iteration. Totals have the shape of the centroids, with the count as an extra component."""
    parts, entries, subvector_dim = codebooks.entries.shape

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
        for _, _, assignments in _assign_batches(codebooks, batches):
            partial_totals += [
                np.column_stack([assignment.sums, assignment.counts])
                for assignment in assignments
            ]
        yield np.flatnonzero(partial_totals), partial_totals[partial_totals != 0]

    totals = np.zeros((parts, entries, subvector_dim + 1), np.int64)
    for flat_index, total in (
        map_batches(vectors, aggregate_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .collect()
    ):
        totals.flat[flat_index] = total
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )
