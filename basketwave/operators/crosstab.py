"""Crosstabs, such as brand by brand, aggregated over households without materializing each household's pairs.

A household that bought fifty brands has 2,500 brand pairs. The sum over all such pairs is a matrix
product, so each task multiplies its household vectors one batch at a time and emits only the
crosstab cells.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from basketwave.functions.arithmetic import sums

Batches = Iterator[pa.RecordBatch]

# Batches are split in half until no matrix exceeds this many entries, which bounds task memory.
MAX_MATRIX_ENTRIES = 2_000_000


def crosstab(
    vectors: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the outer products of the array columns ``down`` and ``across``, grouped by ``keys``.

    Array elements are structs of the ``measures`` plus label fields, which identify a crosstab row or
    column and must be named differently in the two arrays. Labels must come from a bounded set, such
    as the positions of an axis, and be unique within each array.

    Returns one row per pair of labels that co-occur in a vector: ``together`` counts those vectors,
    and each measure is the sum of the products of its ``down`` and ``across`` values.
    """
    group_fields = [vectors.schema[key] for key in keys] + [
        field
        for side in ("down", "across")
        for field in vectors.schema[side].dataType.elementType
        if field.name not in measures
    ]
    schema = StructType(
        [StructField(field.name, field.dataType) for field in group_fields]
        + [
            StructField("together", LongType()),
            *(StructField(name, DoubleType()) for name in measures),
        ]
    )
    multiply_batches = _make_matrix_multiplier(
        list(keys), list(measures), schema.fieldNames()
    )
    partial_sums = vectors.select(*keys, "down", "across").mapInArrow(
        multiply_batches, schema
    )
    return partial_sums.groupBy(*(field.name for field in group_fields)).agg(
        *sums("together", *measures)
    )


def _make_matrix_multiplier(
    keys: list[str], measures: list[str], output_columns: list[str]
) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function. Nested helpers are serialized with it, so executors don't need this package."""

    def factorize(
        columns: list[pa.Array], num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each distinct row's first occurrence and an integer code for every row."""
        first_indices = np.arange(min(num_rows, 1))
        codes = np.zeros(num_rows, dtype=np.int64)
        for column in columns:
            encoded = column.dictionary_encode(null_encoding="encode")
            combined = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
            _, first_indices, codes = np.unique(
                combined, return_index=True, return_inverse=True
            )
        return first_indices, codes

    def encode_labels(arrays: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the distinct labels and the label code of each array element."""
        entries = pa.RecordBatch.from_struct_array(arrays.flatten()).drop_columns(
            measures
        )
        first_indices, codes = factorize(entries.columns, len(entries))
        return entries.take(first_indices), codes

    def build_matrices(
        arrays: pa.ListArray, label_codes: np.ndarray, num_labels: int
    ) -> np.ndarray:
        """Build stacked vector-by-label matrices: an indicator matrix, then one matrix per measure."""
        vector_indices = np.repeat(
            np.arange(len(arrays)), arrays.value_lengths().fill_null(0)
        )
        matrices = np.zeros((1 + len(measures), len(arrays), num_labels))
        matrices[0, vector_indices, label_codes] = 1
        for matrix, name in zip(matrices[1:], measures, strict=True):
            matrix[vector_indices, label_codes] = (
                arrays.flatten().field(name).fill_null(0)
            )
        return matrices

    def compute_cells(batch: pa.RecordBatch) -> Batches:
        """Yield the crosstab cells for a batch of vectors with the same grouping keys."""
        (down, row_codes), (across, column_codes) = encode_labels(
            batch["down"]
        ), encode_labels(batch["across"])
        _, second_largest_dim, largest_dim = sorted(
            (len(batch), len(down), len(across))
        )
        if len(batch) > 1 and largest_dim * second_largest_dim > MAX_MATRIX_ENTRIES:
            yield from compute_cells(batch[: len(batch) // 2])
            yield from compute_cells(batch[len(batch) // 2 :])
            return
        left = build_matrices(batch["down"], row_codes, len(down))
        right = build_matrices(batch["across"], column_codes, len(across))
        products = left.transpose(0, 2, 1) @ right
        i, j = products[0].nonzero()
        pair_counts, *totals = products[:, i, j]
        labels = [
            *(pa.repeat(batch[key][0], len(i)) for key in keys),
            *down.take(i).columns,
            *across.take(j).columns,
        ]
        yield pa.record_batch(
            [*labels, pair_counts.astype(np.int64), *totals], names=output_columns
        )

    def multiply_batches(batches: Batches) -> Batches:
        for batch in batches:
            first_indices, group_ids = factorize(
                [batch[key] for key in keys], len(batch)
            )
            for group_id in range(len(first_indices)):
                yield from compute_cells(batch.filter(group_ids == group_id))

    return multiply_batches
