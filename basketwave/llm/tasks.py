"""Helpers for running Python in Spark tasks: size-bounded Arrow batches, packed arrays and shared-storage output."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwave.sources.executors import resolve_filesystem, ship_library
from basketwave.sources.folders import Location

Columns = Sequence[Sequence]

SLICE_BYTES = 4 << 20
_SLICE_ROWS = 8192


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields columns, to each partition in batches of at most ``SLICE_BYTES`` plus one row."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_partition(batches):
        for columns in func(
            chunk for batch in batches for chunk in _slice_batch(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, transferred in size-bounded Arrow batches."""

    def process_partition(batches):
        buffered_rows, buffered_size = [], 0
        for row in func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        ):
            buffered_rows.append(row)
            buffered_size += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if buffered_size >= SLICE_BYTES or len(buffered_rows) >= _SLICE_ROWS:
                yield list(zip(*buffered_rows))
                buffered_rows, buffered_size = [], 0
        if buffered_rows:
            yield list(zip(*buffered_rows))

    return map_batches(df, process_partition, schema)


def map_groups(
    groups: GroupedData,
    func: Callable[..., Columns],
    schema: str,
    beside: GroupedData | None = None,
) -> DataFrame:
    """Apply ``func`` to each group's Arrow table, cogrouped with ``beside`` if given. The caller must bound group size."""
    arrow_schema = _prepare_arrow_schema(groups.session, schema)
    if beside is None:
        return groups.applyInArrow(
            lambda table: pa.table(list(func(table)), schema=arrow_schema), schema
        )
    return groups.cogroup(beside).applyInArrow(
        lambda left, right: pa.table(list(func(left, right)), schema=arrow_schema),
        schema,
    )


def pack_by_destination(destinations: np.ndarray, *arrays: np.ndarray) -> Columns:
    """Pack array elements into one binary row per destination to avoid per-row shuffle overhead."""
    order = np.argsort(destinations, kind="stable")
    starts = find_run_starts(destinations[order])
    spans = list(zip(starts, [*starts[1:], len(order)]))
    packed = [
        [sorted_array[start:end].tobytes() for start, end in spans]
        for sorted_array in (array[order] for array in arrays)
    ]
    return [destinations[order[starts]].astype(np.int32), *packed]


def unpack_arrays(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the packed arrays in a binary column into a single array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def create_output_folder(spark: SparkSession, path: str) -> Location:
    """Create a folder for task output files. Raise ``FileExistsError`` if it exists and is not empty."""
    folder = Location.at(spark, path)
    if folder.names():
        raise FileExistsError(folder.path)
    folder.make_folder()
    return folder


@contextmanager
def published(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` once complete. Every task attempt must write the same bytes."""
    fs, target_path = resolve_filesystem(path)
    temp_path = f"{target_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, target_path)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = find_run_starts((np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES)
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
