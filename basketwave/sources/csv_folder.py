"""Read and write folders of CSV files with headers, for exchange with clients and other tools.

All regular files are read except Hadoop metadata files, and subfolders are ignored. Spark's built-in
reader skips names that start with '_' or '.' and resolves columns by position, so tasks stream the
files through Arrow instead, using each file's own header. Quoted fields may contain line breaks.
Large files are split at record boundaries and small files are combined, so that each task reads
roughly the same number of bytes, up to ``spark.sql.files.maxPartitionBytes``.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwave.functions.text import quote_identifier
from basketwave.sources import csv_splits
from basketwave.sources.csv_splits import FileSplit
from basketwave.sources.executors import resolve_filesystem, ship_library
from basketwave.sources.folders import Location, save

FILE = "source_file"

# Key columns come first in reports, so output files are sorted by their leading columns.
_SORTED_COLUMNS = 3

# Escape quotes inside quoted fields by doubling them, as spreadsheets do.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Minimum input size that justifies the overhead of launching a task.
_LEAST_TASK_BYTES = 1 << 22
# Read the headers of up to this many files on the driver to avoid launching a job.
_FEW_FILES = 100

_PROBE = "name string, start long, header array<string>, outcomes array<struct<first_record long, inside boolean>>"

# Hadoop success markers, checksum files and in-progress uploads.
BOOKKEEPING = re.compile(r"_SUCCESS|\..*\.crc|.*\._COPYING_")


class CsvFiles:
    """Split-based reader for all data files in a folder, or only those listed in ``named``.

    A single job reads the headers and probes files that are too large for one task. If there are only
    a few files and none need splitting, the driver reads the headers instead. ``layouts`` holds each
    distinct header, keyed by the first file that uses it. ``pieces`` holds the record-aligned splits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, named: Iterable[str] | None = None
    ) -> None:
        location = Location.at(spark, folder)
        sizes = (
            location.file_sizes()
            if named is None
            else {name: (location / name).size() for name in named}
        )
        self._spark, self._folder = spark, location.path
        self._sizes = {
            name: size
            for name, size in sizes.items()
            if not BOOKKEEPING.fullmatch(name)
        }
        parallelism = spark.sparkContext.defaultParallelism
        max_bytes = spark._jconf.filesMaxPartitionBytes()
        self._task_bytes = csv_splits.compute_bytes_per_task(
            self._sizes.values(), parallelism, _LEAST_TASK_BYTES, max_bytes
        )

        ship_library(spark)
        unaligned_splits = [
            split
            for file in self._sizes.items()
            for split in csv_splits.split_file(*file, self._task_bytes)
        ]
        first_file_by_header = {}
        probes = defaultdict(list)
        for name, _, header, outcomes in sorted(self._probed(unaligned_splits)):
            if header is not None:
                first_file_by_header.setdefault(tuple(header), name)
            if outcomes is not None:
                probes[name].append(outcomes)
        self.layouts = {
            name: list(header) for header, name in first_file_by_header.items()
        }
        self.pieces = [
            split
            for name, size in self._sizes.items()
            for split in csv_splits.align_splits_to_records(name, size, probes[name])
        ]

    def read(
        self, types: Mapping[str, str], column_mapping: Mapping[str, str]
    ) -> DataFrame:
        """Read all records with the schema in ``types``; ``column_mapping`` maps header names to output columns."""
        columns = {FILE: "string", **types}
        schema = StructType.fromDDL(
            ", ".join(
                f"{quote_identifier(name)} {data_type}"
                for name, data_type in columns.items()
            )
        )
        arrow_schema = to_arrow_schema(schema)
        return self._map(
            self.pieces,
            lambda folder, splits: _read_splits(
                folder, splits, arrow_schema, column_mapping
            ),
            schema,
        )

    def _probed(self, stretches: list[FileSplit]) -> list[tuple]:
        if len(stretches) > _FEW_FILES or any(split.start for split in stretches):
            return self._map(stretches, _probe, _PROBE).collect()
        batches = _probe(self._folder, dict.fromkeys(sorted(stretches), True))
        return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]

    def _map(
        self, splits: list[FileSplit], func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Assign splits to tasks by size and call ``func(folder, {split: is_whole_file})`` in each task."""
        folder = self._folder
        assignments = list(csv_splits.assign_splits_to_tasks(splits, self._task_bytes))
        rows = [
            {"task": task, **split._asdict(), "size": self._sizes[split.name]}
            for task, split in assignments
        ]
        columns = {
            "task": pa.int32(),
            "name": pa.string(),
            **dict.fromkeys(("start", "end", "size"), pa.int64()),
        }

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_splits = sorted(
                tuple(row.values()) for batch in batches for row in batch.to_pylist()
            )
            return func(
                folder,
                {
                    FileSplit(name, start, end): end - start == size
                    for _, name, start, end, size in task_splits
                },
            )

        splits_df = self._spark.createDataFrame(
            pa.Table.from_pylist(rows, pa.schema(columns))
        )
        return splits_df.repartitionById(
            assignments[-1][0] + 1 if assignments else 1, "task"
        ).mapInArrow(process_partition, schema)


@contextmanager
def _opened(
    folder: str, name: str
) -> Iterator[tuple[list[str], int, io.BufferedReader]]:
    """Open a file and yield its header (empty if missing), the header's end byte offset and the remaining stream."""
    filesystem, root = resolve_filesystem(folder)
    line_lengths = []

    def decode_line(line: bytes) -> str:
        line_lengths.append(len(line))
        return line.decode("utf-8-sig")

    with io.BufferedReader(filesystem.open_input_stream(f"{root}/{name}")) as stream:
        try:
            records = csv.reader(map(decode_line, stream))
            header = next(
                (
                    fields
                    for fields in records
                    if len(fields) > 1 or "".join(fields).strip()
                ),
                [],
            )
            yield [column or f"_c{index}" for index, column in enumerate(header)], sum(
                line_lengths
            ), stream
        except (ValueError, csv.Error) as error:
            raise ValueError(f"{name} is malformed: {error}") from error


def _open_seekable(folder: str, name: str) -> pa.NativeFile:
    filesystem, root = resolve_filesystem(folder)
    return filesystem.open_input_file(f"{root}/{name}")


def _probe(
    folder: str, stretches: Mapping[FileSplit, bool]
) -> Iterator[pa.RecordBatch]:
    """Yield a row for each split that has a header new to this task or covers only part of a file."""
    outcome_type = pa.struct({"first_record": pa.int64(), "inside": pa.bool_()})
    schema = pa.schema(
        {
            "name": pa.string(),
            "start": pa.int64(),
            "header": pa.list_(pa.string()),
            "outcomes": pa.list_(outcome_type),
        }
    )
    seen_headers = set()
    for split, is_whole_file in stretches.items():
        result = {}
        if split.start == 0:
            with _opened(folder, split.name) as (header, _, _):
                if tuple(header) not in seen_headers:
                    result["header"] = header
                seen_headers.add(tuple(header))
        if not is_whole_file:
            with io.BufferedReader(_open_seekable(folder, split.name)) as file:
                result["outcomes"] = list(
                    map(tuple, csv_splits.probe_split(file, split))
                )
        if result:
            yield pa.RecordBatch.from_pylist([split._asdict() | result], schema)


def _read_splits(
    folder: str,
    splits: Mapping[FileSplit, bool],
    arrow_schema: pa.Schema,
    column_mapping: Mapping[str, str],
) -> Iterator[pa.RecordBatch]:
    parse_options = arrow_csv.ParseOptions(newlines_in_values=True)
    convert_options = arrow_csv.ConvertOptions(
        column_types=arrow_schema,
        null_values=[""],
        strings_can_be_null=True,
        include_columns=arrow_schema.names,
        include_missing_columns=True,
    )

    def parse_records(
        name: str, header: list[str], records: io.IOBase
    ) -> Iterator[pa.RecordBatch]:
        read_options = arrow_csv.ReadOptions(
            column_names=[column_mapping[column] for column in header],
            use_threads=False,
        )
        for batch in arrow_csv.open_csv(
            records, read_options, parse_options, convert_options
        ):
            yield pa.record_batch(
                [pa.repeat(name, len(batch)), *batch.columns[1:]], schema=arrow_schema
            )

    for (name, start, end), is_whole_file in splits.items():
        with _opened(folder, name) as (header, header_end, stream):
            if is_whole_file and stream.peek(1):
                yield from parse_records(name, header, stream)
            elif not is_whole_file and (start := max(start, header_end)) < end:
                with _open_seekable(folder, name) as file:
                    yield from parse_records(
                        name, header, file.get_stream(start, end - start)
                    )


def union_csv_by_name(
    spark: SparkSession,
    folder: str,
    types: Mapping[str, str],
    *,
    files: Iterable[str] | None = None,
) -> DataFrame:
    """Read all CSV files in the folder, or only ``files``, and union them by column name.

    ``source_file`` holds each record's file name. Missing columns and empty fields are null, and
    columns not listed in ``types`` are read as strings. Malformed records raise an error.
    """
    csv_files = CsvFiles(spark, folder, files)
    # Match column names case-insensitively, as Spark does.
    canonical_names, column_mapping = {name.lower(): name for name in types}, {}
    for file, header in csv_files.layouts.items():
        if len({FILE, *map(str.lower, header)}) <= len(header):
            raise ValueError(f"{file} has a column twice, or one named {FILE}")
        column_mapping |= {
            column: canonical_names.setdefault(column.lower(), column)
            for column in header
        }
    return csv_files.read(
        {name: types.get(name, "string") for name in column_mapping.values()},
        column_mapping,
    )


def load_household_lists(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load single-column household lists into the table ``output`` (``hh``, ``file``), ignoring header names."""
    csv_files = CsvFiles(spark, folder)
    if multi_column_files := [
        name for name, header in csv_files.layouts.items() if len(header) > 1
    ]:
        raise ValueError(
            f"a household list has one column, but some have more, such as {', '.join(multi_column_files)}"
        )
    households = csv_files.read(
        {"hh": "bigint"},
        {column: "hh" for header in csv_files.layouts.values() for column in header},
    )
    return save(households.select("hh", F.col(FILE).alias("file")), output)


def write_csv_by_source_file(
    df: DataFrame, folder: str, expected: Iterable[str] = ()
) -> list[str]:
    """Write one CSV file per ``source_file`` value and return the names of the files created.

    Files in ``expected`` that have no rows contain only the header. Each file is published atomically,
    and existing files are not overwritten. A single task writes each file, so this is intended for
    human-readable reports and lists, not bulk data.
    """
    spark = df.sparkSession
    target = Location.at(spark, folder)
    columns = df.drop(FILE).columns
    sort_columns = [quote_identifier(name) for name in columns[:_SORTED_COLUMNS]]
    with target.staging() as staging:
        partitioned_df = df.repartition(
            spark.sparkContext.defaultParallelism, FILE
        ).sortWithinPartitions(FILE, *sort_columns)
        partitioned_df.write.partitionBy(FILE).options(
            **_DIALECT, maxRecordsPerFile=0
        ).csv(staging.path)
        staged_files = {}
        for name, partition in staging.partitions(FILE).items():
            (part_file,) = (staging / partition).names()
            staged_files[name] = staging / partition / part_file
        for name in set(expected) - set(staged_files):
            staged_files[name] = staging / name
            staged_files[name].write_text(_format_header(columns))

        new_files = sorted(set(staged_files) - set(target.names()))
        for name in new_files:
            staged_files[name].move_to(target / name)
    return new_files


def _format_header(columns: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()
