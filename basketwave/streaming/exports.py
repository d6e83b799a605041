"""Incremental ingestion of export files from a landing directory into one combined table."""

import hashlib
from collections.abc import Iterator, Sequence

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from basketwave.functions.text import quote_identifier
from basketwave.plans.market_exports import EXPORT_COLUMNS, EXPORT_TYPES, read_exports
from basketwave.sources.csv_folder import BOOKKEEPING, FILE
from basketwave.sources.executors import to_arrow_uri
from basketwave.sources.folders import Location
from basketwave.streaming.job import StreamJob


def _make_file_listing_source() -> type[DataSource]:
    """Create a streaming source that emits a directory's file listing whenever it changes.

    The listing includes files that Spark's file source treats as hidden. The process that polls the
    stream cannot import shipped libraries, so these classes are defined locally to be pickled by value.
    """

    class ListingReader(DataSourceStreamReader):
        def __init__(self, folder: str) -> None:
            self._folder = folder

        def initialOffset(self) -> dict:
            return {"listing": ""}

        def latestOffset(self) -> dict:
            return {
                "listing": hashlib.sha256(
                    repr(sorted(self.read(None))).encode()
                ).hexdigest()
            }

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            return [InputPartition(0)]

        def read(self, partition: InputPartition | None) -> Iterator[tuple[str]]:
            filesystem, root = FileSystem.from_uri(self._folder)
            file_names = (
                entry.base_name
                for entry in filesystem.get_file_info(FileSelector(root))
                if entry.is_file
            )
            return ((name,) for name in file_names if not BOOKKEEPING.fullmatch(name))

    class FolderListing(DataSource):
        def schema(self) -> str:
            return f"{FILE} string"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return ListingReader(self.options["path"])

    return FolderListing


class ExportIngestJob(StreamJob):
    """Appends the rows of every CSV file that lands in ``inbox``, tagged with its ``hh_filter``.

    Spark's CSV stream maps columns by position under a single schema, but exports have differing
    columns. The stream therefore emits only file names, and each new file is read using its header.
    The result always includes ``columns``, followed by any extra columns found in the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        columns: Sequence[str] = EXPORT_COLUMNS,
    ) -> None:
        super().__init__(spark, folder)
        self._inbox = Location.at(spark, inbox).path
        self._columns = ["hh_filter", *columns]
        schema = ", ".join(
            f"{quote_identifier(name)} {EXPORT_TYPES.get(name, 'string')}"
            for name in self._columns
        )
        self._files = self._table("files", f"{FILE} string", "'all'")
        self._stack = self._table(
            "stack", f"{schema}, other_columns map<string, string>", "hh_filter"
        )

    def arrivals(self) -> DataFrame:
        """Return the job's input stream of file names, without reading the files."""
        source = _make_file_listing_source()
        self._spark.dataSource.register(source)
        return self._spark.readStream.format(source.name()).load(
            to_arrow_uri(self._inbox)
        )

    def apply(self, batch_df: DataFrame, delivery: str) -> None:
        self._files.append(
            batch_df.join(self._files.read(), FILE, "left_anti"), delivery
        )
        new_files = [name for (name,) in self._files.rows_of(delivery).collect()]
        exports_df = read_exports(
            self._spark, self._inbox, expected=self._columns[1:], files=new_files
        )
        map_entries = (
            (F.lit(name), F.col(quote_identifier(name)).cast("string"))
            for name in exports_df.drop(*self._columns).columns
        )
        extra_columns_map = F.create_map(
            *(expr for entry in map_entries for expr in entry)
        )
        self._stack.append(
            exports_df.withColumn("other_columns", extra_columns_map), delivery
        )

    def result(self) -> DataFrame:
        exports_df = self._stack.read()
        extra_names = sorted(
            name
            for (name,) in exports_df.select(F.explode(F.map_keys("other_columns")))
            .distinct()
            .collect()
        )
        extra_columns = (
            F.col("other_columns")[name]
            .cast(EXPORT_TYPES.get(name, "string"))
            .alias(name)
            for name in extra_names
        )
        return exports_df.select(*map(quote_identifier, self._columns), *extra_columns)
