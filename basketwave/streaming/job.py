"""Shared streaming infrastructure: file sources with explicit schemas and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketwave.operators.bloom import BloomFilter
from basketwave.operators.workload import Workload
from basketwave.sources.folders import Location, create_empty_df
from basketwave.sources.schemas import TABLE_SCHEMAS
from basketwave.sources.stored_table import StoredTable

# By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
KEEP_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}


def read_table_stream(
    spark: SparkSession,
    table_name: str,
    inbox: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a panel table's Parquet files from ``inbox`` and its subdirectories."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name].ddl).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.options(**KEEP_OLD_FILES_OPTIONS).parquet(inbox)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one ``folder``.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Every table
    update carries that ID, and tables skip IDs they have already committed, so each batch is applied
    exactly once regardless of where the job was interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _table(self, name: str, schema: str, partition_expr: str) -> StoredTable:
        return StoredTable(
            self._spark, f"{self._folder}/{name}", schema, partition_expr
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, delivery: str) -> None:
        """Process one micro-batch idempotently: replaying an applied ``delivery`` has no effect."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering at an interval such as '10 minutes', or running until caught up if none is given."""
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()


class _MicroBatchTable:
    """A Parquet table with one atomically committed ``batch=<batch_id>`` partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._root = Location.at(spark, path)
        self._schema = f"{schema}, batch bigint"

    def has(self, batch_id: int) -> bool:
        return (self._root / f"batch={batch_id}").exists()

    def add(self, df: DataFrame, batch_id: int) -> None:
        with self._root.staging() as staging_dir:
            df.write.parquet((staging_dir / "rows").path)
            (staging_dir / "rows").move_to(self._root / f"batch={batch_id}")

    def read(self) -> DataFrame:
        if not self._root.exists():
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._root.path)


def _parse_batch_id(delivery: str) -> int:
    return int(delivery.removeprefix("batch-"))


class UpsertJob(StreamJob):
    """A job in which each batch upserts rows for only the affected ``KEYS``.

    The rows are stored as plain Parquet under ``changes/batch=<batch_id>``, which other jobs can
    consume as a change feed. A key's current rows are those from its latest batch.
    """

    KEYS: list[str]
    SCHEMA: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._changes = _MicroBatchTable(spark, f"{folder}/changes", self.SCHEMA)

    def changes(self) -> DataFrame:
        """Return the full change feed, with each row's batch ID in the ``batch`` column."""
        return self._changes.read()

    def result(self) -> DataFrame:
        changes_df = self.changes()
        recency_rank = F.rank().over(
            Window.partitionBy(*self.KEYS).orderBy(F.desc("batch"))
        )
        partitioned_df = Workload.of(changes_df).spread(changes_df, *self.KEYS)
        return (
            partitioned_df.withColumn("age", recency_rank)
            .filter("age = 1")
            .drop("age", "batch")
        )


class StatefulJob(UpsertJob):
    """A job that uses Spark's state store without a watermark, so late rows are never dropped."""

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Build the stateful query, which emits all rows for each key affected by a batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return super().start(self.updates(stream_df), trigger_interval)

    def apply(self, batch_df: DataFrame, delivery: str) -> None:
        """Write one batch of :meth:`updates` to the change feed."""
        if self._changes.has(_parse_batch_id(delivery)):
            # A replayed batch must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._changes.add(batch_df, _parse_batch_id(delivery))


class HistoryJob(UpsertJob):
    """A job that must retain the full purchase history, which is too large for a state store.

    Each batch appends its :meth:`entries` to a Parquet table under ``history``. A regular Spark batch
    job then recomputes the affected keys from all their entries.
    """

    ENTRY_SCHEMA: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._history = _MicroBatchTable(spark, f"{folder}/history", self.ENTRY_SCHEMA)

    @abstractmethod
    def entries(self, batch_df: DataFrame) -> DataFrame:
        """Extract a batch's history entries in ``ENTRY_SCHEMA``, which includes the ``KEYS``."""

    @abstractmethod
    def updates(self, entries_df: DataFrame, workload: Workload) -> DataFrame:
        """Recompute each key's rows from all its entries. A row's ``batch`` is the latest batch that changed its key."""

    def apply(self, batch_df: DataFrame, delivery: str) -> None:
        batch_id = _parse_batch_id(delivery)
        if self._changes.has(0) and not self._history.has(0):
            raise ValueError(
                f"{self._folder} has results but not their history; use a new folder"
            )
        if not self._history.has(batch_id):
            self._history.add(self.entries(batch_df), batch_id)
        if not self._changes.has(batch_id):
            updates_df = self.updates(*self._touched(batch_id))
            self._changes.add(
                updates_df.filter(F.col("batch") == batch_id).drop("batch"), batch_id
            )

    def _touched(self, batch_id: int) -> tuple[DataFrame, Workload]:
        """Return all history entries for a batch's keys, along with their workload.

        A Bloom filter drops other keys during the scan, so a few false positives may remain.
        """
        history_df = self._history.read()
        new_df = history_df.filter(F.col("batch") == batch_id)
        previous_df = history_df.filter(F.col("batch") < batch_id)
        if not batch_id:
            return new_df, Workload.of(new_df)
        if "movedate" in self.KEYS:
            min_date, max_date = new_df.agg(
                F.min("movedate"), F.max("movedate")
            ).first()
            previous_df = previous_df.filter(
                F.col("movedate").between(min_date, max_date) | F.isnull("movedate")
            )
        entries_df = new_df.union(BloomFilter.of(new_df, self.KEYS).sift(previous_df))
        return entries_df, Workload.of(entries_df)
