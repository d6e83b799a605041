"""A partitioned Parquet table with exactly-once updates for incremental jobs.

Spark's partition overwrite is not atomic and keeps no commit log, so an interrupted or repeated
merge loses or duplicates rows. Here an update writes its partitions to a new directory under
``data``, then commits a small manifest under ``index``. The manifest records the delivery ID (the
update's idempotency key) and the directories that now make up the table. Until it is committed,
readers and retries see the previous version. Each earlier delivery has a commit marker under ``receipts``.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketwave.functions.text import quote_identifier
from basketwave.sources.folders import Location, create_empty_df, generate_unique_name

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class _Manifest:
    partition: str
    columns: list[str]
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    delivery: str | None = None
    update: str | None = None


class StoredTable:
    """A snapshot of the table at ``path`` taken when it is opened, plus this instance's own updates.

    ``partition_expr`` is a SQL expression over the table's columns; its string value identifies the
    partition. Only one writer may run at a time: concurrent writers are detected only on filesystems
    with atomic rename.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: str
    ) -> None:
        self._spark = spark
        self._root = Location.at(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._index = _Manifest(partition_expr, self._schema.fieldNames())
        if manifest_files := [
            name for name in (self._root / "index").names() if name.endswith(".json")
        ]:
            self._index = _Manifest(
                **json.loads((self._root / "index" / manifest_files[-1]).read_text())
            )
        if self._index.partition != partition_expr:
            raise ValueError(
                f"{path} is partitioned by {self._index.partition}, not by {partition_expr}"
            )
        if self._index.columns != self._schema.fieldNames():
            raise ValueError(
                f"{path} was written with other columns: {', '.join(self._index.columns)}"
            )

    @property
    def partitions(self) -> list[str]:
        """The sorted names of the non-empty partitions."""
        return sorted(self._index.folders)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Later updates do not affect the result."""
        partition_names = (
            self.partitions if partitions is None else sorted(set(map(str, partitions)))
        )
        return self._scan(
            [
                folder
                for name in partition_names
                for folder in self._index.folders.get(name, [])
            ]
        )

    def read_partitioned(self, column: str, data_type: str) -> DataFrame:
        """Read the whole table with the partition value as ``column`` of SQL type ``data_type``, enabling partition pruning."""
        schema = StructType(
            [*self._schema, *StructType.fromDDL(f"{_PARTITION_COLUMN} {data_type}")]
        )
        df = create_empty_df(self._spark, schema)
        if paths := [
            (self._root / folder).path
            for folders in self._index.folders.values()
            for folder in folders
        ]:
            df = (
                self._spark.read.schema(schema)
                .option("basePath", (self._root / "data").path)
                .parquet(*paths)
            )
        return df.selectExpr(
            *map(quote_identifier, self._index.columns),
            f"{_PARTITION_COLUMN} AS {column}",
        )

    def has(self, delivery: str) -> bool:
        """Return whether an update with this delivery ID has been committed."""
        return delivery == self._index.delivery or self._receipt(delivery).exists()

    def rows_of(self, delivery: str) -> DataFrame:
        """Return the rows written by a committed delivery."""
        return self._scan(list(self._written_by(delivery).values()))

    def append(self, df: DataFrame, delivery: str | None = None) -> None:
        """Append ``df``, unless ``delivery`` has already been committed."""
        if delivery is not None and self.has(delivery):
            return
        update_dir = self._write(df)
        folders = self._index.folders
        updated_folders = {
            name: [*folders.get(name, []), folder]
            for name, folder in self._written(update_dir).items()
        }
        self._commit(folders | updated_folders, delivery, update_dir)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[object] = (),
        delivery: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, unless ``delivery`` has already been committed.

        Those listed in ``partitions`` are overwritten even if ``df`` has no rows for them.
        """
        if delivery is not None and self.has(delivery):
            return
        update_dir = self._write(df)
        cleared_partitions = set(map(str, partitions))
        retained_folders = {
            name: folders
            for name, folders in self._index.folders.items()
            if name not in cleared_partitions
        }
        self._commit(
            retained_folders
            | {name: [folder] for name, folder in self._written(update_dir).items()},
            delivery,
            update_dir,
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or orphaned data, for a retention job to delete while no job is running."""
        referenced_folders = {
            folder for folders in self._index.folders.values() for folder in folders
        }
        written_folders = (
            self._written(f"data/{name}").values()
            for name in (self._root / "data").names()
        )
        return [
            (self._root / folder).path
            for folders in written_folders
            for folder in folders
            if folder not in referenced_folders
        ]

    def _receipt(self, delivery: str) -> Location:
        return self._root / "receipts" / f"{quote(delivery, safe='')}.txt"

    def _written_by(self, delivery: str) -> dict[str, str]:
        is_latest = delivery == self._index.delivery
        return self._written(
            self._index.update if is_latest else self._receipt(delivery).read_text()
        )

    def _written(self, update_dir: str) -> dict[str, str]:
        return {
            value: f"{update_dir}/{name}"
            for value, name in (self._root / update_dir)
            .partitions(_PARTITION_COLUMN)
            .items()
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        root = self._root.path
        return self._spark.read.schema(self._schema).parquet(
            *(f"{root}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame) -> str:
        update_dir = f"data/written_by={generate_unique_name('update')}"
        output_df = df.selectExpr(
            *(
                f"CAST({quote_identifier(f.name)} AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
                for f in self._schema
            ),
            f"{self._index.partition} AS {_PARTITION_COLUMN}",
        )
        output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet((self._root / update_dir).path)
        return update_dir

    def _commit(
        self, folders: dict[str, list[str]], delivery: str | None, update_dir: str
    ) -> None:
        previous = self._index
        if delivery is None and folders == previous.folders:
            return
        if (
            previous.delivery is not None
            and not self._receipt(previous.delivery).exists()
        ):
            self._receipt(previous.delivery).publish_text(previous.update)
        manifest = _Manifest(
            previous.partition,
            previous.columns,
            previous.version + 1,
            folders,
            delivery,
            update_dir,
        )
        (self._root / "index" / f"{manifest.version:012d}.json").publish_text(
            json.dumps(asdict(manifest))
        )
        self._index = manifest
