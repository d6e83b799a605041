"""Access to the panel tables that a job reads."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.sources.schemas import TABLE_SCHEMAS


class Warehouse:
    """Provides panel tables by name, as in ``tables["movements"]``.

    Each table is loaded lazily and validated against its schema, so a job fails fast on a missing
    column and never accesses a table it does not need.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._load = cache(loader)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create a warehouse that reads each table from the file or directory ``<folder>/<name>.parquet``."""
        return cls(spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Warehouse:
        """Create a warehouse from tables or views registered as ``<database>.<name>`` in any Spark catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def replacing(self, **tables: DataFrame) -> Warehouse:
        """Return a warehouse with the given tables overridden, for example by a client's own product axis."""
        unknown_tables = sorted(set(tables) - set(TABLE_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown table(s): {', '.join(unknown_tables)}")
        return Warehouse(
            self.spark,
            lambda name: tables[name] if name in tables else self.as_delivered(name),
        )

    def as_delivered(self, name: str) -> DataFrame:
        """Return the raw table with its original columns and types, skipping schema validation."""
        return self._load(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = TABLE_SCHEMAS[name].conform(
                self._load(name), f"table {name}"
            )
        return self._opened[name]

    def of_panel(self, name: str, panel_id: int | None) -> DataFrame:
        """Return a table filtered to one panel, or unfiltered if ``panel_id`` is ``None``."""
        return (
            self[name]
            if panel_id is None
            else self[name].filter(F.col("id_panel") == panel_id)
        )
