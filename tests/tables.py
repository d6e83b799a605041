"""Helpers for building small panel tables in tests. Columns omitted from a row default to null."""

from collections.abc import Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from basketwave.operators.periods import Period
from basketwave.sources.schemas import TABLE_SCHEMAS
from basketwave.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[name].types.items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> None:
    """Write every panel table to the folder as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )


def warehouse(spark: SparkSession, **tables: list[dict]) -> Warehouse:
    """Build an in-memory warehouse. Defaults to a single panel in which a weight of 1 is projected to 1."""
    tables.setdefault("panels", [{"id_panel": 1, "projectc": 1000.0}])
    return Warehouse(spark, lambda name: table(spark, name, tables.get(name, [])))


def weight(hhkey: int, month: date, continuo: float | None = 1.0, **overrides) -> dict:
    """Build a weight row for panel 1 that covers a full month."""
    bounds = {"dt_start": month, "dt_end": Period(month, 1).last_day}
    return {
        "id_panel": 1,
        "hhkey": hhkey,
        **bounds,
        "continuo": continuo,
        "rwbasis": "S1",
        **overrides,
    }


def purchases(*items: dict) -> dict[str, list[dict]]:
    """Build the movement, panel and axis rows for the items. Each item defaults to a value of 10 in shop 1."""
    defaults = {
        "id_shop": 1,
        "article": 1,
        "valuetot": 10.0,
        "volumeto": 500.0,
        "number": 1.0,
        "rwcompen": 1.0,
    }
    position = {"id_panel": 1, "id_axis": 11, "position_number": 1, "autolabel": ""}
    rows = [
        {"id_rec": index, **defaults, **position, **item}
        for index, item in enumerate(items)
    ]
    return {"movements": rows, "movement_panel": rows, "axis_movement": rows}


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
