"""Store the panel's dated tables partitioned by calendar month, so a run reads only the months it reports on."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.operators.periods import Calendar
from basketwave.operators.purchases import PURCHASE_KEYS
from basketwave.sources.folders import Location
from basketwave.sources.schemas import (
    TABLE_SCHEMAS,
    month_partition_column,
    require_columns,
)
from basketwave.sources.stored_table import StoredTable
from basketwave.sources.warehouse import Warehouse


class _ControlTotalSpec(NamedTuple):
    """A table's control total definition: the ``keys`` for the distinct count and the ``amount`` to sum."""

    keys: list[str]
    amount: str = "double(NULL)"


_CONTROL_TOTAL_SPECS = {
    "movements": _ControlTotalSpec(PURCHASE_KEYS, "valuetot"),
    "movement_panel": _ControlTotalSpec(PURCHASE_KEYS, "rwcompen"),
    "axis_movement": _ControlTotalSpec(PURCHASE_KEYS),
    "weights_monthly": _ControlTotalSpec(["hhkey"], "continuo"),
    "weights_continuous": _ControlTotalSpec(["hhkey"], "continuo"),
    "households": _ControlTotalSpec(["hhkey"]),
    "axis_household": _ControlTotalSpec(["hhkey"]),
}
DATED_TABLES = tuple(_CONTROL_TOTAL_SPECS)


class MonthStore:
    """Month-partitioned storage for the tables that grow over time. Weights are partitioned by start month.

    Rows and columns are stored as delivered, including duplicates and nulls. Each table is committed
    atomically, one at a time, so an interrupted load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location.at(spark, path)

    def load(
        self,
        delivery: Warehouse,
        months: Iterable[date] | None = None,
        names: Iterable[str] = DATED_TABLES,
    ) -> None:
        """Overwrite the month partitions present in the delivery, leaving the others untouched.

        If ``months`` (month start dates) is given, exactly those are overwritten, even if they have no new rows.
        Nothing is written if any table lacks a required column or does not match its stored schema.
        """
        months = None if months is None else list(months)
        validated_tables = [
            (name, self._checked(name, delivery.as_delivered(name))) for name in names
        ]
        for name, df in validated_tables:
            if not self._columns(name).exists():
                self._columns(name).publish_text(df.schema.toNullable().toDDL())
            filtered_df = (
                df
                if months is None
                else Calendar.rolling(months, [1]).clip(
                    df, TABLE_SCHEMAS[name].dated_by
                )
            )
            self.table(name).replace(filtered_df, months or ())

    def table(self, name: str) -> StoredTable:
        """Return the named stored table, partitioned by month."""
        if not self._columns(name).exists():
            raise FileNotFoundError(
                f"table {name} has not been loaded into {self._root.path}"
            )
        partition_expr = f"trunc({TABLE_SCHEMAS[name].dated_by}, 'month')"
        return StoredTable(
            self._spark,
            (self._root / name).path,
            self._columns(name).read_text(),
            partition_expr,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its :func:`~basketwave.sources.schemas.month_partition_column` for partition pruning."""
        return self.table(name).read_partitioned(
            month_partition_column(TABLE_SCHEMAS[name].dated_by), "date"
        )

    def tables(self, fallback: Warehouse) -> Warehouse:
        """Return a warehouse that reads dated tables from this store and catalogues from ``fallback``."""
        return Warehouse(
            self._spark,
            lambda name: self.read(name) if name in DATED_TABLES else fallback[name],
        )

    def control_sheet(
        self, months: Iterable[date] | None = None, names: Iterable[str] = DATED_TABLES
    ) -> DataFrame:
        """Compute control totals per stored table and non-empty month, to reconcile with the supplier's totals.

        ``n_keys`` counts distinct purchases, or distinct households for tables without purchases. ``control_sum``
        sums the purchase value, compensation or weight, and is null where there is no such amount.
        """
        calendar = (
            Calendar.every(1) if months is None else Calendar.rolling(months, [1])
        )
        return reduce(
            DataFrame.unionByName, (self._controls(name, calendar) for name in names)
        )

    def _controls(self, name: str, calendar: Calendar) -> DataFrame:
        date_col, (keys, amount_expr) = (
            TABLE_SCHEMAS[name].dated_by,
            _CONTROL_TOTAL_SPECS[name],
        )
        totals_by_key = (
            calendar.clip(self.read(name), date_col)
            .groupBy(
                F.col(month_partition_column(date_col)).alias("month_start"), *keys
            )
            .agg(
                F.count("*").alias("rows"),
                F.expr(f"double(sum({amount_expr})) AS amount"),
            )
        )
        agg_exprs = (
            F.sum("rows").alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.sum("amount").alias("control_sum"),
        )
        return (
            totals_by_key.groupBy("month_start")
            .agg(*agg_exprs)
            .select(F.lit(name).alias("table_name"), "*")
        )

    def _checked(self, name: str, df: DataFrame) -> DataFrame:
        date_col = TABLE_SCHEMAS[name].dated_by
        require_columns(df, TABLE_SCHEMAS[name].required, f"table {name}")
        df = df.drop(month_partition_column(date_col)).withColumn(
            date_col, F.col(date_col).cast("date")
        )
        if self._columns(name).exists() and (
            schema_diff := set(df.dtypes) ^ set(self.table(name).read([]).dtypes)
        ):
            raise ValueError(
                f"table {name} differs from the stored one in {', '.join(sorted(dict(schema_diff)))}"
            )
        return df

    def _columns(self, name: str) -> Location:
        return self._root / name / "columns.txt"
