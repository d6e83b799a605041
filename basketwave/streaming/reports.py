"""Streaming jobs that incrementally update projected totals and full KPI reports from movements."""

from datetime import date

from pyspark.sql import DataFrame

from basketwave.functions.arithmetic import sums
from basketwave.operators.arrivals import MovementBatch
from basketwave.operators.axes import AXIS_KEYS
from basketwave.operators.kpi import MEASURES
from basketwave.operators.periods import Calendar
from basketwave.operators.purchases import TRIP_KEYS, find_hot_months
from basketwave.operators.rollup import TRIP_MEASURES
from basketwave.plans.kpi_run import compute_kpis_from_trips, aggregate_position_trips
from basketwave.plans.monthly_tables import MonthlyTotals
from basketwave.sources.warehouse import Warehouse
from basketwave.streaming.job import StreamJob


class MonthlyVolumes(StreamJob):
    """Projected value and volumes per month and position; late-arriving purchases count in their event month."""

    def __init__(self, tables: Warehouse, folder: str, panel: int) -> None:
        super().__init__(tables.spark, folder)
        self._totals = MonthlyTotals(tables, f"{folder}/totals", panel)

    def apply(self, batch_df: DataFrame, delivery_id: str) -> None:
        self._totals.merge(batch_df, delivery_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class QuarterlyKpis(StreamJob):
    """One KPI report per calendar quarter, recomputed whenever a micro-batch has rows for that quarter.

    Buyer counts and their correction are not additive across batches, but partial trip aggregates are.
    The partial aggregates are persisted, so each purchase is joined with its axis and panel rows only once.
    """

    def __init__(self, tables: Warehouse, folder: str, panel: int) -> None:
        super().__init__(tables.spark, folder)
        self._tables = tables
        self._panel = panel
        position_ddl = "id_axis bigint, position_number bigint, autolabel string"
        self._trip_parts = self._table(
            "trip_parts",
            f"hhkey bigint, movedate date, id_shop bigint, {position_ddl}, {_double_columns_ddl(TRIP_MEASURES)}",
            "add_months(trunc(movedate, 'quarter'), 2)",
        )
        self.reports = self._table(
            "reports",
            f"month_end date, {position_ddl}, {_double_columns_ddl(MEASURES)}",
            "month_end",
        )

    def apply(self, batch_df: DataFrame, delivery_id: str) -> None:
        movement_batch = MovementBatch.of(batch_df)
        month_ends = {
            date(month.year, (month.month + 2) // 3 * 3, 1)
            for month in movement_batch.months
        }
        if not month_ends:
            return
        quarters = Calendar.rolling(month_ends, [3])
        new_partials_df = aggregate_position_trips(
            movement_batch.within(self._tables),
            quarters,
            find_hot_months(batch_df),
            panel=self._panel,
        )
        self._trip_parts.append(new_partials_df, delivery_id)

        partials_df = self._trip_parts.read(month_ends)
        trips_df = partials_df.groupBy(*TRIP_KEYS, *AXIS_KEYS).agg(
            *sums(*TRIP_MEASURES)
        )
        kpi_run = compute_kpis_from_trips(
            self._tables,
            trips_df,
            AXIS_KEYS,
            quarters,
            find_hot_months(partials_df),
            panel=self._panel,
        )
        self.reports.replace(kpi_run.table, month_ends, delivery_id)

    def result(self) -> DataFrame:
        return self.reports.read()


def _double_columns_ddl(columns: list[str]) -> str:
    return ", ".join(f"{column} double" for column in columns)
