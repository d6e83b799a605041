"""Stored monthly aggregates, updated incrementally by month or by delivery."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.operators.arrivals import MovementBatch
from basketwave.operators.axes import AXIS_KEYS, POSITION_KEYS
from basketwave.operators.households import HouseholdSegmentation
from basketwave.operators.lines import build_projected_lines
from basketwave.operators.periods import Calendar
from basketwave.operators.purchases import find_hot_months
from basketwave.operators.rollup import household_months, apply_trip_weights
from basketwave.operators.weights import (
    HOUSEHOLD_MONTH_KEYS,
    get_purchase_date_range,
    compute_weight_coverage,
)
from basketwave.operators.workload import Workload
from basketwave.plans.kpi_run import (
    KpiRun,
    compute_kpis_from_months,
    aggregate_position_trips,
    product_axis,
)
from basketwave.sources.stored_table import StoredTable
from basketwave.sources.warehouse import Warehouse


class HouseholdMonths:
    """Weighted purchases aggregated by household, month and product position.

    Purchases are read once, when their month is refreshed. KPIs for any period or household
    segment are then computed from only this table and the weights.
    """

    _SCHEMA = """month_start date, id_axis bigint, position_number bigint, autolabel string, hhkey bigint,
        value double, volume_gl double, volume_su double, volume_pack double, trips_raw bigint, trips_fullmass double,
        id_panel bigint, opened date, opened_before date"""

    def __init__(self, tables: Warehouse, path: str, panel: int) -> None:
        self._tables = tables
        self._panel = panel
        self.table = StoredTable(tables.spark, path, self._SCHEMA, "month_start")

    def refresh(self, months: Iterable[date] | None = None) -> None:
        """Recompute the given month partitions (all by default), leaving the others untouched."""
        calendar = (
            Calendar.every(1) if months is None else Calendar.rolling(months, [1])
        )
        weights = calendar.overlapping(
            self._tables.of_panel("weights_monthly", self._panel), "dt_start", "dt_end"
        )
        movements = calendar.clip(self._tables["movements"], "movedate")
        weight_coverage = compute_weight_coverage(
            weights,
            self._tables["panels"],
            get_purchase_date_range(movements),
            Workload.of(weights),
        )
        hot_months = find_hot_months(movements)
        workload = Workload.of(product_axis(self._tables, calendar))
        trips = aggregate_position_trips(
            self._tables, calendar, hot_months, panel=self._panel, workload=workload
        )
        trips = apply_trip_weights(
            trips, _consolidate_monthly_coverage(weight_coverage), hot_months, workload
        )
        target_partitions = [
            period.month_end for period in calendar.listed
        ] or self.table.partitions
        self.table.replace(household_months(trips, AXIS_KEYS), target_partitions)

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Return one row per month, position and household, across all its weights. Measures are additive over months."""
        totals = self.table.read(months).filter("opened_before IS NULL")
        return totals.drop("volume_su", "id_panel", "opened", "opened_before")

    def kpis(
        self,
        calendar: Calendar,
        segmentation: HouseholdSegmentation | None = None,
        repeat_rate: bool = False,
    ) -> KpiRun:
        """Compute the KPIs of :func:`~basketwave.plans.kpi_run.position_kpis` for periods whose months are stored."""
        monthly_df = calendar.clip(self.table.read(), "month_start")
        run_kwargs = {
            "panel": self._panel,
            "cut": segmentation,
            "repeat_rate": repeat_rate,
            "workload": Workload.of(monthly_df),
        }
        return compute_kpis_from_months(
            self._tables, monthly_df, AXIS_KEYS, calendar, **run_kwargs
        )


def _consolidate_monthly_coverage(weight_coverage: DataFrame) -> DataFrame:
    """Set ``opened`` to the household month's earliest value on rows where ``opened_before`` is null.

    These rows then roll up into a single row. Additional rows remain only where a weight carries over
    from an earlier month; they are used by periods that start too late to include that weight.
    """
    return (
        weight_coverage.withColumn(
            "first_opened",
            F.min("opened").over(Window.partitionBy(*HOUSEHOLD_MONTH_KEYS)),
        )
        .withColumn("is_total", F.expr("explode(array(true, false))"))
        .filter("if(is_total, opened_before IS NULL, opened > first_opened)")
        .withColumn("opened", F.expr("if(is_total, first_opened, opened)"))
        .withColumn(
            "opened_before",
            F.expr("if(is_total, NULL, coalesce(opened_before, first_opened))"),
        )
    )


class MonthlyTotals:
    """Projected value and volumes per month and product position, built incrementally from purchase deliveries.

    A purchase with no matching panel row is included in the line count but contributes no amounts.
    """

    _KEYS = ("month_start", *POSITION_KEYS)
    _SCHEMA = """month_start date, id_axis bigint, position_number bigint,
        n_lines bigint, value double, volume_gl double, volume_pack double,
        changed_by string, lines_before bigint, value_before double"""

    def __init__(self, tables: Warehouse, path: str, panel: int) -> None:
        self._tables = tables
        self._panel = panel
        self.table = StoredTable(tables.spark, path, self._SCHEMA, "month_start")

    def merge(self, movements: DataFrame, delivery_id: str) -> None:
        """Add a delivery's purchases, including late-arriving ones, to the totals for their purchase months.

        Only partitions with new lines are rewritten. Merging the same ``delivery_id`` again is a no-op.
        """
        if self.table.has(delivery_id):
            return
        batch = MovementBatch.of(movements)
        if not batch.size:
            return
        weights = batch.calendar.overlapping(
            self._tables["weights_monthly"], "dt_start", "dt_end"
        )
        tables = batch.within(self._tables).replacing(
            weights_monthly=batch.sharing(weights, ["hhkey"])
        )
        measures = {
            "n_lines": "bigint(n_lines)",
            "value": "valuetot * factor",
            "volume_gl": "volumeto * factor",
            "volume_pack": "number * factor",
        }
        batch_totals = (
            build_projected_lines(
                tables, self._panel, uncompensated=True, days=batch.days, sift=False
            )
            .groupBy(*self._KEYS)
            .agg(
                *(
                    F.expr(f"sum({expr}) AS added_{name}")
                    for name, expr in measures.items()
                )
            )
        )
        is_changed = F.isnotnull("added_n_lines")
        merged_cols = {
            **{
                name: F.expr(f"coalesce({name} + added_{name}, {name}, added_{name})")
                for name in measures
            },
            "changed_by": F.when(is_changed, delivery_id).otherwise(
                F.col("changed_by")
            ),
            "lines_before": F.when(is_changed, F.col("n_lines")).otherwise(
                F.col("lines_before")
            ),
            "value_before": F.when(is_changed, F.col("value")).otherwise(
                F.col("value_before")
            ),
        }
        changed_months = (
            self.table.read(batch.months)
            .join(batch_totals, list(self._KEYS), "full")
            .withColumn(
                "month_changed",
                F.bool_or(is_changed).over(Window.partitionBy("month_start")),
            )
            .filter("month_changed")
        )
        self.table.replace(
            changed_months.withColumns(merged_cols), delivery=delivery_id
        )

    def read(self) -> DataFrame:
        """Return the current totals. A sum is null if the amount was null on every line."""
        return self.table.read().drop("changed_by", "lines_before", "value_before")

    def restatements(self, delivery_id: str) -> DataFrame:
        """Classify each row as 'new', 'restated' or 'kept' by the latest ``delivery_id``. Null totals count as 0."""
        is_unchanged = F.col("changed_by") != delivery_id
        is_restated = F.isnotnull("lines_before")
        return self.table.read().select(
            *self._KEYS,
            "n_lines",
            F.zeroifnull("value").alias("value"),
            F.when(is_unchanged, F.zeroifnull("value"))
            .when(is_restated, F.zeroifnull("value_before"))
            .alias("value_before"),
            F.when(is_unchanged, "kept")
            .when(is_restated, "restated")
            .otherwise("new")
            .alias("change_kind"),
        )
