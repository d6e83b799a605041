"""Market overview report by product group."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import percent
from basketwave.operators.periods import Calendar
from basketwave.operators.weights import PANEL_PERIOD_KEYS
from basketwave.plans.kpi_run import market_kpis
from basketwave.sources.warehouse import Warehouse


def build_group_overview(
    tables: Warehouse,
    calendar: Calendar,
    *,
    panel: int | None,
    packing_codes: Iterable[int],
    group_names: DataFrame | None = None,
) -> DataFrame:
    """Compute each product group's KPIs and ``value_share`` of all groups per period, in one pass over the purchases.

    Each group is treated as a separate market, so a trip that spans several groups counts once in each. If a
    ``group_names`` lookup (``id_pg``, ``product_group``) is given, the catalogue only needs the group codes.
    """
    market_kwargs = {"packing_codes": packing_codes, "group_names": group_names}
    group_kpis = market_kpis(
        tables, calendar, panel=panel, by_group=True, **market_kwargs
    ).table
    return group_kpis.withColumn(
        "value_share",
        percent("value", F.sum("value").over(Window.partitionBy(*PANEL_PERIOD_KEYS))),
    )
