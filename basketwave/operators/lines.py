"""Projected purchase lines for additive measures, which need no reporting period.

A line is a purchase joined to one product position, one panel row and one household weight valid on the
purchase date. Purchases missing any of these are dropped, though those without a panel row can optionally be kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwave.functions.dates import month_of
from basketwave.operators.axes import (
    POSITION_KEYS,
    prefilter_by_axis,
    join_product_axis,
)
from basketwave.operators.purchases import (
    PURCHASE_KEYS,
    join_compensation,
    find_hot_months,
)
from basketwave.operators.weights import (
    DateRange,
    get_purchase_date_range,
    aggregate_weight_spans,
)
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload
from basketwave.sources.warehouse import Warehouse


def build_projected_lines(
    warehouse: Warehouse,
    panel_id: int,
    *,
    uncompensated: bool = False,
    days: DateRange | None = None,
    sift: bool = True,
) -> DataFrame:
    """Build the panel's lines, aggregated to one row per purchase, position and weight span.

    ``n_lines`` is the line count and ``factor`` is the sum of their projection factors, so an amount
    times ``factor`` is its projected total. ``positive_factor`` sums only the positive factors.
    With ``uncompensated``, purchases without a panel row are kept with a null factor.
    Passing the purchase date range as ``days`` avoids a scan. ``sift`` prefilters most purchases with no
    axis match before the first shuffle; for a small delivery this is not worth the two extra axis scans.
    """
    prefiltered = (
        prefilter_by_axis(warehouse, warehouse["axis_movement"]) if sift else warehouse
    )
    workload = Workload.of(warehouse["axis_movement"]) if sift else UNKNOWN_WORKLOAD
    purchases = join_compensation(
        prefiltered["movements"],
        prefiltered.of_panel("movement_panel", panel_id),
        workload=workload,
    )
    days = days or get_purchase_date_range(warehouse["movements"])
    weight_spans = aggregate_weight_spans(
        warehouse.of_panel("weights_monthly", panel_id), warehouse["panels"], days
    )
    if not uncompensated:
        purchases = purchases.filter("panel_rows > 0")
    with_position = join_product_axis(
        purchases, warehouse["axis_movement"], POSITION_KEYS, workload
    )
    with_month = with_position.withColumn("month_start", month_of("movedate"))
    lines = find_hot_months(warehouse["movements"]).join(
        with_month, weight_spans, PURCHASE_KEYS, using=workload.join
    )
    return lines.filter("movedate BETWEEN dt_start AND dt_end").selectExpr(
        *POSITION_KEYS,
        "month_start",
        "hhkey",
        "article",
        "id_shop",
        "valuetot",
        "volumeto",
        "number",
        "copies * greatest(panel_rows, 1) * weight_rows AS n_lines",
        "copies * compensation * weight AS factor",
        "copies * (compensation * weight + absolute_compensation * absolute_weight) / 2 AS positive_factor",
    )


def projected(amount: str) -> Column:
    """Return an aggregate expression for the projected total of ``amount`` over lines, defaulting to 0."""
    return F.expr(f"coalesce(sum({amount} * factor), 0)")
