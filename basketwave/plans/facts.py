"""Item-level weighted purchase facts underlying the KPIs, for drill-down and export.

``fullmasw`` is the household's weight on the purchase date; purchases without one are not part of the
panel. Purchases without a panel row are kept with a null ``rwcompen``. Multiplying an amount by ``factor``
projects it to the whole population, in thousands. Duplicate input rows produce duplicate fact rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.functions.dates import month_of
from basketwave.operators.articles import (
    ARTICLE_VERSION_KEYS,
    join_counted_versions,
    join_article_versions,
)
from basketwave.operators.axes import AXIS_KEYS, prefilter_by_axis, join_product_axis
from basketwave.operators.joins import (
    deduplicate_with_counts,
    join_counted,
    disable_broadcast,
    explode_copies,
)
from basketwave.operators.periods import Calendar, Period
from basketwave.operators.purchases import (
    DETAIL_COLUMNS,
    PURCHASE_KEYS,
    count_purchase_copies,
    find_hot_months,
    exclude_audited,
)
from basketwave.operators.weights import (
    explode_by_month,
    compute_wave_weights,
    with_projection,
)
from basketwave.sources.schemas import require_columns
from basketwave.sources.warehouse import Warehouse

_FACT_COLUMNS = [
    *PURCHASE_KEYS,
    *DETAIL_COLUMNS,
    "rwcompen",
    "fullmasw",
    "rwbasis",
    "weight_wave",
    "factor",
]


def build_position_facts(tables: Warehouse, period: Period, panel_id: int) -> DataFrame:
    """Build the period's weighted purchase facts for each product position."""
    calendar = Calendar.of(period)
    axis = calendar.clip(tables["axis_movement"], "movedate")
    filtered_tables = prefilter_by_axis(tables, axis)
    position_purchases = join_product_axis(
        count_purchase_copies(calendar.clip(filtered_tables["movements"], "movedate")),
        axis,
    )
    tables = tables.replacing(movement_panel=filtered_tables["movement_panel"])
    return _apply_weights(position_purchases, tables, calendar, panel_id).selectExpr(
        *AXIS_KEYS, *_FACT_COLUMNS
    )


def build_market_facts(
    tables: Warehouse, period: Period, panel_id: int, universe: DataFrame
) -> DataFrame:
    """Build the period's weighted facts for unaudited purchases of articles in ``universe``, with its attribute columns."""
    require_columns(universe, ARTICLE_VERSION_KEYS, "the article universe")
    calendar = Calendar.of(period)
    attribute_cols = [
        name for name in universe.columns if name not in ARTICLE_VERSION_KEYS
    ]
    movements = exclude_audited(calendar.clip(tables["movements"], "movedate"))
    purchases = count_purchase_copies(
        join_article_versions(
            movements, universe.select(*ARTICLE_VERSION_KEYS), "left_semi"
        )
    )
    market_purchases = join_counted_versions(purchases, universe, attribute_cols)
    return _apply_weights(market_purchases, tables, calendar, panel_id).select(
        *attribute_cols, *_FACT_COLUMNS
    )


def _apply_weights(
    purchases: DataFrame, tables: Warehouse, calendar: Calendar, panel_id: int
) -> DataFrame:
    weights = calendar.clip(tables.of_panel("weights_monthly", panel_id), "dt_start")
    wave_weights = compute_wave_weights(weights, tables["panels"], calendar).select(
        "hhkey", "rwbasis", "weight_wave"
    )
    bounded_weights = calendar.cut_short(weights, "dt_start", "dt_end")
    spans = with_projection(
        deduplicate_with_counts(
            bounded_weights, "hhkey", "id_panel", "dt_start", "dt_end", "continuo"
        ),
        tables["panels"],
    )
    monthly_weights = explode_by_month(
        spans.withColumnRenamed("continuo", "fullmasw").join(
            disable_broadcast(wave_weights), "hhkey"
        )
    )

    panel_rows = deduplicate_with_counts(
        calendar.clip(tables.of_panel("movement_panel", panel_id), "movedate"),
        *PURCHASE_KEYS,
        "rwcompen"
    )
    compensated = join_counted(
        purchases, disable_broadcast(panel_rows), PURCHASE_KEYS, "left"
    )
    hot_keys = find_hot_months(calendar.clip(tables["movements"], "movedate"))
    purchases_with_month = compensated.withColumn("month_start", month_of("movedate"))
    facts = hot_keys.join(
        purchases_with_month, monthly_weights, PURCHASE_KEYS, using=join_counted
    ).filter("movedate BETWEEN dt_start AND dt_end")
    return explode_copies(facts, *PURCHASE_KEYS).withColumn(
        "factor", F.expr("rwcompen * fullmasw * projection")
    )
