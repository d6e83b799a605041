"""Purchase deduplication and compensation for under-reporting.

A purchase is keyed by ``id_rec`` and ``movedate``; rows with the same key are duplicates. A trip is
everything a household bought in one shop on one day, with unknown shops treated as a single shop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.functions.dates import month_of
from basketwave.operators.hot_keys import HotKeys
from basketwave.operators.joins import copy_count_sql
from basketwave.operators.weights import HOUSEHOLD_MONTH_KEYS, explode_by_month
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload
from basketwave.sources.schemas import require_columns

PURCHASE_KEYS = ["id_rec", "movedate"]
TRIP_KEYS = ["hhkey", "movedate", "id_shop"]
DETAIL_COLUMNS = ["hhkey", "article", "id_shop", "valuetot", "volumeto", "number"]


def exclude_audited(movements: DataFrame) -> DataFrame:
    """Drop audited purchases, flagged by any non-null ``recordau``, including an empty string."""
    require_columns(movements, ["recordau"], "table movements")
    return movements.filter("recordau IS NULL")


def count_purchase_copies(movements: DataFrame) -> DataFrame:
    """Deduplicate purchases, recording each one's row count in ``copies``."""
    detail_aggs = (F.expr(f"max({name}) AS {name}") for name in DETAIL_COLUMNS)
    return movements.groupBy(*PURCHASE_KEYS).agg(
        *detail_aggs, F.expr(f"sum({copy_count_sql(movements)}) AS copies")
    )


def find_hot_months(movements: DataFrame) -> HotKeys:
    """Find the household-month keys with enough purchases to skew the join with weights."""
    return HotKeys.among(
        movements.withColumn("month_start", month_of("movedate")),
        ["hhkey", "month_start"],
    )


def expand_by_panel(
    movements: DataFrame, weights: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return one row per purchase and panel in which its household has a weight that month.

    Adds ``id_panel`` and the purchase's number of ``copies``.
    """
    panel_memberships = (
        explode_by_month(weights).select(*HOUSEHOLD_MONTH_KEYS).distinct()
    )
    purchases = count_purchase_copies(movements).withColumn(
        "month_start", month_of("movedate")
    )
    return hot_keys.join(purchases, panel_memberships, PURCHASE_KEYS)


def get_panel_keys(df: DataFrame) -> list[str]:
    """Return ``["id_panel"]`` if the column is present, as after :func:`expand_by_panel`, else an empty list."""
    return ["id_panel"] if "id_panel" in df.columns else []


def deduplicate_purchases(
    movements: DataFrame, earliest: str | None = None
) -> DataFrame:
    """Keep one row per purchase: the one with the lowest value in the ``earliest`` column if given, else any."""
    if earliest is None:
        return movements.dropDuplicates(PURCHASE_KEYS)
    agg_exprs = (
        F.min_by(name, earliest).alias(name)
        for name in movements.columns
        if name not in PURCHASE_KEYS
    )
    return movements.groupBy(*PURCHASE_KEYS).agg(*agg_exprs)


def join_compensation(
    movements: DataFrame,
    movement_panel: DataFrame,
    detail_cols: list[str] = DETAIL_COLUMNS,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Return one row per purchase with its ``detail_cols``, number of ``copies`` and aggregated panel rows.

    ``panel_rows`` counts the panel rows and ``known_compensations`` those with a non-null ``rwcompen``.
    ``compensation`` is the sum of ``rwcompen`` and ``absolute_compensation`` the sum of its absolute values.

    Both tables have to be reduced to one row per purchase, so a single aggregation over their union
    replaces a join.
    """
    keys = [*PURCHASE_KEYS, *get_panel_keys(movements)]
    combined = movements.selectExpr(
        *keys, *detail_cols, f"{copy_count_sql(movements)} AS copies"
    ).unionByName(
        movement_panel.selectExpr(*keys, "rwcompen"), allowMissingColumns=True
    )
    agg_exprs = [
        *(f"max({name}) AS {name}" for name in detail_cols),
        "sum(copies) AS copies",
        "count(*) - count(hhkey) AS panel_rows",
        "count(rwcompen) AS known_compensations",
        "sum(rwcompen) AS compensation",
        "sum(abs(rwcompen)) AS absolute_compensation",
    ]
    return (
        workload.gather(combined, *PURCHASE_KEYS)
        .groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .filter("hhkey IS NOT NULL")
    )
