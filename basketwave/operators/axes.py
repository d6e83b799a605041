"""Axes map purchases, articles, shops or households to numbered report positions.

Positions may overlap, so the fan-out from joining an axis is intentional. When a report has several
axes, the key columns of all but the first are suffixed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.operators.articles import ARTICLE_VERSION_KEYS, join_counted_versions
from basketwave.operators.bloom import BloomFilter
from basketwave.operators.joins import (
    deduplicate_with_counts,
    join_counted,
    disable_broadcast,
)
from basketwave.operators.purchases import PURCHASE_KEYS, deduplicate_purchases
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload
from basketwave.sources.schemas import require_columns
from basketwave.sources.warehouse import Warehouse

POSITION_KEYS = ["id_axis", "position_number"]
AXIS_KEYS = [*POSITION_KEYS, "autolabel"]

ARTICLE, SHOP, HOUSEHOLD = "_art", "_shop", "_hh"
SHOP_POSITION_KEYS = [name + SHOP for name in POSITION_KEYS]


def get_axis_keys(suffix: str) -> list[str]:
    """Return the three grouping keys of an axis with ``suffix`` appended."""
    return [name + suffix for name in AXIS_KEYS]


def add_key_suffix(axis: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to the names of the axis key columns."""
    return axis.withColumnsRenamed(
        dict(zip(AXIS_KEYS, get_axis_keys(suffix), strict=True))
    )


def filter_positions(axis: DataFrame, positions: Iterable[int] | None) -> DataFrame:
    """Filter the axis to ``positions``, or keep all rows if ``None``. A contiguous ``range`` uses ``BETWEEN``."""
    if positions is None:
        return axis
    position_col = F.col("position_number")
    if isinstance(positions, range) and positions.step == 1:
        return axis.filter(position_col.between(positions.start, positions.stop - 1))
    return axis.filter(position_col.isin(list(positions)))


def compute_fan_out(axis: DataFrame, member_column: str) -> float:
    """Return the average number of positions per value of ``member_column``, such as a shop ID."""
    position_counts = (
        axis.dropna(subset=member_column)
        .select(member_column, *AXIS_KEYS)
        .distinct()
        .groupBy(member_column)
        .count()
    )
    return position_counts.agg(F.avg("count")).first()[0] or 1


def prefilter_by_axis(tables: Warehouse, axis: DataFrame) -> Warehouse:
    """Use a Bloom filter to drop, at scan time, most purchases and panel rows that are not on the axis.

    An axis of over 130 million purchases would saturate the largest filter, so the tables are then left unfiltered.
    """
    bloom_filter = BloomFilter.of(axis, PURCHASE_KEYS)
    return tables.replacing(
        **{
            name: bloom_filter.sift(tables[name])
            for name in ("movements", "movement_panel")
        }
    )


def join_product_axis(
    purchases: DataFrame,
    axis: DataFrame,
    keys: Iterable[str] = tuple(AXIS_KEYS),
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Join each counted purchase to its product positions, dropping purchases that are not on any axis."""
    positions = workload.spread(
        deduplicate_with_counts(
            workload.gather(axis, *PURCHASE_KEYS), *PURCHASE_KEYS, *keys
        ),
        *PURCHASE_KEYS
    )
    return join_counted(
        workload.spread(purchases, *PURCHASE_KEYS),
        disable_broadcast(positions),
        PURCHASE_KEYS,
    )


def semi_join_product_axis(purchases: DataFrame, axis: DataFrame) -> DataFrame:
    """Return the purchases that are in at least one product position."""
    return purchases.join(
        disable_broadcast(axis.select(*PURCHASE_KEYS).distinct()), PURCHASE_KEYS
    )


def join_article_axis(purchases: DataFrame, axis: DataFrame) -> DataFrame:
    """Join each counted purchase to its article's positions as of the purchase date."""
    require_columns(axis, [*AXIS_KEYS, *ARTICLE_VERSION_KEYS], "the article axis")
    return join_counted_versions(
        purchases, add_key_suffix(axis, ARTICLE), get_axis_keys(ARTICLE)
    )


def join_shop_axis(df: DataFrame, axis: DataFrame, suffix: str = SHOP) -> DataFrame:
    """Join each counted row to its shop's positions, dropping rows whose shop is unknown or not on the axis."""
    require_columns(axis, [*AXIS_KEYS, "id_shop"], "the shop axis")
    return join_counted(
        df,
        deduplicate_with_counts(
            add_key_suffix(axis, suffix), "id_shop", *get_axis_keys(suffix)
        ),
        ["id_shop"],
    )


def estimate_buyer_workload(movements: DataFrame, axis: DataFrame) -> Workload:
    """Estimate the workload of aggregating :func:`get_position_purchases` by household; defer to Spark if ``hhkey`` is skewed."""
    return Workload.of(axis).unless_hot(movements, "hhkey")


def get_position_purchases(
    movements: DataFrame, axis: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per purchase and product position, for analyses that ignore duplicate rows.

    An inner join discards purchases that are not on any axis, so a Bloom filter drops most of them at scan time.
    """
    workload = Workload.of(axis) if how == "inner" else Workload.of(axis, movements)
    if how == "inner":
        movements = BloomFilter.of(axis, PURCHASE_KEYS).sift(movements)
    positions = workload.gather(
        axis.select(*PURCHASE_KEYS, *POSITION_KEYS), *PURCHASE_KEYS
    ).distinct()
    purchases = deduplicate_purchases(workload.gather(movements, *PURCHASE_KEYS))
    return workload.spread(purchases, *PURCHASE_KEYS).join(
        disable_broadcast(workload.spread(positions, *PURCHASE_KEYS)),
        PURCHASE_KEYS,
        how,
    )
