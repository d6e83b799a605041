"""Product axes built from the article catalogue, for categories without a predefined axis."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.operators.articles import ARTICLE_VERSION_KEYS, join_article_versions
from basketwave.operators.axes import POSITION_KEYS
from basketwave.operators.joins import join_on
from basketwave.operators.purchases import PURCHASE_KEYS
from basketwave.sources.folders import materialize, save
from basketwave.sources.schemas import require_columns
from basketwave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CategoryAxes:
    """Saved replacements for ``axis_movement`` and ``axis_data``, and the number of unmatched purchases."""

    axis: DataFrame
    registry: DataFrame
    unplaced_purchases: int


def build_category_axes(tables: Warehouse, output_dir: str) -> CategoryAxes:
    """Build one axis per product group and write the axes and the updated registry to ``output_dir``.

    Axis ids continue from the registry's highest id, in product group order. Position 1 is the group
    total, followed by its group codes in order. A purchase is assigned once to each position of the
    article versions valid on its purchase date.
    """
    articles = tables["articles"]
    movements = tables["movements"]
    require_columns(articles, ["product_group", "id_pg"], "the article catalogue")
    # A null code represents the group total and sorts first.
    versions = articles.dropna(subset="product_group").withColumn(
        "id_pg", F.expr("explode(array(NULL, id_pg))")
    )
    max_axis_id = F.zeroifnull(tables["axis_data"].agg(F.max("id_axis")).scalar())
    id_exprs = {
        "id_axis": max_axis_id + F.dense_rank().over(Window.orderBy("product_group")),
        "position_number": F.row_number()
        .over(Window.partitionBy("product_group").orderBy("id_pg"))
        .cast("bigint"),
    }
    positions = materialize(
        versions.select("product_group", "id_pg").distinct().withColumns(id_exprs),
        "positions",
    )

    article_positions = join_on(
        versions, positions, ["product_group", "id_pg"], null_safe=True
    ).select(*ARTICLE_VERSION_KEYS, *POSITION_KEYS)
    purchase_positions = (
        join_article_versions(movements, article_positions.distinct())
        .select(*POSITION_KEYS, *PURCHASE_KEYS)
        .distinct()
    )
    axis = save(
        purchase_positions.selectExpr(
            *POSITION_KEYS, "'' AS autolabel", *PURCHASE_KEYS
        ),
        f"{output_dir}/axis_movement.parquet",
    )
    registry_exprs = (
        "int(id_pg IS NOT NULL) AS level",
        "'show' AS hide_concat",
        "nvl(id_pg, product_group) AS value_group_name",
    )
    registry = tables["axis_data"].unionByName(
        positions.selectExpr(*POSITION_KEYS, *registry_exprs)
    )

    unmatched_count = (
        join_article_versions(
            movements, versions.select(*ARTICLE_VERSION_KEYS), "left_anti"
        )
        .select(*PURCHASE_KEYS)
        .distinct()
        .count()
    )
    log.info("%d purchases lie in no position of the new axes", unmatched_count)
    return CategoryAxes(
        axis, save(registry, f"{output_dir}/axis_data.parquet"), unmatched_count
    )
