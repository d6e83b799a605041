"""Operators on the versioned article catalogue: article-based markets and standard-unit conversion factors."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwave.functions.text import parse_number
from basketwave.operators.joins import deduplicate_with_counts, join_counted, join_on
from basketwave.sources.schemas import UNIT_FACTOR_COLUMNS, require_columns

ARTICLE_VERSION_KEYS = ["article", "reporting_from", "to_date"]
NO_FACTOR = "no_factor"

# ``su_factor_vol`` is stated per kilogram or litre, whereas volumes are in grams or millilitres.
VOLUME_UNIT = 1000.0


def _is_valid_on_purchase_date() -> Column:
    return F.expr("movedate BETWEEN reporting_from AND to_date")


def join_article_versions(
    purchases: DataFrame, versions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each purchase to every version of its article that is valid on the purchase date."""
    return join_on(
        purchases, versions, ["article"], how, condition=_is_valid_on_purchase_date()
    ).drop(*ARTICLE_VERSION_KEYS[1:])


def join_counted_versions(
    purchases: DataFrame,
    versions: DataFrame,
    columns: Iterable[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_article_versions`, but count duplicate versions in ``copies`` and add only ``columns``."""
    distinct_versions = deduplicate_with_counts(
        versions, *ARTICLE_VERSION_KEYS, *columns
    )
    return join_counted(
        purchases,
        distinct_versions,
        ["article"],
        how,
        condition=_is_valid_on_purchase_date(),
    ).drop(*ARTICLE_VERSION_KEYS[1:])


def with_product_group(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """Add one ``product_group`` per purchase, taking the maximum if versions conflict; drop purchases without one.

    Overlaps are resolved on the catalogue side by splitting each article's history at every version
    boundary. Each purchase then matches at most one interval, so no aggregation is needed after the join.
    """
    require_columns(articles, ["product_group"], "the article catalogue")
    histories = (
        articles.filter("reporting_from <= to_date")
        .groupBy("article")
        .agg(
            F.expr(
                "collect_set(struct(product_group, reporting_from AS since, to_date + 1 AS until)) AS versions"
            )
        )
        .withColumn(
            "cuts", F.expr("array_sort(array_union(versions.since, versions.until))")
        )
    )
    intervals = histories.selectExpr(
        "*", "posexplode(cuts) AS (place, cut)"
    ).selectExpr(
        "article",
        "cut AS reporting_from",
        "get(cuts, place + 1) - 1 AS to_date",
        "array_max(filter(versions, v -> v.since <= cut AND cut < v.until).product_group) AS product_group",
    )
    return join_article_versions(purchases, intervals.dropna(subset="product_group"))


def build_article_universe(
    articles: DataFrame,
    packing_codes: Iterable[int],
    product_groups: Iterable[str] | None,
    group_names: DataFrame | None = None,
) -> DataFrame:
    """Return the article versions that make up a market, across all groups if ``product_groups`` is ``None``.

    ``group_names`` (``id_pg``, ``product_group``) is a lookup table for catalogues that hold only group codes.
    """
    if group_names is not None:
        require_columns(articles, ["id_pg"], "the article catalogue")
        require_columns(
            group_names, ["id_pg", "product_group"], "the lookup of product groups"
        )
        articles = articles.drop("product_group").join(
            group_names.select("id_pg", "product_group"), "id_pg"
        )
    require_columns(articles, ["imputati", "product_group"], "the article catalogue")
    group_col = F.col("product_group")
    group_filter = (
        group_col.isNotNull()
        if product_groups is None
        else group_col.isin(list(product_groups))
    )
    return articles.filter(
        F.col("imputati").isin(list(packing_codes)) & group_filter
    ).select(*ARTICLE_VERSION_KEYS, "product_group")


@dataclass(frozen=True)
class UnitFactors:
    """Names of the article columns that convert volume and packs to standard units, such as wash loads."""

    volume: str = NO_FACTOR
    packs: str = NO_FACTOR

    def __post_init__(self) -> None:
        for name in self.columns:
            if name not in UNIT_FACTOR_COLUMNS:
                raise ValueError(
                    f"unknown unit factor {name!r}; choose from {', '.join(UNIT_FACTOR_COLUMNS)}"
                )

    @property
    def columns(self) -> list[str]:
        return [name for name in (self.volume, self.packs) if name != NO_FACTOR]


def compute_unit_factors(
    articles: DataFrame, *factor_configs: UnitFactors
) -> DataFrame:
    """Compute ``su_factor_vol`` and ``su_factor_volpacks`` for each article version and factor configuration.

    ``su_volume`` and ``su_packs`` identify the configuration. Missing or unparseable factors default to 1.
    """
    require_columns(
        articles,
        (name for config in factor_configs for name in config.columns),
        "the article catalogue",
    )

    def parse_factor(name: str) -> Column:
        return (
            F.lit(1.0)
            if name == NO_FACTOR
            else F.coalesce(parse_number(F.col(name)), F.lit(1.0))
        )

    factor_structs = (
        F.struct(
            F.lit(config.volume).alias("su_volume"),
            F.lit(config.packs).alias("su_packs"),
            (parse_factor(config.volume) * VOLUME_UNIT).alias("su_factor_vol"),
            parse_factor(config.packs).alias("su_factor_volpacks"),
        )
        for config in factor_configs
    )
    return articles.select(*ARTICLE_VERSION_KEYS, F.inline(F.array(*factor_structs)))
