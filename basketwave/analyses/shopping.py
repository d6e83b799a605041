"""Shopping trip and retailer analyses: market basket affinity and shopper conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.analyses.buyers import HOUSEHOLD_YEAR_KEYS, weighted, with_report_year
from basketwave.functions.arithmetic import percent, sum_or_zero, sums
from basketwave.operators.articles import ARTICLE_VERSION_KEYS, join_article_versions
from basketwave.operators.axes import (
    POSITION_KEYS,
    SHOP,
    SHOP_POSITION_KEYS,
    get_position_purchases,
    add_key_suffix,
)
from basketwave.operators.crosstab import crosstab
from basketwave.operators.purchases import TRIP_KEYS, exclude_audited
from basketwave.operators.workload import Workload
from basketwave.sources.folders import materialize


def compute_basket_affinity(movements: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute the unweighted co-occurrence trip count, confidence and lift for each pair of product groups."""
    product_groups = (
        articles.select(*ARTICLE_VERSION_KEYS, "product_group")
        .dropna(subset="product_group")
        .distinct()
    )
    by_trip = join_article_versions(exclude_audited(movements), product_groups).groupBy(
        *TRIP_KEYS
    )
    baskets = (
        by_trip.agg(F.sort_array(F.collect_set("product_group")).alias("basket"))
        .groupBy("basket")
        .count()
    )
    # Append a null group to every basket, so that the crosstab includes marginal totals and the grand total.
    vectors = baskets.withColumn(
        "basket", F.expr("array_append(basket, string(NULL))")
    ).selectExpr(
        "transform(basket, g -> struct(g AS product_group, double(count) AS trips)) AS down",
        "transform(basket, g -> struct(g AS other_group, 1D AS trips)) AS across",
    )
    row_window = Window.partitionBy("product_group")
    column_window = Window.partitionBy("other_group")
    pair_counts = (
        crosstab(vectors, [], ["trips"])
        .withColumn(
            "other_trips",
            F.expr("max(if(product_group IS NULL, trips, NULL))").over(column_window),
        )
        .withColumns(
            {
                "own_trips": F.expr("max(if(other_group IS NULL, trips, NULL))").over(
                    row_window
                ),
                "all_trips": F.expr(
                    "max(if(other_group IS NULL, other_trips, NULL))"
                ).over(row_window),
            }
        )
    )
    return pair_counts.filter("product_group != other_group").selectExpr(
        "product_group",
        "other_group",
        "bigint(trips) AS trips_both",
        "trips / own_trips AS confidence",
        "trips / own_trips / (other_trips / all_trips) AS lift",
    )


def conversion(
    movements: DataFrame, axis: DataFrame, shop_axis: DataFrame, sample: DataFrame
) -> DataFrame:
    """Compute, per year, the share of a retailer's shoppers buying a product position who buy it at that retailer.

    See :mod:`basketwave.analyses.buyers` for ``sample``.
    """
    group_keys = ["report_year", *SHOP_POSITION_KEYS, *POSITION_KEYS]
    # A null product position marks a purchase that matches no axis; a null shop position is the total over all shops.
    shop_positions = (
        add_key_suffix(shop_axis, SHOP)
        .groupBy("id_shop")
        .agg(F.collect_set(F.struct(*SHOP_POSITION_KEYS)).alias("places"))
    )
    spend_by_shop = (
        with_report_year(get_position_purchases(movements, axis, "left"))
        .groupBy(*HOUSEHOLD_YEAR_KEYS, "id_shop", *POSITION_KEYS)
        .agg(sum_or_zero("valuetot").alias("spend"))
    )
    workload = Workload.of(movements, axis)
    # Explode shops into their positions only after the last shuffle, and only for households in the sample.
    spend_by_retailer = (
        weighted(
            workload.spread(spend_by_shop, *HOUSEHOLD_YEAR_KEYS),
            workload.spread(sample, *HOUSEHOLD_YEAR_KEYS),
        )
        .join(shop_positions, "id_shop", "left")
        .selectExpr("*", "inline(concat(coalesce(places, array()), array(NULL)))")
        .groupBy("hhkey", "weight", *group_keys)
        .agg(*sums("spend"))
    )
    household_spend = materialize(spend_by_retailer, "shopper-spend")

    retailer_totals = household_spend.groupBy(*group_keys).agg(
        F.sum("weight").alias("buyers_here"),
        F.expr("sum(weight * spend) AS spend_here"),
    )
    retailer_struct = F.struct(
        *SHOP_POSITION_KEYS,
        F.expr("1D AS potential_buyers"),
        F.expr("1D AS spend_anywhere")
    )
    product_struct = F.struct(
        *POSITION_KEYS,
        F.expr("weight AS potential_buyers"),
        F.expr("weight * spend AS spend_anywhere")
    )
    vectors = household_spend.groupBy(*HOUSEHOLD_YEAR_KEYS).agg(
        F.collect_set(F.when(F.isnotnull("id_axis_shop"), retailer_struct)).alias(
            "down"
        ),
        F.collect_list(
            F.when(F.isnull("id_axis_shop") & F.isnotnull("id_axis"), product_struct)
        ).alias("across"),
    )
    potential_totals = crosstab(
        vectors, ["report_year"], ["potential_buyers", "spend_anywhere"]
    )

    return (
        potential_totals.join(retailer_totals, group_keys, "left")
        .fillna(0, ["buyers_here", "spend_here"])
        .withColumn("conversion", percent("buyers_here", "potential_buyers"))
        .select(
            *group_keys,
            "potential_buyers",
            "buyers_here",
            "conversion",
            "spend_anywhere",
            "spend_here"
        )
    )
