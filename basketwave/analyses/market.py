"""Market structure and trends: shares, best sellers, prices, growth and buyer profiles.

Functions that take ``lines`` expect the output of :func:`~basketwave.operators.lines.build_projected_lines`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import percent, ratio, sums
from basketwave.functions.dates import quarter_of
from basketwave.operators.axes import (
    AXIS_KEYS,
    HOUSEHOLD,
    POSITION_KEYS,
    SHOP_POSITION_KEYS,
    get_axis_keys,
    join_shop_axis,
)
from basketwave.operators.kpi import with_ratios
from basketwave.operators.lines import projected
from basketwave.operators.ranks import compute_medians
from basketwave.sources.folders import materialize

TOTAL_POSITION = 1

# value = population * penetration * frequency * spend_per_trip, up to unit scaling.
_GROWTH_METRICS = ("value", "population", "penetration", "frequency", "spend_per_trip")


def compute_growth_indexes(yearly_kpis: DataFrame) -> DataFrame:
    """Compute year-over-year indexes of value and its four drivers, for positions sold in both years."""
    position_window = Window.partitionBy("id_panel", *AXIS_KEYS).orderBy("report_year")
    lagged_kpis = (
        with_ratios(yearly_kpis)
        .withColumn("report_year", F.year("month_end"))
        .withColumn(
            "before",
            F.lag(F.struct("report_year", *_GROWTH_METRICS)).over(position_window),
        )
    )
    return lagged_kpis.filter("before.report_year = report_year - 1").select(
        "report_year",
        *AXIS_KEYS,
        "value",
        F.col("before.value").alias("value_before"),
        *(
            percent(name, f"before.{name}").alias(f"{name}_index")
            for name in _GROWTH_METRICS
        ),
    )


def compute_profile_indexes(cells: DataFrame) -> DataFrame:
    """Index each household group's share of a position's value and buyers against its share of the population.

    ``cells`` must come from a single-period run by household axis and include the whole-panel base rows.
    """
    position_window = Window.partitionBy(*AXIS_KEYS)
    share_metrics = {
        "value_share": "value",
        "population_share": "population",
        "buyer_share": "buyers_rp",
    }
    shares = cells.withColumns(
        {
            name: percent(
                metric,
                F.max(F.when(F.col("is_base"), F.col(metric))).over(position_window),
            )
            for name, metric in share_metrics.items()
        }
    )
    return shares.filter("NOT is_base").select(
        *AXIS_KEYS,
        *get_axis_keys(HOUSEHOLD),
        *share_metrics,
        percent("value_share", "population_share").alias("value_index"),
        percent("buyer_share", "population_share").alias("buyer_index"),
    )


def compute_quarterly_shares(lines: DataFrame, shop_axis: DataFrame) -> DataFrame:
    """Compute each product position's share of its category total, per quarter and shop position."""
    shop_sales = lines.groupBy(
        quarter_of("month_start").alias("quarter_start"), "id_shop", *POSITION_KEYS
    ).agg(
        projected("valuetot").alias("value"),
        projected("volumeto").alias("volume_gl"),
        F.lit(1.0).alias("copies"),
    )
    position_sales = (
        join_shop_axis(shop_sales, shop_axis)
        .groupBy("quarter_start", *SHOP_POSITION_KEYS, *POSITION_KEYS)
        .agg(
            F.expr("sum(value * copies) AS value"),
            F.expr("sum(volume_gl * copies) AS volume_gl"),
        )
    )
    category_window = Window.partitionBy(
        "quarter_start", *SHOP_POSITION_KEYS, "id_axis"
    )
    is_total = F.col("position_number") == TOTAL_POSITION
    share_metrics = {"value_share": "value", "volume_share": "volume_gl"}
    return position_sales.withColumns(
        {
            name: percent(
                metric, F.max(F.when(is_total, F.col(metric))).over(category_window)
            )
            for name, metric in share_metrics.items()
        }
    )


def get_top_articles(lines: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` articles by value per position and year, breaking ties at three decimals by article ID."""
    group_keys = ["report_year", *POSITION_KEYS]
    household_sales = lines.groupBy(
        "hhkey", "article", F.year("month_start").alias("report_year"), *POSITION_KEYS
    ).agg(projected("valuetot").alias("value"))
    article_sales = household_sales.groupBy(*group_keys, "article").agg(
        *sums("value"), F.count("*").alias("buyers_raw")
    )
    totals = household_sales.groupBy(*group_keys).agg(F.sum("value").alias("total"))
    # A rank-only window allows group limit pushdown: each task keeps only its local top N before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.isnull("article"), F.round("value", 3).desc(), "article"
    )
    top_articles = article_sales.withColumn(
        "article_rank", F.row_number().over(rank_window)
    ).filter(F.col("article_rank") <= top_n)
    return (
        top_articles.filter("article IS NOT NULL")
        .join(totals, group_keys)
        .select(
            *group_keys,
            "article_rank",
            "article",
            "value",
            percent("value", "total").alias("value_share"),
            "buyers_raw",
        )
    )


def price_index(lines: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres index per position, linking consecutive months on the articles sold in both."""
    article_sales = (
        lines.filter(
            "article IS NOT NULL AND valuetot > 0 AND number > 0 AND positive_factor > 0"
        )
        .groupBy("article", *POSITION_KEYS, "month_start")
        .agg(
            F.expr("sum(number * positive_factor) AS packs"),
            F.expr("sum(valuetot * positive_factor) AS value"),
        )
    )
    article_window = Window.partitionBy("article", *POSITION_KEYS).orderBy(
        "month_start"
    )
    lagged_sales = article_sales.withColumn(
        "before", F.lag(F.struct("month_start", "packs", "value")).over(article_window)
    ).withColumn(
        "before",
        F.expr("if(before.month_start = add_months(month_start, -1), before, NULL)"),
    )
    chain_links = lagged_sales.groupBy("month_start", *POSITION_KEYS).agg(
        F.count("before").alias("matched_articles"),
        ratio(
            F.sum(ratio("value", "packs") * F.col("before.packs")),
            F.sum("before.value"),
        ).alias("link"),
    )
    cumulative_window = Window.partitionBy(*POSITION_KEYS).orderBy("month_start")
    return chain_links.withColumn(
        "price_index",
        F.product(F.coalesce("link", F.lit(1.0))).over(cumulative_window) * 100,
    )


def find_outlier_buyers(lines: DataFrame, times_median: float) -> DataFrame:
    """Find households whose projected value in a position and quarter exceeds ``times_median`` times the buyer median."""
    group_keys = ["quarter_start", *POSITION_KEYS]
    household_spend = lines.groupBy(
        "hhkey", quarter_of("month_start").alias("quarter_start"), *POSITION_KEYS
    ).agg(projected("valuetot").alias("value"))
    buyers = materialize(household_spend.filter("value > 0"), "quarterly-buyers")
    totals = buyers.groupBy(*group_keys).agg(
        F.count("*").alias("buyers_raw"), F.sum("value").alias("total")
    )
    buyer_ratios = buyers.join(
        totals.join(compute_medians(buyers, group_keys, "value"), group_keys),
        group_keys,
    ).select(
        *group_keys,
        "hhkey",
        "value",
        "buyers_raw",
        ratio("value", "median").alias("times_median"),
        percent("value", "total").alias("value_share"),
    )
    return buyer_ratios.filter(F.col("times_median") > times_median)
