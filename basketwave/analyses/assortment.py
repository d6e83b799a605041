"""Assortment optimisation: select a small set of articles that maximises unduplicated buyer reach."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.analyses.buyers import (
    BUYER_KEYS,
    POSITION_YEAR_KEYS,
    weighted,
    with_report_year,
)
from basketwave.functions.arithmetic import percent
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload
from basketwave.sources.folders import materialize

# Relative tolerance for ties with the maximum gain, since floating-point sums depend on summation order.
_TIE_TOLERANCE = 1e-9


def select_articles_by_greedy_reach(
    position_purchases: DataFrame,
    sample: DataFrame,
    picks: int,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Greedily select up to ``picks`` articles per year and position by incremental buyer reach.

    Ties are broken by the lowest article ID. Each iteration scans the buyers' article sets once for all
    positions and shuffles only per-article sums. See :mod:`basketwave.analyses.buyers` for the inputs.
    """
    if picks < 1:
        raise ValueError(f"at least one article must be picked, not {picks}")
    purchases = with_report_year(position_purchases.dropna(subset="article"), workload)
    article_sets = purchases.groupBy(*BUYER_KEYS).agg(
        F.collect_set("article").alias("bought")
    )
    buyers = materialize(weighted(article_sets, sample, workload), "repertoires")
    unreached_buyers, selections = buyers, []
    for pick_no in range(1, picks + 1):
        selections.append(
            materialize(
                _select_best_article(unreached_buyers).withColumn(
                    "pick_no", F.lit(pick_no)
                ),
                "picks",
            )
        )
        selected_articles = reduce(DataFrame.union, selections)
        assortments = selected_articles.groupBy(*POSITION_YEAR_KEYS).agg(
            F.collect_list("article").alias("picked")
        )
        unreached_buyers = buyers.join(assortments, POSITION_YEAR_KEYS).filter(
            "NOT arrays_overlap(bought, picked)"
        )

    total_buyers = buyers.groupBy(*POSITION_YEAR_KEYS).agg(
        F.sum("weight").alias("buyers")
    )
    reach = F.sum("new_buyers").over(
        Window.partitionBy(*POSITION_YEAR_KEYS).orderBy("pick_no")
    )
    metric_cols = [
        "new_buyers_raw",
        "new_buyers",
        reach.alias("reach"),
        percent(reach, "buyers").alias("reach_share"),
    ]
    return selected_articles.join(total_buyers, POSITION_YEAR_KEYS).select(
        *POSITION_YEAR_KEYS, "pick_no", "article", *metric_cols
    )


def _select_best_article(buyers: DataFrame) -> DataFrame:
    gains = (
        buyers.withColumn("article", F.explode("bought"))
        .groupBy(*POSITION_YEAR_KEYS, "article")
        .agg(F.count("*").alias("new_buyers_raw"), F.sum("weight").alias("new_buyers"))
        .withColumn(
            "greatest",
            F.max("new_buyers").over(Window.partitionBy(*POSITION_YEAR_KEYS)),
        )
    )
    top_candidates = gains.filter(
        F.col("new_buyers") >= F.col("greatest") * (1 - _TIE_TOLERANCE)
    ).groupBy(*POSITION_YEAR_KEYS)
    best_articles = top_candidates.agg(
        F.min(F.struct("article", "new_buyers_raw", "new_buyers")).alias("best")
    )
    return best_articles.select(*POSITION_YEAR_KEYS, "best.*")
