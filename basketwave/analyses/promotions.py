"""Price promotions, inferred from the prices that households paid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.analyses.buyers import HOUSEHOLD_YEAR_KEYS, with_report_year
from basketwave.functions.arithmetic import percent, ratio
from basketwave.operators.axes import POSITION_KEYS
from basketwave.operators.joins import disable_broadcast
from basketwave.operators.lines import projected, build_projected_lines
from basketwave.operators.periods import Calendar
from basketwave.operators.purchases import deduplicate_purchases
from basketwave.operators.ranks import compute_medians
from basketwave.sources.folders import materialize
from basketwave.sources.warehouse import Warehouse

_ARTICLE_YEAR_KEYS = ["article", "report_year"]
_UNIT_PRICE_SQL = (
    "if(article IS NOT NULL AND valuetot > 0 AND number > 0, valuetot / number, NULL)"
)


def regular_prices(movements: DataFrame) -> DataFrame:
    """Compute each article's ``regular_price`` per calendar year as the exact, unweighted median unit price."""
    priced_purchases = with_report_year(
        deduplicate_purchases(movements.filter(f"{_UNIT_PRICE_SQL} IS NOT NULL"))
    )
    unit_prices = materialize(
        priced_purchases.selectExpr(*_ARTICLE_YEAR_KEYS, f"{_UNIT_PRICE_SQL} AS price"),
        "prices",
    )
    return compute_medians(unit_prices, _ARTICLE_YEAR_KEYS, "price").withColumnRenamed(
        "median", "regular_price"
    )


def compute_deal_sales(
    tables: Warehouse, panel: int, deal_threshold: float = 0.9
) -> DataFrame:
    """Compute projected value, value sold on deal and total discount per month and position.

    A purchase is on deal if the ratio of its unit price to the regular price, rounded to six decimals, is below
    ``deal_threshold``. Purchases are weighted as in the KPI run for their calendar year, so the values reconcile.
    """
    lines = build_projected_lines(
        tables.replacing(weights_monthly=_get_yearly_weights(tables, panel)),
        panel,
        uncompensated=True,
    )
    price_lookup = materialize(regular_prices(tables["movements"]), "regular-prices")
    on_deal = (
        F.round(ratio(F.expr(_UNIT_PRICE_SQL), "regular_price"), 6) < deal_threshold
    )
    return (
        lines.withColumn("report_year", F.year("month_start"))
        .join(price_lookup, _ARTICLE_YEAR_KEYS, "left")
        .withColumn("on_deal", on_deal)
        .groupBy("month_start", *POSITION_KEYS)
        .agg(
            projected("valuetot").alias("value"),
            projected("if(on_deal, valuetot, NULL)").alias("deal_value"),
            projected("if(on_deal, regular_price * number - valuetot, NULL)").alias(
                "giveaway"
            ),
        )
        .withColumn("deal_share", percent("deal_value", "value"))
    )


def _get_yearly_weights(tables: Warehouse, panel: int) -> DataFrame:
    """Clip weight intervals to their start year, keeping only households with an interval fully within that year."""
    weights = tables.of_panel("weights_monthly", panel).withColumn(
        "report_year", F.year("dt_start")
    )
    reporting_households = (
        weights.filter("year(dt_end) <= report_year")
        .select(*HOUSEHOLD_YEAR_KEYS)
        .distinct()
    )
    return (
        Calendar.every(12)
        .cut_short(weights, "dt_start", "dt_end")
        .join(disable_broadcast(reporting_households), HOUSEHOLD_YEAR_KEYS)
    )
