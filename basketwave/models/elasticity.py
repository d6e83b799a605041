"""Price elasticity: a log-log regression of volume on price per position, with a linear trend."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.functions.dates import month_number, month_of
from basketwave.operators.axes import POSITION_KEYS, get_position_purchases

# If the detrended log price has less variance than this, price and trend are treated as collinear.
_MIN_PRICE_VARIANCE = 1e-12


def estimate_price_elasticities(
    movements: DataFrame, axis: DataFrame, origin: date, min_months: int = 12
) -> DataFrame:
    """Fit OLS ``intercept``, ``elasticity`` and ``trend`` for each position with at least ``min_months`` of sales.

    Monthly volume is normalised by the number of households with any purchase, so that panel growth is
    not mistaken for demand growth. The trend is measured in months since ``origin``.
    """
    month = month_of("movedate").alias("month_start")
    active_households = movements.groupBy(month).agg(
        F.count_distinct("hhkey").alias("households")
    )
    sales = (
        get_position_purchases(movements.filter("valuetot > 0 AND volumeto > 0"), axis)
        .groupBy(*POSITION_KEYS, month)
        .agg(F.sum("valuetot").alias("value"), F.sum("volumeto").alias("volume"))
    )
    observations = sales.join(active_households, "month_start").select(
        *POSITION_KEYS,
        F.expr("ln(value / volume) AS x"),
        F.expr("ln(volume / households) AS y"),
        (month_number("month_start") - month_number(F.lit(origin))).alias("t"),
    )
    moments = observations.groupBy(*POSITION_KEYS).agg(
        F.count("*").alias("n_months"),
        *(F.avg(name).alias(name) for name in "xyt"),
        *(F.covar_pop(*pair).alias(pair) for pair in ("xx", "xy", "xt", "ty", "tt")),
    )
    is_identifiable = F.col("price_variance") >= _MIN_PRICE_VARIANCE
    # Detrend price and volume, regress the residuals, then back-substitute for the trend and intercept.
    return (
        moments.filter(F.col("n_months") >= min_months)
        .withColumn("price_variance", F.expr("xx - try_divide(xt * xt, tt)"))
        .withColumn(
            "elasticity",
            F.when(is_identifiable, F.expr("(xy - xt * ty / tt) / price_variance")),
        )
        .withColumn("trend", F.expr("try_divide(ty - elasticity * xt, tt)"))
        .selectExpr(
            *POSITION_KEYS,
            "n_months",
            "y - elasticity * x - trend * t AS intercept",
            "elasticity",
            "trend",
        )
    )
