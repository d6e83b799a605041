"""Repeat-purchase propensity: the probability that a year's buyers of a position buy it again in the next half-year."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.analyses.buyers import (
    BUYER_KEYS,
    HOUSEHOLD_YEAR_KEYS,
    get_distinct_trips,
    with_report_year,
)
from basketwave.operators.axes import POSITION_KEYS, get_position_purchases
from basketwave.operators.joins import disable_broadcast
from basketwave.sources.folders import materialize

# Frequency and recency within the position, plus the household's overall reporting activity.
# Days are counted back from the end of the year.
FEATURES = (
    "ln(n_trips)",
    "ln(1 + late_trips)",
    "ln(1 + days_since_first)",
    "days_since_last / 365",
    "ln(1 + days_silent)",
    "least(days_silent, 90) / 90",
    "ln(active_months)",
)

_RIDGE_PENALTY = 1e-3
_MIN_PROBABILITY = 1e-6


def buyer_histories(
    movements: DataFrame, axis: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the features as of year end and the ``bought_again`` label per year, position and buyer."""
    in_date_range = F.col("movedate").between(
        date(first_year, 1, 1), date(last_year + 1, 6, 30)
    )
    movements = movements.filter(in_date_range)
    days_to_year_end = F.expr("datediff(make_date(report_year, 12, 31), movedate)")
    # A trip contributes to its own year's features and, through June, to the previous year's label.
    report_years = F.expr(
        "array(year(movedate), if(month(movedate) <= 6, year(movedate) - 1, NULL))"
    )
    trips = (
        get_distinct_trips(
            get_position_purchases(movements, axis.filter(in_date_range))
        )
        .withColumn("report_year", F.explode(report_years))
        .filter(F.col("report_year").between(first_year, last_year))
        .withColumn("days_back", days_to_year_end)
    )
    buyers = trips.groupBy(*BUYER_KEYS).agg(
        F.expr("count_if(days_back >= 0) AS n_trips"),
        F.expr("count_if(days_back >= 0 AND days_back < 92) AS late_trips"),
        F.expr("max(days_back) AS days_since_first"),
        F.expr("min(if(days_back >= 0, days_back, NULL)) AS days_since_last"),
        F.expr("bool_or(days_back < 0) AS bought_again"),
    )
    activity = (
        with_report_year(movements)
        .groupBy(*HOUSEHOLD_YEAR_KEYS)
        .agg(
            F.min(days_to_year_end).alias("days_silent"),
            F.expr("bit_count(bit_or(shiftleft(1, month(movedate)))) AS active_months"),
        )
    )
    return buyers.filter("n_trips > 0").join(
        disable_broadcast(activity), HOUSEHOLD_YEAR_KEYS
    )


def score_repeat_propensity(
    movements: DataFrame, axis: DataFrame, year: int
) -> DataFrame:
    """Score the buyers of ``year`` with a logistic regression trained on the previous year's buyers.

    No data after ``year`` leaks into ``probability``; ``bought_again`` is included for evaluation.
    If the training data lacks either class, fall back to assuming that buyers keep their trip rate.
    """
    histories = materialize(
        buyer_histories(movements, axis, year - 1, year), "buyer-histories"
    )
    histories = histories.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
    )
    training_df = histories.filter(F.col("report_year") == year - 1).withColumn(
        "label", F.col("bought_again").cast("double")
    )
    scoring_df = histories.filter(F.col("report_year") == year)

    if training_df.select("label").distinct().count() == 2:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(training_df)
        predictions = model.transform(scoring_df)
    else:
        predictions = scoring_df.withColumn(
            "prediction", F.expr("-expm1(-n_trips / 2)")
        )
    probability = F.greatest(
        F.lit(_MIN_PROBABILITY), F.least("prediction", F.lit(1 - _MIN_PROBABILITY))
    )
    return predictions.select(
        *POSITION_KEYS,
        "hhkey",
        "n_trips",
        "bought_again",
        probability.alias("probability"),
    )
