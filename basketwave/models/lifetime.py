"""Buyer lifetime model: purchase rate, churn probability and expected spend per buyer and position.

This is a discrete-time variant of the Pareto/NBD model (Schmittlein, Morrison and Colombo, 1987).
After the month of its first purchase, a buyer churns from the position at the start of each month
with a buyer-specific probability, and until then makes a Poisson number of trips at a buyer-specific
rate. The distribution of rates and probabilities across a position's buyers is estimated by
expectation maximisation, on a grid spanning the purchase rates that the position's data could support.

Time is counted only in months in which the household reported, so panel attrition is not mistaken
for brand churn. Buyers with the same frequency, recency and tenure are equivalent under the model,
so each position is fitted on buyer counts per distinct history. The number of distinct histories
does not grow with the panel size.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import ratio, sums
from basketwave.functions.dates import month_of
from basketwave.operators.axes import POSITION_KEYS, get_position_purchases
from basketwave.operators.joins import disable_broadcast
from basketwave.operators.purchases import TRIP_KEYS
from basketwave.sources.executors import ship_library
from basketwave.sources.folders import materialize

_HISTORY_COLUMNS = ["repeat_trips", "last_month", "months_observed"]

_RATE_STEP = 1.1
_NUM_CHURN_LEVELS = 8
# EM has converged once an iteration improves the per-buyer log-likelihood by less than this.
_TOLERANCE = 1e-5
_CHUNK_SIZE = 4096

# Shrink each buyer's spend per trip towards the position mean by adding this many average pseudo-trips.
_PRIOR_TRIPS = 3


def _index_active_months(movements: DataFrame, weights: DataFrame) -> DataFrame:
    """Index the months in which a household has a weight or a purchase; ``tick`` is the index, ``ticks`` the total."""
    active_months = weights.select(
        "hhkey", month_of("dt_start").alias("month_start")
    ).union(movements.select("hhkey", month_of("movedate")))
    household_window = Window.partitionBy("hhkey")
    return active_months.distinct().withColumns(
        {
            "tick": F.row_number().over(household_window.orderBy("month_start")),
            "ticks": F.count("*").over(household_window),
            "last_reported": F.max("month_start").over(household_window),
        }
    )


def buyer_histories(
    movements: DataFrame, axis: DataFrame, weights: DataFrame
) -> DataFrame:
    """Aggregate trips and spend per position and buyer, measuring time in reported months since the first purchase."""
    trips = (
        get_position_purchases(movements, axis)
        .groupBy(*TRIP_KEYS, *POSITION_KEYS)
        .agg(F.sum("valuetot").alias("spend"))
    )
    monthly_totals = trips.groupBy(
        "hhkey", month_of("movedate").alias("month_start"), *POSITION_KEYS
    ).agg(
        F.count("*").alias("n_trips"),
        F.count("spend").alias("priced_trips"),
        *sums("spend"),
    )
    return (
        monthly_totals.join(
            disable_broadcast(_index_active_months(movements, weights)),
            ["hhkey", "month_start"],
        )
        .groupBy("hhkey", *POSITION_KEYS)
        .agg(
            *sums("n_trips", "priced_trips", "spend"),
            F.expr("sum(n_trips) - min_by(n_trips, tick) AS repeat_trips"),
            F.expr("max(tick) - min(tick) AS last_month"),
            F.expr("max(ticks) - min(tick) AS months_observed"),
            F.max("last_reported").alias("last_reported"),
        )
    )


def _build_parameter_grid(history_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the grid of trip rates and churn probabilities. Churn odds range from a near-zero value to its reciprocal."""
    frequency, recency, tenure = (
        history_counts[name].to_numpy() for name in _HISTORY_COLUMNS
    )
    min_rate = 0.05 / max(tenure.max(), 1)
    max_rate = ((frequency + 3 * np.sqrt(frequency) + 3) / np.maximum(recency, 1)).max()
    rates = np.geomspace(
        min_rate, max_rate, int(np.log(max_rate / min_rate) / np.log(_RATE_STEP)) + 2
    )
    churn_odds = np.append(
        np.geomspace(min_rate, 2, _NUM_CHURN_LEVELS - 1), 1 / min_rate
    )
    return np.tile(rates, len(churn_odds)), np.repeat(
        churn_odds / (1 + churn_odds), len(rates)
    )


def _compute_likelihoods(
    history_counts: pa.RecordBatch, rate: np.ndarray, p_churn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the relative likelihood and the probability that the buyer is still active, per history and grid point."""
    frequency, recency, tenure = (
        history_counts[name].to_numpy()[:, None] for name in _HISTORY_COLUMNS
    )
    log_p_idle_month = np.log1p(-p_churn) - rate
    # Since the last purchase, the buyer has either stayed active without buying or churned.
    p_active_no_trips = np.exp((tenure - recency) * log_p_idle_month)
    p_no_trips = p_active_no_trips + p_churn * (1 - p_active_no_trips) / -np.expm1(
        log_p_idle_month
    )
    log_likelihood = (
        frequency * np.log(rate) + recency * log_p_idle_month + np.log(p_no_trips)
    )
    return (
        np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True)),
        p_active_no_trips / p_no_trips,
    )


def _fit_prior(likelihood: np.ndarray, buyer_counts: np.ndarray) -> np.ndarray:
    prior = uniform = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    previous_objective = -np.inf
    while True:
        evidence = likelihood @ prior
        # Smooth with one pseudo-buyer spread uniformly over the grid, so no point gets zero probability.
        objective = (buyer_counts @ np.log(evidence) + uniform @ np.log(prior)) / (
            buyer_counts.sum() + 1
        )
        if not objective > previous_objective + _TOLERANCE:
            return prior
        prior = (prior * (buyer_counts / evidence @ likelihood) + uniform) / (
            buyer_counts.sum() + 1
        )
        previous_objective = objective


def _fit_position(history_counts: pa.Table, horizon: int) -> pa.Table:
    (rate, p_churn), chunks = _build_parameter_grid(
        history_counts
    ), history_counts.to_batches(_CHUNK_SIZE)
    expected_active_months = (
        (1 - p_churn) * -np.expm1(horizon * np.log1p(-p_churn)) / p_churn
    )
    likelihoods = np.vstack(
        [_compute_likelihoods(chunk, rate, p_churn)[0] for chunk in chunks]
    )
    prior = _fit_prior(likelihoods, history_counts["count"].to_numpy())

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        likelihood, p_active = _compute_likelihoods(chunk, rate, p_churn)
        posterior = likelihood * prior / (likelihood @ prior)[:, None]
        return (
            chunk.drop_columns("count")
            .append_column("trip_rate", pa.array(posterior @ rate))
            .append_column(
                "p_left", pa.array((posterior * (1 - p_active)).sum(axis=1).clip(max=1))
            )
            .append_column(
                "expected_trips",
                pa.array((posterior * p_active) @ (rate * expected_active_months)),
            )
        )

    return pa.Table.from_batches(map(score_chunk, chunks))


def _compute_posteriors(histories: DataFrame, horizon: int) -> DataFrame:
    """Fit each position and return the posterior trip rate, churn probability and expected trips per distinct history."""
    ship_library(histories.sparkSession)
    history_counts = histories.groupBy(*POSITION_KEYS, *_HISTORY_COLUMNS).count()
    schema = f"{history_counts.drop('count').schema.toDDL()}, trip_rate double, p_left double, expected_trips double"
    return history_counts.groupBy(*POSITION_KEYS).applyInArrow(
        lambda group: _fit_position(group, horizon), schema
    )


def forecast_buyer_lifetimes(
    movements: DataFrame,
    axis: DataFrame,
    weights: DataFrame,
    *,
    until: date | None = None,
    horizon: int = 12,
) -> DataFrame:
    """Return one forecast row per position and buyer, using data up to and including ``until``.

    ``trip_rate`` is the buyer's trips per month while active, and ``p_left`` is the probability that it
    had churned from the position by its ``last_reported`` month. ``expected_trips`` and ``expected_spend``
    cover the following ``horizon`` months, whether or not the buyer is still in the panel.
    """
    if until is not None:
        movements = movements.filter(F.col("movedate") <= until)
        weights = weights.filter(F.col("dt_start") <= until)
    histories = materialize(
        buyer_histories(movements, axis, weights), "buyer-lifetimes"
    )
    mean_spend = histories.groupBy(*POSITION_KEYS).agg(
        ratio(F.sum("spend"), F.sum("priced_trips")).alias("usual_spend")
    )
    spend_per_trip = f"(zeroifnull(spend) + {_PRIOR_TRIPS} * usual_spend) / (priced_trips + {_PRIOR_TRIPS})"
    return histories.join(
        _compute_posteriors(histories, horizon).join(mean_spend, POSITION_KEYS),
        [*POSITION_KEYS, *_HISTORY_COLUMNS],
    ).selectExpr(
        *POSITION_KEYS,
        "hhkey",
        "n_trips",
        "months_observed",
        "last_reported",
        "trip_rate",
        "p_left",
        "expected_trips",
        f"expected_trips * {spend_per_trip} AS expected_spend",
    )
