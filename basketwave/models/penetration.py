"""Penetration forecasts and bootstrap standard errors per position.

See :mod:`basketwave.analyses.buyers` for a description of the purchase and sample inputs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.analyses.buyers import (
    BUYER_KEYS,
    HOUSEHOLD_YEAR_KEYS,
    POSITION_YEAR_KEYS,
    weighted,
    with_population,
    with_report_year,
    get_yearly_trips,
)
from basketwave.functions.arithmetic import percent, sums
from basketwave.functions.nbd import extrapolate_penetration
from basketwave.operators.joins import disable_broadcast
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload

# CDF of the Poisson distribution with mean 1, evaluated at 0, 1, 2 and so on.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])

# SplitMix64 constants (Steele, Lea and Flood, 2014): the increment and the (shift, multiplier) pairs.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def forecast_penetration(
    purchases: DataFrame, sample: DataFrame, workload: Workload = UNKNOWN_WORKLOAD
) -> DataFrame:
    """Return each position's penetration through June, its full-year forecast and the actual full-year value.

    The negative binomial model is fitted to the first half-year and extrapolated to twice that duration.
    """
    first_half_trips = (
        get_yearly_trips(purchases, workload)
        .groupBy(*BUYER_KEYS)
        .agg(F.expr("count_if(month(movedate) <= 6) AS trips"))
    )
    position_totals = (
        weighted(first_half_trips, sample, workload)
        .groupBy(*POSITION_YEAR_KEYS)
        .agg(
            F.expr("sum(if(trips > 0, weight, NULL)) AS early_buyers"),
            F.expr("sum(weight * trips) AS early_trips"),
            F.sum("weight").alias("buyers"),
        )
    )
    half_year_penetration = percent("early_buyers", "population")
    mean_trips = "early_trips / population"
    full_year_forecast = extrapolate_penetration(
        "early_buyers / population", mean_trips, f"2 * {mean_trips}"
    )
    return with_population(
        position_totals.filter("early_buyers IS NOT NULL"), sample
    ).select(
        *POSITION_YEAR_KEYS,
        half_year_penetration.alias("half_year"),
        F.greatest(full_year_forecast * 100, half_year_penetration).alias("forecast"),
        percent("buyers", "population").alias("actual"),
    )


def _compute_resampled_weights(households: DataFrame, resamples: int) -> DataFrame:
    """Sum the ``weight`` of the drawn buyers per year, position and ``resample``; resample 0 is the original sample.

    Each household row has a ``seed``, a ``weight`` and a ``bought`` array of positions. Tasks pre-aggregate
    one batch of households at a time, which avoids exploding each household into one row per resample.
    """

    def draw_poisson_counts(seeds: np.ndarray) -> np.ndarray:
        state = seeds.astype(np.uint64)[:, None] + np.arange(
            resamples + 1, dtype=np.uint64
        ) * np.uint64(_SPLITMIX_INCREMENT)
        for shift, multiplier in _SPLITMIX_STEPS:
            state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
        counts = np.searchsorted(_POISSON_CDF, state / 2.0**64)
        counts[:, 0] = 1
        return counts

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = (
                draw_poisson_counts(batch["seed"].to_numpy())
                * batch["weight"].to_numpy()[:, None]
            )
            positions = pa.Table.from_struct_array(batch["bought"].flatten())
            indexed_positions = positions.append_column(
                "row", batch["bought"].value_parent_indices()
            )
            groups = indexed_positions.group_by(
                positions.column_names, use_threads=False
            ).aggregate([("row", "list")])
            buyer_indices = [
                indices.values.to_numpy() for indices in groups["row_list"]
            ]
            totals = {
                "buyers_raw": list(map(len, buyer_indices)),
                "weights": [weights[indices].sum(axis=0) for indices in buyer_indices],
            }
            yield from pa.table(
                {name: groups[name] for name in positions.column_names} | totals
            ).to_batches()

    schema = "report_year int, id_axis bigint, position_number bigint, buyers_raw bigint, weights array<double>"
    return (
        households.mapInArrow(aggregate_batches, schema)
        .selectExpr(
            *POSITION_YEAR_KEYS,
            "buyers_raw",
            "posexplode(weights) AS (resample, weight)",
        )
        .groupBy(*POSITION_YEAR_KEYS, "resample")
        .agg(*sums("buyers_raw", "weight"))
    )


def estimate_bootstrap_error(
    purchases: DataFrame, sample: DataFrame, resamples: int = 300
) -> DataFrame:
    """Return each position's yearly penetration and its standard deviation across household resamples.

    Uses the Poisson bootstrap (Chamandy et al., 2012). A household's draw count is derived from a hash of
    the household and the resample, so tasks need no coordination and results are deterministic.
    """
    household_positions = (
        with_report_year(purchases)
        .groupBy(*HOUSEHOLD_YEAR_KEYS)
        .agg(F.collect_set(F.struct(*POSITION_YEAR_KEYS)).alias("bought"))
    )
    # Add a null sentinel position to every household; its total weight is the population.
    population_sentinel = (
        "struct(report_year, bigint(NULL) AS id_axis, bigint(NULL) AS position_number)"
    )
    households = sample.join(
        disable_broadcast(household_positions), HOUSEHOLD_YEAR_KEYS, "left"
    ).selectExpr(
        "xxhash64(hhkey, report_year) AS seed",
        "weight",
        f"concat(coalesce(bought, array()), array({population_sentinel})) AS bought",
    )
    population = F.expr("max(if(id_axis IS NULL, weight, NULL))").over(
        Window.partitionBy("report_year", "resample")
    )
    return (
        _compute_resampled_weights(households, resamples)
        .withColumn("share", percent("weight", population))
        .filter("id_axis IS NOT NULL")
        .groupBy(*POSITION_YEAR_KEYS)
        .agg(
            F.max("buyers_raw").alias("buyers_raw"),
            F.expr("max(share) FILTER (WHERE resample = 0) AS penetration"),
            F.expr(
                "zeroifnull(stddev(share) FILTER (WHERE resample > 0)) AS std_error"
            ),
        )
    )
