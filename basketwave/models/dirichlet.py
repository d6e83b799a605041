"""Brand benchmarks from market share, using the Dirichlet model (Goodhardt, Ehrenberg and Chatfield, 1984).

One parameter per category, ``switching``, describes how much brand preferences vary between households:
near 0 each household is loyal to one brand, and larger values mean more similar preferences. Combined
with the category's observed trip counts, it gives each brand's expected penetration and frequency for
its share. Large deviations indicate a niche or change-of-pace brand.

Spark aggregates the purchases into a histogram of trip counts per position and year. Each category is
fitted on these histograms alone, whose size does not scale with the number of households.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.analyses.buyers import (
    BRAND_LEVEL,
    POSITION_YEAR_KEYS,
    compute_trip_frequencies,
    with_population,
)
from basketwave.functions.arithmetic import percent, ratio
from basketwave.operators.axes import POSITION_KEYS
from basketwave.operators.purchases import PURCHASE_KEYS
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload
from basketwave.sources.executors import ship_library

CATEGORY_POSITION = 1
SWITCHING_BOUNDS = (0.01, 1000.0)

_BISECTION_ITERATIONS = 56
_FIT_SCHEMA = """report_year int, id_axis bigint, position_number bigint,
    share double, switching double, trips double, buyers double, expected_buyers double"""
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def compute_brand_norms(
    purchases: DataFrame,
    sample: DataFrame,
    registry: DataFrame,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Return trip share and observed and expected penetration and frequency, per year and brand with buyers.

    A category is position 1 of an axis. Its brands are the brand-level positions in ``registry``,
    including hidden ones, and only purchases that are also in the category count. ``switching`` is fitted
    within its bounds so that the brands' total expected penetration best matches the observed total. It is
    null where it has no effect: if no household made two trips, or every brand was bought on every trip.
    """
    brands = (
        registry.where(F.col("level") == BRAND_LEVEL)
        .selectExpr(*POSITION_KEYS, "true AS is_brand")
        .distinct()
    )
    is_category = F.col("position_number") == CATEGORY_POSITION
    in_category = F.bool_or(is_category).over(
        Window.partitionBy(*PURCHASE_KEYS, "id_axis")
    )
    category_purchases = purchases.withColumn("in_category", in_category).where(
        "in_category"
    )
    histograms = compute_trip_frequencies(category_purchases, sample, workload).select(
        *POSITION_YEAR_KEYS, "n_trips", "buyers_raw", "buyers"
    )
    flagged_df = (
        histograms.join(brands, POSITION_KEYS, "left")
        .where(is_category | F.col("is_brand"))
        .fillna(False)
    )

    ship_library(purchases.sparkSession)
    fitted_df = flagged_df.groupBy("report_year", "id_axis").applyInPandas(
        _fit_category, _FIT_SCHEMA
    )
    return with_population(fitted_df, sample).select(
        *POSITION_YEAR_KEYS,
        "share",
        "switching",
        percent("buyers", "population").alias("penetration"),
        percent("expected_buyers", "population").alias("expected_penetration"),
        ratio("trips", "buyers").alias("frequency"),
        ratio("trips", "expected_buyers").alias("expected_frequency"),
    )


def compute_purchase_probabilities(
    switching: float, shares: np.ndarray, trips: np.ndarray
) -> np.ndarray:
    """Return the probability of buying a brand at least once, by share (rows) and category trip count (columns)."""
    other_brands_alpha = switching * np.where(shares < 1, 1 - shares, 1)[:, None]
    log_p_zero = (
        _log_gamma(other_brands_alpha + trips)
        - _log_gamma(other_brands_alpha)
        - _log_gamma(switching + trips)
        + math.lgamma(switching)
    )
    return np.where(shares[:, None] < 1, -np.expm1(log_p_zero), 1)


def _fit_category(histograms: pd.DataFrame) -> pd.DataFrame:
    bins = histograms.eval("trips = n_trips * buyers\ntrips_raw = n_trips * buyers_raw")
    category = bins[bins.position_number == CATEGORY_POSITION]
    brands = (
        bins[bins.is_brand]
        .groupby(POSITION_YEAR_KEYS, as_index=False)[["trips", "trips_raw", "buyers"]]
        .sum()
    )
    # Use the raw integer counts to test exactly whether a brand was bought on every trip.
    shares = np.where(
        brands.trips_raw == category.trips_raw.sum(),
        1.0,
        brands.trips / category.trips.sum(),
    )
    trips = category.n_trips.to_numpy()
    weights = category.buyers.to_numpy()

    def compute_expected_buyers(switching: float) -> np.ndarray:
        return compute_purchase_probabilities(switching, shares, trips) @ weights

    # Expected buyers never decrease with switching, so bisection converges to the best fit or the nearest bound.
    low, high = SWITCHING_BOUNDS
    is_identifiable = trips.max() > 1 and (shares < 1).any()
    for _ in range(_BISECTION_ITERATIONS if is_identifiable else 0):
        mid = math.sqrt(low * high)
        low, high = (
            (mid, high)
            if compute_expected_buyers(mid).sum() < brands.buyers.sum()
            else (low, mid)
        )
    fit = {
        "share": shares,
        "switching": low if is_identifiable else math.nan,
        "expected_buyers": compute_expected_buyers(low),
    }
    return brands.drop(columns="trips_raw").assign(**fit)
