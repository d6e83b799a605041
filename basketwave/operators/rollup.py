"""Roll purchases up to buyers: by trip, then by household and month, then by household and period.

Regardless of its item count, a household enters the join with weights as one row per trip and
report cell, distributed by month and salted for hot months. It enters the next step as one row per
month and report cell. Periods are attached last, so overlapping periods share all purchase-level
computation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import sums
from basketwave.functions.dates import month_of
from basketwave.operators.articles import VOLUME_UNIT
from basketwave.operators.hot_keys import HotKeys
from basketwave.operators.periods import Calendar
from basketwave.operators.purchases import TRIP_KEYS, get_panel_keys
from basketwave.operators.weights import HOUSEHOLD_MONTH_KEYS, HOUSEHOLD_PERIOD_KEYS
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload

VOLUME_MEASURES = ["value", "volume_gl", "volume_su", "volume_pack"]
TRIP_MEASURES = [*VOLUME_MEASURES, "compensation", "known_compensations"]
ADDITIVE_MEASURES = [*VOLUME_MEASURES, "trips_raw", "trips_fullmass"]


def aggregate_trips(
    purchases: DataFrame, keys: Sequence[str], workload: Workload = UNKNOWN_WORKLOAD
) -> DataFrame:
    """Sum compensated amounts by trip and ``keys``. All measures are additive, so partial trips can be merged later.

    Purchases without a ``su_factor_vol`` column are measured in kilograms or litres.
    A large ``workload`` is repartitioned by trip first, so it should have no hot trip keys.
    """
    unit_factor = "su_factor_vol" if "su_factor_vol" in purchases.columns else "1"
    measure_exprs = {
        "value": "valuetot * compensation",
        "volume_gl": "volumeto * compensation",
        "volume_su": f"volumeto * compensation * {unit_factor} / {VOLUME_UNIT}",
        "volume_pack": "number * compensation",
        "compensation": "compensation",
        "known_compensations": "known_compensations",
    }
    trips = workload.spread(purchases, *TRIP_KEYS).groupBy(
        *get_panel_keys(purchases), *TRIP_KEYS, *keys
    )
    return trips.agg(
        *(
            F.expr(f"sum({expr} * copies) AS {name}")
            for name, expr in measure_exprs.items()
        )
    )


def apply_trip_weights(
    trips: DataFrame,
    weight_coverage: DataFrame,
    hot_keys: HotKeys,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Scale each trip by its household's projected weight on the trip date, dropping trips without a weight.

    Amounts are multiplied by the sum of the weights. The trip count uses the mean weight times the
    mean compensation of its items, so a large basket still counts as one trip.
    """
    dimension_cols = [name for name in trips.columns if name not in TRIP_MEASURES]
    trips_with_month = trips.withColumn("month_start", month_of("movedate"))
    joined = hot_keys.join(
        trips_with_month,
        weight_coverage,
        dimension_cols,
        get_panel_keys(trips),
        using=workload.join,
    )
    return joined.filter("movedate BETWEEN first_day AND last_day").withColumns(
        {
            **{name: F.expr(f"{name} * weight") for name in VOLUME_MEASURES},
            "trips_fullmass": F.expr(
                "try_divide(compensation, known_compensations) * mean_weight"
            ),
            "copies": F.lit(1.0),
        }
    )


def household_months(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the additive measures of weighted trips by household, month, ``keys`` and range of applicable periods."""
    return trips.groupBy(*HOUSEHOLD_MONTH_KEYS, "opened", "opened_before", *keys).agg(
        *(F.expr(f"sum({name} * copies) AS {name}") for name in VOLUME_MEASURES),
        F.count("*").alias("trips_raw"),
        *sums("trips_fullmass"),
    )


def aggregate_period_buyers(
    monthly_totals: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Sum the additive measures by period, household and ``keys``, using only weights that start in the period.

    Rows are repartitioned by household before being exploded by period, so the shuffle size is
    independent of the number of periods. The result stays partitioned by ``hhkey``.
    """
    return (
        calendar.attach(workload.partition(monthly_totals, "hhkey"), "month_start")
        .filter(
            "opened >= period_start AND (opened_before IS NULL OR opened_before < period_start)"
        )
        .groupBy(*HOUSEHOLD_PERIOD_KEYS, *keys)
        .agg(*sums(*ADDITIVE_MEASURES))
    )
