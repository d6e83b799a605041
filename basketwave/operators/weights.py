"""Household weights: per period, per day, and for the continuously reporting sample.

A panel's ``projectc`` is the number of real households represented by one unit of weight. *Projected*
figures have been multiplied by it and are reported in thousands.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import ratio
from basketwave.functions.dates import month_of
from basketwave.operators.periods import PERIOD_KEYS, Calendar
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload

PANEL_PERIOD_KEYS = ["id_panel", *PERIOD_KEYS]
HOUSEHOLD_PERIOD_KEYS = ["hhkey", *PANEL_PERIOD_KEYS]
HOUSEHOLD_MONTH_KEYS = ["hhkey", "month_start", "id_panel"]

REPORTING_UNIT = 1000

# Earliest and latest possible purchase dates; both are ``None`` if there are no purchases.
DateRange = tuple[date | None, date | None]


def with_projection(df: DataFrame, panels: DataFrame) -> DataFrame:
    """Add ``projection``, the thousands of real households per unit of weight in the row's panel."""
    return df.join(
        panels.selectExpr("id_panel", f"projectc / {REPORTING_UNIT} AS projection"),
        "id_panel",
    )


def _join_periods_by_start_date(weights: DataFrame, calendar: Calendar) -> DataFrame:
    # Filter nulls up front: a join on hhkey would add this filter to only one branch of the plan,
    # preventing Spark from reusing the computation across branches.
    return calendar.attach(
        calendar.clip(weights.filter("hhkey IS NOT NULL"), "dt_start"), "dt_start"
    )


def get_snapshot_dates(weights: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the latest weight start date per period and household, used as the as-of date for its attributes."""
    return (
        _join_periods_by_start_date(weights, calendar)
        .groupBy(*HOUSEHOLD_PERIOD_KEYS)
        .agg(F.max("dt_start").alias("snapshot_date"))
    )


def compute_wave_weights(
    weights: DataFrame,
    panels: DataFrame,
    calendar: Calendar,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Return one row per period and household that has a weight fully contained in the period.

    ``weight_wave`` averages these weights over all months of the period, so a household that reported
    for half of it gets half the weight; ``projected`` is the same value in thousands of real households.
    ``rwbasis`` is the stratum of the latest such weight, taking the maximum on ties. ``snapshot_date`` is as
    in :func:`get_snapshot_dates`. The result is partitioned by ``hhkey`` for downstream joins on that key.
    """
    # Group by stratum first so that the large input has only numeric aggregates and can use hash aggregation.
    # The string maximum needs a sort aggregation, which then sees only about one row per household.
    strata = (
        _join_periods_by_start_date(
            workload.gather(calendar.clip(weights, "dt_start"), "hhkey"), calendar
        )
        .groupBy(*HOUSEHOLD_PERIOD_KEYS, "rwbasis")
        .agg(
            F.expr("sum(if(dt_end <= period_last_day, continuo, NULL)) AS continuo"),
            F.expr("max(if(dt_end <= period_last_day, dt_start, NULL)) AS last_inside"),
            F.max("dt_start").alias("snapshot_date"),
        )
    )
    by_household = workload.partition(strata, "hhkey")
    households = by_household.groupBy(*HOUSEHOLD_PERIOD_KEYS).agg(
        F.expr("sum(continuo) / duration AS weight_wave"),
        F.expr("max(struct(last_inside, rwbasis)) AS latest"),
        F.max("snapshot_date").alias("snapshot_date"),
    )
    return with_projection(
        households.filter("latest.last_inside IS NOT NULL"), panels
    ).selectExpr(
        *HOUSEHOLD_PERIOD_KEYS,
        "latest.rwbasis",
        "weight_wave",
        "weight_wave * projection AS projected",
        "snapshot_date",
    )


def get_purchase_date_range(movements: DataFrame) -> DateRange:
    """Return the earliest and latest purchase dates."""
    return tuple(movements.agg(F.min("movedate"), F.max("movedate")).first())


def explode_by_month(
    weights: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Explode each weight into one row per month it overlaps, adding ``month_start``.

    With the month in the join key, a purchase is compared only with that month's weights rather than the
    household's full history. For weights not already capped at a period end, pass the purchase
    ``date_range``: months outside it are skipped, so open-ended intervals add no extra work.
    """

    def month_offset_sql(date_sql: str) -> str:
        return f"(year({date_sql}) - year(dt_start)) * 12 + month({date_sql}) - month(dt_start)"

    valid_weights = weights.filter("dt_start <= dt_end")
    offset_bounds = f"0, {month_offset_sql('dt_end')}"
    if date_range is not None:
        min_date, max_date = (
            f"DATE'{day}'" if day else "date(NULL)" for day in date_range
        )
        valid_weights = valid_weights.filter(
            f"dt_start <= {max_date} AND dt_end >= {min_date}"
        )
        offset_bounds = f"{month_offset_sql(f'greatest(dt_start, {min_date})')}, {month_offset_sql(f'least(dt_end, {max_date})')}"
    return valid_weights.selectExpr(
        "*", f"explode(sequence({offset_bounds})) AS months_on"
    ).selectExpr(
        "* EXCEPT (months_on)",
        "add_months(trunc(dt_start, 'month'), months_on) AS month_start",
    )


def aggregate_weight_spans(
    weights: DataFrame, panels: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Sum a household's weights that share start and end dates, then apply :func:`explode_by_month`.

    ``weight`` is their projected sum and ``absolute_weight`` the projected sum of their absolute values.
    ``weight_rows`` is the row count and ``known_weights`` the non-null count.
    """
    spans = weights.groupBy("id_panel", "hhkey", "dt_start", "dt_end").agg(
        F.sum("continuo").alias("continuo"),
        F.sum(F.abs("continuo")).alias("absolute"),
        F.count("*").alias("weight_rows"),
        F.count("continuo").alias("known_weights"),
    )
    projected = with_projection(spans, panels).selectExpr(
        "* EXCEPT (continuo, absolute, projection)",
        "continuo * projection AS weight",
        "absolute * abs(projection) AS absolute_weight",
    )
    return explode_by_month(projected, date_range)


def compute_weight_coverage(
    weights: DataFrame,
    panels: DataFrame,
    date_range: DateRange | None = None,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Compute the sum (``weight``) and mean (``mean_weight``) of the projected weights in effect on each day.

    Each row is valid from ``first_day`` to ``last_day`` within one month. Months are split into segments
    wherever a weight starts or ends. For ``date_range``, see :func:`explode_by_month`.

    A period ignores weights that started before it, so a day covered by weights with different start months
    has one row per start month. That row sums the weights starting in month ``opened`` or later, and applies
    to periods where ``opened_before < period_start <= opened``. The row with a null
    ``opened_before`` includes all of the day's weights.
    """
    spans = aggregate_weight_spans(
        workload.gather(weights, "hhkey"), panels, date_range
    ).withColumns(
        {
            "opened": month_of("dt_start"),
            "dt_start": F.greatest("dt_start", "month_start"),
            "dt_end": F.least("dt_end", F.last_day("month_start")),
        }
    )
    # ``cuts`` is a bitmask in which bit n is set if a segment starts on day n.
    boundary_mask_sql = "shiftleft(1L, day(dt_start)) | shiftleft(2L, day(dt_end))"
    segment_starts_sql = (
        "filter(sequence(dt_start, dt_end), d -> getbit(cuts, day(d)) = 1)"
    )
    # Leave the month out of the partition key so that the join with trips reads a plain shuffle, which AQE can split.
    segments = (
        workload.partition(spans, "hhkey")
        .withColumn(
            "cuts",
            F.expr(f"bit_or({boundary_mask_sql})").over(
                Window.partitionBy(*HOUSEHOLD_MONTH_KEYS)
            ),
        )
        .withColumn(
            "first_day",
            F.expr(
                f"explode(if(cuts = ({boundary_mask_sql}), array(dt_start), {segment_starts_sql}))"
            ),
        )
        .withColumn("later", F.expr("shiftright(cuts, day(first_day) + 1)"))
        .withColumn("last_day", F.expr("first_day + bit_count((later & -later) - 1)"))
    )
    latest_first_window = Window.partitionBy(
        *HOUSEHOLD_MONTH_KEYS, "first_day"
    ).orderBy(F.desc("opened"))
    cumulative_weight = F.sum("weight").over(latest_first_window)
    return segments.select(
        *HOUSEHOLD_MONTH_KEYS,
        "first_day",
        "last_day",
        "opened",
        F.lead("opened").over(latest_first_window).alias("opened_before"),
        cumulative_weight.alias("weight"),
        ratio(
            cumulative_weight, F.sum("known_weights").over(latest_first_window)
        ).alias("mean_weight"),
    ).filter("opened_before IS DISTINCT FROM opened")


def continuous_sample(period_weights: DataFrame, panels: DataFrame) -> DataFrame:
    """Project the maximum non-zero weight per period and continuously reporting household.

    ``period_weights`` are weights whose bounds exactly match a period's. The result column is
    ``continuous_weight``.
    """
    max_weights = (
        period_weights.filter("continuo != 0")
        .groupBy(*HOUSEHOLD_PERIOD_KEYS)
        .agg(F.max("continuo").alias("continuo"))
    )
    return with_projection(max_weights, panels).selectExpr(
        *HOUSEHOLD_PERIOD_KEYS, "continuo * projection AS continuous_weight"
    )
