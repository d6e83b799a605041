"""Household buying behaviour per calendar year: purchase frequency, loyalty and cross-purchasing.

These analyses track individual households, so they use the continuous ``sample`` that reported all
year (:func:`get_yearly_sample`). Each purchase counts once per position (``position_purchases``, from
:func:`~basketwave.operators.axes.get_position_purchases`). Purchases are pre-aggregated per household
before the join to the weights, so a very large household does not cause data skew.

Given a ``workload`` from :func:`~basketwave.operators.axes.estimate_buyer_workload`, a large panel with no
such household is first repartitioned by household, so that it runs as more tasks rather than larger ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import percent, ratio, sum_or_zero, sums
from basketwave.functions.dates import month_of
from basketwave.operators.axes import (
    POSITION_KEYS,
    estimate_buyer_workload,
    get_position_purchases,
)
from basketwave.operators.crosstab import crosstab
from basketwave.operators.joins import disable_broadcast
from basketwave.operators.periods import Calendar
from basketwave.operators.purchases import TRIP_KEYS
from basketwave.operators.ranks import compute_weighted_cutoffs
from basketwave.operators.weights import continuous_sample
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload
from basketwave.sources.folders import materialize
from basketwave.sources.warehouse import Warehouse

HOUSEHOLD_YEAR_KEYS = ["hhkey", "report_year"]
POSITION_YEAR_KEYS = ["report_year", *POSITION_KEYS]
BUYER_KEYS = [*HOUSEHOLD_YEAR_KEYS, *POSITION_KEYS]

BRAND_LEVEL = 2


def get_yearly_sample(tables: Warehouse, panel: int) -> DataFrame:
    """Return the households with a positive continuous weight per calendar year, with their projected ``weight``."""
    weights = tables.of_panel("weights_continuous", panel).filter("continuo > 0")
    sample = continuous_sample(
        Calendar.every(12).match(weights, "dt_start", "dt_end"), tables["panels"]
    )
    return sample.selectExpr(
        "hhkey", "year(month_end) AS report_year", "continuous_weight AS weight"
    )


def with_report_year(
    purchases: DataFrame, workload: Workload = UNKNOWN_WORKLOAD
) -> DataFrame:
    """Add ``report_year`` and, for a large ``workload``, repartition by the join keys of :func:`weighted`."""
    return workload.spread(
        purchases.withColumn("report_year", F.year("movedate")), *HOUSEHOLD_YEAR_KEYS
    )


def weighted(
    df: DataFrame, sample: DataFrame, workload: Workload = UNKNOWN_WORKLOAD
) -> DataFrame:
    """Inner join to the sample on household and year, adding each household's ``weight``."""
    df, sample = (
        workload.spread(join_side, *HOUSEHOLD_YEAR_KEYS) for join_side in (df, sample)
    )
    return df.join(disable_broadcast(sample), HOUSEHOLD_YEAR_KEYS)


def with_population(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Add ``population``, the sum of the sample weights for the row's year."""
    return df.join(
        sample.groupBy("report_year").agg(F.sum("weight").alias("population")),
        "report_year",
    )


def get_distinct_trips(position_purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases to one row per trip and position."""
    return position_purchases.select(*TRIP_KEYS, *POSITION_KEYS).distinct()


def get_yearly_trips(
    position_purchases: DataFrame, workload: Workload = UNKNOWN_WORKLOAD
) -> DataFrame:
    """Return the rows of :func:`get_distinct_trips` with ``report_year``, partitioned as in :func:`with_report_year`."""
    return with_report_year(
        position_purchases.select(*TRIP_KEYS, *POSITION_KEYS), workload
    ).distinct()


def compute_trip_frequencies(
    position_purchases: DataFrame,
    sample: DataFrame,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Compute the distribution of buyers by number of trips, per year and position."""
    trip_counts = (
        get_yearly_trips(position_purchases, workload)
        .groupBy(*BUYER_KEYS)
        .agg(F.count("*").alias("n_trips"))
    )
    distribution = (
        weighted(trip_counts, sample, workload)
        .groupBy(*POSITION_YEAR_KEYS, "n_trips")
        .agg(F.count("*").alias("buyers_raw"), F.sum("weight").alias("buyers"))
    )
    position_window = Window.partitionBy(*POSITION_YEAR_KEYS)
    total_buyers = F.sum("buyers").over(position_window)
    cumulative_buyers = F.sum("buyers").over(position_window.orderBy(F.desc("n_trips")))
    return distribution.withColumns(
        {
            "buyer_share": percent("buyers", total_buyers),
            "share_at_least": percent(cumulative_buyers, total_buyers),
        }
    )


def compute_cumulative_penetration(
    position_purchases: DataFrame,
    sample: DataFrame,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Compute each position's first-time buyers and year-to-date penetration for every month of the year."""
    first_purchases = (
        with_report_year(position_purchases, workload)
        .groupBy(*BUYER_KEYS)
        .agg(F.month(F.min("movedate")).alias("first_month"))
    )
    cohorts = (
        weighted(first_purchases, sample, workload)
        .groupBy(*POSITION_YEAR_KEYS, "first_month")
        .agg(*sums("weight"))
    )
    monthly_buyers = (
        cohorts.withColumn("month_no", F.expr("explode(sequence(1, 12))"))
        .groupBy(*POSITION_YEAR_KEYS, "month_no")
        .agg(F.expr("sum(if(first_month = month_no, weight, 0)) AS new_buyers"))
        .withColumn(
            "buyers",
            F.sum("new_buyers").over(
                Window.partitionBy(*POSITION_YEAR_KEYS).orderBy("month_no")
            ),
        )
    )
    # Cap buyers at the population, which they can slightly exceed due to floating-point summation order.
    penetration = percent(F.least("buyers", "population"), "population")
    return (
        with_population(monthly_buyers, sample)
        .withColumn("penetration", penetration)
        .drop("population")
    )


def _compute_year_over_year_spend(
    position_purchases: DataFrame, sample: DataFrame, workload: Workload
) -> DataFrame:
    """Compute ``spend`` and ``spend_before`` per position for households in both years' samples; null if no purchases."""
    household_window = Window.partitionBy("hhkey").orderBy("report_year")
    sample_years = workload.spread(sample, "hhkey").withColumn(
        "previous", F.lag("report_year").over(household_window)
    )
    # Partition by household only, so that each purchase is shuffled once even though it counts in two years.
    household_spend = (
        workload.spread(position_purchases, "hhkey")
        .selectExpr("*", "explode(array(0, 1)) AS years_back")
        .withColumn("report_year", F.expr("year(movedate) + years_back"))
        .groupBy(*BUYER_KEYS)
        .agg(
            F.expr("sum(if(years_back = 0, zeroifnull(valuetot), NULL)) AS spend"),
            F.expr(
                "sum(if(years_back = 1, zeroifnull(valuetot), NULL)) AS spend_before"
            ),
        )
    )
    return weighted(
        household_spend, sample_years.filter("previous = report_year - 1"), workload
    )


def compute_buyer_flows(
    position_purchases: DataFrame,
    sample: DataFrame,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Count each position's 'new', 'retained' and 'lost' buyers year over year, with their spend in both years."""
    flow_sql = "CASE WHEN spend IS NULL THEN 'lost' WHEN spend_before IS NULL THEN 'new' ELSE 'retained' END AS flow"
    return (
        _compute_year_over_year_spend(position_purchases, sample, workload)
        .groupBy(*POSITION_YEAR_KEYS, F.expr(flow_sql))
        .agg(
            F.count("*").alias("buyers_raw"),
            F.sum("weight").alias("buyers"),
            *(
                sum_or_zero(F.col("weight") * F.col(name)).alias(name)
                for name in ("spend", "spend_before")
            ),
        )
    )


def compute_brand_switching(
    position_purchases: DataFrame,
    sample: DataFrame,
    axis_data: DataFrame,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Compute the spend that switched between each pair of brands year over year.

    A household's losses are allocated to its gaining brands in proportion to their gains. Any remainder
    on either side is a change in its category spend and does not count as switching.
    """
    brands = axis_data.filter(F.col("level") == BRAND_LEVEL)
    spend_changes = (
        _compute_year_over_year_spend(
            position_purchases.join(brands, POSITION_KEYS, "left_semi"),
            sample,
            workload,
        )
        .withColumn(
            "change", F.expr("round(zeroifnull(spend) - zeroifnull(spend_before), 2)")
        )
        .groupBy(*HOUSEHOLD_YEAR_KEYS, "id_axis", "weight")
        .agg(
            F.expr(
                "collect_list(struct(position_number, change)) FILTER (WHERE change < 0) AS losses"
            ),
            F.expr(
                "collect_list(struct(position_number, change)) FILTER (WHERE change > 0) AS gains"
            ),
            F.expr(
                "greatest(sum(greatest(change, 0)), sum(greatest(-change, 0))) AS turnover"
            ),
        )
    )
    vectors = spend_changes.filter("size(losses) > 0 AND size(gains) > 0").selectExpr(
        "report_year",
        "id_axis",
        "transform(losses, b -> struct(b.position_number AS from_position, -b.change * weight AS switched)) AS down",
        "transform(gains, b -> struct(b.position_number AS to_position, b.change / turnover AS switched)) AS across",
    )
    switching_matrix = crosstab(vectors, ["report_year", "id_axis"], ["switched"])
    return switching_matrix.selectExpr("* EXCEPT (together)", "together AS households")


def duplication(
    position_purchases: DataFrame,
    sample: DataFrame,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Compute the share of a position's buyers who also bought each other position on its axis, and the lift."""
    axis_year_keys = ["report_year", "id_axis"]
    by_household = with_report_year(position_purchases, workload).groupBy(
        *HOUSEHOLD_YEAR_KEYS, "id_axis"
    )
    position_sets = by_household.agg(F.collect_set("position_number").alias("bought"))
    vectors = weighted(position_sets, sample, workload).selectExpr(
        *axis_year_keys,
        "transform(bought, p -> struct(p AS position_number, weight AS both_buyers)) AS down",
        "transform(bought, p -> struct(p AS other_position, 1D AS both_buyers)) AS across",
    )
    diagonal = F.expr("max(if(position_number = other_position, both_buyers, NULL))")
    position_pairs = crosstab(vectors, axis_year_keys, ["both_buyers"]).withColumns(
        {
            "duplication": percent(
                "both_buyers",
                diagonal.over(Window.partitionBy(*axis_year_keys, "position_number")),
            ),
            "other_buyers": diagonal.over(
                Window.partitionBy(*axis_year_keys, "other_position")
            ),
        }
    )
    return with_population(
        position_pairs.filter("position_number != other_position"), sample
    ).select(
        *POSITION_YEAR_KEYS,
        "other_position",
        F.col("together").alias("both_raw"),
        "both_buyers",
        "duplication",
        ratio("duplication", percent("other_buyers", "population")).alias("affinity"),
    )


def loyalty(movements: DataFrame, axis: DataFrame, sample: DataFrame) -> DataFrame:
    """Compute each position's share of its buyers' category spend, and its number of exclusive buyers."""
    # A null position represents the category total, so that one aggregation computes both levels.
    axis_with_totals = axis.withColumn(
        "position_number", F.expr("explode(array(position_number, NULL))")
    )
    workload = estimate_buyer_workload(movements, axis_with_totals)
    household_spend = (
        with_report_year(get_position_purchases(movements, axis_with_totals), workload)
        .groupBy(*BUYER_KEYS)
        .agg(sum_or_zero("valuetot").alias("spend"), F.count("*").alias("items"))
    )
    category_window = Window.partitionBy(*HOUSEHOLD_YEAR_KEYS, "id_axis")
    buyers = weighted(household_spend, sample, workload).withColumns(
        {
            f"category_{name}": F.expr(
                f"max(if(position_number IS NULL, {name}, NULL))"
            ).over(category_window)
            for name in ("spend", "items")
        }
    )
    spend = F.expr("sum(weight * spend)")
    category_spend = F.expr("sum(weight * category_spend)")
    return (
        buyers.filter("position_number IS NOT NULL")
        .groupBy(*POSITION_YEAR_KEYS)
        .agg(
            F.sum("weight").alias("buyers"),
            spend.alias("spend"),
            category_spend.alias("category_spend"),
            percent(spend, category_spend).alias("loyalty"),
            F.expr("sum(if(items = category_items, weight, 0)) AS sole_buyers"),
        )
    )


def segment_buyers_by_spend(
    position_purchases: DataFrame,
    sample: DataFrame,
    heavy: float = 0.2,
    medium: float = 0.5,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Segment each position's buyers into 'heavy', 'medium' and 'light', with each segment's share of spend.

    Ranked by spend, the top ``heavy`` fraction of buyers is heavy and the rest of the top ``medium``
    fraction is medium. Buyers tied at a cutoff are all assigned to the higher segment.
    """
    if not 0 < heavy <= medium < 1:
        raise ValueError(
            f"class bounds must satisfy 0 < heavy <= medium < 1, not {heavy} and {medium}"
        )
    household_spend = (
        with_report_year(position_purchases, workload)
        .groupBy(*BUYER_KEYS)
        .agg(F.round(sum_or_zero("valuetot"), 2).alias("outlay"))
    )
    buyers = materialize(weighted(household_spend, sample, workload), "outlays")
    cutoff_predicates = {
        "heavy_from": lambda share: share < heavy,
        "medium_from": lambda share: share < medium,
    }
    buyer_class_sql = """CASE WHEN outlay >= heavy_from THEN 'heavy' WHEN outlay >= medium_from THEN 'medium'
        ELSE 'light' END AS buyer_class"""
    segments = (
        buyers.join(
            compute_weighted_cutoffs(
                buyers, POSITION_YEAR_KEYS, "outlay", F.col("weight"), cutoff_predicates
            ),
            POSITION_YEAR_KEYS,
            "left",
        )
        .groupBy(*POSITION_YEAR_KEYS, F.expr(buyer_class_sql))
        .agg(
            F.count("*").alias("buyers_raw"),
            F.sum("weight").alias("buyers"),
            F.expr("sum(weight * outlay) AS spend"),
        )
    )
    return segments.withColumn(
        "spend_share",
        percent("spend", F.sum("spend").over(Window.partitionBy(*POSITION_YEAR_KEYS))),
    )


def compute_trial_cohorts(
    position_purchases: DataFrame, within_days: tuple[int, ...] = (30, 90, 365)
) -> DataFrame:
    """Compute unweighted repeat buyer counts and median days to repeat, per position and first-purchase month.

    A household's distinct purchase dates and a cohort's distinct gaps are both bounded by the date range,
    so neither the collected sets nor the state of the exact median grow with panel size.
    """
    purchase_dates = position_purchases.groupBy("hhkey", *POSITION_KEYS).agg(
        F.sort_array(F.collect_set("movedate")).alias("days")
    )
    trial_buyers = purchase_dates.select(
        *POSITION_KEYS,
        month_of(F.expr("days[0]")).alias("trial_month"),
        F.expr("datediff(get(days, 1), days[0]) AS gap"),
    )
    return trial_buyers.groupBy(*POSITION_KEYS, "trial_month").agg(
        F.count("*").alias("triers"),
        *(
            F.count_if(F.col("gap") <= days).alias(f"repeat_{days}")
            for days in within_days
        ),
        F.count("gap").alias("repeat_ever"),
        F.median("gap").alias("median_gap"),
    )
