"""Pre-batch data quality checks that find rows which would be double-counted, be dropped or distort the metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import sum_or_zero, sums
from basketwave.functions.dates import month_of, months_spanned
from basketwave.operators.articles import ARTICLE_VERSION_KEYS
from basketwave.operators.axes import AXIS_KEYS, POSITION_KEYS
from basketwave.operators.joins import deduplicate_with_counts, disable_broadcast
from basketwave.operators.labels import is_visible
from basketwave.operators.periods import Calendar
from basketwave.operators.purchases import PURCHASE_KEYS, join_compensation
from basketwave.operators.weights import (
    HOUSEHOLD_PERIOD_KEYS,
    PANEL_PERIOD_KEYS,
    REPORTING_UNIT,
    explode_by_month,
    get_purchase_date_range,
)
from basketwave.sources.schemas import require_columns


def audit_weights(weights: DataFrame) -> DataFrame:
    """Validate the monthly weights, returning one row per panel, household, ``dt_start`` and failed check."""
    weight_stats = weights.groupBy("hhkey", "id_panel", "dt_start").agg(
        F.count("*").alias("n_rows"),
        F.count("rwbasis").alias("with_stratum"),
        F.expr("min(rwbasis) != max(rwbasis) AS strata_differ"),
        F.expr(
            "bool_or(day(dt_start) != 1 OR dt_end != last_day(dt_start)) AS irregular"
        ),
        F.expr("bool_or(continuo IS NULL OR continuo <= 0) AS weightless"),
        F.max("dt_end").alias("last_end"),
    )
    preceding_window = (
        Window.partitionBy("hhkey", "id_panel")
        .orderBy("dt_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    failure_conditions = {
        "repeated": "n_rows > 1",
        "stratum_conflict": "strata_differ OR with_stratum NOT IN (0, n_rows)",
        "not_one_month": "irregular",
        "overlap": "covered_until >= dt_start",
        "no_weight": "weightless",
        "no_stratum": "with_stratum < n_rows",
    }
    failed_checks = F.array(
        *(
            F.when(F.expr(condition), name)
            for name, condition in failure_conditions.items()
        )
    )
    return (
        weight_stats.withColumn(
            "covered_until", F.max("last_end").over(preceding_window)
        )
        .select(
            "id_panel",
            "hhkey",
            "dt_start",
            F.explode(failed_checks).alias("problem"),
            "n_rows",
        )
        .filter("problem IS NOT NULL")
    )


def audit_article_versions(movements: DataFrame, articles: DataFrame) -> DataFrame:
    """Summarise, per article, the purchases that match zero or multiple catalogue versions."""
    article_versions = (
        deduplicate_with_counts(articles, *ARTICLE_VERSION_KEYS)
        .groupBy("article")
        .agg(
            F.collect_list(F.struct("reporting_from", "to_date", "copies")).alias(
                "versions"
            )
        )
    )
    match_count_sql = """aggregate(filter(versions, v -> movedate >= v.reporting_from AND movedate <= v.to_date),
        0D, (total, v) -> total + v.copies)"""
    problem_sql = """CASE WHEN article IS NULL THEN 'no_article' WHEN versions IS NULL THEN 'unknown_article'
        WHEN covering = 0 THEN 'no_version' WHEN covering > 1 THEN 'several_versions' END"""
    daily_purchases = movements.groupBy("article", "movedate").agg(
        F.count("*").alias("purchases"), *sums("valuetot")
    )
    return (
        daily_purchases.join(article_versions, "article", "left")
        .withColumn("covering", F.expr(match_count_sql))
        .filter("covering IS DISTINCT FROM 1")
        .groupBy("article", F.expr(problem_sql).alias("problem"))
        .agg(
            *sums("purchases"),
            F.min("movedate").alias("first_date"),
            F.max("movedate").alias("last_date"),
            sum_or_zero("valuetot").alias("raw_value"),
        )
    )


def summarize_purchase_outcomes(
    movements: DataFrame, movement_panel: DataFrame, weights: DataFrame
) -> DataFrame:
    """Count raw purchases per month by outcome: included in a panel's weighted metrics, or the exclusion reason."""
    require_columns(movements, ["recordau"], "table movements")
    purchases = join_compensation(
        movements.withColumn("is_audited", F.isnotnull("recordau")),
        movement_panel,
        ["hhkey", "valuetot", "is_audited"],
    )
    compensation_status_sql = """CASE WHEN panel_rows = 0 THEN 'no_panel_row' WHEN known_compensations = 0 THEN 'null_compensation'
        ELSE 'weighted' END AS if_weighted"""
    daily_purchases = purchases.groupBy(
        "hhkey", "movedate", F.expr(compensation_status_sql)
    ).agg(
        F.expr("sum(bigint(copies)) AS purchases"),
        F.expr("sum(if(is_audited, bigint(copies), 0)) AS audited"),
        F.expr("sum(valuetot * copies) AS raw_value"),
    )

    # Encode covered days as a bitmask (bit n = day n), so each household-month is one row even if its weights overlap.
    day_mask_sql = """shiftleft(2L, day(least(dt_end, last_day(month_start))))
        - shiftleft(1L, day(greatest(dt_start, month_start)))"""
    monthly_coverage = (
        explode_by_month(weights, get_purchase_date_range(movements))
        .groupBy("hhkey", "month_start")
        .agg(
            F.expr(f"bit_or({day_mask_sql}) AS covered"),
            F.expr(f"bit_or(if(continuo IS NULL, 0, {day_mask_sql})) AS weighted"),
        )
    )
    panel_members = weights.selectExpr("hhkey", "true AS in_panel").distinct()
    outcome_sql = """CASE WHEN in_panel IS NULL THEN 'not_in_panel'
        WHEN getbit(zeroifnull(covered), day(movedate)) = 0 THEN 'month_unweighted'
        WHEN getbit(weighted, day(movedate)) = 0 THEN 'null_weight' ELSE if_weighted END AS outcome"""
    household_outcomes = (
        daily_purchases.join(disable_broadcast(panel_members), "hhkey", "left")
        .withColumn("month_start", month_of("movedate"))
        .join(disable_broadcast(monthly_coverage), ["hhkey", "month_start"], "left")
        .groupBy("hhkey", "month_start", F.expr(outcome_sql))
        .agg(*sums("purchases", "audited", "raw_value"))
    )
    return household_outcomes.groupBy("month_start", "outcome").agg(
        *sums("purchases", "audited"),
        F.count("*").alias("households"),
        sum_or_zero("raw_value").alias("raw_value"),
    )


def audit_product_axis(
    axis: DataFrame, movements: DataFrame, axis_data: DataFrame
) -> DataFrame:
    """Report duplicate rows, orphan rows (no purchase), autolabel count and registry status per product position."""
    purchases = movements.selectExpr(*PURCHASE_KEYS, "true AS is_purchase").distinct()
    row_counts = (
        axis.groupBy(*PURCHASE_KEYS, *POSITION_KEYS)
        .count()
        .join(disable_broadcast(purchases), PURCHASE_KEYS, "left")
        .groupBy(*POSITION_KEYS)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(count - 1) AS surplus_rows"),
            F.expr("sum(if(is_purchase, 0, count)) AS orphan_rows"),
        )
    )
    label_counts = (
        axis.select(*AXIS_KEYS)
        .distinct()
        .groupBy(*POSITION_KEYS)
        .agg(F.count("*").alias("autolabels"))
    )
    registry = axis_data.select(
        *POSITION_KEYS,
        F.when(is_visible(), "visible").otherwise("hidden").alias("registry"),
    )
    return (
        row_counts.join(label_counts, POSITION_KEYS)
        .join(registry, POSITION_KEYS, "left")
        .fillna({"registry": "missing"})
    )


def compute_continuous_sample_sizes(
    period_weights: DataFrame, panels: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the size of the continuous sample used for the repeat rate, for every panel and listed period."""
    households = period_weights.groupBy(*HOUSEHOLD_PERIOD_KEYS).agg(
        F.count("*").alias("n_rows"), F.expr("max(nullif(continuo, 0)) AS weight")
    )
    sample_sizes = households.groupBy(*PANEL_PERIOD_KEYS).agg(
        *sums("n_rows", "weight"), F.count("weight").alias("households")
    )
    return (
        calendar.repeat(panels)
        .join(sample_sizes, PANEL_PERIOD_KEYS, "left")
        .fillna(0, ["n_rows", "households", "weight"])
        .selectExpr(
            *PANEL_PERIOD_KEYS,
            "n_rows",
            "households",
            f"weight * projectc / {REPORTING_UNIT} AS population",
            "households > 0 AS usable",
        )
    )


def compute_stratum_sizes(waves: DataFrame) -> DataFrame:
    """Compute the household count, population and effective sample size per panel, period and stratum.

    ``effective_households`` is Kish's effective sample size: the number of equally weighted
    households that would give the same precision. Buyer counts are corrected per stratum, so a low
    effective sample size in one stratum makes every report for that period unreliable.
    """
    return waves.groupBy(*PANEL_PERIOD_KEYS, "rwbasis").agg(
        F.count("*").alias("households"),
        F.sum("projected").alias("population"),
        F.expr(
            "try_divide(pow(sum(projected), 2), sum(projected * projected)) AS effective_households"
        ),
    )


def turnover(weights: DataFrame) -> DataFrame:
    """Compute each panel's monthly size and the number of new, retained, reactivated and churned households."""
    household_window = Window.partitionBy("hhkey", "id_panel").orderBy("month_start")
    monthly_counts = (
        weights.select("hhkey", "id_panel", month_of("dt_start").alias("month_start"))
        .distinct()
        .withColumn("previous", F.lag("month_start").over(household_window))
        .groupBy("id_panel", F.col("month_start").alias("reported"))
        .agg(
            F.count("*").alias("reporting"),
            F.expr("count_if(previous IS NULL) AS joined"),
            F.expr("count_if(previous = add_months(month_start, -1)) AS stayed"),
        )
    )
    panel_window = Window.partitionBy("id_panel")
    gap_end = F.coalesce(
        F.add_months(F.lead("reported").over(panel_window.orderBy("reported")), -1),
        "reported",
    )
    gap_filled_counts = (
        monthly_counts.withColumn("gap_end", gap_end)
        .withColumn("month_start", F.explode(months_spanned("reported", "gap_end")))
        .selectExpr(
            "id_panel",
            "month_start",
            *(
                f"if(month_start = reported, {name}, 0) AS {name}"
                for name in ("reporting", "joined", "stayed")
            ),
        )
    )
    return gap_filled_counts.withColumns(
        {
            "returned": F.expr("reporting - joined - stayed"),
            "fell_silent": F.lag("reporting", 1, 0).over(
                panel_window.orderBy("month_start")
            )
            - F.col("stayed"),
        }
    )
