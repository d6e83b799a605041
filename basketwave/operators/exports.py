"""Filter and period coverage checks and period pivots for unioned KPI exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.functions.text import quote_identifier
from basketwave.sources.schemas import require_columns

# The metric columns of a market export, in report order. All other columns are dimensions.
METRICS = (
    "value",
    "volume_gl",
    "volume_pack",
    "trips_raw",
    "trips",
    "buyers",
    "buyers_raw",
    "population",
    "penetration",
    "frequency",
    "spend_per_buyer",
    "spend_per_trip",
    "volume_per_buyer_g",
    "volume_per_buyer_pack",
    "volume_per_trip_g",
    "volume_per_trip_pack",
    "avg_price_g",
    "avg_price_pack",
    "avg_pack_size",
)
PIVOT_ROW_KEYS = ("position_number", "position_name", "hh_filter")


def dimensions(exports: DataFrame) -> DataFrame:
    """Select the dimension (non-metric) columns of the exports."""
    return exports.select(
        *(quote_identifier(name) for name in exports.columns if name not in METRICS)
    )


def coverage(exports: DataFrame) -> DataFrame:
    """Count each household filter's rows, distinct periods and missing periods that other filters have."""
    require_columns(exports, ["hh_filter", "month_end"], "the exports")
    total_periods = exports.agg(F.count_distinct("month_end")).scalar()
    filter_counts = exports.groupBy("hh_filter").agg(
        F.count("*").alias("n_rows"), F.count_distinct("month_end").alias("periods")
    )
    return filter_counts.withColumn("missing_periods", total_periods - F.col("periods"))


def pivot_by_period(
    exports: DataFrame, row_keys: tuple[str, ...] = PIVOT_ROW_KEYS
) -> DataFrame:
    """Pivot to one column per metric and period, such as ``value_2023_06``, averaging the matching rows.

    Rows with a null key, such as an unnamed position, are kept as a separate group.
    """
    require_columns(exports, [*row_keys, "month_end"], "the exports")
    metrics = [name for name in METRICS if name in exports.columns]
    with_period = exports.withColumn("period", F.date_format("month_end", "yyyy_MM"))
    periods = sorted(with_period.agg(F.collect_set("period")).first()[0])
    if not (metrics and periods):
        return exports.select(*row_keys).distinct()
    pivoted = (
        with_period.groupBy(*row_keys)
        .pivot("period", periods)
        .agg(F.struct(*(F.avg(name).alias(name) for name in metrics)))
    )
    return pivoted.selectExpr(
        *row_keys,
        *(
            f"`{period}`.{name} AS {name}_{period}"
            for name in metrics
            for period in periods
        ),
    )
