"""Compute KPIs from buyers: aggregate by weighting stratum, correct each stratum's buyers, then roll up."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import percent, ratio, sums
from basketwave.functions.nbd import compute_corrected_buyers, select_correction_branch
from basketwave.operators.households import HouseholdSegmentation
from basketwave.operators.joins import join_by_lookup, join_on, disable_broadcast
from basketwave.operators.periods import Calendar
from basketwave.operators.rollup import VOLUME_MEASURES
from basketwave.operators.weights import (
    HOUSEHOLD_PERIOD_KEYS,
    PANEL_PERIOD_KEYS,
    REPORTING_UNIT,
)
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload

MEASURES = [
    *VOLUME_MEASURES,
    "trips_raw",
    "trips_fullmass",
    "buyers_rp",
    "buyers_raw",
    "population",
]
REPEAT_BUYER_COLUMNS = ["buyers_total_cs", "buyers_repeat_cs"]


def build_group_membership(
    waves: DataFrame,
    segmentation: HouseholdSegmentation | None = None,
    sample: DataFrame | None = None,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Assign households to groups, returning one row per period, household and group.

    ``is_base`` marks the groups that the buyer correction is fitted on. Unless the segmentation is
    standalone, this is one extra group containing the whole panel, so a single aggregation produces
    both totals and groups. If a continuous ``sample`` is given, its household weights are joined in.
    """
    if sample is not None:
        waves, sample = (
            workload.spread(df, *HOUSEHOLD_PERIOD_KEYS) for df in (waves, sample)
        )
        waves = waves.join(disable_broadcast(sample), HOUSEHOLD_PERIOD_KEYS, "left")
    if segmentation is None:
        return waves.selectExpr("*", "true AS is_base", "1D AS copies")
    if segmentation.standalone:
        return segmentation.assign(waves).withColumn("is_base", F.lit(True))
    return segmentation.assign(
        waves.selectExpr("*", "explode(array(true, false)) AS is_base"),
        unless=F.col("is_base"),
    )


def compute_stratum_population(
    membership: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum projected households, including non-buyers, per stratum and per group (``group_population``).

    ``membership`` is the output of :func:`build_group_membership`.
    """
    group_columns = [*PANEL_PERIOD_KEYS, "is_base", *group_keys]
    strata = membership.groupBy(*group_columns, "rwbasis").agg(
        F.expr("sum(projected * copies) AS population")
    )
    return strata.withColumn(
        "group_population", F.sum("population").over(Window.partitionBy(*group_columns))
    )


def aggregate_by_stratum(
    buyers: DataFrame,
    membership: DataFrame,
    calendar: Calendar,
    keys: Sequence[str],
    group_keys: Sequence[str] = (),
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Aggregate volumes, trips, buyers and population by period, ``keys``, household group and stratum.

    Raw measures count panel members and their trips; wave measures weight them by the household's
    average weight in the period. If ``membership`` (from :func:`build_group_membership`) includes a
    continuous sample, its buyers and repeat buyers (more than one trip) are also counted.
    """
    agg_exprs = [
        *(f"sum({name} * copies) AS {name}" for name in VOLUME_MEASURES),
        "sum(trips_raw) AS trips_raw",
        "sum(trips_raw * projected) AS trips_wave",
        "sum(trips_fullmass) AS trips_fullmass",
        "count(*) AS buyers_raw",
        "sum(projected) AS buyers_wave",
    ]
    lookup_columns = [
        "own_panel",
        "is_base",
        *group_keys,
        "rwbasis",
        "projected",
        "copies",
    ]
    if "continuous_weight" in membership.columns:
        lookup_columns.append("continuous_weight")
        agg_exprs += [
            f"sum(continuous_weight) * {REPORTING_UNIT} AS buyers_total_cs",
            f"sum(continuous_weight * int(trips_raw > 1)) * {REPORTING_UNIT} AS buyers_repeat_cs",
        ]
    stratum_keys = [*PANEL_PERIOD_KEYS, "is_base", *group_keys, "rwbasis"]
    members = membership.withColumnRenamed("id_panel", "own_panel")
    joined = join_by_lookup(
        buyers,
        members,
        "hhkey",
        calendar.period_number(),
        lookup_columns,
        workload.partition,
    )
    aggregated = (
        joined.filter("id_panel = own_panel")
        .groupBy(*stratum_keys, *keys)
        .agg(*map(F.expr, agg_exprs))
    )
    return join_on(
        aggregated,
        compute_stratum_population(membership, group_keys),
        stratum_keys,
        null_safe=True,
    )


def correct_buyers(strata: DataFrame) -> DataFrame:
    """Add the correction ``branch`` and corrected buyer count ``buyers_rp`` to the base groups' strata."""
    input_columns = ("buyers_wave", "trips_wave", "trips_fullmass", "population")
    with_branch = strata.withColumn(
        "branch", F.when(F.col("is_base"), select_correction_branch(*input_columns))
    )
    return with_branch.withColumn(
        "buyers_rp", compute_corrected_buyers("branch", *input_columns)
    )


def allocate_buyers(strata: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Allocate the panel's corrected buyers proportionally to the household groups.

    This avoids unstable fits on small groups and ensures that groups partitioning the panel sum to its total.
    """
    cell_keys = [*PANEL_PERIOD_KEYS, *keys]
    uplift = F.max(ratio("buyers_rp", "buyers_wave")).over(
        Window.partitionBy(*cell_keys, "rwbasis")
    )
    # Repartition by the cell keys so this window and the later stratum rollup share one shuffle.
    return strata.repartition(*cell_keys).withColumn(
        "buyers_rp", F.coalesce("buyers_rp", uplift * F.col("buyers_wave"))
    )


def roll_up_strata(strata: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up strata to one KPI row per period and ``keys``, adding ``repeat_rate_cs`` if repeat buyers were counted."""
    repeat_buyer_columns = [
        name for name in REPEAT_BUYER_COLUMNS if name in strata.columns
    ]
    totals = strata.groupBy(*PANEL_PERIOD_KEYS, "is_base", *keys).agg(
        *sums(
            *VOLUME_MEASURES,
            "trips_fullmass",
            "buyers_wave",
            "buyers_rp",
            *repeat_buyer_columns,
        ),
        F.expr("double(sum(trips_raw)) AS trips_raw"),
        F.expr("double(sum(buyers_raw)) AS buyers_raw"),
        F.max("group_population").alias("population"),
    )
    if repeat_buyer_columns:
        return totals.withColumn(
            "repeat_rate_cs", percent("buyers_repeat_cs", "buyers_total_cs")
        )
    return totals


def with_ratios(kpis: DataFrame) -> DataFrame:
    """Add penetration, frequency, spend, volume and price ratios for the volume columns present in ``kpis``.

    Corrected buyers and compensated trips are renamed to their report names, ``buyers`` and ``trips``.
    """
    volume_columns = {"g": "volume_gl", "su": "volume_su", "pack": "volume_pack"}
    volume_columns = {
        unit: volume
        for unit, volume in volume_columns.items()
        if volume in kpis.columns
    }
    return kpis.withColumnsRenamed(
        {"buyers_rp": "buyers", "trips_fullmass": "trips"}
    ).withColumns(
        {
            "penetration": percent("buyers", "population"),
            "frequency": ratio("trips", "buyers"),
            "spend_per_buyer": ratio("value", "buyers"),
            "spend_per_trip": ratio("value", "trips"),
            **{
                f"volume_per_buyer_{unit}": ratio(volume, "buyers")
                for unit, volume in volume_columns.items()
            },
            **{
                f"volume_per_trip_{unit}": ratio(volume, "trips")
                for unit, volume in volume_columns.items()
            },
            **{
                f"avg_price_{unit}": ratio("value", volume)
                for unit, volume in volume_columns.items()
            },
            "avg_pack_size": ratio("volume_gl", "volume_pack"),
        }
    )
