"""Raking: reweight the continuous sample to match the full panel's marginal totals on several dimensions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwave.functions.arithmetic import sum_or_zero
from basketwave.operators.joins import join_on, disable_broadcast
from basketwave.operators.periods import Calendar, Period
from basketwave.operators.weights import continuous_sample, compute_wave_weights
from basketwave.plans.kpi_run import get_continuous_weights
from basketwave.sources.executors import ship_library
from basketwave.sources.folders import materialize
from basketwave.sources.warehouse import Warehouse


def build_raking_input(tables: Warehouse, period: Period, panel: int) -> DataFrame:
    """Return the period's households with their stratum, latest ``age_band`` and ``projected`` weight.

    ``start_weight`` is set only for households in the continuous sample.
    """
    calendar = Calendar.of(period)
    panels = tables["panels"]
    wave_weights = compute_wave_weights(
        tables.of_panel("weights_monthly", panel), panels, calendar
    )
    sample = continuous_sample(
        get_continuous_weights(tables, calendar, panel).where("continuo > 0"), panels
    )
    age_bands = (
        tables["households"]
        .where(F.col("dt_record") <= period.last_day)
        .groupBy("hhkey")
        .agg(
            F.expr(
                "max(struct(dt_record, age_of_housewife)).age_of_housewife AS age_band"
            )
        )
    )
    return (
        wave_weights.select("hhkey", "rwbasis", "projected")
        .join(disable_broadcast(age_bands), "hhkey", "left")
        .join(
            disable_broadcast(
                sample.selectExpr("hhkey", "continuous_weight AS start_weight")
            ),
            "hhkey",
            "left",
        )
    )


def rake(households: DataFrame, dimensions: Sequence[str], sweeps: int) -> DataFrame:
    """Compute ``raked_weight`` for the sampled households in the output of :func:`build_raking_input`.

    Each sweep iterates over the dimensions and scales the weights in each category to sum to its
    ``projected`` total. Households that match on all dimensions share a factor, so the sweeps run on the
    contingency table, whose size depends only on the dimensions, and the households are scanned twice.
    """
    households = materialize(households, "raking")
    cell_totals = households.groupBy(*dimensions).agg(
        sum_or_zero("projected").alias("target"),
        sum_or_zero("start_weight").alias("start"),
    )
    ship_library(households.sparkSession)
    schema = f"{cell_totals.select(*dimensions).schema.toDDL()}, factor double"
    factors = cell_totals.groupBy().applyInArrow(
        lambda cells: _fit_raking_factors(cells, dimensions, sweeps), schema
    )
    sample = households.where("start_weight IS NOT NULL")
    raked = join_on(sample, materialize(factors, "factors"), dimensions, null_safe=True)
    return raked.selectExpr(
        "hhkey", *dimensions, "start_weight", "start_weight * factor AS raked_weight"
    )


def _fit_raking_factors(
    cells: pa.Table, dimensions: Sequence[str], sweeps: int
) -> pa.Table:
    """Run iterative proportional fitting and return each cell's dimension values and scaling ``factor``."""
    start_weights = cells["start"].to_numpy()
    target_weights = cells["target"].to_numpy()
    factors = np.ones(len(cells))
    codes_by_dimension = [
        cells[dimension].to_pandas().factorize(use_na_sentinel=False)[0]
        for dimension in dimensions
    ]
    for _ in range(sweeps):
        for category_codes in codes_by_dimension:
            target_totals = np.bincount(category_codes, target_weights)[category_codes]
            current_totals = np.bincount(category_codes, start_weights * factors)[
                category_codes
            ]
            is_scalable = (target_totals > 0) & (current_totals != 0)
            factors[is_scalable] *= (
                target_totals[is_scalable] / current_totals[is_scalable]
            )
    return cells.select(dimensions).append_column("factor", pa.array(factors))
