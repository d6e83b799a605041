"""A single entry point for all data quality checks on a planned batch."""

from pyspark.sql import DataFrame

from basketwave.analyses import audits
from basketwave.operators.periods import Calendar
from basketwave.plans.kpi_run import get_continuous_weights
from basketwave.sources.warehouse import Warehouse


def audit_tables(
    tables: Warehouse, calendar: Calendar, panel_id: int
) -> dict[str, DataFrame]:
    """Return audit results keyed by name, limited to the data that a run over ``calendar`` would read."""
    movements = calendar.clip(tables["movements"], "movedate")
    movement_panel = calendar.clip(
        tables.of_panel("movement_panel", panel_id), "movedate"
    )
    axis = calendar.clip(tables["axis_movement"], "movedate")
    weights = tables.of_panel("weights_monthly", panel_id)
    continuous_weights = get_continuous_weights(tables, calendar, panel_id)
    return {
        "weights": audits.audit_weights(
            calendar.overlapping(weights, "dt_start", "greatest(dt_start, dt_end)")
        ),
        "continuous_sample": audits.compute_continuous_sample_sizes(
            continuous_weights, tables.of_panel("panels", panel_id), calendar
        ),
        "article_versions": audits.audit_article_versions(
            movements, tables["articles"]
        ),
        "purchases": audits.summarize_purchase_outcomes(
            movements, movement_panel, weights
        ),
        "product_axis": audits.audit_product_axis(axis, movements, tables["axis_data"]),
    }
