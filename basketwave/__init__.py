"""Household-panel analytics on Spark: projected KPIs, household filters and buyer analyses."""

from basketwave.operators.articles import UnitFactors
from basketwave.operators.kpi import with_ratios
from basketwave.operators.periods import Calendar, Period
from basketwave.plans.filter_store import FilterStore
from basketwave.plans.filter_views import FilterViews
from basketwave.plans.kpi_run import KpiRun, market_kpis, position_kpis
from basketwave.plans.month_store import MonthStore
from basketwave.session import build_session
from basketwave.sources.warehouse import Warehouse

__all__ = [
    "Calendar",
    "FilterStore",
    "FilterViews",
    "KpiRun",
    "MonthStore",
    "Period",
    "UnitFactors",
    "Warehouse",
    "build_session",
    "market_kpis",
    "position_kpis",
    "with_ratios",
]
