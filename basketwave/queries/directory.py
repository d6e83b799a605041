"""Registry of standard reports by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketwave.queries import (
    audits,
    buyers,
    estimates,
    filters,
    market,
    models,
    positions,
    universe,
)

STANDARD_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: report
    for module in (
        positions,
        universe,
        filters,
        audits,
        market,
        buyers,
        estimates,
        models,
    )
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(report).parameters) == ["spark", "data_dir"]
}
