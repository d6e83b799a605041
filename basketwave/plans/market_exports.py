"""Export retailer reports as CSV files, and consolidate a folder of exports into one pivot table."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.functions.text import extract_export_filter
from basketwave.operators.conditions import is_valid_condition
from basketwave.operators.exports import METRICS, coverage, pivot_by_period
from basketwave.operators.filters import condition_members
from basketwave.operators.households import prune_snapshots, validate_filter_freshness
from basketwave.operators.kpi import with_ratios
from basketwave.operators.labels import LABEL, with_labels
from basketwave.operators.periods import Calendar, Period
from basketwave.plans.kpi_run import market_kpis
from basketwave.sources.csv_folder import (
    FILE,
    union_csv_by_name,
    write_csv_by_source_file,
)
from basketwave.sources.folders import Location, materialize, save
from basketwave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Placeholders: duration, end month and household filter name.
_EXPORT_FILENAME_TEMPLATE = "kpi_%d_%s__%s.csv"

# The columns of an exported retailer report.
EXPORT_COLUMNS = ("month_end", *LABEL, *METRICS)

EXPORT_TYPES = {
    "month_end": "date",
    "duration": "int",
    "level": "int",
    **dict.fromkeys(("id_axis", "position_number", "id_shop"), "bigint"),
    **dict.fromkeys(METRICS, "double"),
}


def build_retailer_report(
    tables: Warehouse,
    calendar: Calendar,
    *,
    panel: int,
    shop_axis: DataFrame,
    **market_kwargs,
) -> DataFrame:
    """Compute a market's KPIs and ratios for each labeled shop position, including hidden positions.

    ``market_kwargs`` is forwarded to :func:`~basketwave.plans.kpi_run.market_kpis`.
    """
    kpis = market_kpis(
        tables, calendar, panel=panel, shop_axis=shop_axis, **market_kwargs
    ).table.drop("id_panel")
    return with_labels(with_ratios(kpis), tables["axis_data"], name_hidden=True)


def _union_filter_members(
    tables: Warehouse, calendar: Calendar, filters: Iterable[str | DataFrame]
) -> DataFrame:
    """Union the members of all filters (SQL conditions or member lists), with the filter index as ``id_flt``."""
    member_dfs, conditions = [], {}
    for filter_id, hh_filter in enumerate(filters):
        if isinstance(hh_filter, str):
            if not is_valid_condition(tables["households"], hh_filter):
                raise ValueError(f"not a valid household filter: {hh_filter}")
            conditions[filter_id] = hh_filter
        else:
            validate_filter_freshness(hh_filter, calendar, tables["movements"])
            member_dfs.append(
                hh_filter.selectExpr(f"{filter_id}L AS id_flt", "hhkey", "dt_year")
            )
    if conditions:
        member_dfs.append(
            condition_members(
                prune_snapshots(tables["households"], calendar, "year"), conditions
            )
        )
    return reduce(DataFrame.union, member_dfs)


def write_filter_exports(
    tables: Warehouse,
    folder: str,
    calendar: Calendar,
    filters: Mapping[str, str | DataFrame],
    **report_kwargs,
) -> DataFrame:
    """Write :func:`build_retailer_report` output per filter and period as ``kpi_<duration>_<month_end>__<filter>.csv``.

    ``filters`` maps names to SQL conditions on the households, or to published member lists. All reports are
    computed in one pass over the purchases; their rows are returned with the filter name as ``hh_filter``.
    Existing files are logged and read back instead of overwritten, so the result matches the file contents.
    """
    invalid_names = [
        name for name in filters if not name or "__" in name or "/" in name
    ]
    if invalid_names or not filters:
        raise ValueError(
            f"exports need filters whose names are not empty and hold neither '__' nor '/': {invalid_names}"
        )
    requested_files = {
        _EXPORT_FILENAME_TEMPLATE % (p.duration, p.month_end, name): p
        for p in calendar.listed
        for name in filters
    }
    existing_files = sorted(
        requested_files.keys() & set(Location.at(tables.spark, folder).names())
    )
    missing_files = {
        name: period
        for name, period in requested_files.items()
        if name not in existing_files
    }
    report_dfs = (
        [_export_reports(tables, folder, missing_files, filters, report_kwargs)]
        if missing_files
        else []
    )
    if existing_files:
        log.warning(
            "%s: %d exports exist and are not computed again: %s",
            folder,
            len(existing_files),
            ", ".join(existing_files),
        )
        existing_df = read_exports(tables.spark, folder, files=existing_files)
        report_dfs.append(
            existing_df.withColumn(
                "hh_filter", F.regexp_replace("hh_filter", r"\.csv\z", "")
            )
        )
    return reduce(DataFrame.unionByName, report_dfs)


def _export_reports(
    tables: Warehouse,
    folder: str,
    files: Mapping[str, Period],
    filters: Mapping[str, str | DataFrame],
    report_kwargs: dict,
) -> DataFrame:
    calendar = Calendar.of(*files.values())
    members = _union_filter_members(tables, calendar, filters.values())
    reports = build_retailer_report(
        tables, calendar, household_filter=members, **report_kwargs
    )
    filter_name = F.lit(list(filters))[F.col("id_flt").cast("int")]
    reports = reports.select(
        F.format_string(
            _EXPORT_FILENAME_TEMPLATE,
            "duration",
            F.col("month_end").cast("string"),
            filter_name,
        ).alias(FILE),
        filter_name.alias("hh_filter"),
        "month_end",
        *reports.drop("id_flt", "month_end", "duration").columns,
    )
    reports = materialize(reports, "exports").filter(F.col(FILE).isin(list(files)))
    write_csv_by_source_file(reports.drop("hh_filter"), folder, files)
    return reports.drop(FILE)


def read_exports(
    spark: SparkSession,
    folder: str,
    *,
    expected: Iterable[str] = (),
    files: Iterable[str] | None = None,
) -> DataFrame:
    """Read a folder of exports into one DataFrame, deriving ``hh_filter`` from each file name's suffix.

    Any ``expected`` columns missing from all files are added as nulls. For ``files`` see
    :func:`~basketwave.sources.csv_folder.union_csv_by_name`.
    """
    exports_df = union_csv_by_name(spark, folder, EXPORT_TYPES, files=files).drop(
        "hh_filter"
    )
    missing_cols = [name for name in expected if name not in exports_df.columns]
    null_cols = [
        F.lit(None).cast(EXPORT_TYPES.get(name, "string")).alias(name)
        for name in missing_cols
    ]
    return exports_df.select(
        extract_export_filter(FILE).alias("hh_filter"), "*", *null_cols
    ).drop(FILE)


def consolidate_exports(
    spark: SparkSession, folder: str, output_path: str, *, expected: Iterable[str] = ()
) -> DataFrame:
    """Save the result of :func:`read_exports` to ``output_path`` and return the saved table."""
    return save(read_exports(spark, folder, expected=expected), output_path)


@dataclass(frozen=True)
class ExportSummary:
    """The unioned exports (``data``), their pivot by period, and a coverage check for missing periods."""

    data: DataFrame
    pivot: DataFrame
    coverage: DataFrame


def summarize_exports(
    spark: SparkSession, folder: str, output_path: str
) -> ExportSummary:
    """Union the exports into the table ``<output_path>/data`` and pivot them into ``<output_path>/pivot``.

    The pivot is also written to ``<output_path>/pivot.csv`` for use in a spreadsheet.
    """
    expected = ("month_end", "position_number", "position_name")
    exports_df = consolidate_exports(
        spark, folder, f"{output_path}/data", expected=expected
    )
    pivot_df = save(pivot_by_period(exports_df), f"{output_path}/pivot")
    write_csv_by_source_file(pivot_df.withColumn(FILE, F.lit("pivot.csv")), output_path)
    return ExportSummary(exports_df, pivot_df, coverage(exports_df))
