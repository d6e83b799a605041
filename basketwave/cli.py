"""Command-line interface: run ``python -m basketwave <job> ...`` or ``spark-submit`` ``basketwave/__main__.py``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwave.operators.articles import NO_FACTOR, UnitFactors
from basketwave.operators.periods import (
    PERIOD_KEYS,
    Calendar,
    get_latest_month,
    month_range,
)
from basketwave.plans.category_axes import build_category_axes
from basketwave.plans.data_audit import audit_tables
from basketwave.plans.filter_store import FilterStore
from basketwave.plans.filter_views import FilterViews
from basketwave.plans.group_report import build_group_overview
from basketwave.plans.market_exports import (
    EXPORT_COLUMNS,
    summarize_exports,
    write_filter_exports,
)
from basketwave.plans.month_store import DATED_TABLES, MonthStore
from basketwave.plans.report_batch import run_report_batch
from basketwave.queries.directory import STANDARD_REPORTS
from basketwave.session import build_session
from basketwave.sources.csv_folder import load_household_lists
from basketwave.sources.folders import save, generate_unique_name
from basketwave.sources.schemas import UNIT_FACTOR_COLUMNS
from basketwave.sources.warehouse import Warehouse
from basketwave.streaming.exports import ExportIngestJob
from basketwave.streaming.households import FilterMembers
from basketwave.streaming.job import read_table_stream
from basketwave.streaming.purchases import CompensatedPurchases, RepeatBuyers, Trips
from basketwave.streaming.reports import MonthlyVolumes, QuarterlyKpis

log = logging.getLogger(__name__)

_MAX_ROWS_SHOWN = 200

# Source table for each axis type.
_BREAKDOWN_AXIS_TABLES = {
    "article": "axis_members",
    "shop": "axis_members",
    "household": "axis_household",
}
_AXIS_TABLES = {"product": "axis_movement", **_BREAKDOWN_AXIS_TABLES}

# Streaming job name -> (source table, job factory).
_STREAMING_JOBS = {
    "monthly-volumes": (
        "movements",
        lambda tables, options: MonthlyVolumes(tables, options.output, options.panel),
    ),
    "quarterly-kpis": (
        "movements",
        lambda tables, options: QuarterlyKpis(tables, options.output, options.panel),
    ),
    "trips": ("movements", lambda tables, options: Trips(tables.spark, options.output)),
    "repeat-buyers": (
        "movements",
        lambda tables, options: RepeatBuyers(tables["axis_movement"], options.output),
    ),
    "filter-members": (
        "households",
        lambda tables, options: FilterMembers(
            tables["filter_requests"], options.output
        ),
    ),
}


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _tables(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.database:
        tables = Warehouse.from_catalog(spark, options.database)
    else:
        tables = Warehouse.from_folder(spark, options.tables)
    return MonthStore(spark, options.store).tables(tables) if options.store else tables


def _get_month_ends(tables: Warehouse, options: argparse.Namespace) -> list[date]:
    last_month = options.last or get_latest_month(tables["movements"])
    if last_month is None:
        raise ValueError(
            "there are no purchases to take the last month from; give --last"
        )
    return month_range(options.first or last_month, last_month, options.step)


def _show(df: DataFrame) -> None:
    df.show(_MAX_ROWS_SHOWN, truncate=60)


def _axis(tables: Warehouse, options: argparse.Namespace, axis_type: str) -> DataFrame:
    axis_df = tables[_AXIS_TABLES[axis_type]]
    axis_ids = getattr(options, f"{axis_type}_axes")
    return axis_df.filter(F.col("id_axis").isin(axis_ids)) if axis_ids else axis_df


def _load_published_filter(
    spark: SparkSession, store_path: str, client: str, label: str
) -> DataFrame:
    return FilterStore(spark, store_path, [client]).members(client, label)


def _load_household_filter(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    if options.view:
        folder, households_table, client, label = options.view
        views = FilterViews(spark, folder, [client], households_table)
        views.restore()
        return views.members(client, label)
    return _load_published_filter(spark, *options.filter) if options.filter else None


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = _tables(spark, options)
    if options.built_axes:
        built_axes = Warehouse.from_folder(spark, options.built_axes)
        tables = tables.replacing(
            axis_movement=built_axes["axis_movement"], axis_data=built_axes["axis_data"]
        )
    axis_ids = {
        axis_type: sorted(getattr(options, f"{axis_type}_axes") or [])
        for axis_type in _AXIS_TABLES
    }
    breakdowns = [
        axis_type
        for axis_type in _BREAKDOWN_AXIS_TABLES
        if axis_type in options.by or axis_ids[axis_type]
    ]
    batch = run_report_batch(
        tables.replacing(axis_movement=_axis(tables, options, "product")),
        options.output,
        panel=options.panel,
        month_ends=_get_month_ends(tables, options),
        durations=options.durations,
        positions=options.positions
        and range(options.positions[0], options.positions[1] + 1),
        **{
            f"{axis_type}_axis": _axis(tables, options, axis_type)
            for axis_type in breakdowns
        },
        household_filter=_load_household_filter(spark, options),
        units=UnitFactors(volume=options.unit_factor),
        repeat_rate=options.repeat_rate,
        full_axis=options.show_empty,
        periods_per_job=options.periods_per_job,
        variant=axis_ids | {"built_axes": options.built_axes},
    )
    _show(batch.summary().orderBy(*PERIOD_KEYS))


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = _tables(spark, options)
    write_filter_exports(
        tables,
        options.output,
        Calendar.rolling(_get_month_ends(tables, options), options.durations),
        dict(options.filter)
        | {
            name: _load_published_filter(spark, *args)
            for name, *args in options.published
        },
        panel=options.panel,
        shop_axis=_axis(tables, options, "shop"),
        packing_codes=options.packing_codes,
        product_groups=options.product_groups,
    )


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = _tables(spark, options)
    calendar = Calendar.rolling(_get_month_ends(tables, options), options.durations)
    for name, findings_df in audit_tables(tables, calendar, options.panel).items():
        log.info(
            "%s: %d rows", name, save(findings_df, f"{options.output}/{name}").count()
        )


def _run_group_report(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = _tables(spark, options)
    report_df = build_group_overview(
        tables,
        Calendar.rolling(_get_month_ends(tables, options), options.durations),
        panel=options.panel,
        packing_codes=options.packing_codes,
        group_names=spark.read.parquet(options.lookup) if options.lookup else None,
    )
    _show(save(report_df, options.output).orderBy(*PERIOD_KEYS, F.desc("value")))


def _load_store(spark: SparkSession, options: argparse.Namespace) -> None:
    store = MonthStore(spark, options.output)
    store.load(_tables(spark, options), options.months, options.only)
    sheet_df = save(
        store.control_sheet(options.months, options.only),
        _make_run_path(options.output, "control_sheets"),
    )
    _show(sheet_df.orderBy(F.desc("month_start"), "table_name"))


def _make_run_path(store_path: str, subfolder: str) -> str:
    return f"{store_path}/{subfolder}/{generate_unique_name(f'{datetime.now(UTC):%Y%m%dT%H%M%S}')}"


def _save_and_check_outcomes(
    outcomes_df: DataFrame, store_path: str, failure_status: str
) -> None:
    """Save a run's outcomes in the filter store, show counts by status, and exit if any has ``failure_status``."""
    path = _make_run_path(store_path, "outcomes")
    status_counts_df = save(outcomes_df, path).groupBy("status").count()
    log.info("all outcomes are in %s", path)
    _show(status_counts_df.orderBy("status"))
    if failure_count := dict(status_counts_df.collect()).get(failure_status):
        raise SystemExit(
            f"{failure_count} filter(s) have the status {failure_status}; see {path}"
        )


def _publish_filters(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = _tables(spark, options)
    store = FilterStore(spark, options.output, options.clients)
    if options.conditions:
        store.adopt(tables["filter_requests"])
        outcomes_df = store.publish_conditions(
            tables["filter_conditions"], tables["households"]
        )
    else:
        outcomes_df = store.publish(tables["filter_requests"], tables["households"])
    _save_and_check_outcomes(outcomes_df, options.output, "mismatch")


def _publish_views(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = _tables(spark, options)
    views = FilterViews(spark, options.output, options.clients, options.households)
    if options.conditions:
        views.adopt(tables["filter_requests"])
        outcomes_df = views.publish_conditions(tables["filter_conditions"])
    else:
        outcomes_df = views.publish(tables["filter_requests"])
    _save_and_check_outcomes(outcomes_df, options.output, "mismatch")


def _restore_views(spark: SparkSession, options: argparse.Namespace) -> None:
    views = FilterViews(spark, options.output, [], options.households)
    views.restore()
    status = F.when(F.isnull("snapshots"), "failed").otherwise("readable")
    _save_and_check_outcomes(
        views.sizes().withColumn("status", status), options.output, "failed"
    )


def _refresh_filters(spark: SparkSession, options: argparse.Namespace) -> None:
    outcomes_df = FilterStore(spark, options.output, []).refresh(
        _tables(spark, options)["households"]
    )
    _save_and_check_outcomes(outcomes_df, options.output, "failed")


def _build_axes(spark: SparkSession, options: argparse.Namespace) -> None:
    build_category_axes(_tables(spark, options), options.output)


def _publish_condition(spark: SparkSession, options: argparse.Namespace) -> None:
    store = FilterStore(spark, options.output, options.clients)
    households_df = _tables(spark, options)["households"]
    outcome = store.publish_condition(
        options.client, options.label, options.condition, households_df
    ).first()
    if outcome.status != "published":
        raise SystemExit(f"{outcome.flt_name}: {outcome.status}")
    log.info(
        "%s has id %d and %d households",
        outcome.flt_name,
        outcome.id_flt,
        outcome.households,
    )


def _pivot_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    _show(summarize_exports(spark, options.folder, options.output).coverage)


def _stack_household_lists(spark: SparkSession, options: argparse.Namespace) -> None:
    load_household_lists(spark, options.folder, options.output)


def _run_standard_report(spark: SparkSession, options: argparse.Namespace) -> None:
    save(STANDARD_REPORTS[options.name](spark, options.tables), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    table, job_factory = _STREAMING_JOBS[options.name]
    job = job_factory(_tables(spark, options), options)
    job.start(
        read_table_stream(spark, table, options.inbox, options.files_per_batch),
        options.every,
    ).awaitTermination()


def _pair_purchases(spark: SparkSession, options: argparse.Namespace) -> None:
    purchases_df = read_table_stream(
        spark, "movements", options.purchases, options.files_per_batch
    )
    panel_df = read_table_stream(
        spark, "movement_panel", options.panel_rows, options.files_per_batch
    )
    stream_df = CompensatedPurchases.both(purchases_df, panel_df, options.panel)
    CompensatedPurchases(spark, options.output).start(
        stream_df, options.every
    ).awaitTermination()


def _watch_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    job = ExportIngestJob(spark, options.folder, options.output, options.columns)
    job.start(job.arrivals(), options.every).awaitTermination()


def _add_axes(job: argparse.ArgumentParser, *kinds: str) -> None:
    for kind in kinds:
        job.add_argument(
            f"--{kind}-axes",
            type=int,
            nargs="+",
            metavar="ID",
            help=f"report by just these {kind} axes",
        )


def _build_parser() -> argparse.ArgumentParser:
    table_args = argparse.ArgumentParser(add_help=False)
    source_group = table_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder that holds <table>.parquet")
    source_group.add_argument(
        "--database", help="catalog database that holds the tables"
    )
    table_args.add_argument(
        "--store", help="take the dated tables from this folder, which load-store wrote"
    )

    period_args = argparse.ArgumentParser(add_help=False, parents=[table_args])
    period_args.add_argument("--panel", type=int, default=1)
    period_args.add_argument(
        "--first",
        type=_parse_month,
        metavar="YYYY-MM",
        help="end of the first period (default: --last)",
    )
    period_args.add_argument(
        "--last",
        type=_parse_month,
        metavar="YYYY-MM",
        help="end of the last period (default: latest data)",
    )
    period_args.add_argument(
        "--step", type=int, default=3, help="months between period ends (default: 3)"
    )
    period_args.add_argument(
        "--durations",
        type=int,
        nargs="+",
        default=[12],
        help="months per period (default: 12)",
    )

    folder_args = argparse.ArgumentParser(add_help=False)
    folder_args.add_argument("folder", help="folder of CSV files")

    parser = argparse.ArgumentParser(
        prog="basketwave", description="Household-panel jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler, parent: argparse.ArgumentParser | None, summary: str
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, parents=[parent] if parent else [], help=summary, description=summary
        )
        job.add_argument("--output", required=True, help="folder to write to")
        job.set_defaults(run=handler)
        return job

    report = add_job(
        "report",
        _run_report,
        period_args,
        "write a labelled KPI report per period, skipping finished ones",
    )
    report.add_argument("--positions", type=int, nargs=2, metavar=("FROM", "TO"))
    report.add_argument(
        "--by",
        nargs="+",
        choices=_BREAKDOWN_AXIS_TABLES,
        default=[],
        help="report by all axes of these kinds",
    )
    _add_axes(report, *_AXIS_TABLES)
    filter_group = report.add_mutually_exclusive_group()
    filter_group.add_argument(
        "--filter",
        nargs=3,
        metavar=("STORE", "CLIENT", "LABEL"),
        help="a published household filter",
    )
    filter_group.add_argument(
        "--view",
        nargs=4,
        metavar=("FOLDER", "HOUSEHOLDS", "CLIENT", "LABEL"),
        help="a filter's view",
    )
    report.add_argument("--unit-factor", choices=UNIT_FACTOR_COLUMNS, default=NO_FACTOR)
    report.add_argument("--repeat-rate", action="store_true")
    report.add_argument(
        "--show-empty",
        nargs="?",
        const="product",
        choices=_AXIS_TABLES,
        help="list this axis in full",
    )
    report.add_argument(
        "--built-axes",
        metavar="FOLDER",
        help="report on the product axes that build-axes wrote",
    )
    report.add_argument(
        "--periods-per-job",
        type=int,
        help="write this many periods at a time (default: all)",
    )

    export = add_job(
        "export",
        _run_export,
        period_args,
        "write a market's retailer report per filter and period as CSV",
    )
    export.add_argument("--packing-codes", type=int, nargs="+", required=True)
    export.add_argument("--product-groups", nargs="+", required=True)
    export.add_argument(
        "--filter", nargs=2, action="append", default=[], metavar=("NAME", "CONDITION")
    )
    metavars = ("NAME", "STORE", "CLIENT", "LABEL")
    export.add_argument(
        "--published",
        nargs=4,
        action="append",
        default=[],
        metavar=metavars,
        help="a stored filter",
    )
    _add_axes(export, "shop")

    groups = add_job(
        "group-report",
        _run_group_report,
        period_args,
        "store the KPIs and value share of every product group",
    )
    groups.add_argument("--packing-codes", type=int, nargs="+", required=True)
    groups.add_argument(
        "--lookup",
        help="Parquet table of id_pg and product_group (default: the catalogue's groups)",
    )

    load = add_job(
        "load-store",
        _load_store,
        table_args,
        "load the dated tables into a store that is kept by month",
    )
    load.add_argument(
        "--months",
        type=_parse_month,
        nargs="+",
        metavar="YYYY-MM",
        help="default: all that have rows",
    )
    load.add_argument(
        "--only",
        nargs="+",
        choices=DATED_TABLES,
        default=DATED_TABLES,
        help="load just these tables",
    )

    add_job(
        "pivot",
        _pivot_exports,
        folder_args,
        "stack a folder of exports and pivot them by period",
    )
    add_job(
        "stack-lists",
        _stack_household_lists,
        folder_args,
        "stack a folder of household lists into one table",
    )
    add_job("audit", _run_audit, period_args, "check the loaded data before a batch")
    add_job(
        "build-axes",
        _build_axes,
        table_args,
        "build and register a product axis for every product group",
    )
    add_job(
        "refresh-filters",
        _refresh_filters,
        table_args,
        "bring the stored member lists up to date",
    )

    publish = add_job(
        "publish-filters",
        _publish_filters,
        table_args,
        "check, register and store the requested filters",
    )
    views = add_job(
        "publish-views",
        _publish_views,
        table_args,
        "check and register the requested filters as live views",
    )
    restore = add_job(
        "restore-views",
        _restore_views,
        None,
        "make the filters' views again, and count through them",
    )
    for job in (publish, views):
        job.add_argument(
            "--conditions",
            action="store_true",
            help="take filter_conditions, not filter_requests",
        )
    for job in (views, restore):
        job.add_argument(
            "--households",
            required=True,
            metavar="TABLE",
            help="the catalog table that the views read",
        )
    condition = add_job(
        "publish-condition",
        _publish_condition,
        table_args,
        "check, register and store a SQL condition",
    )
    for argument in ("client", "label", "condition"):
        condition.add_argument(argument)
    for job in (publish, views, condition):
        job.add_argument(
            "--clients",
            nargs="+",
            required=True,
            help="the clients that may own filters",
        )

    stream = add_job(
        "stream",
        _stream,
        table_args,
        "take in newly arrived files and update a stored result",
    )
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the Parquet files arrive"
    )

    pair = add_job(
        "pair-purchases",
        _pair_purchases,
        None,
        "pair arriving purchases with their arriving panel rows",
    )
    pair.add_argument(
        "--purchases", required=True, help="folder in which the movements arrive"
    )
    pair.add_argument(
        "--panel-rows",
        required=True,
        help="folder in which the movement_panel rows arrive",
    )
    for job in (stream, pair):
        job.add_argument("--panel", type=int, default=1)
        job.add_argument(
            "--files-per-batch",
            type=int,
            default=1000,
            help="a backlog is taken in batches of this size",
        )

    watch = add_job(
        "watch-exports",
        _watch_exports,
        folder_args,
        "add newly arrived exports to a stacked table",
    )
    watch.add_argument(
        "--columns",
        nargs="+",
        default=EXPORT_COLUMNS,
        help="the leading columns; others are kept too",
    )

    for job in (stream, pair, watch):
        job.add_argument(
            "--every",
            help="keep running, at an interval such as '1 hour' (default: stop when caught up)",
        )

    standard = add_job(
        "standard",
        _run_standard_report,
        None,
        "store one of the standard reports as a Parquet table",
    )
    standard.add_argument(
        "name", choices=STANDARD_REPORTS, metavar="name", help="one of %(choices)s"
    )
    standard.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketwave").setLevel(logging.INFO)
    options.run(build_session(), options)
