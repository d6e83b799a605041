"""KPI runs by product position and for a whole market defined by its articles.

Both return a :class:`KpiRun`, a lazy plan that covers all periods of a calendar. Only the statistics needed for
planning are computed eagerly, from key columns: hot household-month keys and the sizes of the axes and weights.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from basketwave.operators import kpi
from basketwave.operators.articles import (
    ARTICLE_VERSION_KEYS,
    UnitFactors,
    build_article_universe,
    compute_unit_factors,
    join_counted_versions,
    join_article_versions,
)
from basketwave.operators.axes import (
    ARTICLE,
    AXIS_KEYS,
    SHOP,
    get_axis_keys,
    compute_fan_out,
    prefilter_by_axis,
    semi_join_product_axis,
    filter_positions,
    join_article_axis,
    join_product_axis,
    join_shop_axis,
)
from basketwave.operators.households import (
    HouseholdSegmentation,
    validate_filter_freshness,
)
from basketwave.operators.hot_keys import HotKeys
from basketwave.operators.periods import PERIOD_KEYS, Calendar, Period
from basketwave.operators.purchases import (
    TRIP_KEYS,
    join_compensation,
    count_purchase_copies,
    expand_by_panel,
    find_hot_months,
    exclude_audited,
)
from basketwave.operators.rollup import (
    household_months,
    aggregate_period_buyers,
    aggregate_trips,
    apply_trip_weights,
)
from basketwave.operators.weights import (
    HOUSEHOLD_PERIOD_KEYS,
    PANEL_PERIOD_KEYS,
    continuous_sample,
    compute_weight_coverage,
    compute_wave_weights,
)
from basketwave.operators.workload import UNKNOWN_WORKLOAD, Workload
from basketwave.sources.schemas import require_columns
from basketwave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KpiRun:
    """The results of a run, from stratum level to the final report. Every row includes its panel and period.

    ``strata`` has one row per report cell and weighting stratum. If the run allocates buyers across
    household groups (``shares_out``), it also contains the whole-panel rows, flagged by ``is_base``.
    """

    keys: list[str]
    measures: list[str]
    strata: DataFrame
    shares_out: bool

    @property
    def cells(self) -> DataFrame:
        """The strata rolled up to report cells, including intermediate measures such as uncorrected buyers."""
        return kpi.roll_up_strata(self.strata, self.keys)

    @property
    def table(self) -> DataFrame:
        """One row per report cell, with only the reported measures."""
        cells = self.cells.filter("NOT is_base") if self.shares_out else self.cells
        return cells.selectExpr(*PANEL_PERIOD_KEYS, *self.keys, *self.measures)


def position_kpis(
    tables: Warehouse,
    calendar: Calendar,
    *,
    panel: int | None,
    positions: Iterable[int] | None = None,
    article_axis: DataFrame | None = None,
    shop_axis: DataFrame | None = None,
    household_axis: DataFrame | None = None,
    household_filter: DataFrame | None = None,
    units: UnitFactors | None = None,
    repeat_rate: bool = False,
) -> KpiRun:
    """Compute projected value, volumes, trips, corrected buyers and population for each product position.

    Args:
        tables: the panel tables; ``axis_movement`` is the product axis.
        calendar: the periods to report on.
        panel: the panel whose weights to use, or ``None`` to report every panel separately.
        positions: the product positions to report on. Defaults to all.
        article_axis: breaks down each position by article, as of the purchase date.
        shop_axis: breaks down each position by shop.
        household_axis: breaks down each position by household group.
        household_filter: member lists (``id_flt``, ``hhkey``, ``dt_year``). Without a household axis, KPIs
            are computed per ``id_flt``. With one, non-members are excluded from the household positions.
            A published list that does not cover the last month is rejected as stale.
        units: the article factors that convert volume to standard units.
        repeat_rate: adds the share of continuously reporting buyers who made more than one trip.
            Each period's continuous weights are counted and logged eagerly, before the run executes.
    """
    if household_filter is not None:
        validate_filter_freshness(household_filter, calendar, tables["movements"])
    if isinstance(positions, Iterator):
        positions = list(positions)
    hot = find_hot_months(calendar.clip(tables["movements"], "movedate"))
    workload = Workload.of(product_axis(tables, calendar, positions))
    if article_axis is not None:
        require_columns(
            article_axis, [*AXIS_KEYS, *ARTICLE_VERSION_KEYS], "the article axis"
        )
        workload *= compute_fan_out(article_axis, "article")
    run_kwargs = {"panel": panel, "workload": workload}
    trips = aggregate_position_trips(
        tables,
        calendar,
        hot,
        positions=positions,
        article_axis=article_axis,
        units=units,
        **run_kwargs,
    )
    keys = AXIS_KEYS + (get_axis_keys(ARTICLE) if article_axis is not None else [])
    if household_axis is not None:
        require_columns(household_axis, ["dt_record"], "the household axis")
        snapshots = calendar.clip(household_axis, "dt_record")
        segmentation = HouseholdSegmentation.by_axis(
            snapshots, within=household_filter, workload=Workload.of(snapshots)
        )
    else:
        segmentation = (
            None
            if household_filter is None
            else HouseholdSegmentation.by_filter(household_filter)
        )
    return compute_kpis_from_trips(
        tables,
        trips,
        keys,
        calendar,
        hot,
        shop_axis=shop_axis,
        cut=segmentation,
        repeat_rate=repeat_rate,
        **run_kwargs,
    )


def market_kpis(
    tables: Warehouse,
    calendar: Calendar,
    *,
    panel: int | None,
    packing_codes: Iterable[int] | None = None,
    product_groups: Iterable[str] | None = None,
    group_names: DataFrame | None = None,
    universe: DataFrame | None = None,
    shop_axis: DataFrame | None = None,
    household_filter: DataFrame | None = None,
    by_article: bool = False,
    by_group: bool = False,
) -> KpiRun:
    """Compute the KPIs of a whole market, excluding purchases with an audit flag.

    Args:
        tables: the panel tables.
        calendar: the periods to report on.
        panel: the panel whose weights to use, or ``None`` to report every panel separately.
        packing_codes: with ``product_groups``, selects the market's articles from the catalogue.
        product_groups: see ``packing_codes``. Optional with ``by_group``, where it defaults to all groups.
        group_names: a lookup (``id_pg``, ``product_group``) that overrides the catalogue's product groups.
            A code mapped to several groups counts in each, and unmapped codes are excluded.
        universe: the market's articles (``article``, ``reporting_from``, ``to_date``), used instead of
            the previous three arguments.
        shop_axis: breaks down the market by shop. Its keys have no suffix because it is the only axis.
        household_filter: member lists (``id_flt``, ``hhkey``, ``dt_year``), read as of 1 January.
            Each ``id_flt`` is treated as a separate panel.
        by_article: returns one row per article.
        by_group: returns one row per product group, each treated as a separate market.
    """
    if household_filter is not None:
        validate_filter_freshness(household_filter, calendar, tables["movements"])
    if universe is None:
        if packing_codes is None or (product_groups is None and not by_group):
            raise ValueError(
                "a market needs packing codes and product groups, or a universe of articles"
            )
        universe = build_article_universe(
            tables["articles"], packing_codes, product_groups, group_names
        )
    group_keys = ["product_group"] if by_group else []
    require_columns(
        universe, [*ARTICLE_VERSION_KEYS, *group_keys], "the article universe"
    )
    movements = exclude_audited(tables["movements"])
    universe = _filter_overlapping_versions(universe, calendar)
    hot = find_hot_months(calendar.clip(tables["movements"], "movedate"))
    workload = Workload.of(calendar.clip(tables["movements"], "movedate"))
    # Join the articles first to drop purchases outside the market before any shuffle on the purchase key.
    if by_group:
        market_movements = join_article_versions(
            movements, universe.select(*ARTICLE_VERSION_KEYS), "left_semi"
        )
        purchases = _load_compensated_purchases(
            tables, market_movements, calendar, hot, panel, workload
        )
        purchases = join_counted_versions(purchases, universe, group_keys)
    else:
        purchases = _load_compensated_purchases(
            tables,
            join_counted_versions(movements, universe),
            calendar,
            hot,
            panel,
            workload,
        )
    keys = [*group_keys, "article"] if by_article else group_keys
    trips = aggregate_trips(
        purchases, keys, _estimate_trip_workload(workload, tables, calendar, hot)
    )
    segmentation = (
        None
        if household_filter is None
        else HouseholdSegmentation.by_filter(household_filter, "year", standalone=True)
    )
    run = compute_kpis_from_trips(
        tables,
        trips,
        keys,
        calendar,
        hot,
        panel=panel,
        shop_axis=shop_axis,
        shop_suffix="",
        cut=segmentation,
        workload=workload,
    )
    return replace(run, measures=[name for name in run.measures if name != "volume_su"])


def _filter_overlapping_versions(versions: DataFrame, calendar: Calendar) -> DataFrame:
    return calendar.overlapping(versions, "reporting_from", "to_date")


def _get_overlapping_weights(
    tables: Warehouse, calendar: Calendar, panel: int | None
) -> DataFrame:
    """Return the monthly weights that can apply to a purchase in one of the calendar's periods."""
    weights = calendar.clip(tables.of_panel("weights_monthly", panel), "dt_start")
    return calendar.cut_short(weights, "dt_start", "dt_end")


def _load_compensated_purchases(
    tables: Warehouse,
    movements: DataFrame,
    calendar: Calendar,
    hot: HotKeys,
    panel: int | None,
    workload: Workload,
) -> DataFrame:
    movements = calendar.clip(movements, "movedate")
    if panel is None:
        movements = expand_by_panel(
            movements, _get_overlapping_weights(tables, calendar, panel), hot
        )
    movement_panel = calendar.clip(tables.of_panel("movement_panel", panel), "movedate")
    return join_compensation(movements, movement_panel, workload=workload)


def _estimate_trip_workload(
    workload: Workload, tables: Warehouse, calendar: Calendar, hot: HotKeys
) -> Workload:
    """Estimate the workload of the trip aggregation.

    A hot trip key implies a hot month, so sampling is skipped when there are no hot months.
    """
    return (
        workload.unless_hot(calendar.clip(tables["movements"], "movedate"), *TRIP_KEYS)
        if hot.salts
        else workload
    )


def product_axis(
    tables: Warehouse, calendar: Calendar, positions: Iterable[int] | None = None
) -> DataFrame:
    """Return the product axis filtered to the given calendar and positions."""
    return filter_positions(
        calendar.clip(tables["axis_movement"], "movedate"), positions
    )


def aggregate_position_trips(
    tables: Warehouse,
    calendar: Calendar,
    hot: HotKeys,
    *,
    panel: int | None,
    positions: Iterable[int] | None = None,
    article_axis: DataFrame | None = None,
    units: UnitFactors | None = None,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> DataFrame:
    """Aggregate compensated amounts by trip and position. This is the first step of :func:`position_kpis`."""
    axis = product_axis(tables, calendar, positions)
    trip_workload = _estimate_trip_workload(workload, tables, calendar, hot)
    tables = prefilter_by_axis(tables, axis)
    movements = tables["movements"]
    if panel is None:
        # Expanding purchases by panel adds shuffles, so first drop those that are not on the axis.
        movements = semi_join_product_axis(count_purchase_copies(movements), axis)
    purchases = _load_compensated_purchases(
        tables, movements, calendar, hot, panel, workload
    )
    purchases = join_product_axis(purchases, axis, workload=workload)
    keys = list(AXIS_KEYS)
    if units is not None and units.columns:
        factors = compute_unit_factors(
            _filter_overlapping_versions(tables["articles"], calendar), units
        )
        purchases = join_counted_versions(purchases, factors, ["su_factor_vol"], "left")
    if article_axis is not None:
        require_columns(article_axis, ARTICLE_VERSION_KEYS, "the article axis")
        purchases = join_article_axis(
            purchases, _filter_overlapping_versions(article_axis, calendar)
        )
        keys += get_axis_keys(ARTICLE)
    return aggregate_trips(purchases, keys, trip_workload)


def compute_kpis_from_trips(
    tables: Warehouse,
    trips: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    hot: HotKeys,
    *,
    panel: int | None,
    shop_axis: DataFrame | None = None,
    shop_suffix: str = SHOP,
    cut: HouseholdSegmentation | None = None,
    repeat_rate: bool = False,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> KpiRun:
    """Weight trip totals grouped by ``keys``, join any shop axis, then call :func:`compute_kpis_from_months`."""
    if shop_axis is not None:
        require_columns(shop_axis, [*AXIS_KEYS, "id_shop"], "the shop axis")
        workload *= compute_fan_out(shop_axis, "id_shop")
    weights = _get_overlapping_weights(tables, calendar, panel)
    weights_workload = Workload.of(weights)
    coverage = compute_weight_coverage(
        weights, tables["panels"], workload=weights_workload
    )
    trips = apply_trip_weights(trips, coverage, hot, max(workload, weights_workload))
    if shop_axis is not None:
        trips = join_shop_axis(trips, shop_axis, shop_suffix)
        keys = [*keys, *get_axis_keys(shop_suffix)]
    months = household_months(trips, keys)
    return compute_kpis_from_months(
        tables,
        months,
        keys,
        calendar,
        panel=panel,
        cut=cut,
        repeat_rate=repeat_rate,
        workload=workload,
    )


def compute_kpis_from_months(
    tables: Warehouse,
    months: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    *,
    panel: int | None,
    cut: HouseholdSegmentation | None = None,
    repeat_rate: bool = False,
    workload: Workload = UNKNOWN_WORKLOAD,
) -> KpiRun:
    """Roll up household months into periods, count buyers and apply the buyer correction.

    This is the final step of every run. ``workload`` is the approximate row count of ``months``.
    """
    weights = tables.of_panel("weights_monthly", panel)
    # Each month fans out to all of its periods, then is aggregated with the buyer's other months in each period.
    # The square root lies between no fan-out and full fan-out, so it underestimates by at most a factor of
    # itself, regardless of panel size.
    fan_out = math.sqrt(calendar.overlap)
    weights_workload = Workload.of(calendar.clip(weights, "dt_start")) * fan_out
    workload = max(workload * fan_out, weights_workload)

    sample, measures = None, list(kpi.MEASURES)
    if repeat_rate:
        continuous_weights = get_continuous_weights(tables, calendar, panel)
        log_continuous_weight_counts(continuous_weights, calendar)
        sample = continuous_sample(
            weights_workload.gather(continuous_weights, *HOUSEHOLD_PERIOD_KEYS),
            tables["panels"],
        )
        measures.append("repeat_rate_cs")

    wave_weights = compute_wave_weights(weights, tables["panels"], calendar, workload)
    households = kpi.build_group_membership(
        wave_weights, cut and cut.during(calendar), sample, weights_workload
    )
    group_keys = cut.keys if cut else []
    allocates_buyers = cut is not None and not cut.standalone

    buyers = aggregate_period_buyers(months, calendar, keys, workload)
    strata = kpi.correct_buyers(
        kpi.aggregate_by_stratum(
            buyers, households, calendar, keys, group_keys, workload
        )
    )
    if allocates_buyers:
        strata = kpi.allocate_buyers(strata, keys)
    return KpiRun([*keys, *group_keys], measures, strata, allocates_buyers)


def get_continuous_weights(
    tables: Warehouse, calendar: Calendar, panel: int | None
) -> DataFrame:
    """Return the weight rows whose date range exactly matches a period, with its ``month_end`` and ``duration``.

    A household that reported in a month is continuous for that month, so one-month periods use the monthly weights.
    """
    predicates_by_table = {}
    if 1 in calendar.durations:
        predicates_by_table["weights_monthly"] = "duration = 1"
    if max(calendar.durations) > 1:
        predicates_by_table["weights_continuous"] = "duration > 1"
    weight_dfs = (
        calendar.match(
            tables.of_panel(table_name, panel).drop("rwbasis"), "dt_start", "dt_end"
        ).filter(predicate)
        for table_name, predicate in predicates_by_table.items()
    )
    return reduce(DataFrame.unionByName, weight_dfs)


def log_continuous_weight_counts(
    continuous_weights: DataFrame, calendar: Calendar
) -> None:
    """Log the number of continuous weight rows per period, with a warning for periods that have none."""
    counts = dict.fromkeys(calendar.listed, 0)
    for month_end, duration, row_count in (
        continuous_weights.groupBy(*PERIOD_KEYS).count().collect()
    ):
        counts[Period(month_end, duration)] = row_count
    for period, row_count in sorted(counts.items()):
        level = logging.INFO if row_count else logging.WARNING
        log.log(
            level,
            "%s to %s has %d continuous weight rows",
            period.start,
            period.last_day,
            row_count,
        )
