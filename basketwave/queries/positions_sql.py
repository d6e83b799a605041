"""DuckDB SQL equivalents of the queries in :mod:`basketwave.queries.positions`."""

from collections.abc import Sequence

from basketwave.queries.common_sql import (
    AXIS_KEYS,
    MEASURES,
    MONTH_PERIOD_SQL,
    RULE_MATCHES_CTE,
    RUN_KEYS,
    YEAR_PERIOD_SQL,
    calendar_periods_sql,
    corrected,
    cut_kpis,
    kpis,
    label,
    listed,
    number,
    periods,
    ratios_sql,
    null_safe_equals,
    weights,
)

_ART, _SHOP, _HH = (
    [name + suffix for name in AXIS_KEYS] for suffix in ("_art", "_shop", "_hh")
)
_VISIBLE_POSITIONS = "(SELECT * FROM axis_data WHERE hide_concat <> 'hide only')"


def _alias_axis_columns(table: str, aliases: Sequence[str]) -> str:
    return listed(
        [
            f"{table}.{column} AS {alias}"
            for column, alias in zip(AXIS_KEYS, aliases, strict=True)
        ]
    )


def _article_version_condition(table: str) -> str:
    return f"{table}.article = p.article AND p.movedate BETWEEN {table}.reporting_from AND {table}.to_date"


def position_facts_cte(
    predicate: str = "true",
    *,
    articles: bool = False,
    shops: bool = False,
    units: bool = False,
) -> str:
    """Build the ``facts`` CTE: weighted purchases joined to product positions and, optionally, other axes."""
    columns = [listed(AXIS_KEYS, "a."), "p.*"]
    joins = ["JOIN axis_movement a ON a.id_rec = p.id_rec AND a.movedate = p.movedate"]
    if units:
        columns.append(
            f"CASE WHEN u.article IS NOT NULL THEN coalesce({number('u.pgsufac1')}, 1) END AS unit"
        )
        joins.append(f"LEFT JOIN articles u ON {_article_version_condition('u')}")
    else:
        columns.append("0.001::DOUBLE AS unit")
    if articles:
        columns.append(_alias_axis_columns("x", _ART))
        joins.append(f"JOIN axis_members x ON {_article_version_condition('x')}")
    if shops:
        columns.append(_alias_axis_columns("s", _SHOP))
        joins.append("JOIN axis_members s ON s.id_shop = p.id_shop")
    return f"facts AS (SELECT {listed(columns)} FROM purchases p {' '.join(joins)} WHERE {predicate})"


def _repeat_rate_cte(
    facts_table: str, keys: Sequence[str], weights_table: str = "weights_continuous"
) -> str:
    group_keys = listed([*RUN_KEYS, *keys])
    return f"""
    repeats AS (
        SELECT {group_keys}, sum(weight) AS buyers_total_cs, sum(if(trips > 1, weight, 0)) AS buyers_repeat_cs,
               100 * buyers_repeat_cs / nullif(buyers_total_cs, 0) AS repeat_rate_cs
        FROM (SELECT {group_keys}, hhkey, count(DISTINCT (movedate, id_shop)) AS trips FROM {facts_table} GROUP BY ALL)
        JOIN (SELECT {listed(RUN_KEYS)}, hhkey, max(continuo) * max(projectc) AS weight
              FROM runs JOIN {weights_table} USING (id_panel)
              WHERE dt_start = first_day AND dt_end = last_day AND continuo <> 0 GROUP BY ALL)
          USING ({listed(RUN_KEYS)}, hhkey)
        GROUP BY {group_keys})"""


_URBAN_HOUSEHOLDS = "(SELECT DISTINCT hhkey, dt_record FROM households WHERE community_size <> 'village')"


def _household_members_cte(axis_table: str = "axis_household") -> str:
    return f"""members AS (
        SELECT s.*, {_alias_axis_columns("h", _HH)}
        FROM snapshots s LEFT JOIN {axis_table} h ON h.hhkey = s.hhkey AND h.dt_record = s.snapshot_date)"""


_YEAR_FACTS = f"{weights(YEAR_PERIOD_SQL)}, {position_facts_cte()}"
_YEAR_KPIS = f"{_YEAR_FACTS}, {kpis(AXIS_KEYS)}"
_REPORTED_POSITIONS_FILTER = "a.position_number BETWEEN 1 AND 1000"

WEIGHT_WAVE = f"{weights(YEAR_PERIOD_SQL)} SELECT hhkey, rwbasis, weight_wave, projected FROM waves"

HOUSEHOLD_POSITIONS = f"{weights(YEAR_PERIOD_SQL)}, {_household_members_cte()} SELECT hhkey, snapshot_date, {listed(_HH)} FROM members"

AXIS_FACTS = f"""{_YEAR_FACTS}
    SELECT {listed(AXIS_KEYS)}, id_rec, movedate, hhkey, article, id_shop, valuetot, volumeto, number, rwcompen, fullmasw,
           rwbasis, weight_wave, factor
    FROM facts"""

STRATUM_COUNTS = f"""{_YEAR_FACTS}, {corrected(AXIS_KEYS)}
    SELECT {listed(AXIS_KEYS)}, rwbasis, trips_raw, trips_wave, trips_fullmass, buyers_raw, buyers_wave, population
    FROM shares"""

PENETRATION_CORRECTION = f"""{_YEAR_FACTS}, {corrected(AXIS_KEYS)}
    SELECT {listed(AXIS_KEYS)}, rwbasis, branch, buyers_rp FROM corrected"""

REPEAT_RATE = f"{_YEAR_FACTS}, {_repeat_rate_cte('facts', AXIS_KEYS)} SELECT * EXCLUDE ({listed(RUN_KEYS)}) FROM repeats"

KPI_BY_POSITION = f"{_YEAR_KPIS} SELECT {listed(AXIS_KEYS)}, {MEASURES} FROM kpis"

DERIVED_KPIS = f"{_YEAR_KPIS} SELECT {listed(AXIS_KEYS)}, {ratios_sql()} FROM kpis"

KPI_SINGLE_MONTH = f"""{weights(MONTH_PERIOD_SQL)}, {position_facts_cte("a.position_number IN (1, 2, 3)")}, {kpis(AXIS_KEYS)},
    {_repeat_rate_cte("facts", AXIS_KEYS, "weights_monthly")}
    SELECT {listed(AXIS_KEYS, "k.")}, {MEASURES}, repeat_rate_cs FROM kpis k LEFT JOIN repeats r ON {null_safe_equals("k", "r", AXIS_KEYS)}"""

KPI_BY_SHOP = f"""{weights(YEAR_PERIOD_SQL)}, {position_facts_cte(shops=True)}, {kpis(AXIS_KEYS + _SHOP)}
    SELECT {listed(AXIS_KEYS + _SHOP)}, {MEASURES} FROM kpis"""

KPI_BY_ARTICLE = f"""{weights(YEAR_PERIOD_SQL)}, {position_facts_cte(articles=True)}, {kpis(AXIS_KEYS + _ART)}
    SELECT {listed(AXIS_KEYS + _ART)}, {MEASURES} FROM kpis"""

HOUSEHOLD_CUT = f"{_YEAR_FACTS}, {_household_members_cte()}, {cut_kpis(AXIS_KEYS, _HH)}"

KPI_BY_HOUSEHOLD = (
    f"{HOUSEHOLD_CUT} SELECT {listed(AXIS_KEYS + _HH)}, {MEASURES} FROM cut_kpis"
)

KPI_FOR_FILTER = f"""{_YEAR_FACTS},
    members AS (SELECT s.* FROM snapshots s JOIN {_URBAN_HOUSEHOLDS} u ON u.hhkey = s.hhkey AND u.dt_record = s.snapshot_date),
    {cut_kpis(AXIS_KEYS, [])}
    SELECT {listed(AXIS_KEYS)}, {MEASURES} FROM cut_kpis"""

KPI_ALL_FILTERS = f"""{_YEAR_FACTS}, {RULE_MATCHES_CTE},
    members AS (
        SELECT DISTINCT s.*, request_id
        FROM snapshots s JOIN matches m ON m.hhkey = s.hhkey AND m.dt_year = s.snapshot_date),
    {cut_kpis(AXIS_KEYS, ["request_id"])}
    SELECT request_id, {listed(AXIS_KEYS)}, {MEASURES} FROM cut_kpis"""

KPI_STANDARD_UNITS = f"""{weights(YEAR_PERIOD_SQL)}, {position_facts_cte(units=True)}, {kpis(AXIS_KEYS)}
    SELECT {listed(AXIS_KEYS)}, {MEASURES} FROM kpis"""

_ALL_KEYS = AXIS_KEYS + _ART + _SHOP + _HH

KPI_ALL_AXES = f"""{weights(YEAR_PERIOD_SQL)}, {position_facts_cte(articles=True, shops=True, units=True)},
    {_household_members_cte(f"(SELECT * FROM axis_household JOIN {_URBAN_HOUSEHOLDS} USING (hhkey, dt_record))")},
    {cut_kpis(AXIS_KEYS + _ART + _SHOP, _HH)}, {_repeat_rate_cte("cut_facts", _ALL_KEYS)}
    SELECT {listed(_ALL_KEYS, "k.")}, {MEASURES}, repeat_rate_cs
    FROM cut_kpis k LEFT JOIN repeats r ON {null_safe_equals("k", "r", _ALL_KEYS)}"""

KPI_LABELS = f"""{_YEAR_KPIS}
    SELECT {label("d")}, {MEASURES} FROM kpis k LEFT JOIN {_VISIBLE_POSITIONS} d USING (id_axis, position_number)"""

KPI_LABELS_SHOW_EMPTY = f"""{weights(YEAR_PERIOD_SQL)}, {position_facts_cte(_REPORTED_POSITIONS_FILTER)}, {kpis(AXIS_KEYS)}
    SELECT id_axis, position_number, level, hide_concat,
           coalesce(nullif(autolabel, ''), value_group_name) AS position_name,
           {listed([f"coalesce({name}, 0) AS {name}" for name in MEASURES.split(", ")])}
    FROM {_VISIBLE_POSITIONS} a LEFT JOIN kpis USING (id_axis, position_number)
    WHERE {_REPORTED_POSITIONS_FILTER} AND id_axis IN (SELECT id_axis FROM kpis)"""

_ROLLING_PERIODS = f"""SELECT * FROM ({periods("2020-01-01", "2024-12-01", [1, 3, 12])})
    WHERE month_end - to_months(duration - 1) >= DATE '2020-01-01'"""

KPI_ROLLING_PERIODS = f"""{weights(_ROLLING_PERIODS)}, {position_facts_cte()}, {kpis(AXIS_KEYS)}
    SELECT month_end, duration, {listed(AXIS_KEYS)}, {MEASURES} FROM kpis"""

KPI_ALL_PANELS = f"""{weights(calendar_periods_sql("year", 12), panels="true")}, {position_facts_cte()}, {kpis(AXIS_KEYS)}
    SELECT id_panel, year(month_end)::INT AS report_year, {listed(AXIS_KEYS)}, {MEASURES} FROM kpis"""

_BATCH_CTES = f"""{weights(periods("2021-03-01", "2024-09-01", [12], step=3))},
    {position_facts_cte(_REPORTED_POSITIONS_FILTER, shops=True)}, {_household_members_cte()},
    {cut_kpis(AXIS_KEYS + _SHOP, _HH)}, {_repeat_rate_cte("cut_facts", AXIS_KEYS + _SHOP + _HH)},
    cells AS MATERIALIZED (
        SELECT k.month_end, k.duration, {listed(AXIS_KEYS + _SHOP + _HH, "k.")}, {ratios_sql()}, repeat_rate_cs
        FROM cut_kpis k LEFT JOIN repeats r ON {null_safe_equals("k", "r", RUN_KEYS + AXIS_KEYS + _SHOP + _HH)})"""
_METRIC_COLUMNS = "COLUMNS('^(value$|volume|trips|buyers|population|penetration|frequency|spend|avg|repeat)')"
_AXIS_SUFFIXES = {"product": "", "household": "_hh", "shop": "_shop"}


def _labelled_cells_sql(full_axis: str | None = None) -> str:
    """Build the select list and FROM clause that label ``cells``, including empty positions of ``full_axis``."""
    labels, source, joins = [], "cells k", []
    for axis_type, suffix in _AXIS_SUFFIXES.items():
        join_condition = f"d{suffix}.id_axis = k.id_axis{suffix} AND d{suffix}.position_number = k.position_number{suffix}"
        if axis_type == full_axis:
            registry_columns = listed(
                [
                    f"d{suffix}.{name} AS {name}{suffix}"
                    for name in (*AXIS_KEYS[:2], "level", "hide_concat")
                ]
            )
            labels.append(
                f"{registry_columns}, coalesce(nullif(k.autolabel{suffix}, ''), d{suffix}.value_group_name) AS position_name{suffix}"
            )
            source = f"""(
                SELECT * FROM (SELECT DISTINCT month_end, duration, id_axis{suffix} AS id_axis FROM cells)
                JOIN {_VISIBLE_POSITIONS} a USING (id_axis) WHERE {"true" if suffix else _REPORTED_POSITIONS_FILTER}
            ) d{suffix} LEFT JOIN cells k ON k.month_end = d{suffix}.month_end AND {join_condition}"""
        else:
            labels.append(label(f"d{suffix}", suffix))
            joins.append(
                f"LEFT JOIN {_VISIBLE_POSITIONS} d{suffix} ON {join_condition}"
            )
    period_alias, metrics = (
        (f"d{_AXIS_SUFFIXES[full_axis]}", f"coalesce({_METRIC_COLUMNS}, 0)")
        if full_axis
        else ("k", _METRIC_COLUMNS)
    )
    return f"{period_alias}.month_end, {period_alias}.duration, {listed(labels)}, {metrics} FROM {source} {' '.join(joins)}"


KPI_BATCH_REPORT = f"{_BATCH_CTES} SELECT {_labelled_cells_sql()}"

KPI_BATCH_SHOW_EMPTY = _BATCH_CTES + " UNION ALL ".join(
    f" SELECT '{axis_type}' AS full_axis, {_labelled_cells_sql(axis_type)}"
    for axis_type in _AXIS_SUFFIXES
)

CATEGORY_AXIS_BUILD = """
    WITH axes AS (
        SELECT product_group,
               (SELECT coalesce(max(id_axis), 0) FROM axis_data) + row_number() OVER (ORDER BY product_group) AS id_axis
        FROM articles WHERE product_group IS NOT NULL GROUP BY product_group),
    codes AS (
        SELECT product_group, id_pg, 1 + row_number() OVER (PARTITION BY product_group ORDER BY id_pg) AS code_no
        FROM articles WHERE id_pg IS NOT NULL GROUP BY product_group, id_pg),
    placed AS (
        SELECT * FROM movements JOIN articles USING (article) JOIN axes USING (product_group)
        WHERE movedate BETWEEN reporting_from AND to_date)
    SELECT id_axis, 1 AS position_number, '' AS autolabel, id_rec, movedate, 0 AS level,
           product_group AS value_group_name
    FROM placed
    UNION SELECT id_axis, code_no, '', id_rec, movedate, 1, id_pg FROM placed JOIN codes USING (product_group, id_pg)"""

# Results do not depend on the storage layout or on how a filter is published.
KPI_FROM_MONTH_STORE = KPI_SINGLE_MONTH
KPI_FOR_LIVE_VIEW = KPI_FOR_FILTER
