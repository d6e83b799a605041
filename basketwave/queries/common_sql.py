"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Sequence

AXIS_KEYS = ["id_axis", "position_number", "autolabel"]
RUN_KEYS = ["id_panel", "month_end", "duration"]
MEASURES = "value, volume_gl, volume_su, volume_pack, trips_raw, trips_fullmass, buyers_rp, buyers_raw, population"


def listed(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(prefix + column for column in columns)


def null_safe_equals(left: str, right: str, join_keys: Sequence[str]) -> str:
    """Build a null-safe equality condition on the join keys."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


def number(expr: str) -> str:
    """Build an expression that parses a decimal string as DOUBLE, returning null for invalid input."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def nbd_shape_sql(p0: str, m: str) -> str:
    """Build an expression that solves for the negative binomial shape parameter k by bisection on log(k)."""
    midpoint = "(b[1] + b[2]) / 2"
    return f"""exp(list_reduce(
        list_transform(range(64), lambda i: [-60::DOUBLE, ln(100)]),
        lambda b, unused: CASE WHEN exp({midpoint}) * ln(1 + {m} / exp({midpoint})) < -ln({p0})
                               THEN [{midpoint}, b[2]] ELSE [b[1], {midpoint}] END)[2])"""


def periods(start: str, end: str, durations: Sequence[int], step: int = 1) -> str:
    """Build a query with one period per duration for every ``step``-th month from ``start`` to ``end`` inclusive."""
    return f"""SELECT month_end::DATE AS month_end, unnest({list(durations)}) AS duration
        FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL {step} MONTH) AS months(month_end)"""


def calendar_periods_sql(unit: str, duration: int) -> str:
    """Build a query for the calendar years or quarters with at least one purchase."""
    return f"""SELECT DISTINCT (date_trunc('{unit}', movedate) + INTERVAL {duration - 1} MONTH)::DATE AS month_end,
        {duration} AS duration FROM movements"""


YEAR_PERIOD_SQL = periods("2023-12-01", "2023-12-01", [12])
MONTH_PERIOD_SQL = periods("2024-03-01", "2024-03-01", [1])


def weights(periods_sql: str, panels: str = "id_panel = 1") -> str:
    """Start a WITH clause with ``weights``, ``waves``, ``snapshots`` and weighted ``purchases`` by panel and period."""
    return f"""
    WITH runs AS (
        SELECT id_panel, projectc, month_end, duration,
               (month_end - to_months(duration - 1))::DATE AS first_day, last_day(month_end) AS last_day
        FROM ({periods_sql}), panels WHERE {panels}),
    weights AS (
        SELECT r.*, w.* EXCLUDE (id_panel) FROM runs r
        JOIN weights_monthly w ON w.id_panel = r.id_panel AND w.dt_start BETWEEN r.first_day AND r.last_day),
    waves AS (
        SELECT {listed(RUN_KEYS)}, hhkey, first(rwbasis ORDER BY dt_start DESC, rwbasis DESC NULLS LAST) AS rwbasis,
               sum(continuo) / duration AS weight_wave, sum(continuo) / duration * projectc / 1000 AS projected
        FROM weights WHERE dt_end <= last_day GROUP BY {listed(RUN_KEYS)}, projectc, hhkey),
    snapshots AS (SELECT {listed(RUN_KEYS)}, hhkey, max(dt_start) AS snapshot_date FROM weights GROUP BY ALL),
    purchases AS (
        SELECT {listed(RUN_KEYS, "w.")}, w.projectc, m.*, p.rwcompen, w.continuo AS fullmasw, v.rwbasis, v.weight_wave,
               p.rwcompen * w.continuo * w.projectc / 1000 AS factor
        FROM movements m
        JOIN weights w ON w.hhkey = m.hhkey AND m.movedate BETWEEN w.dt_start AND w.dt_end AND m.movedate <= w.last_day
        JOIN waves v ON {null_safe_equals("v", "w", [*RUN_KEYS, "hhkey"])}
        LEFT JOIN movement_panel p ON p.id_panel = w.id_panel AND p.id_rec = m.id_rec AND p.movedate = m.movedate)"""


def strata(cte_name: str, fact_table: str, keys: Sequence[str]) -> str:
    """Build a CTE that aggregates trips and buyers in ``fact_table`` by ``keys`` and stratum."""
    group_cols = listed([*RUN_KEYS, *keys, "rwbasis"])
    return f"""
    {cte_name} AS (
        SELECT {group_cols}, sum(trips)::BIGINT AS trips_raw, sum(trips_wave) AS trips_wave,
               sum(trips_fullmass) AS trips_fullmass, count(*) AS buyers_raw, sum(wave) AS buyers_wave
        FROM (
            SELECT {group_cols}, hhkey, count(*) AS trips, sum(wave) AS trips_wave, sum(fullmass) AS trips_fullmass,
                   max(wave) AS wave
            FROM (
                SELECT {group_cols}, hhkey, movedate, id_shop, max(weight_wave * projectc / 1000) AS wave,
                       avg(fullmasw) * avg(rwcompen) * max(projectc) / 1000 AS fullmass
                FROM {fact_table} GROUP BY ALL)
            GROUP BY ALL)
        GROUP BY ALL)"""


def corrected(
    keys: Sequence[str], households: str = "waves", population_keys: Sequence[str] = ()
) -> str:
    """Build the ``corrected`` CTE: population, correction branch and corrected buyers per stratum of ``facts``."""
    stratum_keys = [*RUN_KEYS, *population_keys, "rwbasis"]
    return f"""{strata("strata", "facts", keys)},
    shares AS (
        SELECT s.*, n.population, 1 - buyers_wave / nullif(n.population, 0) AS p0,
               trips_wave / nullif(n.population, 0) AS m, trips_fullmass / nullif(n.population, 0) AS m2
        FROM strata s
        JOIN (SELECT {listed(stratum_keys)}, sum(projected) AS population FROM {households} GROUP BY ALL) n
          ON {null_safe_equals("s", "n", stratum_keys)}),
    branches AS (
        SELECT *, CASE WHEN buyers_wave + trips_wave + trips_fullmass + population IS NULL THEN NULL
                       WHEN least(buyers_wave, trips_wave, trips_fullmass) < 0 OR population <= 0 THEN NULL
                       WHEN buyers_wave = 0 OR trips_wave = 0 THEN 'zero'
                       WHEN p0 < 5e-9 THEN 'cap'
                       WHEN m < -ln(p0) THEN 'ratio'
                       ELSE 'nbd' END AS branch
        FROM shares),
    shapes AS (SELECT *, CASE WHEN branch = 'nbd' THEN {nbd_shape_sql("p0", "m")} END AS k FROM branches),
    corrected AS (
        SELECT *, CASE branch WHEN 'zero' THEN 0 WHEN 'cap' THEN population
                              WHEN 'ratio' THEN buyers_wave * trips_fullmass / trips_wave
                              WHEN 'nbd' THEN population * (1 - pow(1 + m2 / k, -k)) END AS buyers_rp
        FROM shapes)"""


def _kpi_cte(
    cte_name: str,
    fact_table: str,
    counts: str,
    households: str,
    keys: Sequence[str],
    population_keys: Sequence[str],
) -> str:
    cell_keys = [*RUN_KEYS, *keys]
    group_keys = [*RUN_KEYS, *population_keys]
    return f"""
    {cte_name} AS (
        SELECT v.*, trips_raw, trips_fullmass, buyers_rp, buyers_raw, population
        FROM (SELECT {listed(cell_keys)}, sum(valuetot * factor) AS value, sum(volumeto * factor) AS volume_gl,
                     sum(volumeto * factor * unit) AS volume_su, sum(number * factor) AS volume_pack
              FROM {fact_table} GROUP BY ALL) v
        JOIN (SELECT {listed(cell_keys)}, sum(trips_raw)::DOUBLE AS trips_raw, sum(trips_fullmass) AS trips_fullmass,
                     sum(buyers_rp) AS buyers_rp, sum(buyers_raw)::DOUBLE AS buyers_raw
              FROM {counts} GROUP BY ALL) c ON {null_safe_equals("v", "c", cell_keys)}
        JOIN (SELECT {listed(group_keys)}, sum(projected) AS population FROM {households} GROUP BY ALL) n
          ON {null_safe_equals("v", "n", group_keys)})"""


def kpis(
    keys: Sequence[str], households: str = "waves", population_keys: Sequence[str] = ()
) -> str:
    """Build the ``kpis`` CTE, which aggregates the measures of ``facts`` by ``keys``."""
    totals_cte = _kpi_cte(
        "kpis", "facts", "corrected", households, keys, population_keys
    )
    return f"{corrected(keys, households, population_keys)}, {totals_cte}"


def cut_kpis(keys: Sequence[str], group_keys: Sequence[str]) -> str:
    """Build the ``cut_kpis`` CTE: KPIs by household group in ``members``, with corrected buyers allocated pro rata."""
    join_cols = listed([*RUN_KEYS, "hhkey"])
    return f"""{kpis(keys)},
    cut_facts AS (SELECT * FROM facts JOIN members USING ({join_cols})),
    cut_waves AS (SELECT * FROM waves JOIN members USING ({join_cols})),
    {strata("cut_strata", "cut_facts", [*keys, *group_keys])},
    shared_out AS (
        SELECT g.*, t.buyers_rp * g.buyers_wave / nullif(t.buyers_wave, 0) AS buyers_rp
        FROM cut_strata g JOIN corrected t ON {null_safe_equals("g", "t", [*RUN_KEYS, *keys, "rwbasis"])}),
    {_kpi_cte("cut_kpis", "cut_facts", "shared_out", "cut_waves", [*keys, *group_keys], group_keys)}"""


def ratios_sql(units: Sequence[str] = ("g", "su", "pack")) -> str:
    """Build a SELECT list of the measures, aliased to their report names, followed by the derived ratios."""
    volume_cols = {
        unit: {"g": "volume_gl", "su": "volume_su", "pack": "volume_pack"}[unit]
        for unit in units
    }
    return listed(
        [
            "value",
            *volume_cols.values(),
            "trips_raw, trips_fullmass AS trips, buyers_rp AS buyers, buyers_raw, population",
            "100 * buyers_rp / nullif(population, 0) AS penetration",
            "trips_fullmass / nullif(buyers_rp, 0) AS frequency",
            "value / nullif(buyers_rp, 0) AS spend_per_buyer",
            "value / nullif(trips_fullmass, 0) AS spend_per_trip",
            *(
                f"{column} / nullif(buyers_rp, 0) AS volume_per_buyer_{unit}"
                for unit, column in volume_cols.items()
            ),
            *(
                f"{column} / nullif(trips_fullmass, 0) AS volume_per_trip_{unit}"
                for unit, column in volume_cols.items()
            ),
            *(
                f"value / nullif({column}, 0) AS avg_price_{unit}"
                for unit, column in volume_cols.items()
            ),
            "volume_gl / nullif(volume_pack, 0) AS avg_pack_size",
        ]
    )


def label(registry: str, suffix: str = "") -> str:
    """Build a SELECT list of label columns for the KPI rows (alias ``k``) joined to ``registry``."""
    return f"""k.id_axis{suffix}, k.position_number{suffix}, {registry}.level AS level{suffix},
        {registry}.hide_concat AS hide_concat{suffix},
        CASE WHEN k.autolabel{suffix} = '' THEN {registry}.value_group_name
             ELSE k.autolabel{suffix} END AS position_name{suffix}"""


# ``rules``: valid filter requests. ``matches``: one row per rule and matching household snapshot.
RULE_MATCHES_CTE = f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM households),
    answers AS (
        SELECT * FROM numbered UNPIVOT (answer FOR attr IN (COLUMNS(* EXCLUDE (row_no, hhkey, dt_record))))),
    rules AS (
        SELECT * FROM (
            SELECT * REPLACE (
                list_transform(list_filter(vals, lambda v: v IS NOT NULL), lambda v: trim(v, ' ')) AS vals)
            FROM filter_requests)
        WHERE len(attrs) > 0
          AND request_id NOT IN (
              SELECT request_id FROM (SELECT request_id, unnest(attrs) AS attr FROM filter_requests)
              ANTI JOIN (DESCRIBE households) d ON d.column_name = attr AND d.column_type = 'VARCHAR')
          AND CASE WHEN rule_kind IN ('in', 'not_in') THEN len(vals) > 0
                   WHEN rule_kind IN ('months', 'range') THEN lo IS NOT NULL AND hi IS NOT NULL END),
    matches AS (
        SELECT DISTINCT request_id, row_no, hhkey, dt_record AS dt_year
        FROM (SELECT *, unnest(attrs) AS attr FROM rules) JOIN answers USING (attr)
        WHERE CASE rule_kind
            WHEN 'in' THEN list_contains(vals, answer)
            WHEN 'not_in' THEN NOT list_contains(vals, answer)
            WHEN 'months' THEN list_contains(
                list_transform(generate_series(lo, hi), lambda n: printf('%02d monthes', n)), answer)
            ELSE {number("answer")} BETWEEN lo AND hi END)"""

# Main panel purchases by product position, with projection factors. ``lines`` keeps those found in ``movement_panel``.
LINES_CTE = """
    weighted AS (
        SELECT a.id_axis, a.position_number, a.autolabel, m.*, date_trunc('month', m.movedate)::DATE AS month_start,
               p.id_panel, p.rwcompen, w.continuo, projectc, p.rwcompen * w.continuo * projectc / 1000 AS factor
        FROM axis_movement a
        JOIN movements m ON m.id_rec = a.id_rec AND m.movedate = a.movedate
        LEFT JOIN movement_panel p ON p.id_panel = 1 AND p.id_rec = m.id_rec AND p.movedate = m.movedate
        JOIN weights_monthly w ON w.id_panel = 1 AND w.hhkey = m.hhkey AND m.movedate BETWEEN w.dt_start AND w.dt_end
        JOIN panels ON panels.id_panel = 1),
    lines AS (SELECT * FROM weighted WHERE id_panel IS NOT NULL)"""

# Deduplicated purchases, one row per purchase and product position.
PURCHASES_CTE = """
    bought AS (
        SELECT *, year(movedate)::INT AS report_year FROM (SELECT DISTINCT * FROM movements)
        JOIN (SELECT DISTINCT id_axis, position_number, id_rec, movedate FROM axis_movement)
          USING (id_rec, movedate))"""

# Households that reported for a full calendar year, with their projected weights.
CONTINUOUS_SAMPLE_CTE = """
    steady AS (
        SELECT year(dt_start)::INT AS report_year, hhkey, max(continuo) * max(projectc) / 1000 AS weight
        FROM weights_continuous JOIN panels USING (id_panel)
        WHERE id_panel = 1 AND continuo > 0
          AND dt_start = make_date(year(dt_start), 1, 1) AND dt_end = make_date(year(dt_start), 12, 31)
        GROUP BY ALL)"""
