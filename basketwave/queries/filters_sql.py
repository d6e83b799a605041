"""DuckDB SQL reference queries for :mod:`basketwave.queries.filters`."""

from basketwave.queries.common_sql import (
    AXIS_KEYS,
    MEASURES,
    RULE_MATCHES_CTE,
    RUN_KEYS,
    YEAR_PERIOD_SQL,
    cut_kpis,
    kpis,
    listed,
    weights,
)
from basketwave.queries.positions_sql import position_facts_cte
from basketwave.queries.universe_sql import market_facts_subquery

FILTER_MEMBERS = (
    f"WITH {RULE_MATCHES_CTE} SELECT request_id, hhkey, dt_year FROM matches"
)

FILTER_POPULATION = f"""{weights(YEAR_PERIOD_SQL)}, {RULE_MATCHES_CTE},
    grains AS (SELECT request_id, unnest(['month', 'year']) AS grain FROM rules),
    members AS (
        SELECT DISTINCT request_id, grain, hhkey, projected
        FROM grains JOIN matches USING (request_id) JOIN snapshots USING (hhkey) JOIN waves USING (hhkey)
        WHERE dt_year = if(grain = 'month', snapshot_date, date_trunc('year', snapshot_date)))
    SELECT request_id, grain, count(hhkey) AS households, coalesce(sum(projected), 0) AS population
    FROM grains LEFT JOIN members USING (request_id, grain) GROUP BY ALL"""


def _resolved_requests_cte(
    precheck_clauses: str = "", requests_table: str = "filter_requests"
) -> str:
    """Build the ``resolved`` CTE, which assigns each request a rejection reason (``refusal``) or an ``id_flt``."""
    return f"""
    named AS (
        SELECT *, 'flth_' || regexp_replace(lower(flt_label), '[^0-9a-zA-Z]+', '_', 'g') AS flt_name FROM {requests_table}),
    checked AS (
        SELECT *, max(id_flth) OVER same_name AS known_id,
               CASE {precheck_clauses}
                    WHEN client_schema NOT IN ('acct_food', 'acct_home', 'acct_retail') THEN 'bad_client'
                    WHEN count(DISTINCT id_flth) OVER same_name > 1 THEN 'ambiguous' END AS refusal
        FROM named WINDOW same_name AS (PARTITION BY client_schema, flt_name)),
    new_names AS (
        SELECT client_schema, flt_name, min(request_id) AS first_request,
               (SELECT coalesce(max(id_flth), 0) FROM named) + row_number() OVER (ORDER BY min(request_id)) AS new_id
        FROM checked WHERE refusal IS NULL AND known_id IS NULL GROUP BY client_schema, flt_name),
    resolved AS (
        SELECT *, CASE WHEN refusal IS NULL THEN coalesce(known_id, new_id) END AS id_flt
        FROM checked LEFT JOIN new_names USING (client_schema, flt_name))"""


FILTER_CATALOGUE_UPSERT = f"""WITH {_resolved_requests_cte()}
    SELECT request_id, client_schema, flt_name,
           coalesce(refusal, CASE WHEN request_id = first_request THEN 'created' ELSE 'found' END) AS status, id_flt
    FROM resolved"""

FILTER_PUBLISH = f"""WITH {RULE_MATCHES_CTE},
    sizes AS (
        SELECT * FROM filter_requests LEFT JOIN (
            SELECT request_id, count(DISTINCT hhkey) AS n FROM rules LEFT JOIN matches USING (request_id) GROUP BY ALL
        ) USING (request_id)),
    {_resolved_requests_cte("WHEN n IS NULL THEN 'invalid_rule' WHEN n = 0 THEN 'empty'", "sizes")}
    SELECT request_id, client_schema, flt_name,
           coalesce(refusal, if(request_id = max(request_id) OVER (PARTITION BY client_schema, flt_name, refusal),
                                'published', 'replaced')) AS status,
           id_flt, n AS households
    FROM resolved"""

FILTER_FREE_CONDITION = """
    SELECT condition_no, if(snapshots = 0, 'empty', 'ok') AS status, n AS households, snapshots
    FROM (
        SELECT 1 AS condition_no, count(DISTINCT hhkey) AS n, count(*) AS snapshots FROM households
        WHERE community_size <> 'village' AND net_income IN ('band 8', 'band 9')
        UNION ALL SELECT 2, count(DISTINCT hhkey), count(*) FROM households
        WHERE maternity LIKE '%infant' OR NOT (age_of_housewife <> '20 to 29')
        UNION ALL SELECT 3, count(DISTINCT hhkey), count(*) FROM households WHERE federal_okrug = 'Nowhere')
    UNION ALL SELECT unnest([4, 5]), 'invalid', NULL, NULL"""

_FILTER_KEYS = ["client_schema", "flt_name", "id_flt"]


def _published_members_cte(snapshot_date_expr: str) -> str:
    return f"""{weights(YEAR_PERIOD_SQL)}, {RULE_MATCHES_CTE},
    members AS (
        SELECT DISTINCT s.*, {listed(_FILTER_KEYS)}
        FROM snapshots s JOIN matches m ON m.hhkey = s.hhkey AND m.dt_year = {snapshot_date_expr}
        JOIN ({FILTER_PUBLISH}) USING (request_id) WHERE status = 'published')"""


KPI_PUBLISHED_FILTERS = f"""
    ({_published_members_cte("snapshot_date")}, {position_facts_cte()}, {cut_kpis(AXIS_KEYS, _FILTER_KEYS)}
     SELECT {listed(_FILTER_KEYS)}, 'position' AS report, {listed(AXIS_KEYS)}, {MEASURES} FROM cut_kpis)
    UNION ALL BY NAME
    ({_published_members_cte("date_trunc('year', snapshot_date)")},
     member_waves AS (SELECT * FROM waves JOIN members USING ({listed(RUN_KEYS)}, hhkey)),
     facts AS (SELECT * FROM {market_facts_subquery()} JOIN members USING ({listed(RUN_KEYS)}, hhkey)),
     {kpis(_FILTER_KEYS, "member_waves", _FILTER_KEYS)}
     SELECT * EXCLUDE ({listed(RUN_KEYS)}, volume_su), 'market' AS report FROM kpis)"""
