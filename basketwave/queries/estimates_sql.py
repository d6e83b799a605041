"""DuckDB SQL reference queries for the exact values that :mod:`basketwave.queries.estimates` approximates."""

from basketwave.queries.common_sql import PURCHASES_CTE, RULE_MATCHES_CTE

EXACT_ROLLING_BUYERS = f"""WITH {PURCHASES_CTE}
    SELECT month_end, id_axis, position_number, count(DISTINCT hhkey) AS buyers_raw
    FROM (SELECT *, (date_trunc('month', movedate) + to_months(unnest(range(12))::INT))::DATE AS month_end FROM bought)
    WHERE month_end <= (SELECT max(movedate) FROM movements) GROUP BY ALL"""

SORTED_TRIP_SPENDS = """
    SELECT year(movedate) AS report_year, id_axis, position_number, list(spend ORDER BY spend) AS spends
    FROM (SELECT hhkey, movedate, id_shop, sum(valuetot) AS spend FROM (SELECT DISTINCT * FROM movements) GROUP BY ALL)
    JOIN (SELECT DISTINCT id_shop, id_axis, position_number FROM axis_members) USING (id_shop)
    WHERE spend IS NOT NULL GROUP BY ALL"""

EXACT_FILTER_OVERLAP = f"""WITH {RULE_MATCHES_CTE},
    sets AS (SELECT request_id, list(DISTINCT hhkey) AS members FROM matches GROUP BY ALL)
    SELECT a.request_id, b.request_id AS other_request_id,
           len(list_intersect(a.members, b.members)) / list_unique(a.members || b.members) AS similarity
    FROM sets a JOIN sets b ON a.request_id < b.request_id"""
