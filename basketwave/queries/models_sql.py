"""DuckDB SQL reference queries for the :mod:`basketwave.queries.models` reports that can be expressed in SQL."""

from basketwave.queries.buyers_sql import YEARLY_BUYERS_CTE
from basketwave.queries.common_sql import (
    PURCHASES_CTE,
    CONTINUOUS_SAMPLE_CTE,
    YEAR_PERIOD_SQL,
    nbd_shape_sql,
    weights,
)

PENETRATION_FORECAST = f"""{YEARLY_BUYERS_CTE},
    halves AS (
        SELECT report_year, id_axis, position_number, sum(weight) FILTER (early_trips > 0) / max(everyone) AS reached,
               sum(weight * early_trips) / max(everyone) AS m, 100 * sum(weight) / max(everyone) AS actual
        FROM buyers JOIN population USING (report_year) GROUP BY ALL HAVING max(early_trips) > 0),
    shapes AS (SELECT *, {nbd_shape_sql("greatest(1 - reached, 1e-300)", "m")} AS k FROM halves)
    SELECT report_year, id_axis, position_number, 100 * reached AS half_year,
           100 * greatest(reached, 1 - pow(1 + 2 * m / k, -k)) AS forecast, actual
    FROM shapes"""

CONTINUOUS_WEIGHT_RAKING = f"""{weights(YEAR_PERIOD_SQL)}, {CONTINUOUS_SAMPLE_CTE},
    ages AS (
        SELECT hhkey, first(age_of_housewife ORDER BY dt_record DESC, age_of_housewife DESC NULLS LAST) AS age_band
        FROM households WHERE dt_record < DATE '2024-01-01' GROUP BY ALL),
    targets AS (
        SELECT hhkey, rwbasis, age_band, sum(projected) OVER (PARTITION BY rwbasis) AS stratum_target,
               sum(projected) OVER (PARTITION BY age_band) AS age_target
        FROM waves LEFT JOIN ages USING (hhkey)),
    raked AS (
        WITH RECURSIVE steps AS (
            SELECT targets.*, weight AS start_weight, weight, 0 AS step
            FROM targets JOIN steady USING (hhkey) WHERE report_year = 2023
            UNION ALL
            SELECT * REPLACE (step + 1 AS step, weight * CASE
                WHEN step % 2 = 0 AND stratum_target > 0 THEN stratum_target / sum(weight) OVER (PARTITION BY rwbasis)
                WHEN step % 2 = 1 AND age_target > 0 THEN age_target / sum(weight) OVER (PARTITION BY age_band)
                ELSE 1 END AS weight)
            FROM steps WHERE step < 50)
        SELECT * FROM steps WHERE step = 50)
    SELECT hhkey, rwbasis, age_band, start_weight, weight AS raked_weight FROM raked"""

PRICE_ELASTICITY = f"""WITH {PURCHASES_CTE},
    active AS (
        SELECT date_trunc('month', movedate) AS month, count(DISTINCT hhkey) AS shoppers FROM movements GROUP BY ALL),
    observations AS (
        SELECT id_axis, position_number, date_diff('month', DATE '2020-01-01', month) AS t,
               ln(sum(valuetot) / sum(volumeto)) AS x, ln(sum(volumeto) / max(shoppers)) AS y
        FROM bought JOIN active ON month = date_trunc('month', movedate)
        WHERE valuetot > 0 AND volumeto > 0 GROUP BY ALL),
    detrended AS (
        SELECT *, x - regr_intercept(x, t) OVER own - regr_slope(x, t) OVER own * t AS rest
        FROM observations WINDOW own AS (PARTITION BY id_axis, position_number) QUALIFY count(*) OVER own >= 12),
    sloped AS (
        SELECT *, CASE WHEN avg(rest * rest) OVER own >= 1e-12 THEN regr_slope(y, rest) OVER own END AS slope
        FROM detrended WINDOW own AS (PARTITION BY id_axis, position_number))
    SELECT id_axis, position_number, count(*) AS n_months, regr_intercept(y - slope * x, t) AS intercept,
           max(slope) AS elasticity, regr_slope(y - slope * x, t) AS trend
    FROM sloped GROUP BY ALL"""

# The queries below provide ground truth for evaluating the models; they do not reproduce model output.

PENETRATION_STANDARD_ERRORS = f"""{YEARLY_BUYERS_CTE},
    cells AS (
        SELECT report_year, id_axis, position_number, count(*) AS n, sum(weight) / max(everyone) AS p,
               sum(weight * weight) AS squares
        FROM buyers JOIN population USING (report_year) GROUP BY ALL)
    SELECT *, 100 * sqrt(greatest(squares * (1 - p) ^ 2 + (all_squares - squares) * p ^ 2, 0)) / everyone AS error
    FROM cells JOIN population USING (report_year)
    JOIN (SELECT report_year, count(*) AS size, sum(weight * weight) AS all_squares FROM steady GROUP BY ALL)
      USING (report_year)"""

SPEND_BY_PRODUCT_GROUP = """
    SELECT hhkey, valuetot, (SELECT max(product_group) FROM articles a
                             WHERE a.article = m.article AND movedate BETWEEN reporting_from AND to_date) AS kind
    FROM (SELECT DISTINCT * FROM movements) m WHERE valuetot > 0"""

REPEAT_OUTCOMES = f"""WITH {PURCHASES_CTE}
    SELECT id_axis, position_number, hhkey, count(DISTINCT (movedate, id_shop)) FILTER (report_year = 2023) AS n_trips,
           bool_or(movedate BETWEEN DATE '2024-01-01' AND DATE '2024-06-30') AS bought_again
    FROM bought GROUP BY ALL HAVING n_trips > 0"""

KNOWN_INCOME_BANDS = """
    SELECT hhkey, max(list_position(['band ' || n FOR n IN range(1, 10)], net_income)) AS known_band
    FROM (SELECT * FROM households QUALIFY dt_record = max(dt_record) OVER (PARTITION BY hhkey)) GROUP BY ALL"""

CONTINUOUS_BUYERS_LAST_TWO_YEARS = f"""WITH {PURCHASES_CTE}
    SELECT id_axis, position_number, hhkey, count(DISTINCT (movedate, id_shop)) FILTER (report_year = 2023) AS before,
           count(DISTINCT (movedate, id_shop)) FILTER (report_year = 2024) AS after,
           coalesce(sum(valuetot) FILTER (report_year = 2024), 0) AS spend
    FROM bought
    WHERE hhkey IN (SELECT hhkey FROM weights_continuous WHERE dt_start = '2024-01-01' AND dt_end = '2024-12-31')
    GROUP BY ALL"""
