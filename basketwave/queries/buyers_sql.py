"""DuckDB SQL reference queries for :mod:`basketwave.queries.buyers`."""

from basketwave.queries.common_sql import PURCHASES_CTE, CONTINUOUS_SAMPLE_CTE

_GROUP_KEYS = "report_year, id_axis, position_number"

# ``buyers``: yearly totals per continuous-sample household and position. ``population``: total sample weight per year.
YEARLY_BUYERS_CTE = f"""WITH {PURCHASES_CTE}, {CONTINUOUS_SAMPLE_CTE},
    buyers AS (
        SELECT {_GROUP_KEYS}, hhkey, weight, count(DISTINCT (movedate, id_shop)) AS n_trips, count(*) AS items,
               count(DISTINCT (movedate, id_shop)) FILTER (month(movedate) <= 6) AS early_trips,
               month(min(movedate)) AS first_month, coalesce(sum(valuetot), 0) AS spend
        FROM bought JOIN steady USING (report_year, hhkey) GROUP BY ALL),
    population AS (SELECT report_year, sum(weight) AS everyone FROM steady GROUP BY ALL)"""

_TWO_YEARS_CTE = f"""WITH {PURCHASES_CTE}, {CONTINUOUS_SAMPLE_CTE},
    both_years AS (
        SELECT s.report_year, id_axis, position_number, s.hhkey, s.weight,
               sum(coalesce(valuetot, 0)) FILTER (b.report_year = s.report_year) AS now,
               sum(coalesce(valuetot, 0)) FILTER (b.report_year < s.report_year) AS earlier
        FROM steady s
        JOIN steady p ON p.hhkey = s.hhkey AND p.report_year = s.report_year - 1
        JOIN bought b ON b.hhkey = s.hhkey AND b.report_year IN (s.report_year, p.report_year)
        GROUP BY ALL)"""

FREQUENCY_DISTRIBUTION = f"""{YEARLY_BUYERS_CTE}
    SELECT *, 100 * buyers / sum(buyers) OVER (PARTITION BY {_GROUP_KEYS}) AS buyer_share,
           100 * sum(buyers) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY n_trips DESC) / sum(buyers) OVER (PARTITION BY {_GROUP_KEYS})
               AS share_at_least
    FROM (SELECT {_GROUP_KEYS}, n_trips, count(*) AS buyers_raw, sum(weight) AS buyers FROM buyers GROUP BY ALL)"""

CUMULATIVE_PENETRATION = f"""{YEARLY_BUYERS_CTE}
    SELECT {_GROUP_KEYS}, month_no::INT AS month_no, sum(if(first_month = month_no, weight, 0)) AS new_buyers,
           sum(if(first_month <= month_no, weight, 0)) AS buyers,
           100 * sum(if(first_month <= month_no, weight, 0)) / max(everyone) AS penetration
    FROM (SELECT *, unnest(range(1, 13)) AS month_no FROM buyers) JOIN population USING (report_year) GROUP BY ALL"""

BUYER_FLOWS = f"""{_TWO_YEARS_CTE}
    SELECT {_GROUP_KEYS}, CASE WHEN now IS NULL THEN 'lost' WHEN earlier IS NULL THEN 'new' ELSE 'retained' END AS flow,
           count(*) AS buyers_raw, sum(weight) AS buyers, coalesce(sum(weight * now), 0) AS spend,
           coalesce(sum(weight * earlier), 0) AS spend_before
    FROM both_years GROUP BY ALL"""

BUYER_OVERLAP = f"""{YEARLY_BUYERS_CTE},
    sized AS (SELECT *, sum(weight) OVER (PARTITION BY {_GROUP_KEYS}) AS total FROM buyers)
    SELECT report_year, id_axis, a.position_number, b.position_number AS other_position, count(*) AS both_raw,
           sum(a.weight) AS both_buyers, 100 * both_buyers / max(a.total) AS duplication,
           duplication / (100 * max(b.total) / max(everyone)) AS affinity
    FROM sized a JOIN sized b USING (report_year, id_axis, hhkey) JOIN population USING (report_year)
    WHERE a.position_number <> b.position_number
    GROUP BY report_year, id_axis, a.position_number, b.position_number"""

HEAVY_LIGHT_BUYERS = f"""{YEARLY_BUYERS_CTE},
    ranked AS (
        SELECT *, coalesce(sum(weight) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY outlay DESC
                                             RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0)
                  / sum(weight) OVER (PARTITION BY {_GROUP_KEYS}) AS above
        FROM (SELECT *, round(spend, 2) AS outlay FROM buyers)),
    classes AS (
        SELECT {_GROUP_KEYS},
               CASE WHEN above < 0.2 THEN 'heavy' WHEN above < 0.5 THEN 'medium' ELSE 'light' END AS buyer_class,
               count(*) AS buyers_raw, sum(weight) AS buyers, sum(weight * outlay) AS spend
        FROM ranked GROUP BY ALL)
    SELECT *, 100 * spend / nullif(sum(spend) OVER (PARTITION BY {_GROUP_KEYS}), 0) AS spend_share FROM classes"""

BRAND_LOYALTY = f"""{YEARLY_BUYERS_CTE},
    categories AS (
        SELECT report_year, id_axis, hhkey, coalesce(sum(valuetot), 0) AS all_spend, count(*) AS all_items
        FROM (SELECT DISTINCT * EXCLUDE (position_number) FROM bought) GROUP BY ALL)
    SELECT {_GROUP_KEYS}, sum(weight) AS buyers, sum(weight * spend) AS spend, sum(weight * all_spend) AS category_spend,
           100 * sum(weight * spend) / nullif(sum(weight * all_spend), 0) AS loyalty,
           sum(if(items = all_items, weight, 0)) AS sole_buyers
    FROM buyers JOIN categories USING (report_year, id_axis, hhkey) GROUP BY ALL"""

BRAND_GAIN_LOSS = f"""{_TWO_YEARS_CTE},
    changes AS (
        SELECT *, round(coalesce(now, 0) - coalesce(earlier, 0), 2) AS change
        FROM both_years JOIN axis_data USING (id_axis, position_number) WHERE level = 2),
    sized AS (
        SELECT *, greatest(sum(greatest(change, 0)) OVER household, sum(greatest(-change, 0)) OVER household) AS most
        FROM changes WINDOW household AS (PARTITION BY report_year, id_axis, hhkey))
    SELECT report_year, id_axis, l.position_number AS from_position, g.position_number AS to_position,
           sum(l.weight * -l.change * g.change / l.most) AS switched, count(*) AS households
    FROM sized l JOIN sized g USING (report_year, id_axis, hhkey) WHERE l.change < 0 AND g.change > 0 GROUP BY ALL"""

TRIAL_AND_REPEAT = f"""WITH {PURCHASES_CTE},
    triers AS (
        SELECT *, lead(movedate) OVER history - movedate AS gap
        FROM (SELECT DISTINCT id_axis, position_number, hhkey, movedate FROM bought)
        WINDOW history AS (PARTITION BY id_axis, position_number, hhkey ORDER BY movedate)
        QUALIFY row_number() OVER history = 1)
    SELECT id_axis, position_number, date_trunc('month', movedate)::DATE AS trial_month, count(*) AS triers,
           count(*) FILTER (gap <= 30) AS repeat_30, count(*) FILTER (gap <= 90) AS repeat_90,
           count(*) FILTER (gap <= 365) AS repeat_365, count(gap) AS repeat_ever, median(gap::DOUBLE) AS median_gap
    FROM triers GROUP BY ALL"""

TRIP_BASKET_AFFINITY = """
    WITH held AS (
        SELECT DISTINCT concat_ws('/', hhkey, movedate, id_shop) AS trip, product_group
        FROM movements m JOIN articles a ON a.article = m.article AND movedate BETWEEN reporting_from AND to_date
        WHERE recordau IS NULL AND product_group IS NOT NULL),
    sized AS (SELECT *, count(*) OVER (PARTITION BY product_group) AS trips FROM held)
    SELECT a.product_group, b.product_group AS other_group, count(*) AS trips_both, count(*) / a.trips AS confidence,
           count(*) / a.trips / (b.trips / (SELECT count(DISTINCT trip) FROM held)) AS lift
    FROM sized a JOIN sized b USING (trip) WHERE a.product_group <> b.product_group
    GROUP BY a.product_group, b.product_group, a.trips, b.trips"""

SHOPPER_CONVERSION = f"""{YEARLY_BUYERS_CTE},
    shops AS (
        SELECT DISTINCT id_shop, id_axis AS id_axis_shop, position_number AS position_number_shop FROM axis_members),
    shoppers AS (
        SELECT DISTINCT year(movedate)::INT AS report_year, hhkey, id_axis_shop, position_number_shop
        FROM movements JOIN shops USING (id_shop)),
    there AS (
        SELECT {_GROUP_KEYS}, hhkey, id_axis_shop, position_number_shop, coalesce(sum(valuetot), 0) AS local_spend
        FROM bought JOIN shops USING (id_shop) GROUP BY ALL)
    SELECT report_year, id_axis_shop, position_number_shop, id_axis, position_number, sum(weight) AS potential_buyers,
           sum(if(local_spend IS NULL, 0, weight)) AS buyers_here, 100 * buyers_here / potential_buyers AS conversion,
           sum(weight * spend) AS spend_anywhere, coalesce(sum(weight * local_spend), 0) AS spend_here
    FROM buyers JOIN shoppers USING (report_year, hhkey)
    LEFT JOIN there USING ({_GROUP_KEYS}, hhkey, id_axis_shop, position_number_shop)
    GROUP BY {_GROUP_KEYS}, id_axis_shop, position_number_shop"""
