"""DuckDB SQL reference queries for :mod:`basketwave.queries.market`."""

from basketwave.queries.common_sql import (
    AXIS_KEYS,
    LINES_CTE,
    MEASURES,
    calendar_periods_sql,
    kpis,
    listed,
    periods,
    ratios_sql,
    null_safe_equals,
    weights,
)
from basketwave.queries.positions_sql import HOUSEHOLD_CUT, position_facts_cte

HOUSEHOLD_MONTH_ROLLUP = f"""WITH {LINES_CTE},
    trips AS (
        SELECT month_start, {listed(AXIS_KEYS)}, hhkey, movedate, id_shop, sum(valuetot * factor) AS value,
               sum(volumeto * factor) AS volume_gl, sum(number * factor) AS volume_pack,
               avg(rwcompen) * avg(continuo) * max(projectc) / 1000 AS fullmass
        FROM weighted GROUP BY ALL)
    SELECT month_start, {listed(AXIS_KEYS)}, hhkey, sum(value) AS value, sum(volume_gl) AS volume_gl,
           sum(volume_pack) AS volume_pack, count(*) AS trips_raw, sum(fullmass) AS trips_fullmass
    FROM trips GROUP BY ALL"""

KPI_FROM_STORED_MONTHS = f"""{weights(periods("2021-03-01", "2024-09-01", [3, 12], step=3))},
    {position_facts_cte()}, {kpis(AXIS_KEYS)}
    SELECT month_end, duration, {listed(AXIS_KEYS)}, {MEASURES} FROM kpis"""

LATE_PURCHASE_RESTATEMENT = f"""WITH {LINES_CTE}
    SELECT month_start, id_axis, position_number, count(*) AS n_lines, sum(amount) AS value,
           sum(amount) FILTER (early) AS value_before,
           CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'restated' ELSE 'new' END AS change_kind
    FROM (SELECT *, coalesce(valuetot * factor, 0) AS amount, loaded_at < TIMESTAMP '2024-07-01' AS early FROM weighted)
    GROUP BY ALL"""

_GROWTH_METRICS = ("value", "population", "penetration", "frequency", "spend_per_trip")

KPI_GROWTH_DRIVERS = f"""{weights(calendar_periods_sql("year", 12))}, {position_facts_cte()}, {kpis(AXIS_KEYS)},
    years AS (SELECT year(month_end)::INT AS report_year, {listed(AXIS_KEYS)}, {ratios_sql()} FROM kpis)
    SELECT y.report_year, {listed(AXIS_KEYS, "y.")}, y.value, b.value AS value_before,
           {listed([f"100 * y.{metric} / nullif(b.{metric}, 0) AS {metric}_index" for metric in _GROWTH_METRICS])}
    FROM years y JOIN years b ON b.report_year = y.report_year - 1 AND {null_safe_equals("y", "b", AXIS_KEYS)}"""

HOUSEHOLD_PROFILE_INDEX = f"""{HOUSEHOLD_CUT}
    SELECT {listed(AXIS_KEYS, "g.")}, id_axis_hh, position_number_hh, autolabel_hh,
           100 * g.value / nullif(t.value, 0) AS value_share,
           100 * g.population / nullif(t.population, 0) AS population_share,
           100 * g.buyers_rp / nullif(t.buyers_rp, 0) AS buyer_share,
           100 * value_share / nullif(population_share, 0) AS value_index,
           100 * buyer_share / nullif(population_share, 0) AS buyer_index
    FROM cut_kpis g JOIN kpis t ON {null_safe_equals("g", "t", AXIS_KEYS)}"""

POSITION_VALUE_SHARE = f"""WITH {LINES_CTE},
    cells AS (
        SELECT date_trunc('quarter', movedate)::DATE AS quarter_start, s.id_axis AS id_axis_shop,
               s.position_number AS position_number_shop, l.id_axis, l.position_number,
               coalesce(sum(valuetot * factor), 0) AS value, coalesce(sum(volumeto * factor), 0) AS volume_gl
        FROM lines l JOIN axis_members s USING (id_shop) GROUP BY ALL)
    SELECT c.*, 100 * c.value / nullif(t.value, 0) AS value_share,
           100 * c.volume_gl / nullif(t.volume_gl, 0) AS volume_share
    FROM cells c LEFT JOIN cells t ON t.position_number = 1
     AND {null_safe_equals("c", "t", ["quarter_start", "id_axis_shop", "position_number_shop", "id_axis"])}"""

TOP_ARTICLES_BY_POSITION = f"""WITH {LINES_CTE},
    sales AS (
        SELECT year(movedate)::INT AS report_year, id_axis, position_number, article,
               coalesce(sum(valuetot * factor), 0) AS value, count(DISTINCT hhkey) AS buyers_raw
        FROM lines GROUP BY ALL),
    totals AS (SELECT report_year, id_axis, position_number, sum(value) AS total FROM sales GROUP BY ALL)
    SELECT report_year, id_axis, position_number,
           row_number() OVER (PARTITION BY report_year, id_axis, position_number
                              ORDER BY round(value, 3) DESC, article)::INT AS article_rank,
           article, value, 100 * value / nullif(total, 0) AS value_share, buyers_raw
    FROM sales JOIN totals USING (report_year, id_axis, position_number)
    WHERE article IS NOT NULL QUALIFY article_rank <= 10"""

MATCHED_PRICE_INDEX = f"""WITH {LINES_CTE},
    prices AS (
        SELECT month_start, id_axis, position_number, article, sum(number * factor) AS packs,
               sum(valuetot * factor) / sum(number * factor) AS price
        FROM lines WHERE article IS NOT NULL AND valuetot > 0 AND number > 0 AND factor > 0 GROUP BY ALL),
    links AS (
        SELECT n.month_start, n.id_axis, n.position_number, count(b.article) AS matched_articles,
               sum(n.price * b.packs) / sum(b.price * b.packs) AS link
        FROM prices n LEFT JOIN prices b ON b.month_start = n.month_start - INTERVAL 1 MONTH
         AND {null_safe_equals("n", "b", ["id_axis", "position_number", "article"])}
        GROUP BY ALL)
    SELECT *, 100 * coalesce(product(link) OVER (PARTITION BY id_axis, position_number ORDER BY month_start), 1)
              AS price_index
    FROM links"""

EXTREME_BUYERS = f"""WITH {LINES_CTE},
    buyers AS (
        SELECT date_trunc('quarter', movedate)::DATE AS quarter_start, id_axis, position_number, hhkey,
               sum(valuetot * factor) AS value
        FROM lines GROUP BY ALL HAVING value > 0)
    SELECT *, count(*) OVER cell AS buyers_raw, value / median(value) OVER cell AS times_median,
           100 * value / sum(value) OVER cell AS value_share
    FROM buyers WINDOW cell AS (PARTITION BY quarter_start, id_axis, position_number)
    QUALIFY times_median > 10"""

PROMOTION_SALES = f"""{weights(calendar_periods_sql("year", 12))}, {position_facts_cte()},
    regular AS (
        SELECT article, year(movedate) AS price_year, median(valuetot / number) AS regular_price
        FROM (SELECT DISTINCT * FROM movements) WHERE valuetot > 0 AND number > 0 GROUP BY ALL),
    deals AS (
        SELECT *, valuetot > 0 AND number > 0 AND round(valuetot / number / regular_price, 6) < 0.9 AS on_deal
        FROM facts f LEFT JOIN regular r ON r.article = f.article AND price_year = year(movedate))
    SELECT date_trunc('month', movedate)::DATE AS month_start, id_axis, position_number,
           coalesce(sum(valuetot * factor), 0) AS value,
           coalesce(sum(valuetot * factor) FILTER (on_deal), 0) AS deal_value,
           coalesce(sum((regular_price * number - valuetot) * factor) FILTER (on_deal), 0) AS giveaway,
           100 * deal_value / nullif(value, 0) AS deal_share
    FROM deals GROUP BY month_start, id_axis, position_number"""
