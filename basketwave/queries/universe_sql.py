"""DuckDB SQL equivalents of the queries in :mod:`basketwave.queries.universe`."""

from basketwave.operators.exports import METRICS
from basketwave.queries.common_sql import (
    AXIS_KEYS,
    MONTH_PERIOD_SQL,
    RUN_KEYS,
    YEAR_PERIOD_SQL,
    corrected,
    kpis,
    label,
    listed,
    number,
    periods,
    ratios_sql,
    weights,
)

_PACKAGED_FOOD_FILTER = (
    "imputati IN (1, 2, 3) AND product_group IN ('dairy', 'snacks', 'soft drinks')"
)
_MEASURES = "value, volume_gl, volume_pack, trips_raw, trips_fullmass, buyers_rp, buyers_raw, population"
_SHOP_POSITIONS = f"(SELECT id_shop, {listed(AXIS_KEYS)} FROM axis_members)"
_RETAILER_REPORT_SELECT = f"{label('d')}, {ratios_sql(['g', 'pack'])} FROM kpis k LEFT JOIN axis_data d USING (id_axis, position_number)"


def market_facts_subquery(article_filter: str = _PACKAGED_FOOD_FILTER) -> str:
    return f"""(
        SELECT p.*, product_group, 0 AS unit FROM purchases p
        JOIN articles a ON a.article = p.article AND movedate BETWEEN reporting_from AND to_date
        WHERE recordau IS NULL AND {article_filter})"""


UNIVERSE_FACTS = f"""{weights(YEAR_PERIOD_SQL)}
    SELECT product_group, id_rec, movedate, hhkey, article, id_shop, valuetot, volumeto, number, rwcompen, fullmasw,
           rwbasis, weight_wave, factor
    FROM {market_facts_subquery()}"""

UNIVERSE_KPI_TOTAL = f"{weights(MONTH_PERIOD_SQL)}, facts AS {market_facts_subquery()}, {kpis([])} SELECT {_MEASURES} FROM kpis"

UNIVERSE_KPI_BY_SHOP = f"""{weights(YEAR_PERIOD_SQL)},
    facts AS (SELECT * FROM {market_facts_subquery()} JOIN {_SHOP_POSITIONS} USING (id_shop)), {kpis(AXIS_KEYS)}
    SELECT {_RETAILER_REPORT_SELECT}"""

UNIVERSE_KPI_CUSTOM_ARTICLES = f"""{weights(YEAR_PERIOD_SQL)}, facts AS {market_facts_subquery("dwl_washload_num IS NOT NULL")}, {kpis([])}
    SELECT {_MEASURES} FROM kpis"""

ARTICLE_PENETRATION = f"""{weights(YEAR_PERIOD_SQL)}, facts AS {market_facts_subquery()}, {corrected(["article"])}
    SELECT article, sum(buyers_raw)::BIGINT AS buyers_raw, sum(buyers_wave) AS buyers_wave, sum(buyers_rp) AS buyers_rp,
           100 * sum(buyers_rp) / (SELECT nullif(sum(projected), 0) FROM waves) AS penetration
    FROM corrected GROUP BY article"""

UNIVERSE_KPI_FILTER_EXPORTS = f"""{weights(periods("2023-03-01", "2023-12-01", [12], step=3))},
    members AS (
        SELECT DISTINCT s.*, if(community_size = 'village', 'rural', 'urban') AS hh_filter
        FROM snapshots s JOIN households h ON h.hhkey = s.hhkey AND h.dt_record = date_trunc('year', snapshot_date)
        WHERE community_size IS NOT NULL),
    member_waves AS (SELECT * FROM waves JOIN members USING ({listed(RUN_KEYS)}, hhkey)),
    facts AS (SELECT * FROM {market_facts_subquery()} JOIN {_SHOP_POSITIONS} USING (id_shop) JOIN members USING ({listed(RUN_KEYS)}, hhkey)),
    {kpis(["hh_filter", *AXIS_KEYS], "member_waves", ["hh_filter"])}
    SELECT hh_filter, month_end, {_RETAILER_REPORT_SELECT}"""

_PIVOT_COLUMNS = [
    f"avg({metric}) FILTER (month_end = DATE '2023-{month}-01') AS {metric}_2023_{month}"
    for metric in METRICS
    for month in ("03", "06", "09", "12")
]

KPI_PIVOT = f"""
    SELECT position_number, nullif(position_name, '') AS position_name, hh_filter || '.csv' AS hh_filter,
           {listed(_PIVOT_COLUMNS)}
    FROM ({UNIVERSE_KPI_FILTER_EXPORTS}) GROUP BY ALL"""

PURCHASE_SU_FACTORS = f"""
    WITH choices AS (
        SELECT *, 'dwl_washload_num' AS su_volume, 'suinstan' AS su_packs, dwl_washload_num AS v, suinstan AS p
        FROM articles
        UNION ALL SELECT *, 'no_factor', 'custfac1', '1', custfac1 FROM articles
        UNION ALL SELECT *, 'custfac2', 'no_factor', custfac2, '1' FROM articles)
    SELECT su_volume, su_packs, id_rec, movedate, hhkey, 1000 * coalesce({number("v")}, 1) AS su_factor_vol,
           coalesce({number("p")}, 1) AS su_factor_volpacks
    FROM movements m JOIN choices c ON c.article = m.article AND movedate BETWEEN reporting_from AND to_date"""
