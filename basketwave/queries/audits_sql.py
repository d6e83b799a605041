"""DuckDB SQL reference queries for :mod:`basketwave.queries.audits`."""

from basketwave.queries.common_sql import periods, weights

_BATCH_PERIODS = periods("2021-03-01", "2024-09-01", [1, 3, 6, 12], step=3)

REPORT_PERIODS = """
    WITH months AS (
        SELECT first_month, last_month,
               unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month_end
        FROM (SELECT date_trunc('month', min(movedate)) AS first_month, date_trunc('month', max(movedate)) AS last_month
              FROM movements)),
    periods AS (
        SELECT *, (month_end - to_months(duration - 1))::DATE AS period_start,
               (month_end + INTERVAL 1 MONTH)::DATE AS period_end
        FROM (SELECT *, unnest([1, 3, 6, 12]) AS duration FROM months))
    SELECT month_end, duration, period_start, period_end,
           if(period_end - period_start > 31, 'continuous', 'monthly') AS weight_source,
           period_start >= first_month AS is_complete, month_end = last_month AS is_latest,
           (SELECT count(*) FROM movements WHERE movedate >= period_start AND movedate < period_end) AS purchases
    FROM periods"""

CONTINUOUS_SAMPLE_CHECK = f"""
    WITH sources AS (
        SELECT id_panel, dt_start, dt_end, hhkey, continuo, true AS monthly FROM weights_monthly
        UNION ALL SELECT id_panel, dt_start, dt_end, hhkey, continuo, false FROM weights_continuous),
    found AS (
        SELECT p.id_panel, month_end, duration, hhkey, count(hhkey) AS n_rows,
               max(continuo) FILTER (continuo <> 0) * max(projectc) / 1000 AS weight
        FROM ({_BATCH_PERIODS}) JOIN panels p ON true
        LEFT JOIN sources s ON s.id_panel = p.id_panel AND monthly = (duration = 1)
             AND dt_start = month_end - to_months(duration - 1) AND dt_end = last_day(month_end)
        GROUP BY ALL)
    SELECT id_panel, month_end, duration, sum(n_rows)::BIGINT AS n_rows, count(weight) AS households,
           coalesce(sum(weight), 0) AS population, count(weight) > 0 AS usable
    FROM found GROUP BY ALL"""

WEIGHTS_AUDIT = """
    WITH marked AS (
        SELECT *, EXISTS (SELECT 1 FROM weights_monthly e WHERE e.id_panel = w.id_panel AND e.hhkey = w.hhkey
                          AND e.dt_start < w.dt_start AND e.dt_end >= w.dt_start) AS overlapped
        FROM weights_monthly w),
    starts AS (
        SELECT id_panel, hhkey, dt_start, count(*) AS n_rows, count(*) > 1 AS repeated,
               count(DISTINCT [rwbasis]) > 1 AS stratum_conflict,
               bool_or(day(dt_start) <> 1 OR dt_end <> last_day(dt_start)) AS not_one_month,
               bool_or(overlapped) AS overlap, bool_or(coalesce(continuo, 0) <= 0) AS no_weight,
               bool_or(rwbasis IS NULL) AS no_stratum
        FROM marked GROUP BY id_panel, hhkey, dt_start)
    SELECT id_panel, hhkey, dt_start, problem, n_rows
    FROM starts UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (id_panel, hhkey, dt_start, n_rows))))
    WHERE found"""

ARTICLE_VERSION_AUDIT = """
    WITH counted AS (
        SELECT *, (SELECT count(*) FROM articles a WHERE a.article = m.article) AS versions,
               (SELECT count(*) FROM articles a
                WHERE a.article = m.article AND m.movedate BETWEEN reporting_from AND to_date) AS covering
        FROM movements m)
    SELECT article,
           CASE WHEN article IS NULL THEN 'no_article' WHEN versions = 0 THEN 'unknown_article'
                WHEN covering = 0 THEN 'no_version' ELSE 'several_versions' END AS problem,
           count(*) AS purchases, min(movedate) AS first_date, max(movedate) AS last_date,
           coalesce(sum(valuetot), 0) AS raw_value
    FROM counted WHERE covering <> 1 GROUP BY ALL"""

PURCHASE_DROPOUT_AUDIT = """
    WITH w AS (SELECT * FROM weights_monthly WHERE id_panel = 1),
    p AS (SELECT * FROM movement_panel WHERE id_panel = 1),
    judged AS (
        SELECT *, CASE
            WHEN NOT EXISTS (FROM w WHERE w.hhkey = m.hhkey) THEN 'not_in_panel'
            WHEN NOT EXISTS (FROM w WHERE w.hhkey = m.hhkey AND m.movedate BETWEEN dt_start AND dt_end)
                THEN 'month_unweighted'
            WHEN NOT EXISTS (FROM w WHERE w.hhkey = m.hhkey AND m.movedate BETWEEN dt_start AND dt_end
                             AND continuo IS NOT NULL) THEN 'null_weight'
            WHEN NOT EXISTS (FROM p WHERE p.id_rec = m.id_rec AND p.movedate = m.movedate) THEN 'no_panel_row'
            WHEN NOT EXISTS (FROM p WHERE p.id_rec = m.id_rec AND p.movedate = m.movedate AND rwcompen IS NOT NULL)
                THEN 'null_compensation'
            ELSE 'weighted' END AS outcome
        FROM movements m)
    SELECT date_trunc('month', movedate)::DATE AS month_start, outcome, count(*) AS purchases,
           count(recordau) AS audited, count(DISTINCT hhkey) AS households, coalesce(sum(valuetot), 0) AS raw_value
    FROM judged GROUP BY ALL"""

AXIS_AUDIT = """
    WITH positions AS (
        SELECT id_axis, position_number, count(*) AS n_rows,
               count(*) - count(DISTINCT (id_rec, movedate)) AS surplus_rows,
               count(*) - count(bought) AS orphan_rows, count(DISTINCT [autolabel]) AS autolabels
        FROM axis_movement
        LEFT JOIN (SELECT DISTINCT id_rec, movedate, true AS bought FROM movements) USING (id_rec, movedate)
        GROUP BY ALL)
    SELECT p.*, CASE WHEN d.id_axis IS NULL THEN 'missing' WHEN hide_concat <> 'hide only' THEN 'visible'
                     ELSE 'hidden' END AS registry
    FROM positions p LEFT JOIN axis_data d ON d.id_axis = p.id_axis AND d.position_number = p.position_number"""

PANEL_POPULATION = f"""{weights(_BATCH_PERIODS, panels="true")}
    SELECT id_panel, month_end, duration, rwbasis, count(*) AS households, sum(projected) AS population,
           sum(projected) ^ 2 / nullif(sum(projected ^ 2), 0) AS effective_households
    FROM waves GROUP BY ALL"""

PANEL_TURNOVER = """
    WITH reports AS (SELECT DISTINCT id_panel, hhkey, date_trunc('month', dt_start) AS month FROM weights_monthly),
    months AS (
        SELECT id_panel, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
        FROM reports GROUP BY id_panel),
    states AS (
        SELECT id_panel, month_start, hhkey, bool_or(month = month_start) AS now,
               bool_or(month = month_start - INTERVAL 1 MONTH) AS last_month, bool_or(month < month_start) AS ever
        FROM months JOIN reports USING (id_panel) GROUP BY id_panel, month_start, hhkey)
    SELECT id_panel, month_start, count(*) FILTER (now) AS reporting, count(*) FILTER (now AND NOT ever) AS joined,
           count(*) FILTER (now AND last_month) AS stayed,
           count(*) FILTER (now AND ever AND NOT last_month) AS returned,
           count(*) FILTER (last_month AND NOT now) AS fell_silent
    FROM states GROUP BY ALL"""

PANEL_STORE_LOAD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, date_trunc('month', {date_col})::DATE AS month_start, count(*) AS n_rows,
               count(DISTINCT {key_expr}) AS n_keys, sum({amount_expr}::DOUBLE) AS control_sum
        FROM {table} GROUP BY month_start"""
    for table, date_col, key_expr, amount_expr in (
        ("movements", "movedate", "(id_rec, movedate)", "valuetot"),
        ("movement_panel", "movedate", "(id_rec, movedate)", "rwcompen"),
        ("axis_movement", "movedate", "(id_rec, movedate)", "NULL"),
        ("weights_monthly", "dt_start", "hhkey", "continuo"),
        ("weights_continuous", "dt_start", "hhkey", "continuo"),
        ("households", "dt_record", "hhkey", "NULL"),
        ("axis_household", "dt_record", "hhkey", "NULL"),
    )
)
