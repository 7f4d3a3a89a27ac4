"""DuckDB reference SQL for the dashboard queries."""

from seriesmill.plans.shared_sql import MONTHS, VIEWS, change, index, build_resample_sql

_PICK_KEY = "view_id, indicator_id"

_POINTS = f"""{VIEWS},
points AS (
    SELECT {_PICK_KEY}, date, value FROM view_rows WHERE resample_interval NOT IN ('Monthly', 'Quarterly', 'Yearly')
    UNION ALL FROM {build_resample_sql("view_rows WHERE resample_interval = 'Monthly'", "month", _PICK_KEY)}
    UNION ALL FROM {build_resample_sql("view_rows WHERE resample_interval = 'Quarterly'", "quarter", _PICK_KEY)}
    UNION ALL FROM {build_resample_sql("view_rows WHERE resample_interval = 'Yearly'", "year", _PICK_KEY)}),
based AS (
    SELECT *, first_value(value) OVER line AS base, last_value(value IGNORE NULLS) OVER line AS carried,
        CASE transformation WHEN 'Base 100' THEN 'Base 100 index' WHEN 'Percentage change' THEN '% Change'
            ELSE indicator_unit END AS display_unit
    FROM points JOIN picks USING ({_PICK_KEY})
    WINDOW line AS (PARTITION BY {_PICK_KEY} ORDER BY date))"""

_PAIRS = f"""{MONTHS},
pairs AS (
    SELECT a.indicator_id AS id_a, b.indicator_id AS id_b, count(DISTINCT view_id) AS n_views
    FROM view_picks a JOIN view_picks b USING (view_id) WHERE id_a < id_b GROUP BY ALL),
shared_months AS (
    SELECT id_a, id_b, a.change AS x, b.change AS y
    FROM pairs JOIN changes a ON a.indicator_id = id_a JOIN changes b ON b.indicator_id = id_b AND b.month = a.month),
correlations AS (
    SELECT id_a, id_b, n_views, count(x) AS n_months,
        CASE WHEN count(x) >= 24 AND least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN corr(x, y) END AS correlation
    FROM pairs LEFT JOIN shared_months USING (id_a, id_b) GROUP BY ALL)"""

PICKER_LIST = """
SELECT *, indicator_name || ' (' || indicator_unit || ')' AS label,
    row_number() OVER (ORDER BY indicator_name, indicator_id) AS list_pos
FROM indicators"""

VIEW_ROWS = f"""
WITH {VIEWS} SELECT {_PICK_KEY}, date, indicator_symbol, indicator_name, indicator_unit, value FROM view_rows"""

CHART_ROWS = f"""
WITH {_POINTS}
SELECT {_PICK_KEY}, date, indicator_name,
    CASE transformation WHEN 'Base 100' THEN {index("value", "base")}
        WHEN 'Percentage change' THEN {change("carried", f"lag(carried) OVER (PARTITION BY {_PICK_KEY} ORDER BY date)")}
        ELSE value::DOUBLE END AS y,
    display_unit
FROM based WHERE view_id NOT IN (SELECT view_id FROM based WHERE transformation = 'Base 100' AND base = 0)"""

VIEW_STATUS = f"""
WITH {_POINTS}
SELECT view_id,
    CASE WHEN view_id NOT IN (SELECT view_id FROM view_picks) THEN 'no_selection'
         WHEN count(indicator_id) = 0 THEN 'no_data'
         WHEN bool_or(b.transformation = 'Base 100' AND base = 0) THEN 'zero_base' ELSE 'ok' END AS status,
    count(DISTINCT indicator_id) AS n_series, count(DISTINCT indicator_unit) AS n_units,
    CASE WHEN bool_or(b.transformation = 'Base 100' AND base = 0) THEN NULL
         WHEN count(DISTINCT display_unit) > 1 THEN 'Value' ELSE min(display_unit) END AS y_label,
    count(DISTINCT display_unit) > 1 AS mixed_units
FROM view_requests LEFT JOIN based b USING (view_id) GROUP BY view_id"""

COMMON_BASE_INDEX = f"""
WITH {VIEWS},
begun AS (SELECT *, min(date) OVER (PARTITION BY {_PICK_KEY}) AS first_date FROM view_rows),
dated AS (SELECT *, max(first_date) OVER (PARTITION BY view_id) AS base_date FROM begun)
SELECT {_PICK_KEY}, date, base_date,
    {index("value", f"arg_max(value, date) FILTER (date <= base_date) OVER (PARTITION BY {_PICK_KEY})")} AS index_value
FROM dated"""

MONTH_END_ALIGNMENT = f"""
WITH {VIEWS},
calendar AS (
    SELECT view_id,
        last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS date
    FROM view_rows GROUP BY view_id),
grid AS (SELECT * FROM (SELECT DISTINCT {_PICK_KEY} FROM view_rows) JOIN calendar USING (view_id))
SELECT g.*, r.value, r.date AS observed_on
FROM grid g
ASOF LEFT JOIN view_rows r ON r.view_id = g.view_id AND r.indicator_id = g.indicator_id AND r.date <= g.date"""

DOWNSAMPLED_ROWS = f"""
WITH {VIEWS},
bucketed AS (
    SELECT {_PICK_KEY}, date, (50 * (date - min(date) OVER line) // (max(date) OVER line - min(date) OVER line + 1))::INT
        AS bucket, value
    FROM view_rows WINDOW line AS (PARTITION BY {_PICK_KEY}))
SELECT * FROM bucketed WINDOW part AS (PARTITION BY {_PICK_KEY}, bucket)
QUALIFY date IN (min(date) OVER part, max(date) OVER part,
                 arg_min(date, (value, date)) OVER part, arg_min(date, (-value, date)) OVER part)"""

PAIR_CORRELATIONS = f"WITH {_PAIRS} SELECT * FROM correlations"

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([id_a, id_b]) AS indicator_id, unnest([id_b, id_a]) AS other FROM correlations
    WHERE correlation >= 0.5
        AND id_a IN (SELECT indicator_id FROM indicators) AND id_b IN (SELECT indicator_id FROM indicators)),
reached AS (
    SELECT indicator_id, indicator_id AS origin FROM indicators
    UNION SELECT other, origin FROM reached JOIN links USING (indicator_id) WHERE origin < other)
SELECT indicator_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
    (SELECT count(*) FROM links WHERE links.indicator_id = reached.indicator_id) AS n_links
FROM reached GROUP BY indicator_id"""
