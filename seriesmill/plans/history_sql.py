"""DuckDB reference SQL for the history queries."""

from seriesmill.plans.shared_sql import build_typed_records_sql

_RECORDS = f"""
delivered AS (SELECT DISTINCT series_key, pos, date AS date_text, value AS value_text FROM history_records),
records AS (
    SELECT *, last_value(number IGNORE NULLS) OVER so_far AS carried,
        max(CASE WHEN number IS NOT NULL THEN pos END) OVER so_far AS from_pos
    FROM ({build_typed_records_sql("delivered")})
    WINDOW so_far AS (PARTITION BY series_key ORDER BY pos))"""

TYPED_RECORDS = f"""
WITH {_RECORDS} SELECT series_key, pos, day AS date, date_class, number AS value, value_class FROM records"""

FILLED_RECORDS = f"""
WITH {_RECORDS}
SELECT series_key, pos, carried AS value, from_pos FROM records
WHERE carried IS NOT NULL AND series_key NOT IN (SELECT series_key FROM records WHERE value_class = 'unstorable')"""

DAILY_HISTORY = f"""
WITH {_RECORDS},
spoiled AS (
    SELECT series_key FROM records
    WHERE date_class = 'invalid' OR value_class = 'unstorable' OR date_class = 'blank' AND carried IS NOT NULL)
SELECT series_key, day AS date, arg_max(carried, pos) AS value, count(*) AS n_records
FROM records ANTI JOIN spoiled USING (series_key) WHERE carried IS NOT NULL GROUP BY ALL"""
