"""DuckDB reference SQL for the load queries."""

from seriesmill.plans.shared_sql import (
    CONFIG,
    DEFAULT_RANGE,
    RECORDS,
    index,
    build_resample_sql,
)

_SERIES_KEY = "indicator_symbol, indicator_name"

_LOAD = f"""{RECORDS}, {CONFIG},
routed AS (SELECT configured.*, payload_id FROM configured LEFT JOIN newest USING (source, series_key)),
loaded AS (SELECT {_SERIES_KEY}, date, value FROM routed JOIN cleaned USING (payload_id)),
series_after AS (
    SELECT {_SERIES_KEY}, coalesce(c.indicator_unit, i.indicator_unit) AS indicator_unit
    FROM configured c FULL JOIN indicators i USING ({_SERIES_KEY})),
store_after AS (
    SELECT {_SERIES_KEY}, date, coalesce(loaded.value, stored.value) AS value
    FROM loaded FULL JOIN (FROM observations JOIN indicators USING (indicator_id)) stored USING ({_SERIES_KEY}, date))"""

FIRST_LOAD_TOTALS = f"""
WITH {_LOAD}
SELECT {_SERIES_KEY}, indicator_source, indicator_unit, count(date) AS n_rows, min(date) AS first_date,
    max(date) AS last_date, sum(value)::DECIMAL(25,4) AS value_sum
FROM configured LEFT JOIN loaded USING ({_SERIES_KEY}) GROUP BY ALL"""

STORE_AFTER_LOAD = f"WITH {_LOAD} SELECT * FROM store_after"

LOAD_OUTCOMES = f"""
WITH {_LOAD}
SELECT {_SERIES_KEY}, payload_id,
    CASE WHEN indicator_source NOT IN ('FRED', 'ALPHA_VANTAGE') THEN 'unknown_source'
         WHEN payload_id IS NULL THEN 'no_payload' WHEN flaw IS NOT NULL THEN 'rejected'
         WHEN n_numbers = 0 THEN 'empty' ELSE 'loaded' END AS status,
    flaw AS reason, count(date) AS n_rows
FROM routed LEFT JOIN judged USING (payload_id) LEFT JOIN loaded USING ({_SERIES_KEY}) GROUP BY ALL"""

TOTALS_AFTER_LOAD = f"""
WITH {_LOAD}
SELECT {_SERIES_KEY}, count(date) AS n_rows, max(date) AS last_date, sum(value)::DECIMAL(25,4) AS value_sum
FROM series_after LEFT JOIN store_after USING ({_SERIES_KEY}) GROUP BY ALL"""

MONTHLY_INDEX_AFTER_LOAD = f"""
WITH {_LOAD}
SELECT {_SERIES_KEY}, date, indicator_unit, value,
    {index("value", f"first_value(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY date)")} AS base_100_value
FROM {build_resample_sql(f"store_after WHERE {DEFAULT_RANGE}", "month", _SERIES_KEY)} JOIN series_after USING ({_SERIES_KEY})"""

BACKFILL_CHANGES = f"""
WITH {_LOAD}
SELECT indicator_id, date, o.value AS old_value, loaded.value AS new_value
FROM loaded JOIN indicators USING ({_SERIES_KEY}) LEFT JOIN observations o USING (indicator_id, date)
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-03-31' AND o.value IS DISTINCT FROM loaded.value"""

MERGED_INDICATORS = f"""
WITH {CONFIG}
SELECT {_SERIES_KEY},
    coalesce(i.indicator_id, (SELECT coalesce(max(indicator_id), 0) + 1 FROM indicators)
                             + config_pos - (SELECT min(config_pos) FROM series_config)) AS indicator_id,
    coalesce(c.indicator_source, i.indicator_source) AS indicator_source,
    coalesce(c.indicator_unit, i.indicator_unit) AS indicator_unit,
    CASE WHEN i.indicator_id IS NULL THEN 'inserted' WHEN config_pos IS NULL THEN 'unlisted'
         WHEN (c.indicator_source, c.indicator_unit) = (i.indicator_source, i.indicator_unit) THEN 'unchanged'
         ELSE 'updated' END AS action,
    i.indicator_id AS kept_id
FROM configured c FULL JOIN indicators i USING ({_SERIES_KEY})"""

RESOLVED_IDS = """
SELECT config_pos,
    min(i.indicator_id) FILTER (i.indicator_symbol = c.indicator_symbol) AS indicator_id,
    count(i.indicator_id) AS n_name_matches,
    CASE WHEN n_name_matches = 0 THEN 'unknown' WHEN n_name_matches > 1 THEN 'ambiguous'
         WHEN bool_or(i.indicator_symbol = c.indicator_symbol) THEN 'same' ELSE 'other_series' END AS name_lookup,
    CASE WHEN n_name_matches = 1 THEN min(i.indicator_id) END AS id_by_name
FROM series_config c LEFT JOIN indicators i USING (indicator_name) GROUP BY config_pos"""

VANISHED_OBSERVATIONS = f"""
WITH {_LOAD},
sent AS (
    SELECT indicator_id, list(day) AS days
    FROM routed JOIN indicators USING ({_SERIES_KEY}) JOIN sound_records USING (payload_id)
    WHERE day IS NOT NULL GROUP BY ALL)
SELECT indicator_id, date, value,
    CASE WHEN date < list_min(days) THEN 'before' WHEN date > list_max(days) THEN 'after' ELSE 'inside' END AS place
FROM observations JOIN sent USING (indicator_id) WHERE NOT list_contains(days, date)"""

_FETCH = r"""
made AS (
    SELECT DISTINCT payload_id AS call_id, source, series_key, fetched_at AS called_at, true AS has_landed FROM payloads
    UNION ALL SELECT DISTINCT call_id, source, series_key, called_at, false FROM failed_calls),
due AS (
    SELECT source, series_key, IF(bool_or(has_landed), 'stale', 'missing') AS reason,
        row_number() OVER (PARTITION BY source ORDER BY max(called_at) NULLS FIRST, series_key) AS call_no
    FROM entries LEFT JOIN made USING (source, series_key) WHERE series_key IS NOT NULL GROUP BY source, series_key
    HAVING bool_or(has_landed AND called_at > TIMESTAMP '2025-06-30 06:00') IS NOT TRUE),
answered AS (
    SELECT due.*, http_status, body,
        CASE WHEN source = 'ALPHA_VANTAGE' AND call_no > 25 - (
                 SELECT count(*) FROM made WHERE source = 'ALPHA_VANTAGE' AND called_at::DATE = DATE '2025-07-01')
                 THEN 'deferred'
             WHEN http_status IS NULL THEN 'no_response' WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
             WHEN json_valid(body) IS NOT TRUE
                  OR regexp_matches(regexp_replace(body, '(?s)"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                 THEN 'not_json'
             ELSE 'landed' END AS result,
        (SELECT coalesce(max(call_id), 0) FROM made) + 2 * call_no - (source = 'FRED')::INT AS new_id
    FROM due LEFT JOIN source_responses USING (source, series_key)),
calls AS (SELECT *, IF(result IN ('landed', 'deferred'), result, 'failed') AS status FROM answered)"""

CALL_OUTCOMES = f"""
WITH {CONFIG}, {_FETCH}
SELECT source, series_key, reason, status, IF(status = 'landed', new_id, NULL) AS payload_id,
    IF(status = 'landed', strlen(body), NULL) AS n_bytes, IF(status = 'deferred', NULL, http_status) AS http_status,
    IF(status = 'failed', result, NULL) AS error
FROM calls"""

OUTCOMES_AFTER_FETCH = f"""
WITH fetched AS (WITH {CONFIG}, {_FETCH} SELECT * FROM calls),
payloads_after AS (
    SELECT payload_id, source, series_key, fetched_at, body FROM payloads
    UNION ALL SELECT new_id, source, series_key, TIMESTAMP '2025-07-01 06:00', body
    FROM fetched WHERE status = 'landed'),
{_LOAD.replace("FROM payloads", "FROM payloads_after")},
outcomes AS (
    SELECT {_SERIES_KEY},
        CASE WHEN config_pos IS NULL THEN 'unlisted' WHEN routed.series_key IS NULL THEN 'unroutable'
             WHEN status <> 'landed' THEN status WHEN flaw IS NOT NULL THEN 'rejected'
             WHEN n_numbers = 0 THEN 'empty' ELSE 'loaded' END AS outcome
    FROM series_after LEFT JOIN routed USING ({_SERIES_KEY}) LEFT JOIN fetched USING (source, series_key)
        LEFT JOIN judged USING (payload_id)),
values_after AS (
    SELECT {_SERIES_KEY}, date, coalesce(taken.value, stored.value) AS value
    FROM (FROM loaded JOIN outcomes USING ({_SERIES_KEY}) WHERE outcome = 'loaded') taken
        FULL JOIN (FROM observations JOIN indicators USING (indicator_id)) stored USING ({_SERIES_KEY}, date))
SELECT {_SERIES_KEY}, outcome, count(date) AS n_rows, max(date) AS last_date, sum(value)::DECIMAL(25,4) AS value_sum
FROM outcomes LEFT JOIN values_after USING ({_SERIES_KEY}) GROUP BY ALL"""

RESTORED_VALUES = f"""
WITH kept AS (
    SELECT * FROM exported_indicators WHERE COLUMNS(*) IS NOT NULL
    QUALIFY count(DISTINCT ({_SERIES_KEY})) OVER (PARTITION BY indicator_id) = 1),
series AS (
    SELECT {_SERIES_KEY}, arg_min(indicator_id, row_id) AS stored_id, arg_max(indicator_source, row_id) AS source,
        arg_max(indicator_unit, row_id) AS unit
    FROM kept GROUP BY ALL)
SELECT stored_id AS indicator_id, date, {_SERIES_KEY}, source AS indicator_source, unit AS indicator_unit,
    arg_max(value, o.row_id) AS value
FROM exported_observations o JOIN kept USING (indicator_id) JOIN series USING ({_SERIES_KEY})
WHERE date IS NOT NULL AND o.value IS NOT NULL GROUP BY ALL"""
