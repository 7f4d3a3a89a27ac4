"""DuckDB SQL equivalents of the staging queries."""

from seriesmill.plans.shared_sql import NEWEST_FIRST, STAGED, VIEWS, build_resample_sql

STORE_AFTER_UPSERT = f"WITH {STAGED} SELECT indicator_id, date, value FROM upserted"

FETCH_VALIDATION_RESULTS = f"""
WITH {STAGED}
SELECT fetch_id, count(*) AS n_rows, count(fault) AS n_faulty, count(fault) = 0 AS accepted,
    min(pos) FILTER (fault IS NOT NULL) AS first_pos, arg_min(fault, pos) AS reason
FROM faults GROUP BY fetch_id"""

VIOLATION_COUNTS = f"""
WITH {STAGED},
checked AS (
    SELECT batch_seq, fetch_id,
        s.indicator_id IS NULL AS null_id,
        day IS NULL AS null_date,
        s.value IS NULL OR isnan(s.value) AS null_value,
        NOT null_value AND rounded IS NULL AS value_range,
        is_unknown AS unknown_id,
        NOT (null_id OR null_date) AND count(*) OVER (PARTITION BY batch_seq, s.indicator_id, day) > 1 AS repeated_key,
        o.value IS NOT NULL AS stored_key
    FROM staged s LEFT JOIN observations o ON o.indicator_id = s.indicator_id AND o.date = day)
SELECT batch_seq, rule, count(*) FILTER (broken) AS n_rows, count(DISTINCT fetch_id) FILTER (broken) AS n_fetches
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (batch_seq, fetch_id)) INTO NAME rule VALUE broken) GROUP BY ALL"""

LOG_SNAPSHOT = f"WITH {STAGED} SELECT indicator_id, date, value, fetch_id, n_versions FROM incoming"

CHANGE_COUNTS = f"""
WITH {STAGED}
SELECT indicator_id, count(*) FILTER (old_value IS NULL) AS n_inserted,
    count(*) FILTER (new_value <> old_value) AS n_revised, count(*) FILTER (new_value = old_value) AS n_unchanged,
    count(*) FILTER (new_value IS NULL) AS n_untouched,
    max(abs(new_value - old_value)) FILTER (new_value <> old_value) AS max_revision,
    min(date) FILTER (new_value <> old_value) AS first_revised
FROM upserted GROUP BY indicator_id HAVING count(new_value) > 0"""

MONTH_TABLE_CHANGES = f"""
WITH {STAGED}
SELECT indicator_id, date, CASE WHEN was.date IS NULL THEN 'added' ELSE 'updated' END AS change_kind,
    was.value AS old_value, now.value AS new_value
FROM {build_resample_sql("upserted", "month")} now LEFT JOIN {build_resample_sql("observations", "month")} was USING (indicator_id, date)
WHERE was.date IS NULL OR was.value IS DISTINCT FROM now.value"""

AFFECTED_VIEWS = f"""
WITH {STAGED}, {VIEWS}
SELECT view_id, count(DISTINCT indicator_id) AS n_series, count(*) - count(old_value) AS n_added,
    count(old_value) AS n_revised, min(date) AS first_date
FROM picks JOIN upserted USING (indicator_id)
WHERE date BETWEEN since AND until AND value IS DISTINCT FROM old_value GROUP BY view_id"""

VALUE_VERSIONS = f"""
WITH {STAGED},
sent AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY indicator_id, date, fetch_id ORDER BY {NEWEST_FIRST}) = 1),
starts AS (
    SELECT * FROM sent
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY indicator_id, date ORDER BY fetched_at, fetch_id))
SELECT indicator_id, date, (row_number() OVER vintages)::INT AS version, value, fetch_id,
    lag(value) OVER vintages AS previous_value, lead(fetch_id) OVER vintages AS replaced_by
FROM starts WINDOW vintages AS (PARTITION BY indicator_id, date ORDER BY fetched_at, fetch_id)"""

VIEW_ROWS_AS_OF_REQUEST = f"""
WITH {STAGED}, {VIEWS}
SELECT view_id, indicator_id, date, value, fetch_id
FROM picks JOIN (FROM accepted UNION ALL BY NAME FROM observations) USING (indicator_id)
WHERE date BETWEEN since AND until AND coalesce(fetched_at <= requested_at, true)
QUALIFY row_number() OVER (PARTITION BY view_id, indicator_id, date ORDER BY fetch_id IS NULL, {NEWEST_FIRST}) = 1"""
