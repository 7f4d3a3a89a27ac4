"""DuckDB SQL equivalents of the payload queries."""

from seriesmill.plans.shared_sql import AS_OF, CONFIG, RECORDS

LANDED_DIGESTS = """
SELECT DISTINCT payload_id, source, series_key, fetched_at,
    strlen(coalesce(body, '')) AS n_bytes, sha256(coalesce(body, '')) AS sha256
FROM payloads"""

PRUNING_SAVINGS = f"""
WITH {RECORDS}
SELECT k.source, k.series_key, k.payload_id AS kept_id, strlen(coalesce(k.body, '')) AS kept_bytes,
    count(r.payload_id) AS n_removed, coalesce(sum(strlen(r.body)), 0)::BIGINT AS removed_bytes,
    count(r.payload_id) FILTER (coalesce(r.body, '') = coalesce(k.body, '')) AS n_identical
FROM newest k LEFT JOIN landed r ON r.source = k.source AND r.series_key = k.series_key AND r.payload_id <> k.payload_id
GROUP BY ALL"""

CACHE_STATES = f"""
WITH {RECORDS}, {CONFIG}
SELECT config_pos, series_key, payload_id,
    floor((epoch_us({AS_OF}) - epoch_us(fetched_at)) / 1e6)::BIGINT AS age_seconds,
    CASE WHEN series_key IS NULL THEN 'unroutable' WHEN payload_id IS NULL THEN 'missing'
         WHEN age_seconds < 86400 THEN 'fresh' ELSE 'stale' END AS state
FROM entries LEFT JOIN newest USING (source, series_key)"""

FETCH_PLAN = f"""
WITH {RECORDS}, {CONFIG}
SELECT source, series_key, CASE WHEN payload_id IS NULL THEN 'missing' ELSE 'stale' END AS reason,
    row_number() OVER (PARTITION BY source ORDER BY fetched_at NULLS FIRST, series_key) AS call_no,
    CASE WHEN source = 'FRED' THEN 0 ELSE (call_no - 1) // 25 END AS day_offset
FROM (SELECT DISTINCT source, series_key FROM entries WHERE series_key IS NOT NULL)
LEFT JOIN newest USING (source, series_key)
WHERE payload_id IS NULL OR fetched_at <= {AS_OF} - INTERVAL 1 DAY"""

RAW_RECORDS = f"WITH {RECORDS} SELECT * FROM raw_records"

PAYLOAD_VALIDATION_RESULTS = f"""
WITH {RECORDS} SELECT payload_id, source, series_key, flaw IS NULL AS accepted, flaw AS reason FROM judged"""

CLEANED_VALUES = f"WITH {RECORDS} SELECT * EXCLUDE (fetched_at) FROM cleaned"

CLEANED_FROM_START_DATE = f"""
WITH {RECORDS},
refilled AS (
    SELECT *, last_value(number IGNORE NULLS) OVER (PARTITION BY payload_id ORDER BY pos) AS refill
    FROM sound_records WHERE day >= DATE '2020-01-01' AND payload_id IN (SELECT payload_id FROM newest))
SELECT source, series_key, day AS date, arg_max(refill, pos) AS value
FROM refilled WHERE refill IS NOT NULL GROUP BY ALL"""

CLEANING_METRICS = f"""
WITH {RECORDS},
intervals AS (SELECT payload_id, coalesce(document ->> 'interval', 'daily') AS declared_interval FROM documents)
SELECT payload_id, declared_interval, count(*) AS n_records, count(*) - count(carried) AS n_dropped,
    count(carried) - count(number) AS n_filled, count(carried) - count(DISTINCT kept_day) AS n_overwritten,
    count(DISTINCT kept_day) AS n_rows, min(kept_day) AS first_date, max(kept_day) AS last_date
FROM (SELECT *, CASE WHEN carried IS NOT NULL THEN day END AS kept_day FROM sound_records)
JOIN intervals USING (payload_id) GROUP BY ALL"""

LAST_USABLE_PAYLOADS = f"""
WITH {RECORDS},
ranked AS (
    SELECT *, flaw IS NULL AND n_numbers > 0 AS usable,
        row_number() OVER (PARTITION BY source, series_key ORDER BY fetched_at, payload_id) AS place
    FROM judged)
SELECT source, series_key, arg_max(payload_id, place) AS newest_id,
    arg_max(payload_id, place) FILTER (usable) AS usable_id,
    count(*) - coalesce(max(place) FILTER (usable), 0) AS n_skipped,
    (epoch_us(max(fetched_at)) - epoch_us(max(fetched_at) FILTER (usable))) // 1000000 AS lag_seconds
FROM ranked GROUP BY ALL"""

FILL_DIRECTIONS = f"""
WITH {RECORDS},
as_sent AS (
    SELECT *, last_value(CASE WHEN number IS NOT NULL THEN day END IGNORE NULLS)
        OVER (PARTITION BY payload_id ORDER BY pos) AS source_day
    FROM sound_records),
day_numbers AS (
    SELECT payload_id, day, arg_max(number, pos) AS dated_value
    FROM sound_records WHERE number IS NOT NULL GROUP BY ALL)
SELECT g.payload_id, pos, g.day AS date, carried AS sent_value, dated_value,
    coalesce(source_day > g.day, false) AS looks_ahead
FROM (FROM as_sent WHERE number IS NULL AND day IS NOT NULL) g
ASOF LEFT JOIN day_numbers n ON n.payload_id = g.payload_id AND n.day < g.day"""

RECORD_FIELD_PROFILE = f"""
WITH {RECORDS},
unnested AS (
    SELECT payload_id, source, fetched_at::DATE AS fetch_date, unnest(json_extract(items, '$[*]')) AS item
    FROM opened WHERE shape_flaw IS NULL),
fields AS (SELECT *, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind FROM unnested)
SELECT source, fetch_date, field, count(DISTINCT payload_id) AS n_payloads, count(*) AS n_records,
    count(*) FILTER (kind = 'NULL') AS n_null, count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS n_not_text,
    fetch_date = min(fetch_date) OVER (PARTITION BY source, field) AS is_new
FROM fields GROUP BY source, fetch_date, field"""
