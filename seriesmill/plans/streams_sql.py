"""DuckDB SQL for the expected final output of each streaming job."""

from seriesmill.plans.shared_sql import (
    AS_OF,
    CONFIG,
    NEWEST_FIRST,
    RECORDS,
    STAGED,
    change,
)

INGESTED_VALUES = f"""
WITH {RECORDS}, {CONFIG}
SELECT indicator_symbol, indicator_name, date, value, payload_id FROM configured JOIN cleaned USING (source, series_key)
QUALIFY row_number() OVER (PARTITION BY config_pos, date ORDER BY fetched_at DESC, payload_id DESC) = 1"""

STORE_WITH_FETCHES = (
    f"WITH {STAGED} SELECT indicator_id, date, value, fetch_id FROM upserted"
)

FETCH_HEALTH = f"""
WITH {RECORDS}
SELECT source, fetched_at::DATE AS fetch_date, count(*) AS n_payloads, count(DISTINCT series_key) AS n_series,
    count(flaw) AS n_rejected, sum(if(flaw IS NULL, n_records, 0))::BIGINT AS n_records
FROM judged GROUP BY ALL"""

FRESHNESS_LAPSES = f"""
WITH waits AS (
    SELECT *, lead(payload_id) OVER route AS next_payload_id,
        epoch_us(lead(fetched_at, 1, {AS_OF}) OVER route) - epoch_us(fetched_at) AS wait
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM payloads WHERE fetched_at <= {AS_OF})
    WINDOW route AS (PARTITION BY source, series_key ORDER BY fetched_at, payload_id))
SELECT payload_id, source, series_key, wait // 1000000 - 86400 AS lapse_seconds, next_payload_id
FROM waits WHERE wait > 86400000000"""

LATEST_CHANGES = f"""
WITH {STAGED},
days AS (
    SELECT * FROM storable QUALIFY row_number() OVER (PARTITION BY indicator_id, date ORDER BY {NEWEST_FIRST}) = 1)
SELECT indicator_id, date, value, lag(date) OVER series AS previous_date, lag(value) OVER series AS previous_value,
    {change("value", "previous_value")} AS pct_change_value
FROM days WINDOW series AS (PARTITION BY indicator_id ORDER BY date) QUALIFY lead(date) OVER series IS NULL"""

MONTH_END_VALUES = f"""
WITH {STAGED}
SELECT indicator_id, last_day(s.date) AS date, s.date AS observed_on, value FROM storable s
QUALIFY row_number() OVER (PARTITION BY indicator_id, last_day(s.date) ORDER BY s.date DESC, {NEWEST_FIRST}) = 1"""
