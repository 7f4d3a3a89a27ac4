"""Common table expressions shared by the DuckDB queries.

The queries prioritize readability over scalability and share no code with the Spark implementations.
"""

AS_OF = "TIMESTAMP '2025-07-01'"
DEFAULT_RANGE = "date BETWEEN DATE '2010-01-01' AND DATE '2025-07-01'"
_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def build_typed_records_sql(relation: str) -> str:
    """Build SQL that classifies ``date_text`` and ``value_text`` and parses them into ``day`` and ``number``."""
    return rf"""
    SELECT *,
        trim(date_text, {_WHITESPACE}) AS d,
        lower(trim(value_text, {_WHITESPACE})) AS v,
        regexp_extract(d, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})($|[ T])', 1) AS day_part,
        CASE WHEN day_part NOT LIKE '0000%' THEN try_cast(day_part AS DATE) END AS day,
        regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?') AS is_numeral,
        CASE WHEN is_numeral THEN try_cast(try_cast(v AS DECIMAL(38,4)) AS DECIMAL(15,4)) END AS number,
        CASE WHEN day IS NOT NULL THEN 'valid' WHEN d <> '' THEN 'invalid' ELSE 'blank' END AS date_class,
        CASE WHEN number IS NOT NULL THEN 'number'
             WHEN is_numeral AND isfinite(try_cast(v AS DOUBLE)) THEN 'unstorable'
             WHEN regexp_full_match(v, '[+-]?inf(inity)?') THEN 'unstorable'
             ELSE 'missing' END AS value_class
    FROM {relation}"""


def change(value: str, previous: str) -> str:
    return f"(({value})::DOUBLE / nullif(({previous})::DOUBLE, 0) - 1) * 100"


def index(value: str, base: str) -> str:
    return f"({value})::DOUBLE / nullif(({base})::DOUBLE, 0) * 100"


def build_resample_sql(relation: str, period: str, keys: str = "indicator_id") -> str:
    """Build SQL that resamples each series to month, quarter or year ends.

    The result has ``keys``, ``date`` and ``value`` for every period from the first observation to the last.
    """
    return f"""(
    WITH held AS (
        SELECT {keys}, date_trunc('{period}', date)::TIMESTAMP AS opens, arg_max(value, date) AS value
        FROM {relation} GROUP BY ALL),
    grid AS (
        SELECT {keys}, unnest(generate_series(min(opens), max(opens), INTERVAL 1 {period})) AS opens
        FROM held GROUP BY {keys})
    SELECT {keys}, (opens + INTERVAL 1 {period})::DATE - 1 AS date, value
    FROM grid LEFT JOIN held USING ({keys}, opens))"""


# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, and reformats numeric literals.
RECORDS = rf"""
landed AS (SELECT DISTINCT * FROM payloads),
newest AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (PARTITION BY source, series_key ORDER BY fetched_at DESC, payload_id DESC) = 1),
documents AS (
    SELECT *,
        CASE source WHEN 'FRED' THEN '$.observations' WHEN 'ALPHA_VANTAGE' THEN '$.data' END AS path,
        regexp_matches(regexp_replace(body, '(?s)"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]') AS is_lax,
        CASE WHEN json_valid(body) AND NOT is_lax THEN body END AS document
    FROM landed),
opened AS (
    SELECT *,
        json_extract(document, path) AS items,
        CASE WHEN path IS NULL THEN 'unknown_source'
             WHEN coalesce(trim(body, {_WHITESPACE}), '') = '' THEN 'empty_payload'
             WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR json_type(items) NOT IN ('NULL', 'ARRAY')
                  OR NOT list_has_all(['OBJECT'], json_type(items, '$[*]')) THEN 'malformed_json'
             WHEN coalesce(json_array_length(items), 0) = 0 THEN 'missing_array' END AS shape_flaw
    FROM documents),
items AS (
    SELECT payload_id, generate_subscripts(list, 1)::INT - 1 AS pos, unnest(list) AS item
    FROM (
        SELECT payload_id,
            regexp_replace(document, '("(?:date|value|price)"\s*:\s*)(-?[0-9][-+.0-9eE]*)', '\1"\2"', 'g') AS quoted,
            json_extract(json_extract(quoted, path), '$[*]') AS list
        FROM opened WHERE shape_flaw IS NULL)),
value_fields AS (
    SELECT payload_id,
        CASE WHEN bool_or(json_exists(item, 'value')) THEN 'value'
             WHEN bool_or(json_exists(item, 'price') AND source = 'ALPHA_VANTAGE') THEN 'price' END AS value_field
    FROM items JOIN landed USING (payload_id) GROUP BY payload_id),
raw_records AS (
    SELECT payload_id, pos, value_field, item ->> 'date' AS date_text, item ->> value_field AS value_text
    FROM items JOIN value_fields USING (payload_id) WHERE value_field IS NOT NULL),
records AS (
    SELECT *, last_value(number IGNORE NULLS) OVER (PARTITION BY payload_id ORDER BY pos) AS carried
    FROM ({build_typed_records_sql("raw_records")})),
judged AS (
    SELECT payload_id, source, series_key, fetched_at, count(pos) AS n_records, count(number) AS n_numbers,
        CASE WHEN shape_flaw IS NOT NULL THEN shape_flaw
             WHEN count(pos) = 0 THEN 'missing_value_field'
             WHEN bool_or(date_class = 'invalid' OR date_class = 'blank' AND carried IS NOT NULL) THEN 'bad_date'
             WHEN bool_or(value_class = 'unstorable') THEN 'bad_value' END AS flaw
    FROM opened LEFT JOIN records USING (payload_id)
    GROUP BY payload_id, source, series_key, fetched_at, shape_flaw),
sound_records AS (SELECT * FROM records JOIN judged USING (payload_id) WHERE flaw IS NULL),
cleaned AS (
    SELECT payload_id, day AS date, source, series_key, fetched_at, carried AS value, number IS NULL AS filled
    FROM sound_records WHERE carried IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY payload_id, day))"""

CONFIG = """
entries AS (
    SELECT *, indicator_source AS source,
        CASE WHEN source = 'ALPHA_VANTAGE' AND indicator_symbol = 'GOLD_SILVER_HISTORY'
                 THEN request_symbol || '_HISTORY'
             WHEN source IN ('FRED', 'ALPHA_VANTAGE') THEN indicator_symbol END AS series_key
    FROM series_config),
configured AS (
    SELECT * FROM entries QUALIFY config_pos = max(config_pos) OVER (PARTITION BY indicator_symbol, indicator_name))"""

NEWEST_FIRST = "fetched_at DESC, fetch_id DESC, pos DESC"

STAGED = f"""
staged AS (
    SELECT DISTINCT *, date::DATE AS day,
        try_cast(try_cast(value::VARCHAR AS DECIMAL(38,4)) AS DECIMAL(15,4)) AS rounded,
        indicator_id IS NOT NULL AND indicator_id NOT IN (SELECT indicator_id FROM indicators) AS is_unknown
    FROM staged_observations),
faults AS (
    SELECT *,
        CASE WHEN indicator_id IS NULL THEN 'null_id' WHEN is_unknown THEN 'unknown_id'
             WHEN date IS NULL THEN 'null_date' WHEN value IS NULL OR isnan(value) THEN 'null_value'
             WHEN rounded IS NULL THEN 'value_range' END AS fault
    FROM staged),
storable AS (
    SELECT indicator_id, day AS date, rounded AS value, fetched_at, fetch_id, pos FROM staged
    WHERE indicator_id IS NOT NULL AND day IS NOT NULL AND rounded IS NOT NULL),
accepted AS (SELECT * FROM storable WHERE fetch_id NOT IN (SELECT fetch_id FROM faults WHERE fault IS NOT NULL)),
incoming AS (
    SELECT *, count(*) OVER (PARTITION BY indicator_id, date) AS n_versions FROM accepted
    QUALIFY row_number() OVER (PARTITION BY indicator_id, date ORDER BY {NEWEST_FIRST}) = 1),
upserted AS (
    SELECT indicator_id, date, coalesce(i.value, o.value) AS value, i.value AS new_value, o.value AS old_value, fetch_id
    FROM incoming i FULL JOIN observations o USING (indicator_id, date))"""

VIEWS = """
picks AS (
    SELECT DISTINCT *, coalesce(start_date, DATE '2010-01-01') AS since, coalesce(end_date, requested_at::DATE) AS until
    FROM view_picks JOIN view_requests USING (view_id) JOIN indicators USING (indicator_id)),
view_rows AS (SELECT * FROM picks JOIN observations USING (indicator_id) WHERE date BETWEEN since AND until)"""

MONTHS = f"""
months AS (SELECT indicator_id, last_day(date) AS month, arg_max(value, date) AS value FROM observations GROUP BY ALL),
month_pairs AS (
    SELECT m.*, p.value AS previous_value, {change("m.value", "p.value")} AS change
    FROM months m JOIN months p ON p.indicator_id = m.indicator_id AND m.month = last_day(p.month + 1)),
changes AS (SELECT * FROM month_pairs WHERE change IS NOT NULL)"""
