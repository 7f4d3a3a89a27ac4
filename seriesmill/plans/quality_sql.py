"""DuckDB SQL equivalents of the data quality checks."""

from seriesmill.plans.shared_sql import AS_OF

_STEPS = """
steps AS (
    SELECT *, lag(date) OVER (PARTITION BY indicator_id ORDER BY date) AS after_date, (date - after_date)::INT AS step
    FROM observations),
rhythms AS (
    SELECT indicator_id, list(step ORDER BY step)[(count(*) + 1) // 2] AS usual_step
    FROM steps WHERE step IS NOT NULL GROUP BY indicator_id)"""

STORE_VIOLATION_COUNTS = """
SELECT 'indicators' AS table_name, 'null_column' AS rule, count(DISTINCT [indicator_id]) AS n_keys FROM indicators
    WHERE indicator_id IS NULL OR indicator_symbol || indicator_name || indicator_source || indicator_unit IS NULL
UNION ALL SELECT 'indicators', 'repeated_id', count(*)
    FROM (SELECT 1 FROM indicators GROUP BY indicator_id HAVING count(*) > 1)
UNION ALL SELECT 'indicators', 'repeated_series', count(*)
    FROM (SELECT 1 FROM indicators GROUP BY indicator_symbol, indicator_name HAVING count(*) > 1)
UNION ALL SELECT 'observations', 'null_column', count(DISTINCT (indicator_id, date)) FROM observations
    WHERE indicator_id IS NULL OR date IS NULL OR value IS NULL
UNION ALL SELECT 'observations', 'repeated_key', count(*)
    FROM (SELECT 1 FROM observations GROUP BY indicator_id, date HAVING count(*) > 1)
UNION ALL SELECT 'observations', 'unknown_id', count(DISTINCT (indicator_id, date))
    FROM observations ANTI JOIN indicators USING (indicator_id) WHERE indicator_id IS NOT NULL"""

SERIES_COVERAGE = f"""
WITH {_STEPS}
SELECT indicator_id, count(date) AS n_rows, min(date) AS first_date, max(date) AS last_date, min(value) AS low,
    max(value) AS high, usual_step, ({AS_OF}::DATE - max(date))::INT AS days_idle
FROM indicators LEFT JOIN observations USING (indicator_id) LEFT JOIN rhythms USING (indicator_id) GROUP BY ALL"""

SERIES_GAPS = f"""
WITH {_STEPS}
SELECT indicator_id, after_date, date AS before_date, step AS gap_days, usual_step
FROM steps JOIN rhythms USING (indicator_id) WHERE step > 1.5 * usual_step AND step > 4"""

FLAT_RUNS = """
WITH numbered AS (
    SELECT *, max(date) OVER (PARTITION BY indicator_id) AS last_date,
        row_number() OVER (PARTITION BY indicator_id ORDER BY date)
        - row_number() OVER (PARTITION BY indicator_id, value ORDER BY date) AS run
    FROM observations)
SELECT indicator_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows, value,
    bool_or(date = last_date) AS is_open
FROM numbered GROUP BY indicator_id, value, run HAVING count(*) >= 5"""

DUPLICATE_SERIES = """
WITH histories AS (SELECT indicator_id, list((date, value) ORDER BY date) AS history FROM observations GROUP BY ALL)
SELECT indicator_id, min(indicator_id) OVER copies AS original_id, count(*) OVER copies AS n_copies,
    len(history) AS n_rows
FROM histories WINDOW copies AS (PARTITION BY history) QUALIFY n_copies > 1"""

VALUE_SPIKES = """
WITH windows AS (
    SELECT *,
        list(value) OVER (PARTITION BY indicator_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around
    FROM observations),
medians AS (SELECT *, list_sort(around)[6] AS local_median FROM windows WHERE len(around) = 11)
SELECT indicator_id, date, value, local_median, list_sort([abs(x - local_median) FOR x IN around])[6] AS spread
FROM medians WHERE spread > 0 AND abs(value - local_median) > 10 * spread"""
