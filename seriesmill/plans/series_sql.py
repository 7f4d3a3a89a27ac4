"""DuckDB SQL equivalents of the series transforms and statistics."""

from seriesmill.plans.shared_sql import (
    DEFAULT_RANGE,
    MONTHS,
    change,
    index,
    build_resample_sql,
)

_SERIES_WINDOW = "WINDOW series AS (PARTITION BY indicator_id ORDER BY date)"
_BASE_100 = f"{index('value', 'first_value(value) OVER series')} AS base_100_value"
_CHANGE = f"{change('value', 'lag(value) OVER series')} AS pct_change_value"

BASE_100_INDEX = f"""
SELECT *, first_value(date) OVER series AS base_date, {_BASE_100} FROM observations WHERE {DEFAULT_RANGE} {_SERIES_WINDOW}"""

PERCENT_CHANGES = f"SELECT *, lag(date) OVER series AS previous_date, {_CHANGE} FROM observations {_SERIES_WINDOW}"

PERIOD_END_VALUES = " UNION ALL ".join(
    f"SELECT '{period}' AS period, * FROM {build_resample_sql('observations', period)}"
    for period in ("month", "quarter", "year")
)

YEARLY_BASE_100_INDEX = f"""
SELECT indicator_id, date, indicator_name, value, {_BASE_100}
FROM {build_resample_sql(f"observations WHERE {DEFAULT_RANGE}", "year")} JOIN indicators USING (indicator_id) {_SERIES_WINDOW}"""

QUARTERLY_CHANGES = f"""
SELECT indicator_id, date, value, {change("carried", "lag(carried) OVER series")} AS pct_change_value
FROM (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY indicator_id ORDER BY date) AS carried
    FROM {build_resample_sql("observations", "quarter")})
{_SERIES_WINDOW}"""

STRICT_MONTHLY_CHANGES = f"SELECT *, {_CHANGE} FROM {build_resample_sql('observations', 'month')} {_SERIES_WINDOW}"

LATEST_VALUES = f"""
WITH last_rows AS (
    SELECT *, lag(value) OVER series AS previous_value, {_CHANGE} FROM observations {_SERIES_WINDOW}
    QUALIFY lead(date) OVER series IS NULL)
SELECT indicator_id, date, value, previous_value, pct_change_value,
    round(value, 2)::DECIMAL(18,2)::VARCHAR || ' ' || indicator_unit AS display_text
FROM indicators LEFT JOIN last_rows USING (indicator_id)"""

YEAR_OVER_YEAR = f"""
WITH {MONTHS}
SELECT m.indicator_id, m.month AS date, m.value, y.value AS year_ago_value, {change("m.value", "y.value")} AS yoy_pct
FROM months m LEFT JOIN months y ON y.indicator_id = m.indicator_id AND m.month = last_day(y.month + INTERVAL 1 YEAR)"""

TOP_MOVERS = f"""
WITH {MONTHS}
SELECT indicator_source, month AS date,
    (row_number() OVER (PARTITION BY indicator_source, month ORDER BY round(abs(change), 6) DESC, indicator_id))::INT
        AS place,
    indicator_id, change AS pct_change_value
FROM changes JOIN indicators USING (indicator_id) QUALIFY place <= 10"""

TRAILING_YEAR_STATISTICS = """
SELECT indicator_id, date, count(*) OVER frame AS n_values, min(value) OVER frame AS low, max(value) OVER frame AS high,
    (sum(value) OVER frame)::DOUBLE / n_values AS mean,
    CASE WHEN high > 0 THEN (1 - value::DOUBLE / high::DOUBLE) * 100 END AS pct_below_high
FROM observations
WINDOW frame AS (PARTITION BY indicator_id ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW)"""

UNIT_COMPOSITE_INDEX = f"""
WITH {MONTHS},
links AS (
    SELECT indicator_unit, month AS date, count(*) AS n, geomean(value::DOUBLE / previous_value::DOUBLE) AS step
    FROM month_pairs JOIN indicators USING (indicator_id) WHERE value > 0 AND previous_value > 0 GROUP BY ALL),
grid AS (
    SELECT indicator_unit, last_day(unnest(generate_series(
        date_trunc('month', min(date)) - INTERVAL 1 MONTH, max(date), INTERVAL 1 MONTH))) AS date
    FROM links GROUP BY indicator_unit)
SELECT indicator_unit, date, coalesce(n, 0) AS n_series,
    100 * product(coalesce(step, 1)) OVER (PARTITION BY indicator_unit ORDER BY date) AS index_value
FROM grid LEFT JOIN links USING (indicator_unit, date)"""
