"""DuckDB reference SQL for the models that have a closed-form solution."""

from seriesmill.plans.shared_sql import MONTHS

SEASONALLY_ADJUSTED_VALUES = f"""
WITH {MONTHS},
present AS (SELECT *, year(month) * 12 + month(month) AS n FROM months WHERE value > 0),
ratios AS (
    SELECT m.indicator_id, m.n, m.value::DOUBLE / sum(o.value::DOUBLE / if(abs(shift) = 6, 24, 12)) AS ratio
    FROM (SELECT *, unnest(range(-6, 7)) AS shift FROM present) m
    JOIN present o ON o.indicator_id = m.indicator_id AND o.n = m.n + shift
    GROUP BY m.indicator_id, m.n, m.value HAVING count(*) = 13),
raw AS (SELECT indicator_id, n % 12 AS season, avg(ratio) AS factor FROM ratios GROUP BY ALL HAVING count(*) >= 2),
factors AS (
    SELECT *, factor / avg(factor) OVER (PARTITION BY indicator_id) AS seasonal_factor FROM raw
    QUALIFY count(*) OVER (PARTITION BY indicator_id) = 12)
SELECT indicator_id, month AS date, value, seasonal_factor, value::DOUBLE / seasonal_factor AS adjusted_value
FROM present JOIN factors USING (indicator_id) WHERE season = n % 12"""

AUTOREGRESSION_FITS = f"""
WITH {MONTHS},
fits AS (
    SELECT x.indicator_id, count(*) AS n_samples, regr_slope(y.change, x.change) AS slope,
        regr_intercept(y.change, x.change) AS intercept
    FROM changes x JOIN changes y ON y.indicator_id = x.indicator_id AND y.month = last_day(x.month + 1)
    GROUP BY ALL HAVING count(*) >= 24 AND max(x.change) - min(x.change) >= 1e-9)
SELECT indicator_id, n_samples, slope, intercept, max(month) AS last_date,
    intercept + slope * arg_max(change, month) AS next_change
FROM fits JOIN changes USING (indicator_id) GROUP BY indicator_id, n_samples, slope, intercept"""
