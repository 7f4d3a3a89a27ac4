"""Series transforms: resampling, rebasing to 100 and percentage change.

Inputs are long-format DataFrames with ``date``, a value column and the ``keys`` that identify a series.
They must have at most one row per series and date. This bounds the size of each series (a century of
daily values is under 40,000 rows), so windows partitioned by series are safe at any table size.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    raise_error,
    when,
)

from seriesmill.functions.periods import MONTHS_PER_PERIOD, period_end, period_number
from seriesmill.functions.ratios import rebase_to_100, percent_change
from seriesmill.operators.ordering import over

SERIES_ID_COLUMNS = ("indicator_id",)


def window_by_date(keys: Sequence[str] = SERIES_ID_COLUMNS) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def get_period_end_values(
    df: DataFrame,
    months: Column | int = 1,
    keys: Sequence[str] = SERIES_ID_COLUMNS,
    value_col: str = "value",
) -> DataFrame:
    """Return the latest non-null value for each series and ``period`` number that has rows."""
    latest_value = max_by(value_col, when(isnotnull(value_col), col("date")))
    return df.groupBy(*keys, period_number("date", months).alias("period")).agg(
        latest_value.alias(value_col)
    )


def with_empty_periods(
    df: DataFrame, keys: Sequence[str] = SERIES_ID_COLUMNS
) -> DataFrame:
    """Add a row of nulls for each missing ``period`` between a series' first and last periods."""
    value_cols = [f"`{name}`" for name in df.columns if name not in (*keys, "period")]
    keys = [f"`{name}`" for name in keys]
    period_ranges = df.selectExpr(
        "*", f"coalesce(lead(period) {over(keys, ['period'])} - 1, period) AS _through"
    )
    exploded = period_ranges.selectExpr(
        "*", "explode(sequence(period, _through)) AS _slot"
    )
    return exploded.selectExpr(
        *keys,
        "_slot AS period",
        *[f"IF(_slot = period, {name}, NULL) {name}" for name in value_cols],
    )


def resample(
    df: DataFrame,
    period: str | Column,
    keys: Sequence[str] = SERIES_ID_COLUMNS,
    value_col: str = "value",
) -> DataFrame:
    """Resample each series to its latest value per calendar period, dated at the period end.

    ``period`` is 'month', 'quarter' or 'year', or a column from ``keys`` holding the period length in
    months. Empty periods between a series' first and last are kept with a null value. Only the keys,
    ``date`` and the value column are returned.
    """
    if isinstance(period, str) and period not in MONTHS_PER_PERIOD:
        raise ValueError(
            f"period must be one of {', '.join(MONTHS_PER_PERIOD)}, not {period!r}"
        )
    months = MONTHS_PER_PERIOD[period] if isinstance(period, str) else period
    resampled = with_empty_periods(
        get_period_end_values(df, months, keys, value_col), keys
    )
    return resampled.select(
        *keys, period_end(col("period"), months).alias("date"), value_col
    )


def with_base_100(
    df: DataFrame,
    keys: Sequence[str] = SERIES_ID_COLUMNS,
    value_col: str = "value",
    on_zero: Literal["error", "null"] = "error",
) -> DataFrame:
    """Rebase each series to 100, adding ``base_date`` and ``base_100_value``.

    The base is the first non-null value in the input, so apply any date filter first. A zero base fails
    the query, or with ``on_zero='null'`` gives that series a null index.
    """
    if on_zero not in ("error", "null"):
        raise ValueError(f"on_zero must be 'error' or 'null', not {on_zero!r}")
    series_window = Window.partitionBy(*keys)
    observed_date = when(isnotnull(value_col), col("date"))
    base_value = min_by(value_col, observed_date).over(series_window)
    index_value = rebase_to_100(col(value_col), base_value)
    if on_zero == "error":
        message = concat_ws(" ", lit("cannot index to a zero base: series"), *keys)
        index_value = when(base_value == 0, raise_error(message)).otherwise(index_value)
    return df.withColumns(
        {
            "base_date": F.min(observed_date).over(series_window),
            "base_100_value": index_value,
        }
    )


def find_zero_base_series(
    df: DataFrame, keys: Sequence[str] = SERIES_ID_COLUMNS, value_col: str = "value"
) -> DataFrame:
    """Return the keys and ``base_date`` of series with a zero base, which ``with_base_100`` cannot rebase."""
    non_null_rows = df.filter(isnotnull(value_col))
    bases = non_null_rows.groupBy(*keys).agg(
        F.min("date").alias("base_date"), min_by(value_col, "date").alias("base")
    )
    return bases.filter("base = 0").drop("base")


def with_pct_change(
    df: DataFrame,
    keys: Sequence[str] = SERIES_ID_COLUMNS,
    value_col: str = "value",
    fill: bool = True,
) -> DataFrame:
    """Add ``previous_date`` and ``pct_change_value``, the change from each series' previous row.

    With ``fill``, nulls are forward-filled, so the row after a gap shows the full change across it.
    Otherwise, changes to or from a null are null. The change is also null if the previous value is zero.
    """
    series_window = window_by_date(keys)
    previous = lag(value_col).over(series_window)
    current = col(value_col)
    if fill:
        previous = last(value_col, ignorenulls=True).over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        current = coalesce(current, previous)
    return df.withColumns(
        {
            "previous_date": lag("date").over(series_window),
            "pct_change_value": percent_change(current, previous),
        }
    )


def get_lagged_monthly_values(observations: DataFrame) -> DataFrame:
    """Return ``value`` per series and monthly ``period``, with ``previous_value`` from the prior calendar month."""
    series_window = Window.partitionBy(*SERIES_ID_COLUMNS).orderBy("period")
    is_consecutive = lag("period").over(series_window) == col("period") - 1
    return get_period_end_values(observations).withColumn(
        "previous_value", when(is_consecutive, lag("value").over(series_window))
    )


def compute_monthly_changes(
    observations: DataFrame, only_positive: bool = False
) -> DataFrame:
    """Compute the month-over-month percentage ``change`` per series and ``period``, dropping null changes.

    With ``only_positive``, keep only changes where both the current and previous values are positive.
    """
    monthly_values = get_lagged_monthly_values(observations)
    if only_positive:
        monthly_values = monthly_values.filter("value > 0 AND previous_value > 0")
    change = percent_change(col("value"), col("previous_value"))
    return monthly_values.select(
        *SERIES_ID_COLUMNS, "period", change.alias("change")
    ).filter("change IS NOT NULL")
