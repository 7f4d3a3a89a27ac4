"""Trend-cycle decomposition and seasonal adjustment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    lead,
    posexplode,
    when,
)

from seriesmill.functions.periods import MONTHS_PER_PERIOD, period_end
from seriesmill.functions.ratios import rebase_to_100, ratio
from seriesmill.operators.transforms import get_period_end_values, with_empty_periods

MIN_QUARTERS = 12
# Matrix entries, including padding, per block of series in the vectorised solver.
BLOCK_ENTRIES = 1_000_000


def decompose_trend_cycle(
    observations: DataFrame, smoothing: float = 1600.0
) -> DataFrame:
    """Compute the quarterly ``trend_value`` and ``cycle_index`` (trend = 100) for each positive series.

    The trend is the Hodrick-Prescott filter of the log values. Missing quarters are forward-filled.
    """
    months = MONTHS_PER_PERIOD["quarter"]
    fill_window = (
        Window.partitionBy("indicator_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    series = (
        with_empty_periods(get_period_end_values(observations, months))
        .withColumn("value", last("value", ignorenulls=True).over(fill_window))
        .groupBy("indicator_id")
        .agg(
            F.min("period").alias("first"),
            expr("sort_array(collect_list((period, value))).value AS values"),
        )
        .filter(f"size(values) >= {MIN_QUARTERS} AND array_min(values) > 0")
    )

    @arrow_udf("array<double>")
    def compute_trends(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for levels in batches:
            lengths = levels.value_lengths().to_numpy()
            trend = np.exp(
                hp_filter(np.log(levels.flatten().to_numpy()), lengths, smoothing)
            )
            yield pa.ListArray.from_arrays(
                np.append(0, lengths.cumsum()).astype(np.int32), trend
            )

    return (
        series.select(
            "*",
            posexplode(compute_trends(col("values").cast("array<double>"))).alias(
                "k", "trend_value"
            ),
        )
        .select(
            "indicator_id",
            period_end(col("first") + col("k"), months).alias("date"),
            expr("values[k] AS value"),
            "trend_value",
        )
        .withColumn("cycle_index", rebase_to_100(col("value"), col("trend_value")))
    )


def hp_filter(values: np.ndarray, lengths: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the Hodrick-Prescott trend of multiple series concatenated in ``values``.

    Series of similar length are padded into one matrix and solved as a batch.
    """
    starts = lengths.cumsum() - lengths
    trend = np.empty_like(values)
    pending = np.argsort(-lengths)
    while len(pending):
        max_length = lengths[pending[0]]
        block, pending = np.split(pending, [max(BLOCK_ENTRIES // max_length, 1)])
        steps = np.arange(max_length)[:, None]
        valid_mask = steps < lengths[block]
        indices = (starts[block] + steps)[valid_mask]
        padded = np.zeros(valid_mask.shape)
        padded[valid_mask] = values[indices]
        penalty = smoothing * ((steps >= 1) & (steps < lengths[block] - 1))
        trend[indices] = _solve_banded(padded, penalty)[valid_mask]
    return trend


def _solve_banded(y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Minimise ``sum((y - t)^2) + sum(penalty * second_difference(t)^2)`` for each column.

    The normal equations are pentadiagonal and positive definite, so Gaussian elimination without pivoting
    solves them in linear time. Two trailing padding rows avoid boundary checks in the loops.
    """
    n = len(y)
    weight = np.pad(penalty, ((1, 3), (0, 0)))
    prev_weight = weight[:-2]
    curr_weight = weight[1:-1]
    next_weight = weight[2:]
    diagonal = 1 + prev_weight + 4 * curr_weight + next_weight
    band_1 = -2 * (curr_weight + next_weight)
    band_2 = next_weight
    t = np.pad(y, ((0, 2), (0, 0)))
    for k in range(n):
        multiplier_1 = band_1[k] / diagonal[k]
        multiplier_2 = band_2[k] / diagonal[k]
        diagonal[k + 1] -= multiplier_1 * band_1[k]
        diagonal[k + 2] -= multiplier_2 * band_2[k]
        band_1[k + 1] -= multiplier_1 * band_2[k]
        t[k + 1] -= multiplier_1 * t[k]
        t[k + 2] -= multiplier_2 * t[k]
    for k in reversed(range(n)):
        t[k] = (t[k] - band_1[k] * t[k + 1] - band_2[k] * t[k + 2]) / diagonal[k]
    return t[:n]


def adjust_seasonality(observations: DataFrame, min_ratios: int = 2) -> DataFrame:
    """Seasonally adjust each positive monthly value by dividing it by its calendar month's ``seasonal_factor``.

    Factors are mean ratios to a centred 12-month moving average, normalised to average one per series.
    A series is included only if every calendar month has at least ``min_ratios`` ratios.
    """
    series_window = Window.partitionBy("indicator_id")
    ordered_window = series_window.orderBy("period")
    month_window = Window.partitionBy("indicator_id", "month")
    level = col("level")

    has_full_year = (
        lead("period", 6).over(ordered_window) - lag("period", 6).over(ordered_window)
        == 12
    )
    endpoint_sum = lag(level, 6).over(ordered_window) + lead(level, 6).over(
        ordered_window
    )
    centred_mean = (
        F.sum(level).over(ordered_window.rowsBetween(-5, 5)) + endpoint_sum / 2
    ) / 12
    # Flag the first row of each calendar month with enough ratios, so each month is counted once.
    is_month_representative = (count("ratio").over(month_window) >= min_ratios) & (
        col("period") == F.min("period").over(month_window)
    )
    return (
        get_period_end_values(observations)
        .filter("value > 0")
        .selectExpr("*", "double(value) AS level", "pmod(period, 12) AS month")
        .withColumn("ratio", when(has_full_year, level / centred_mean))
        .withColumns(
            {
                "raw_factor": avg("ratio").over(month_window),
                "counts_once": is_month_representative,
            }
        )
        .withColumns(
            {
                "n_months": count_if("counts_once").over(series_window),
                "mean_factor": avg(when(col("counts_once"), col("raw_factor"))).over(
                    series_window
                ),
            }
        )
        .filter("n_months = 12")
        .select(
            "indicator_id",
            period_end(col("period")).alias("date"),
            "value",
            expr("raw_factor / mean_factor AS seasonal_factor"),
        )
        .withColumn("adjusted_value", ratio(col("value"), col("seasonal_factor")))
    )
