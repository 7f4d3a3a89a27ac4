"""One-month-ahead forecasting: a per-series autoregression and a pooled model across all series."""

from dataclasses import dataclass
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    expr,
    greatest,
    lag,
    least,
    lit,
    ln,
    max_by,
    regr_avgy,
    try_divide,
    var_pop,
    when,
)

from seriesmill.functions.periods import period_end
from seriesmill.functions.ratios import ratio, has_variation
from seriesmill.operators.ordering import PRECEDING_ROWS_FRAME, over
from seriesmill.operators.transforms import (
    get_lagged_monthly_values,
    compute_monthly_changes,
)

MIN_SAMPLES = 24

# Log growth beyond this cap is more often a misplaced decimal point than a real change. The
# features, the training target and each forecast's error are clipped to it.
GROWTH_CAP = 0.1
FEATURES = ("last_month", "year_ago", "drift", "season", "last_season")


def fit_autoregression(observations: DataFrame) -> DataFrame:
    """Fit a least-squares AR(1) model to each series' monthly changes and predict the next change."""
    series_window = Window.partitionBy("indicator_id").orderBy("period")
    is_consecutive = lag("period").over(series_window) == col("period") - 1
    return (
        compute_monthly_changes(observations)
        .withColumn("x", when(is_consecutive, lag("change").over(series_window)))
        .groupBy("indicator_id")
        .agg(
            count("x").alias("n_samples"),
            has_variation("x").alias("varies"),
            try_divide(covar_pop("x", "change"), var_pop("x")).alias("slope"),
            avg("x").alias("mean_x"),
            regr_avgy("change", "x").alias("mean_y"),
            period_end(F.max("period")).alias("last_date"),
            max_by("change", "period").alias("last_change"),
        )
        .filter(f"n_samples >= {MIN_SAMPLES} AND varies")
        .withColumn("intercept", expr("mean_y - slope * mean_x"))
        .withColumn("next_change", expr("intercept + slope * last_change"))
        .select(
            "indicator_id",
            "n_samples",
            "slope",
            "intercept",
            "last_date",
            "next_change",
        )
    )


def build_growth_features(observations: DataFrame) -> DataFrame:
    """Compute ``growth`` and ``FEATURES`` for each series and month with positive current and previous values.

    Features use earlier months only: growth lagged by one month and one year, the series' expanding mean growth,
    and its mean growth in the same and the previous calendar month. Small-sample means are shrunk towards zero.
    """
    series_window = over(["indicator_id"], ["period"])
    seasonal_window = over(["indicator_id", "month"], ["period"])
    is_consecutive = f"lag(period) {series_window} = period - 1"

    def shrunk_mean_sql(window: str, shrinkage: int) -> str:
        return f"coalesce(sum(growth) {window} / (count(*) {window} + {shrinkage}), 0)"

    return (
        get_lagged_monthly_values(observations)
        .filter("value > 0 AND previous_value > 0")
        .selectExpr(
            "*",
            "pmod(period, 12) AS month",
            f"greatest(least(ln(double(value) / double(previous_value)), {GROWTH_CAP}), -{GROWTH_CAP}) AS growth",
        )
        .selectExpr(
            "*",
            f"IF(lag(period) {seasonal_window} = period - 12, lag(growth) {seasonal_window}, 0) AS year_ago",
            f"{shrunk_mean_sql(over(['indicator_id', 'month'], ['period'], PRECEDING_ROWS_FRAME), 2)} AS season",
        )
        .selectExpr(
            "*",
            f"IF({is_consecutive}, lag(growth) {series_window}, 0) AS last_month",
            f"IF({is_consecutive}, lag(season) {series_window}, 0) AS last_season",
            f"{shrunk_mean_sql(over(['indicator_id'], ['period'], PRECEDING_ROWS_FRAME), 6)} AS drift",
        )
        .withColumn("date", period_end(col("period")))
        .drop("period", "month")
    )


@dataclass(frozen=True)
class Forecaster:
    """A linear model of next month's growth, shared by all series."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame, before: date) -> "Forecaster":
        """Fit on the months that end before ``before``, aggregating the normal equations in one Spark pass."""
        sum_exprs = ", ".join(
            f"coalesce(sum({a} * {b}), 0D)"
            for a, b in product(FEATURES, (*FEATURES, "growth"))
        )
        sums = (
            features.filter(col("date") < before)
            .selectExpr(f"array({sum_exprs})")
            .first()[0]
        )
        augmented_matrix = np.reshape(sums, (len(FEATURES), -1))
        weights = np.linalg.lstsq(
            augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=1e-6
        )[0]
        # Round away floating-point noise from the summation order so that forecasts are reproducible.
        return cls(dict(zip(FEATURES, weights.round(4).tolist())))

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each month's ``forecast`` with its ``actual`` and ``previous_value``."""
        growth = sum(col(name) * weight for name, weight in self.weights.items())
        clipped_growth = greatest(least(growth, lit(1.0)), lit(-1.0))
        forecast = col("previous_value").cast("double") * exp(clipped_growth)
        return features.select(
            "indicator_id",
            "date",
            "previous_value",
            col("value").alias("actual"),
            forecast.alias("forecast"),
        )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean capped absolute log error of the model and of a no-change baseline."""

    def mean_log_error(prediction_col: str) -> Column:
        return avg(
            least(F.abs(ln(ratio(col(prediction_col), col("actual")))), lit(GROWTH_CAP))
        )

    return forecasts.agg(
        count("*").alias("n_forecasts"),
        mean_log_error("forecast").alias("model_error"),
        mean_log_error("previous_value").alias("no_change_error"),
    )
