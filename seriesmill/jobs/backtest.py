"""Backtest the pooled forecaster on held-out months."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesmill.models.forecasting import (
    Forecaster,
    compute_forecast_errors,
    build_growth_features,
)
from seriesmill.sources.scratch import materialize
from seriesmill.sources.table import publish_table

log = logging.getLogger(__name__)


def backtest(
    observations: DataFrame, start: date, end: date, report_path: str
) -> DataFrame:
    """Fit on the months before ``start``, then make one-step-ahead forecasts for each month up to ``end``.

    Error metrics for the model and a naive no-change baseline are published at ``report_path``.
    """
    features = materialize(
        build_growth_features(observations.filter(col("date") <= end)),
        "growth-features",
    )
    model = Forecaster.fit(features, before=start)
    log.info("forecaster weights: %s", model.weights)
    forecasts = model.predict(features.filter(col("date") >= start))
    publish_table(compute_forecast_errors(forecasts), report_path)
    return forecasts
