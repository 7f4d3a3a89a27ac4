"""Models over the stored series: similarity, clustering, common factors, decomposition and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmill.jobs.backtest import backtest
from seriesmill.models import clustering, decomposition, factor, forecasting, similarity
from seriesmill.models.shapes import build_shape_vectors
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.scratch import new_scratch_path

# Inclusive range of years over which series are compared.
SHAPE_YEARS = (2020, 2024)


def similar_series(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = SHAPE_YEARS
) -> DataFrame:
    """Find each series' five nearest neighbours by shape vector."""
    return similarity.find_similar_series(
        build_shape_vectors(DataFolder(spark, data_dir).observations(), *years)
    )


def cluster_series_shapes(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = SHAPE_YEARS
) -> DataFrame:
    """Group the series into eight clusters by shape vector."""
    return clustering.cluster_shapes(
        build_shape_vectors(DataFolder(spark, data_dir).observations(), *years)
    )


def common_factor_index(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = SHAPE_YEARS
) -> DataFrame:
    """Extract the dominant common factor from the series' monthly changes."""
    return factor.extract_common_factor(
        build_shape_vectors(DataFolder(spark, data_dir).observations(), *years),
        years[0],
    )


def trend_and_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each positive series into quarterly trend and cycle components."""
    return decomposition.decompose_trend_cycle(
        DataFolder(spark, data_dir).observations()
    )


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonally adjusted monthly values for each series."""
    return decomposition.adjust_seasonality(DataFolder(spark, data_dir).observations())


def fit_series_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each series' monthly changes."""
    return forecasting.fit_autoregression(DataFolder(spark, data_dir).observations())


def forecast_monthly_values(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Return one-month-ahead forecasts for held-out months, using a single model fitted to all earlier data."""
    return backtest(
        DataFolder(spark, data_dir).observations(),
        start,
        end,
        new_scratch_path(spark, "forecast-errors"),
    )
