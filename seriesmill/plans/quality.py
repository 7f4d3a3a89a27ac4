"""Data quality checks for the stored series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmill.operators import quality
from seriesmill.operators.constraints import count_store_violations
from seriesmill.plans.defaults import AS_OF_DAY
from seriesmill.sources.data_folder import DataFolder


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored keys violating each not-null, unique and foreign key constraint, which Parquet does not enforce."""
    data = DataFolder(spark, data_dir)
    return count_store_violations(data.indicators(), data.observations())


def series_coverage(
    spark: SparkSession, data_dir: str, today: date = AS_OF_DAY
) -> DataFrame:
    """Profile each series: row count, date range, value range, median interval and days since the last observation."""
    data = DataFolder(spark, data_dir)
    return quality.compute_coverage(data.observations(), data.indicators(), today)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series relative to its median observation interval."""
    return quality.gaps(DataFolder(spark, data_dir).observations())


def flat_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of a constant value, which forward-filling produces when a source stops reporting."""
    return quality.find_flat_runs(DataFolder(spark, data_dir).observations())


def duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate series stored under different IDs."""
    return quality.find_duplicate_series(DataFolder(spark, data_dir).observations())


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to neighbouring values, such as misplaced decimal points."""
    return quality.detect_spikes(DataFolder(spark, data_dir).observations())
