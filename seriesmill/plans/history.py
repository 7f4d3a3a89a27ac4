"""Type coercion, forward-filling and loading of bulk history batches."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.jobs.quarantine import load_history
from seriesmill.operators.history import HistoryBatch, coerce_records
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.scratch import new_scratch_path


def coerce_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's date and value into typed columns, with a reason for each null."""
    return coerce_records(DataFolder(spark, data_dir).history_records())


def fill_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in each series in input order, ignoring dates."""
    return (
        HistoryBatch(DataFolder(spark, data_dir).history_records(), check_dates=False)
        .filled()
        .drop("date")
    )


def load_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one value per series and day, quarantining any series that contains an invalid record."""
    return load_history(
        DataFolder(spark, data_dir).history_records(),
        new_scratch_path(spark, "history"),
    )
