"""Transforms and statistics over every stored series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmill.jobs.period_tables import publish_period_tables
from seriesmill.jobs.serving import index_all_series
from seriesmill.operators import statistics, transforms, units
from seriesmill.operators.views import DEFAULT_START
from seriesmill.plans.defaults import AS_OF_DAY
from seriesmill.schemas import OBSERVATION_KEY
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.scratch import new_scratch_path


def base_100(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = AS_OF_DAY,
) -> DataFrame:
    """Rebase each series to 100 at its first observation in the date range."""
    observations_df = DataFolder(spark, data_dir).observations()
    return index_all_series(
        observations_df, start, end, new_scratch_path(spark, "zero-base-series")
    )


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's percentage change from the previous observation."""
    return transforms.with_pct_change(
        DataFolder(spark, data_dir).observations(), fill=False
    )


def resample_period_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to month, quarter and year ends, and write one table per frequency."""
    return publish_period_tables(
        DataFolder(spark, data_dir).observations(), new_scratch_path(spark, "periods")
    )


def resample_year_base_100(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = AS_OF_DAY,
) -> DataFrame:
    """Rebase each series' year-end values in the date range to 100 in its first year to show long-term growth."""
    data = DataFolder(spark, data_dir)
    yearly_df = transforms.resample(
        data.observations().filter(col("date").between(start, end)), "year"
    )
    enriched_df = transforms.with_base_100(yearly_df, on_zero="null").join(
        data.indicators(), "indicator_id"
    )
    return enriched_df.select(
        *OBSERVATION_KEY, "indicator_name", "value", "base_100_value"
    )


def resample_quarter_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter percentage change, forward-filling quarters with no data."""
    quarterly_df = transforms.resample(
        DataFolder(spark, data_dir).observations(), "quarter"
    )
    return transforms.with_pct_change(quarterly_df, fill=True).drop("previous_date")


def resample_month_pct_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month percentage change, returning null for a month with no data and the month after it."""
    monthly_df = transforms.resample(
        DataFolder(spark, data_dir).observations(), "month"
    )
    return transforms.with_pct_change(monthly_df, fill=False).drop("previous_date")


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value, percentage change and display text for each series."""
    data = DataFolder(spark, data_dir)
    return statistics.latest_values(data.observations(), data.indicators())


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's year-over-year change, the convention for reporting inflation and growth."""
    return statistics.compute_year_over_year(DataFolder(spark, data_dir).observations())


def top_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` series by absolute percentage change for each source and month."""
    data = DataFolder(spark, data_dir)
    return statistics.find_top_movers(data.observations(), data.indicators(), places)


def rolling_statistics(
    spark: SparkSession, data_dir: str, days: int = 365
) -> DataFrame:
    """Compute the mean, minimum and maximum over a trailing window of ``days`` days for each observation."""
    return statistics.compute_rolling_statistics(
        DataFolder(spark, data_dir).observations(), days
    )


def unit_composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked composite index across all series that share a unit."""
    data = DataFolder(spark, data_dir)
    return statistics.compute_unit_composite(data.observations(), data.indicators())


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of changes by unit and year, for setting chart axes and alert thresholds."""
    data = DataFolder(spark, data_dir)
    return statistics.compute_change_quantiles(data.observations(), data.indicators())


def harmonize_units(
    spark: SparkSession, data_dir: str, home_currency: str = "crowns"
) -> DataFrame:
    """Convert observations to their series' base unit, and foreign amounts to ``home_currency`` at the daily rate."""
    data = DataFolder(spark, data_dir)
    harmonized_df = units.harmonize(
        data.observations(), data.indicators(), data.unit_terms()
    )
    return units.convert_to_home_currency(
        harmonized_df, data.exchange_rates(), home_currency
    )
