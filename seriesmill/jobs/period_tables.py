"""Resampled tables derived from the store, with incremental refresh of the month-end table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from seriesmill.functions.periods import period_end, period_number
from seriesmill.operators.ordering import get_latest_rows, over
from seriesmill.operators.transforms import resample, with_empty_periods
from seriesmill.schemas import (
    DATE,
    FETCH_ORDER,
    INT,
    LONG,
    OBSERVATION_KEY,
    TIMESTAMP,
    VALUE,
    columns,
)
from seriesmill.sources.scratch import materialize
from seriesmill.sources.table import KeyedTable, publish_table, publish_tables

MONTH_END_SCHEMA = columns(
    indicator_id=LONG,
    date=DATE,
    observed_on=DATE,
    value=VALUE,
    fetched_at=TIMESTAMP,
    fetch_id=LONG,
    pos=INT,
)

# The month-end value comes from the latest observation date, with ties broken by the latest fetch.
_MONTH_ORDER = ["observed_on", *FETCH_ORDER]


def publish_period_tables(observations: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``month``, ``quarter`` and ``year`` tables, and return their union with a ``period`` column.

    The observations are read once; the coarser tables are rolled up from the published monthly table.
    """
    monthly = publish_table(resample(observations, "month"), f"{output_dir}/month")
    rollups = publish_tables(
        output_dir, quarter=resample(monthly, "quarter"), year=resample(monthly, "year")
    )
    tables = {"month": monthly} | rollups
    return reduce(
        DataFrame.union,
        [df.select(lit(name).alias("period"), "*") for name, df in tables.items()],
    )


def get_month_end_rows(staged: DataFrame) -> DataFrame:
    """Return the latest conformed staged row for each series and month."""
    with_month_end = staged.selectExpr(
        "indicator_id",
        "last_day(date) AS date",
        "date AS observed_on",
        "value",
        *FETCH_ORDER,
    )
    return get_latest_rows(with_month_end, OBSERVATION_KEY, _MONTH_ORDER)


class MonthEndTable(KeyedTable):
    """Month-end values for every series.

    Each row records its observation date and source fetch. That is enough to determine whether a new row
    supersedes it, so a refresh never rescans the observations.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            MONTH_END_SCHEMA,
            OBSERVATION_KEY,
            _MONTH_ORDER,
            cluster_by=["indicator_id"],
        )

    def build(self, observations: DataFrame) -> None:
        """Rebuild the table from the observations, with null values for months that have no data."""
        value_columns = [
            name for name in ("value", *FETCH_ORDER) if name in observations.columns
        ]
        monthly = observations.groupBy(
            "indicator_id", period_number("date").alias("period")
        ).agg(
            F.max("date").alias("observed_on"),
            *[max_by(name, "date").alias(name) for name in value_columns],
        )
        self.replace(
            _with_period_end_date(with_empty_periods(monthly)).unionByName(
                self.scan([]), allowMissingColumns=True
            )
        )

    def refresh(self, accepted: DataFrame) -> DataFrame:
        """Merge in the conformed rows of an upsert, and return the months that were 'added' or 'updated'."""
        stored = self.read().selectExpr("*", "true AS is_stored")
        # Each month has at most two rows here. The row to keep sorts last, and ties favor the stored row.
        series_window = over(["indicator_id"], ["period", *_MONTH_ORDER, "is_stored"])
        latest_rows = (
            stored.unionByName(get_month_end_rows(accepted), allowMissingColumns=True)
            .withColumn("period", period_number("date"))
            .selectExpr(
                "* EXCEPT (date)",
                f"lead(period) {series_window} <=> period AS loses",
                f"lag(period) {series_window} <=> period AS replaces",
                f"lag(value) {series_window} AS value_before",
            )
            .filter("NOT loses")
        )
        updates = _with_period_end_date(
            with_empty_periods(latest_rows).filter("is_stored IS NULL")
        ).selectExpr(
            *MONTH_END_SCHEMA.names,
            "replaces IS NOT TRUE AS is_new",
            "IF(replaces, value_before, NULL) AS old_value",
        )
        updates = materialize(updates, "month-updates")
        self.upsert(updates)
        return updates.filter("is_new OR NOT (value <=> old_value)").selectExpr(
            *OBSERVATION_KEY,
            "IF(is_new, 'added', 'updated') AS change_kind",
            "old_value",
            "value AS new_value",
        )


def _with_period_end_date(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("date", period_end(col("period"))).drop("period")
