"""Live tables built from a stream of cleaned rows. Invalid rows are dropped individually, and IDs are not looked up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seriesmill.functions.ratios import percent_change
from seriesmill.jobs.period_tables import MonthEndTable, get_month_end_rows
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.staging import storable_rows
from seriesmill.schemas import (
    FETCH_ORDER,
    LONG,
    OBSERVATION_KEY,
    STORED_OBSERVATIONS,
    columns,
)
from seriesmill.sources.table import KeyedTable
from seriesmill.streaming.runner import start

_DAY_SCHEMA = StructType(
    [STORED_OBSERVATIONS[name] for name in ("date", *FETCH_ORDER, "value")]
)


def start_month_end_stream(
    staged_df: DataFrame,
    table: MonthEndTable,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each series' month-end values. Any month can be revised; empty months get no row."""
    table.create()
    return start(
        storable_rows(staged_df),
        lambda batch_df: table.upsert(get_month_end_rows(batch_df)),
        checkpoint_path,
        trigger_interval,
    )


class LatestChangeBoard:
    """Tracks each series' latest value and its percent change from the previous observation.

    Only the two latest dates per series are stored, since earlier dates cannot affect the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            columns(indicator_id=LONG, last=_DAY_SCHEMA, previous=_DAY_SCHEMA),
            ["indicator_id"],
        )

    def follow(
        self,
        staged_df: DataFrame,
        checkpoint_path: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        self._table.create()
        return start(
            storable_rows(staged_df).select(*STORED_OBSERVATIONS.names),
            self._apply,
            checkpoint_path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        board_df = self._table.read().selectExpr(
            "indicator_id",
            "last.date",
            "last.value",
            "previous.date previous_date",
            "previous.value previous_value",
        )
        return board_df.withColumn(
            "pct_change_value", percent_change(col("value"), col("previous_value"))
        )

    def _apply(self, batch_df: DataFrame) -> None:
        existing_df = self._table.read().join(
            batch_df.select("indicator_id").distinct(), "indicator_id", "left_semi"
        )
        unioned_df = batch_df.unionByName(
            existing_df.selectExpr(
                "indicator_id", "inline(array_compact(array(last, previous)))"
            )
        )
        latest_two_df = get_latest_rows(
            get_latest_rows(unioned_df, OBSERVATION_KEY, FETCH_ORDER),
            ["indicator_id"],
            ["date"],
            count=2,
        )
        day_struct = struct(*_DAY_SCHEMA.names)
        self._table.upsert(
            latest_two_df.groupBy("indicator_id").agg(
                F.max(day_struct).alias("last"),
                when(count("*") > 1, F.min(day_struct)).alias("previous"),
            )
        )
