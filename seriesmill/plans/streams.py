"""Streaming jobs that process all available input files and then stop."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmill.functions.periods import timestamp_ntz_literal
from seriesmill.jobs.period_tables import MonthEndTable
from seriesmill.operators.skew import fits_broadcast, estimate_size_in_bytes
from seriesmill.plans.defaults import AS_OF
from seriesmill.schemas import OBSERVATION_KEY, SERIES_KEY
from seriesmill.session import build_stateful_session
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store
from seriesmill.streaming.boards import LatestChangeBoard, start_month_end_stream
from seriesmill.streaming.ingest import ingest_payloads, upsert_rows
from seriesmill.streaming.monitors import FetchHealthMonitor, FreshnessLapseMonitor


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payloads into an empty store and return each value with its source payload ID."""
    data = DataFolder(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "store")).create()
    checkpoint_path = new_scratch_path(spark, "progress")
    ingest_payloads(
        data.payload_stream(), data.series_config(), store, checkpoint_path
    ).awaitTermination()
    catalog_df = store.read_indicators()
    # A shuffle hash join holds one catalog partition per task; a sort-merge join would also sort the observations.
    catalog_df = (
        catalog_df if fits_broadcast(catalog_df) else catalog_df.hint("shuffle_hash")
    )
    enriched_df = store.read_observations(with_fetch=True).join(
        catalog_df, "indicator_id"
    )
    return enriched_df.selectExpr(
        *SERIES_KEY, "date", "value", "fetch_id AS payload_id"
    )


def stream_upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of staged rows into the store and return each value with its fetch ID, if any."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store()
    upsert_rows(
        data.staged_stream(), store, new_scratch_path(spark, "progress")
    ).awaitTermination()
    store.settle()
    return store.observations.read().select(*OBSERVATION_KEY, "value", "fetch_id")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of payloads, series, rejected payloads and records by source and day."""
    monitor = FetchHealthMonitor(spark, new_scratch_path(spark, "fetch-health"))
    session = build_stateful_session(
        spark, estimate_size_in_bytes(DataFolder(spark, data_dir).payloads())
    )
    monitor.follow(
        DataFolder(session, data_dir).payload_stream(),
        new_scratch_path(spark, "progress"),
    ).awaitTermination()
    return monitor.read()


def stream_freshness_lapses(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return every interval up to ``now`` during which a route's latest payload exceeded the cache TTL."""
    payload_stream = (
        DataFolder(spark, data_dir)
        .payload_stream()
        .filter(col("fetched_at") <= timestamp_ntz_literal(now))
    )
    monitor = FreshnessLapseMonitor(spark, new_scratch_path(spark, "lapses"))
    monitor.follow(
        payload_stream, new_scratch_path(spark, "progress")
    ).awaitTermination()
    return monitor.read(now)


def stream_latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series' latest value and its percentage change from the previous observation date."""
    board = LatestChangeBoard(spark, new_scratch_path(spark, "board"))
    board.follow(
        DataFolder(spark, data_dir).staged_stream(), new_scratch_path(spark, "progress")
    ).awaitTermination()
    return board.read()


def stream_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each series' month-end values as new rows and revisions arrive."""
    month_end_table = MonthEndTable(spark, new_scratch_path(spark, "month-ends"))
    staged_stream = DataFolder(spark, data_dir).staged_stream()
    start_month_end_stream(
        staged_stream, month_end_table, new_scratch_path(spark, "progress")
    ).awaitTermination()
    return month_end_table.read().select(*OBSERVATION_KEY, "observed_on", "value")
