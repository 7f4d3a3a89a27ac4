"""Monitoring tables built from the landing payload stream. Late-arriving payloads are never dropped."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lead
from pyspark.sql.streaming import StreamingQuery

from seriesmill.functions.periods import timestamp_ntz_literal, seconds_between
from seriesmill.operators.payloads import parse
from seriesmill.schemas import (
    DATE,
    LONG,
    PAYLOAD_ORDER,
    ROUTE_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from seriesmill.sources.providers import CACHE_SECONDS
from seriesmill.sources.table import KeyedTable
from seriesmill.streaming.runner import start

FETCH_HEALTH = columns(
    source=STRING,
    fetch_date=DATE,
    n_payloads=LONG,
    n_series=LONG,
    n_rejected=LONG,
    n_records=LONG,
)

_FETCH_STAMP_SCHEMA = columns(fetched_at=TIMESTAMP, payload_id=LONG)
_FETCH_DAYS = columns(
    source=STRING,
    series_key=STRING,
    fetch_date=DATE,
    first=_FETCH_STAMP_SCHEMA,
    last=_FETCH_STAMP_SCHEMA,
    next=_FETCH_STAMP_SCHEMA,
)


class FetchHealthMonitor:
    """Counts payloads, distinct series, rejected payloads and records in valid payloads by source and fetch date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, FETCH_HEALTH, ["source", "fetch_date"])

    def follow(
        self,
        payloads: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that maintains exact counts in Spark's state store.

        Streaming does not support distinct aggregations, so each payload is expanded into a payload row and
        a series row, and both are deduplicated before aggregating. The state holds one key per payload and
        one per series and date, but no payload bodies. ``build_stateful_session`` keeps the state on disk.
        """
        self._table.create()
        stacked_df = parse(payloads).selectExpr(
            "source",
            "date(fetched_at) AS fetch_date",
            "flaw IS NOT NULL AS is_rejected",
            "IF(flaw IS NULL, size(days), 0) AS n_records",
            "stack(2, payload_id, NULL, NULL, series_key) AS (payload_id, series_key)",
        )
        dedup_key = [*self._table.key, "payload_id", "series_key"]
        counts_df = (
            stacked_df.dropDuplicates(dedup_key)
            .groupBy(*self._table.key)
            .agg(
                count("payload_id").alias("n_payloads"),
                count("series_key").alias("n_series"),
                expr("count(payload_id) FILTER (WHERE is_rejected) AS n_rejected"),
                expr("sum(IF(payload_id IS NULL, 0, n_records)) AS n_records"),
            )
        )
        return start(
            counts_df,
            self._table.upsert,
            checkpoint_dir,
            trigger_interval,
            mode="update",
        )

    def read(self) -> DataFrame:
        return self._table.read()


class FreshnessLapseMonitor:
    """Tracks the intervals in which a route's latest payload was older than the one-day cache TTL.

    A lapse cannot occur between two payloads from the same calendar day, so the table stores one row per
    route and day regardless of fetch frequency: that day's first and last payloads, plus the next payload.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, _FETCH_DAYS, [*ROUTE_KEY, "fetch_date"], cluster_by=ROUTE_KEY
        )

    def follow(
        self,
        payloads: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        self._table.create()
        return start(
            payloads.select(*ROUTE_KEY, *PAYLOAD_ORDER),
            self._apply,
            checkpoint_dir,
            trigger_interval,
        )

    def read(self, now: datetime) -> DataFrame:
        """Return payloads that expired before the next arrived; ``next_payload_id`` is null for an ongoing lapse."""
        lapse_end = coalesce("next.fetched_at", timestamp_ntz_literal(now))
        lapse_seconds = (
            seconds_between(col("last.fetched_at"), lapse_end) - CACHE_SECONDS
        )
        return (
            self._table.read()
            .filter(lapse_seconds > 0)
            .select(
                "last.payload_id",
                *ROUTE_KEY,
                floor(lapse_seconds).cast("long").alias("lapse_seconds"),
                col("next.payload_id").alias("next_payload_id"),
            )
        )

    def _apply(self, batch_df: DataFrame) -> None:
        stamp_expr = f"struct({', '.join(PAYLOAD_ORDER)})"
        incoming_df = batch_df.selectExpr(
            *ROUTE_KEY,
            "date(fetched_at) AS fetch_date",
            f"{stamp_expr} AS first",
            f"{stamp_expr} AS last",
        )
        existing_df = (
            self._table.read()
            .join(batch_df.select(*ROUTE_KEY).distinct(), ROUTE_KEY, "left_semi")
            .drop("next")
        )
        daily_df = (
            incoming_df.unionByName(existing_df)
            .groupBy(*self._table.key)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        next_fetch = lead("first").over(
            Window.partitionBy(*ROUTE_KEY).orderBy("fetch_date")
        )
        self._table.upsert(daily_df.withColumn("next", next_fetch))
