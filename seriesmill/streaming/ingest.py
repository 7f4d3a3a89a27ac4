"""Streaming ingestion into the store.

Each stored value carries its fetch metadata, and the latest fetch wins regardless of arrival order. The
table is therefore the only state: no watermark is needed, late data is accepted, and replays are idempotent.
"""

import math
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from seriesmill.jobs.upserts import upsert_indicators, upsert_partial_fetches
from seriesmill.operators.loading import DEFAULT_CLEANING, CleaningOptions
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.payloads import explode_daily_values, get_rejected_payloads
from seriesmill.operators.routing import find_hot_routes, fan_out_to_series
from seriesmill.operators.skew import fits_broadcast
from seriesmill.schemas import FETCH_ORDER, ROUTE_KEY
from seriesmill.session import run_concurrently
from seriesmill.sources.scratch import materialize
from seriesmill.sources.store import Store
from seriesmill.sources.table import stage_and_publish
from seriesmill.streaming.runner import start

# A record takes 12 bytes inside its payload, and about ten times that as a row in a sort.
RECORDS_PER_TASK = 500_000
# Hash partitioning is only balanced if each route or salted chunk is a small fraction of a task's input.
CHUNKS_PER_TASK = 5

# Sort by series_key first because it resolves most comparisons; source has low cardinality.
_ROUTE_ORDER = ["series_key", "source"]


def ingest_payloads(
    payloads_df: DataFrame,
    config_df: DataFrame,
    store: Store,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> StreamingQuery:
    """Start a stream that loads valid payloads and quarantines invalid ones.

    The configured series are registered during the first micro-batch, so a run with no input writes nothing.
    """

    @cache
    def register_series() -> DataFrame:
        upsert_indicators(store, config_df)
        return store.read_routes()

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = cleaning.parse(batch_df).persist()
        try:
            record_count_df = parsed_df.selectExpr("coalesce(sum(array_size(days)), 0)")
            routes_df, [n_records] = run_concurrently(
                store.spark, register_series, record_count_df.first
            )
            _load_parsed_payloads(store, parsed_df, routes_df, n_records)
        finally:
            parsed_df.unpersist()

    return start(payloads_df, process_batch, checkpoint_path, trigger_interval)


def _get_latest_daily_values(payloads_df: DataFrame) -> DataFrame:
    values_df = explode_daily_values(payloads_df, *ROUTE_KEY, "fetched_at", "fetch_id")
    return get_latest_rows(values_df, [*_ROUTE_ORDER, "date"], FETCH_ORDER)


def _get_incoming_values(
    parsed_df: DataFrame, routes_df: DataFrame, n_records: int
) -> DataFrame:
    """Return the latest value for each routed series and date.

    Payloads are shuffled before being exploded, with the task count scaled to the record count. A regular
    route is deduplicated in a single task. A hot route is salted into chunks whose results are then merged.
    """
    n_tasks = max(
        math.ceil(n_records / RECORDS_PER_TASK),
        parsed_df.sparkSession.sparkContext.defaultParallelism,
    )
    valid_df = parsed_df.filter("flaw IS NULL").selectExpr(
        *ROUTE_KEY, "payload_id AS fetch_id", "fetched_at", "days", "numbers"
    )
    records_per_chunk = n_records // (n_tasks * CHUNKS_PER_TASK) + 1
    hot_routes_df = broadcast(
        materialize(
            find_hot_routes(valid_df, routes_df, records_per_chunk), "busy-routes"
        )
    )
    regular_df = valid_df.join(hot_routes_df, ROUTE_KEY, "left_anti").repartition(
        n_tasks, *_ROUTE_ORDER
    )
    salted_df = valid_df.join(hot_routes_df, ROUTE_KEY).repartition(
        n_tasks, *ROUTE_KEY, expr("pmod(xxhash64(fetch_id), n_pieces)")
    )
    regular_values_df = _get_latest_daily_values(regular_df)
    hot_values_df = _get_latest_daily_values(salted_df)
    if fits_broadcast(routes_df):
        # A hot route's dates are already spread across all tasks, so fanning out to many series causes no skew.
        return regular_values_df.union(hot_values_df).join(
            broadcast(routes_df), ROUTE_KEY
        )
    # Regular values are already partitioned and sorted by the join key, so they need no extra shuffle or sort.
    series_df = routes_df.select("indicator_id", *ROUTE_KEY).hint("merge")
    return regular_values_df.join(series_df, _ROUTE_ORDER).unionByName(
        fan_out_to_series(hot_values_df, routes_df)
    )


def _load_parsed_payloads(
    store: Store, parsed_df: DataFrame, routes_df: DataFrame, n_records: int
) -> None:
    incoming_df = _get_incoming_values(parsed_df, routes_df, n_records)
    stage_and_publish(
        store.spark,
        lambda: store.observations.stage_upsert(store.behind_loads(incoming_df)),
        lambda: store.rejected_payloads.stage_upsert(get_rejected_payloads(parsed_df)),
    )


def upsert_rows(
    staged_df: DataFrame,
    store: Store,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of cleaned rows, producing the same result as a single batch upsert.

    Call ``Store.settle`` once all rows for their fetches have arrived; see ``upsert_partial_fetches``.
    """
    return start(
        staged_df,
        partial(upsert_partial_fetches, store),
        checkpoint_path,
        trigger_interval,
    )
