"""Queries that load the store from the series config and the landed payloads."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesmill.jobs import fetch, nightly, restore, upserts
from seriesmill.operators import loading
from seriesmill.operators.indicators import resolve_ids
from seriesmill.operators.quality import compute_control_totals
from seriesmill.operators.routing import get_configured_series
from seriesmill.operators.views import DEFAULT_START
from seriesmill.plans.defaults import AS_OF_DAY, FETCH_TIME
from seriesmill.schemas import OBSERVATION_KEY, SERIES_KEY
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import LOAD_REPORT
from seriesmill.sources.table import publish_table
from seriesmill.sources.web import replay_responses


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new store, run the initial load and return control totals per series."""
    data = DataFolder(spark, data_dir)
    config_path = data.location("series_config")
    landing_path = data.location("payloads")
    store = nightly.bootstrap(
        spark, config_path, landing_path, new_scratch_path(spark, "store")
    )
    return compute_control_totals(
        store.read_observations(), store.read_indicators()
    ).drop("indicator_id")


def restore_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a valid store from an export with constraint violations and return observations with series metadata."""
    data = DataFolder(spark, data_dir)
    export_paths = (
        data.location("exported_indicators"),
        data.location("exported_observations"),
    )
    store = restore.restore(spark, *export_paths, new_scratch_path(spark, "store"))
    restored = store.read_observations().join(store.read_indicators(), "indicator_id")
    return restored.select(
        *OBSERVATION_KEY, *SERIES_KEY, "indicator_source", "indicator_unit", "value"
    )


def fetch_source_payloads(
    spark: SparkSession, data_dir: str, now: datetime = FETCH_TIME
) -> DataFrame:
    """Land the ``source_responses`` for routes that are due and within quota, and return each request's outcome."""
    data = DataFolder(spark, data_dir)
    landing = data.scratch_landing()
    transport = partial(replay_responses, responses=data.source_responses())
    return fetch.fetch(
        fetch.plan_due_requests(data.series_config(), landing, now),
        transport,
        landing,
        now,
    )


def fetch_and_load(
    spark: SparkSession, data_dir: str, now: datetime = FETCH_TIME
) -> DataFrame:
    """Fetch and load in one run, and return the outcome and control totals for each stored series."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store()
    transport = partial(replay_responses, responses=data.source_responses())
    nightly.fetch_and_load(
        store, data.series_config(), data.scratch_landing(), transport, now
    )
    # After a fetch, a series with neither a payload nor a request must be unroutable.
    outcome_expr = "IF(status IN ('unknown_source', 'no_payload'), 'unroutable', coalesce(status, 'unlisted')) AS outcome"
    totals = compute_control_totals(store.read_observations(), store.read_indicators())
    totals_with_status = totals.join(
        store.load_report.read().select(*SERIES_KEY, "status"), SERIES_KEY, "left"
    )
    return totals_with_status.selectExpr(
        *SERIES_KEY, outcome_expr, "n_rows", "last_date", "value_sum"
    )


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest payload for each configured series and return all observations in the store."""
    data = DataFolder(spark, data_dir)
    store = data.scratch_store()
    nightly.load(store, data.series_config(), data.payloads())
    return (
        store.read_observations()
        .join(store.read_indicators(), "indicator_id")
        .select(*SERIES_KEY, "date", "value")
    )


def nightly_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nightly load status of each configured series, including why any are skipped."""
    data = DataFolder(spark, data_dir)
    config = data.series_config()
    plan = loading.plan_load(
        get_configured_series(config),
        loading.get_payloads_to_load(config, data.payloads()),
    )
    return publish_table(
        plan.select(*LOAD_REPORT.names), new_scratch_path(spark, "load-report")
    )


def nightly_load_restart(
    spark: SparkSession, data_dir: str, stop_after: str = nightly.WRITTEN
) -> DataFrame:
    """Simulate failure recovery: interrupt a load, rerun it and return control totals per series.

    By default the load fails at the worst-case point, with new observations written but not yet published.
    """

    def inject_failure(step: str) -> None:
        if step == stop_after:
            raise InterruptedError(step)

    data = DataFolder(spark, data_dir)
    store = data.scratch_store()
    try:
        nightly.load(
            store, data.series_config(), data.payloads(), on_step=inject_failure
        )
    except InterruptedError:
        nightly.load(store, data.series_config(), data.payloads())
    totals = compute_control_totals(store.read_observations(), store.read_indicators())
    return totals.select(*SERIES_KEY, "n_rows", "last_date", "value_sum")


def refresh_and_serve(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_START,
    end: date = AS_OF_DAY,
) -> DataFrame:
    """Set up and load the store, then publish every series resampled monthly and rebased to 100."""
    data = DataFolder(spark, data_dir)
    config_path = data.location("series_config")
    landing_path = data.location("payloads")
    return nightly.refresh_and_publish(
        spark, config_path, landing_path, data.scratch_store().path, start, end
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2025, 3, 31),
) -> DataFrame:
    """Backfill a date range from the latest payloads and return the values that changed."""
    data = DataFolder(spark, data_dir)
    return nightly.backfill(
        data.scratch_store(), data.series_config(), data.payloads(), start, end
    )


def upsert_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the series config into the stored indicators. ``kept_id`` is the existing id, or null for inserts."""
    data = DataFolder(spark, data_dir)
    merged = upserts.upsert_indicators(data.scratch_store(), data.series_config())
    existing_id_expr = "IF(action = 'inserted', NULL, indicator_id) AS kept_id"
    return merged.selectExpr(
        *SERIES_KEY,
        "indicator_id",
        "indicator_source",
        "indicator_unit",
        "action",
        existing_id_expr
    )


def resolve_indicator_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each config entry to its stored id, flagging entries where a name-only lookup would fail or mismatch."""
    data = DataFolder(spark, data_dir)
    return resolve_ids(data.series_config(), data.indicators())


def vanished_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored observations that are missing from the source's latest payload."""
    data = DataFolder(spark, data_dir)
    return loading.find_vanished_observations(
        data.observations(), data.indicators(), data.series_config(), data.payloads()
    )
