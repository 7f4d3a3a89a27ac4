"""The nightly load and related jobs: bootstrap, backfill, and refresh with publishing."""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from seriesmill.jobs.fetch import plan_due_requests, fetch
from seriesmill.jobs.serving import publish_monthly_index
from seriesmill.jobs.upserts import upsert_indicators
from seriesmill.operators.loading import (
    DEFAULT_CLEANING,
    CleaningOptions,
    build_override_rows,
    get_payloads_to_load,
    plan_load,
    extract_series_values,
)
from seriesmill.operators.payloads import get_rejected_payloads
from seriesmill.operators.revisions import compare_with_store
from seriesmill.operators.routing import get_stored_routes, with_route
from seriesmill.operators.skew import join_skewed_lookup, estimate_size_in_bytes
from seriesmill.schemas import OBSERVATION_KEY, ROUTE_KEY
from seriesmill.session import run_concurrently
from seriesmill.sources.catalog import read_config
from seriesmill.sources.landing import LandingZone, read_payloads
from seriesmill.sources.scratch import materialize
from seriesmill.sources.store import Store
from seriesmill.sources.table import Draft
from seriesmill.sources.web import Transport

log = logging.getLogger(__name__)

# The steps of a load, as reported to ``on_step``.
REGISTERED = "series registered"
WRITTEN = "observations written"
PUBLISHED = "load published"


def load(
    store: Store,
    config: DataFrame,
    payloads: DataFrame,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
    on_step: Callable[[str], None] = log.info,
    unfetched: DataFrame | None = None,
) -> None:
    """Register the configured series and upsert the latest payload for each, if it is valid.

    Payload values overwrite stored values for the same dates, regardless of their source. Only changed dates are
    written. A series is skipped if it has already loaded this payload or a newer one for its route. Routes in
    ``unfetched`` are also skipped, and their series are reported with its ``status`` and ``error``.

    Invalid payloads go to ``store.rejected_payloads`` and affect only their own series. The outcome for every
    series goes to ``store.load_report``. New values are published atomically, so a load that fails at any
    point can be recovered by rerunning it.
    """
    loadable_config = (
        config
        if unfetched is None
        else with_route(config).join(unfetched, ROUTE_KEY, "left_anti").drop(*ROUTE_KEY)
    )
    # Imported data may contain orphaned observations. A new series must not reuse their id, or it would inherit them.
    stored = store.observations.scan(store.observations.locations())
    _, parsed, is_initial_load = run_concurrently(
        store.spark,
        lambda: upsert_indicators(store, config, taken=stored),
        lambda: materialize(
            get_payloads_to_load(loadable_config, payloads, cleaning), "parsed-payloads"
        ),
        stored.filter("fetched_at IS NOT NULL").isEmpty,
    )
    on_step(REGISTERED)
    series = routes = store.read_routes()
    if store.last_loads.exists():
        series = routes.join(store.last_loads.read(), "indicator_id", "left")
    plan = plan_load(series, parsed, cleaning)
    due_series = plan.filter("is_due")

    def stage_observations() -> Draft | None:
        if is_initial_load:
            # No stored value comes from a fetch yet, so incoming values always take precedence. Skip the comparison.
            return store.observations.stage_upsert(
                extract_series_values(parsed, routes), estimate_size_in_bytes(parsed)
            )
        return _stage_changes(
            store,
            parsed,
            materialize(due_series.select("indicator_id", *ROUTE_KEY), "due-series"),
        )

    drafts = run_concurrently(
        store.spark,
        stage_observations,
        lambda: store.last_loads.stage_upsert(
            due_series.selectExpr("indicator_id", "this_load AS last_load")
        ),
        lambda: store.rejected_payloads.stage_upsert(get_rejected_payloads(parsed)),
        lambda: store.load_report.draft().write(
            plan if unfetched is None else _add_fetch_status(plan, unfetched)
        ),
    )
    on_step(WRITTEN)
    for draft in filter(None, drafts):
        draft.publish()
    on_step(PUBLISHED)


def _stage_changes(
    store: Store, parsed: DataFrame, due_series: DataFrame
) -> Draft | None:
    if due_series.isEmpty():
        return None
    changes = build_override_rows(
        store.observations.beside(extract_series_values(parsed, due_series)),
        only_changes=True,
    )
    changes = materialize(changes, "changed-days")
    return (
        None
        if changes.isEmpty()
        else store.observations.stage_upsert(changes, estimate_size_in_bytes(changes))
    )


def _add_fetch_status(plan: DataFrame, unfetched: DataFrame) -> DataFrame:
    fetch_statuses = unfetched.selectExpr(*ROUTE_KEY, "status AS call_status", "error")
    joined = join_skewed_lookup(
        plan, fetch_statuses, ROUTE_KEY, by="indicator_id", how="left"
    )
    return joined.withColumns(
        {
            "status": coalesce("call_status", "status"),
            "reason": coalesce("error", "reason"),
        }
    )


def fetch_and_load(
    store: Store,
    config: DataFrame,
    landing: LandingZone,
    transport: Transport,
    now: datetime,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> None:
    """Run the nightly pipeline: fetch payloads that are due and within budget into the landing zone, then load.

    A series whose request failed or was deferred is reported and left unchanged, with no fallback to a stale payload.
    """
    fetch_results = fetch(
        plan_due_requests(config, landing, now), transport, landing, now
    )
    unfetched = materialize(fetch_results.filter("status <> 'landed'"), "unfetched")
    load(store.create(), config, landing.payloads(), cleaning, unfetched=unfetched)


def bootstrap(
    spark: SparkSession,
    config_path: str | None,
    landing_path: str,
    store_path: str,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> Store:
    """Create any missing store tables, then load. Works for both initial and subsequent runs."""
    store = Store(spark, store_path).create()
    load(
        store,
        read_config(spark, config_path),
        read_payloads(spark, landing_path),
        cleaning,
    )
    return store


def refresh_and_publish(
    spark: SparkSession,
    config_path: str | None,
    landing_path: str,
    store_path: str,
    start: date,
    end: date,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Set the store up, load it, and publish ``<store>/monthly_index`` from what it then holds."""
    store = bootstrap(spark, config_path, landing_path, store_path, cleaning)
    observations = store.read_observations()
    indicators = store.read_indicators()
    return publish_monthly_index(
        observations, indicators, start, end, f"{store.path}/monthly_index"
    )


def backfill(
    store: Store,
    config: DataFrame,
    payloads: DataFrame,
    start: date,
    end: date,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Reconcile observations from ``start`` to ``end`` with the latest payloads, and return the changes.

    Payloads are cleaned before the date filter, so a gap inside the range can be filled from outside it. No series
    are added. ``old_value`` is null for newly inserted dates.
    """
    in_range = col("date").between(start, end)
    previous_observations = store.read_observations().filter(in_range)
    routes = get_stored_routes(config, store.read_indicators())
    values = extract_series_values(
        get_payloads_to_load(config, payloads, cleaning), routes
    )
    store.observations.upsert(
        build_override_rows(
            store.observations.beside(values).filter(in_range), only_changes=False
        )
    )
    changes = compare_with_store(
        store.read_observations().filter(in_range), previous_observations
    )
    return changes.selectExpr(*OBSERVATION_KEY, "old_value", "value AS new_value")
