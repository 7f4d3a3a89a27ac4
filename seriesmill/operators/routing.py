"""Map configured series to their payloads and determine which routes need fetching.

A route is the ``(source, series_key)`` under which a series' payloads are landed.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, expr, floor, lit, when

from seriesmill.functions.periods import timestamp_ntz_literal, seconds_between
from seriesmill.operators.ordering import get_latest_rows, number_rows
from seriesmill.operators.payloads import KNOWN_SOURCES
from seriesmill.operators.skew import MAX_HOT_KEYS, SaltedJoin, join_skewed_lookup
from seriesmill.schemas import PAYLOAD_ORDER, ROUTE_KEY, SERIES_KEY
from seriesmill.sources.providers import (
    ALPHA_VANTAGE,
    CACHE_SECONDS,
    METALS_SUFFIX,
    METALS_SYMBOL,
    PROVIDERS,
    Provider,
)

SERIES_PER_SALT = 256


def get_provider_attribute(getter: Callable[[Provider], int | str | None]) -> Column:
    """Look up an attribute of the provider named in the ``source`` column; null for an unknown source."""
    return coalesce(
        *[
            when(col("source") == name, getter(provider))
            for name, provider in PROVIDERS.items()
        ]
    )


def with_route(config: DataFrame) -> DataFrame:
    """Add ``source`` and ``series_key``; the key is null for an entry that cannot be fetched."""
    return config.selectExpr(
        "*",
        "indicator_source AS source",
        f"""CASE WHEN indicator_source = '{ALPHA_VANTAGE.name}' AND indicator_symbol = '{METALS_SYMBOL}'
                     THEN request_symbol || '{METALS_SUFFIX}'
                 WHEN indicator_source IN ({KNOWN_SOURCES}) THEN indicator_symbol END AS series_key""",
    )


def get_configured_series(config: DataFrame) -> DataFrame:
    """Deduplicate the config by series, keeping the last entry, and add each series' route."""
    return with_route(get_latest_rows(config, SERIES_KEY, ["config_pos"]))


def get_stored_routes(config: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the ``indicator_id`` and route of every series that is both configured and stored."""
    return (
        get_configured_series(config)
        .join(indicators, SERIES_KEY)
        .select("indicator_id", *ROUTE_KEY)
    )


def fan_out_to_series(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Replicate each row for every series that ``routes`` maps to its route, adding ``indicator_id``.

    Any number of series may share a route, so the join is salted to spread hot routes across tasks.
    """
    salted_join = SaltedJoin(routes, ROUTE_KEY, SERIES_PER_SALT)
    salted_routes = salted_join.deal(
        routes.select("indicator_id", *ROUTE_KEY), by=["indicator_id"]
    )
    return salted_join.join(salted_routes, salted_join.copy(df)).drop("lane")


def find_hot_routes(
    valid_payloads: DataFrame, routes: DataFrame, records_per_chunk: int
) -> DataFrame:
    """Find up to ``MAX_HOT_KEYS`` routes in ``valid_payloads`` with too many records or series for one task.

    ``n_pieces`` is the number of chunks of size ``records_per_chunk`` needed to hold a route's records.
    """
    chunk_counts = valid_payloads.groupBy(*ROUTE_KEY).agg(
        expr(f"ceil(sum(size(days)) / {records_per_chunk}) AS n_pieces")
    )
    series_counts = routes.groupBy(*ROUTE_KEY).agg(count("*").alias("n_series"))
    hot_routes = chunk_counts.join(series_counts, ROUTE_KEY, "left").filter(
        f"n_pieces > 1 OR n_series > {SERIES_PER_SALT}"
    )
    return (
        hot_routes.orderBy(desc("n_pieces"), desc("n_series"), *ROUTE_KEY)
        .limit(MAX_HOT_KEYS)
        .drop("n_series")
    )


def _with_cache_state(
    entries: DataFrame, payloads: DataFrame, now: datetime
) -> DataFrame:
    latest = get_latest_rows(
        payloads.select(*ROUTE_KEY, *PAYLOAD_ORDER), ROUTE_KEY, PAYLOAD_ORDER
    )
    age_seconds = floor(
        seconds_between(col("fetched_at"), timestamp_ntz_literal(now))
    ).cast("long")
    state_expr = f"""CASE WHEN series_key IS NULL THEN 'unroutable' WHEN payload_id IS NULL THEN 'missing'
                     WHEN age_seconds < {CACHE_SECONDS} THEN 'fresh' ELSE 'stale' END AS state"""
    return join_skewed_lookup(
        entries,
        latest.withColumn("age_seconds", age_seconds),
        ROUTE_KEY,
        "config_pos",
        "left",
    ).selectExpr("*", state_expr)


def compute_freshness(
    config: DataFrame, payloads: DataFrame, now: datetime
) -> DataFrame:
    """Return the latest payload, its age and the cache state for each config entry.

    ``state`` is 'unroutable', 'missing', 'fresh' (less than a day old) or 'stale'.
    Bodies are not read.
    """
    states = _with_cache_state(with_route(config), payloads, now)
    return states.select(
        "config_pos", "series_key", "payload_id", "age_seconds", "state"
    )


def find_due_routes(config: DataFrame, payloads: DataFrame, now: datetime) -> DataFrame:
    """Find configured routes that need fetching, with the ``reason`` ('missing' or 'stale') and last fetch time."""
    routes = (
        with_route(config)
        .groupBy(*ROUTE_KEY)
        .agg(expr("min(config_pos) AS config_pos"))
    )
    due_routes = _with_cache_state(routes, payloads, now).filter(
        "state IN ('missing', 'stale')"
    )
    return due_routes.selectExpr(*ROUTE_KEY, "state AS reason", "fetched_at")


def build_fetch_plan(
    config: DataFrame, payloads: DataFrame, now: datetime
) -> DataFrame:
    """Plan one API call for each route whose payload is missing or stale, most overdue first.

    ``call_no`` numbers each source's calls, and ``day_offset`` is the number of days a call is
    deferred to stay within the source's daily quota.
    """
    calls = number_rows(
        find_due_routes(config, payloads, now),
        ["fetched_at", "series_key"],
        "call_no",
        keys=["source"],
    )
    daily_quota = get_provider_attribute(lambda provider: provider.calls_per_day)
    day_offset = coalesce(floor((col("call_no") - 1) / daily_quota), lit(0))
    return calls.select(*ROUTE_KEY, "reason", "call_no", day_offset.alias("day_offset"))
