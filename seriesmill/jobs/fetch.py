"""Refresh the landing zone from the web sources."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_distinct,
    expr,
    lit,
    to_date,
)

from seriesmill.functions.periods import timestamp_ntz_literal
from seriesmill.functions.strict_json import is_json
from seriesmill.operators.ordering import number_rows
from seriesmill.operators.routing import (
    find_due_routes,
    get_provider_attribute,
    with_route,
)
from seriesmill.schemas import ROUTE_KEY
from seriesmill.sources.landing import LandingZone, append_new_payloads
from seriesmill.sources.providers import DEFAULT_INTERVAL, FULL_HISTORY_START, PROVIDERS
from seriesmill.sources.scratch import materialize
from seriesmill.sources.web import Transport, build_request_url

_ERROR_EXPR = f"""CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                  WHEN NOT {is_json("body")} THEN 'not_json' END"""


def plan_due_requests(
    config: DataFrame,
    landing_zone: LandingZone,
    now: datetime,
    start: str = FULL_HISTORY_START,
    interval: str = DEFAULT_INTERVAL,
) -> DataFrame:
    """Plan one request per route without a fresh payload, with its ``url`` and the ``payload_id`` for its response.

    ``in_budget`` is false for requests deferred by a source's daily quota. Every request made today counts
    against the quota, whether it succeeded or failed. The least recently attempted routes are scheduled first,
    so one that has just failed moves to the back of the queue and cannot starve the others.
    """
    successes = landing_zone.payloads().selectExpr(
        "payload_id AS call_id", *ROUTE_KEY, "fetched_at AS called_at", "true AS landed"
    )
    attempts = successes.union(
        landing_zone.failed_calls().selectExpr(
            "call_id", *ROUTE_KEY, "called_at", "false"
        )
    )
    attempts_today = attempts.filter(
        to_date("called_at") == to_date(timestamp_ntz_literal(now))
    )
    quota_usage = attempts_today.groupBy("source").agg(
        count_distinct("call_id", "landed").alias("n_spent")
    )
    last_attempts = attempts.groupBy(*ROUTE_KEY).agg(
        F.max("called_at").alias("tried_at")
    )
    urls = (
        with_route(config)
        .groupBy(*ROUTE_KEY)
        .agg(F.min(build_request_url(start, interval)).alias("url"))
    )
    due_routes = (
        find_due_routes(config, landing_zone.payloads(), now)
        .join(urls, ROUTE_KEY)
        .join(last_attempts, ROUTE_KEY, "left")
    )

    daily_quota = get_provider_attribute(lambda provider: provider.calls_per_day)
    last_id = attempts.selectExpr("coalesce(max(call_id), 0)").scalar()
    source_number = array_position(lit(list(PROVIDERS)), col("source"))
    return (
        number_rows(due_routes, ["tried_at", "series_key"], "call_no", keys=["source"])
        .join(broadcast(quota_usage.filter(source_number > 0)), "source", "left")
        .select(
            (last_id + (col("call_no") - 1) * len(PROVIDERS) + source_number).alias(
                "payload_id"
            ),
            *ROUTE_KEY,
            "reason",
            "url",
            get_provider_attribute(lambda provider: provider.key_parameter).alias(
                "key_parameter"
            ),
            (
                daily_quota.isNull()
                | (expr("call_no + coalesce(n_spent, 0)") <= daily_quota)
            ).alias("in_budget"),
        )
    )


def fetch(
    requests: DataFrame, transport: Transport, landing_zone: LandingZone, now: datetime
) -> DataFrame:
    """Send the planned requests that are within quota, land responses with timestamp ``now``, and record failures.

    Returns the ``status`` of each request from ``plan_due_requests``: 'landed', 'failed' or 'deferred'. A failure's
    ``error`` is 'no_response', 'http_error' or 'not_json'. Failed and deferred routes are due again in the next run.
    """
    requests = materialize(requests, "calls")
    responses = materialize(
        transport(requests.filter("in_budget")).selectExpr(
            "*", f"{_ERROR_EXPR} AS error"
        ),
        "responses",
    )
    failures = responses.filter("error IS NOT NULL").withColumnRenamed(
        "payload_id", "call_id"
    )
    landing_zone.record_failures(
        failures.withColumn("called_at", timestamp_ntz_literal(now))
    )
    append_new_payloads(
        responses.filter("error IS NULL").withColumn(
            "fetched_at", timestamp_ntz_literal(now)
        ),
        landing_zone.path,
    )
    results = responses.selectExpr(
        "payload_id", "http_status", "error", "bigint(octet_length(body)) AS n_bytes"
    )
    return requests.join(results, "payload_id", "left").selectExpr(
        *ROUTE_KEY,
        "reason",
        "CASE WHEN NOT in_budget THEN 'deferred' WHEN error IS NULL THEN 'landed' ELSE 'failed' END AS status",
        "IF(status = 'landed', payload_id, NULL) AS payload_id",
        "IF(status = 'landed', n_bytes, NULL) AS n_bytes",
        "http_status",
        "error",
    )
