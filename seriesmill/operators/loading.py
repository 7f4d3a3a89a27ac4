"""Select the landed payloads to load and determine the load status of every configured series."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from seriesmill.functions.arrays import let
from seriesmill.functions.texts import string_literal
from seriesmill.operators.ordering import ALL_ROWS_FRAME, PRECEDING_ROWS_FRAME, over
from seriesmill.operators.payloads import (
    RETAINED_DAYS_EXPR,
    KNOWN_SOURCES,
    explode_daily_values,
    sort_records_by_date,
    get_latest_payloads,
    parse,
)
from seriesmill.operators.routing import (
    fan_out_to_series,
    get_stored_routes,
    with_route,
)
from seriesmill.operators.skew import join_skewed_lookup
from seriesmill.schemas import FETCH_ORDER, OBSERVATION_KEY, ROUTE_KEY


@dataclass(frozen=True)
class CleaningOptions:
    """Options for parsing and cleaning payloads during a load.

    ``date_format`` is accepted in addition to year-month-day. With ``fill_by_date``, missing values are
    forward-filled in date order instead of source order.
    """

    date_format: str | None = None
    fill_by_date: bool = False

    def parse(self, payloads: DataFrame) -> DataFrame:
        parsed = parse(payloads, self.date_format)
        return sort_records_by_date(parsed) if self.fill_by_date else parsed


DEFAULT_CLEANING = CleaningOptions()


def get_payloads_to_load(
    config: DataFrame, payloads: DataFrame, cleaning: CleaningOptions = DEFAULT_CLEANING
) -> DataFrame:
    """Parse the latest payload for each configured route and add its distinct day count and date range.

    There is no fallback to older payloads.
    """
    parsed = cleaning.parse(get_latest_payloads(payloads, with_route(config)))
    date_stats = "array_size(array_distinct(kept)) AS n_days, array_min(kept) AS first_date, array_max(kept) AS last_date"
    return parsed.selectExpr(
        "*",
        f"inline(array({let('kept', RETAINED_DAYS_EXPR, f'struct({date_stats})')}))",
    )


def extract_series_values(parsed: DataFrame, routes: DataFrame) -> DataFrame:
    """Explode valid payloads into daily values for each series on their routes, using the store's column names."""
    valid_payloads = parsed.filter("flaw IS NULL").selectExpr(
        *ROUTE_KEY, "payload_id AS fetch_id", "fetched_at", "days", "numbers"
    )
    return explode_daily_values(
        fan_out_to_series(valid_payloads, routes),
        "indicator_id",
        "fetched_at",
        "fetch_id",
    )


def plan_load(
    series: DataFrame, parsed: DataFrame, cleaning: CleaningOptions = DEFAULT_CLEANING
) -> DataFrame:
    """Return the payload, ``status``, rejection reason and number of days to load for each routed series.

    ``series`` may include ``last_load``, the previous load state; ``this_load`` is the new state. A payload is
    'superseded' if the last load used a newer one from the same route. A 'loaded' series ``is_due`` unless
    the two states match.
    """
    payload_summaries = parsed.select(
        *ROUTE_KEY,
        "fetched_at",
        "payload_id",
        "flaw",
        "n_days",
        "first_date",
        "last_date",
    )
    load_state_fields = f"source, series_key, fetched_at, payload_id, {string_literal(repr(cleaning))} cleaning, first_date, last_date"
    plan = join_skewed_lookup(
        series, payload_summaries, ROUTE_KEY, by="indicator_name", how="left"
    )
    plan = plan.selectExpr("*", f"struct({load_state_fields}) AS this_load")
    if "last_load" not in series.columns:
        plan = plan.selectExpr("*", "IF(false, this_load, NULL) AS last_load")
    return plan.selectExpr(
        *series.columns,
        "payload_id",
        f"""CASE WHEN source NOT IN ({KNOWN_SOURCES}) THEN 'unknown_source'
                 WHEN payload_id IS NULL THEN 'no_payload'
                 WHEN flaw IS NOT NULL THEN 'rejected'
                 WHEN n_days = 0 THEN 'empty'
                 WHEN (source, series_key) = (last_load.source, last_load.series_key)
                      AND (fetched_at, payload_id) < (last_load.fetched_at, last_load.payload_id) THEN 'superseded'
                 ELSE 'loaded' END AS status""",
        "flaw AS reason",
        "IF(status = 'loaded', n_days, 0L) AS n_rows",
        "this_load",
        "status = 'loaded' AND NOT (this_load <=> last_load) AS is_due",
    )


def build_override_rows(combined: DataFrame, only_changes: bool) -> DataFrame:
    """Return the new rows from ``KeyedTable.beside``, versioned so that they override the stored rows.

    A new row that is older than the stored row inherits its ``FETCH_ORDER`` values.
    With ``only_changes``, a row is skipped if a fetch has already stored its value.
    """
    observation_window = over(OBSERVATION_KEY, ["is_new", *FETCH_ORDER, "layer"])
    version_expr = f"struct({', '.join(FETCH_ORDER)})"
    new_rows = combined.selectExpr(
        "*",
        f"lag(value) {observation_window} AS old_value",
        f"lag({version_expr}) {observation_window} AS old",
    ).filter("is_new")
    if only_changes:
        new_rows = new_rows.filter("old.fetched_at IS NULL OR value <> old_value")
    return new_rows.selectExpr(
        *OBSERVATION_KEY, "value", f"inline(array(greatest({version_expr}, old)))"
    )


def find_vanished_observations(
    observations: DataFrame,
    indicators: DataFrame,
    config: DataFrame,
    payloads: DataFrame,
) -> DataFrame:
    """Find stored observations whose date is missing from the series' latest payload, if that payload is valid.

    Upserts never delete, so these rows would remain indefinitely. ``place`` indicates whether the date is
    'before', 'inside' or 'after' the date range that the source still returns.
    """
    valid_payloads = (
        get_payloads_to_load(config, payloads)
        .filter("flaw IS NULL")
        .select(*ROUTE_KEY, "days")
    )
    source_dates = fan_out_to_series(
        valid_payloads, get_stored_routes(config, indicators)
    ).selectExpr("indicator_id", "explode(days) AS date")
    combined = observations.unionByName(
        source_dates.filter("date IS NOT NULL"), allowMissingColumns=True
    )
    # Source rows have a null value and nulls sort first, so a stored row directly follows its matching source row.
    order_by = ["date", "value"]
    source_date_expr = "IF(value IS NULL, date, NULL)"
    return (
        combined.selectExpr(
            "*",
            f"max({source_date_expr}) {over(['indicator_id'], order_by, PRECEDING_ROWS_FRAME)} AS sent_before",
            f"max({source_date_expr}) {over(['indicator_id'], order_by, ALL_ROWS_FRAME)} AS last_sent",
        )
        .filter(
            "value IS NOT NULL AND last_sent IS NOT NULL AND NOT (sent_before <=> date)"
        )
        .selectExpr(
            *OBSERVATION_KEY,
            "value",
            "CASE WHEN sent_before IS NULL THEN 'before' WHEN date > last_sent THEN 'after' ELSE 'inside' END AS place",
        )
    )
