"""Audit reports on landed payloads: cleaning metrics and source data profiling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from seriesmill.functions.periods import seconds_between
from seriesmill.functions.strict_json import STRING_PREFIX, prefix_strings
from seriesmill.operators.columns import with_columns_evaluated_once
from seriesmill.operators.payloads import (
    RETAINED_DAYS_EXPR,
    SCHEMA_ERROR_EXPR,
    deduplicate_payloads,
    build_envelope_expr,
    parse,
    repartition_small_input,
    with_raw_interval,
)
from seriesmill.operators.skew import join_skewed_lookup
from seriesmill.schemas import PAYLOAD_ORDER, ROUTE_KEY
from seriesmill.sources.scratch import materialize


def compute_cleaning_metrics(payloads: DataFrame) -> DataFrame:
    """Count the records read, dropped, filled and overwritten, and the days retained, for each valid payload."""
    valid_payloads = with_columns_evaluated_once(
        parse(with_raw_interval(payloads)).filter("flaw IS NULL"),
        kept=RETAINED_DAYS_EXPR,
    )
    metrics = with_columns_evaluated_once(
        valid_payloads, n_rows="bigint(size(array_distinct(kept)))"
    ).selectExpr(
        "payload_id",
        "declared_interval",
        "bigint(size(days)) AS n_records",
        "bigint(size(days) - size(kept)) AS n_dropped",
        "bigint(size(kept) - size(array_compact(numbers))) AS n_filled",
        "size(kept) - n_rows AS n_overwritten",
        "n_rows",
        "array_min(kept) AS first_date",
        "array_max(kept) AS last_date",
    )
    return deduplicate_payloads(metrics)


def find_last_usable_payloads(payloads: DataFrame) -> DataFrame:
    """Return each route's latest payload and latest loadable payload, with the skipped count and lag between them."""
    validated = parse(payloads).selectExpr(
        *ROUTE_KEY,
        "payload_id",
        "struct(fetched_at, payload_id) AS stamp",
        "flaw IS NULL AND exists(numbers, number -> number IS NOT NULL) AS is_usable",
    )
    validated = materialize(deduplicate_payloads(validated), "judged-payloads")
    latest_per_route = validated.groupBy(*ROUTE_KEY).agg(
        expr("max(stamp) AS newest"),
        expr("max(stamp) FILTER (WHERE is_usable) AS usable"),
    )
    lag_seconds = seconds_between(col("usable.fetched_at"), col("newest.fetched_at"))
    return (
        join_skewed_lookup(validated, latest_per_route, ROUTE_KEY, by="payload_id")
        .groupBy(*ROUTE_KEY, "newest", "usable")
        .agg(expr("count_if(usable IS NULL OR stamp > usable) AS n_skipped"))
        .select(
            *ROUTE_KEY,
            col("newest.payload_id").alias("newest_id"),
            col("usable.payload_id").alias("usable_id"),
            "n_skipped",
            floor(lag_seconds).cast("long").alias("lag_seconds"),
        )
    )


def compute_digests(payloads: DataFrame) -> DataFrame:
    """Replace each payload's body with ``n_bytes`` and ``sha256``. A null body is treated as empty."""
    body_expr = "coalesce(body, '')"
    return payloads.selectExpr(
        "* EXCEPT (body)",
        f"bigint(octet_length({body_expr})) n_bytes",
        f"sha2({body_expr}, 256) sha256",
    )


def compute_pruning_savings(payloads: DataFrame) -> DataFrame:
    """Return the size of each route's latest payload, which pruning keeps, and the count and size of the rest.

    ``n_identical`` counts pruned payloads with the same body as the latest. Bodies are compared by SHA-256
    digest to avoid shuffling them.
    """
    digest_stats = (
        compute_digests(payloads)
        .distinct()
        .groupBy(*ROUTE_KEY, "n_bytes", "sha256")
        .agg(
            F.max(struct(*PAYLOAD_ORDER)).alias("newest"),
            count("*").alias("n_payloads"),
        )
    )
    return (
        digest_stats.groupBy(*ROUTE_KEY)
        .agg(
            expr("max(struct(newest, n_bytes, n_payloads)) AS kept"),
            expr("sum(n_payloads) AS n_payloads"),
            expr("sum(n_payloads * n_bytes) AS n_bytes"),
        )
        .selectExpr(
            *ROUTE_KEY,
            "kept.newest.payload_id AS kept_id",
            "kept.n_bytes AS kept_bytes",
            "n_payloads - 1 AS n_removed",
            "n_bytes - kept.n_bytes AS removed_bytes",
            "kept.n_payloads - 1 AS n_identical",
        )
    )


def compare_fill_directions(payloads: DataFrame) -> DataFrame:
    """Compare forward filling in source order and in date order for each missing value in a valid payload.

    ``looks_ahead`` flags values filled from a later date, as happens when a source sends newest first.
    Each window partition is a single payload, which already fit in one row.
    """
    payloads_with_nulls = deduplicate_payloads(
        parse(payloads).filter("exists(numbers, number -> number IS NULL)")
    )
    records = payloads_with_nulls.selectExpr(
        "payload_id", "posexplode(arrays_zip(days, numbers)) AS (pos, record)"
    ).selectExpr("payload_id", "pos", "record.days AS date", "record.numbers AS number")
    payload_window = Window.partitionBy("payload_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    source_order_window = payload_window.orderBy("pos")
    # Sort nulls first within each date so that they are only filled from earlier dates.
    date_order_window = payload_window.orderBy("date", isnotnull("number"), "pos")
    filled_from_date = last(
        when(isnotnull("number"), col("date")), ignorenulls=True
    ).over(source_order_window)
    return (
        records.filter("date IS NOT NULL")
        .select(
            "*",
            last("number", ignorenulls=True)
            .over(source_order_window)
            .alias("sent_value"),
            last("number", ignorenulls=True)
            .over(date_order_window)
            .alias("dated_value"),
            coalesce(filled_from_date > col("date"), lit(False)).alias("looks_ahead"),
        )
        .filter("number IS NULL")
        .drop("number")
    )


def profile_record_fields(payloads: DataFrame) -> DataFrame:
    """Count occurrences, nulls and non-string values per source, fetch date and record field.

    ``is_new`` flags the first date a field appears. Counts are aggregated map-side, so only one row per
    payload and field is shuffled. They are then divided by the payload's row count to correct for duplicates.
    """
    envelopes = with_columns_evaluated_once(
        repartition_small_input(payloads),
        envelope=build_envelope_expr(prefix_strings("body"), STRING_PREFIX),
    )
    fields = (
        envelopes.filter(f"({SCHEMA_ERROR_EXPR}) IS NULL")
        .selectExpr("payload_id", "explode(envelope.records) AS record")
        .selectExpr("*", "posexplode(record) AS (place, field, text)")
        .filter("array_position(map_keys(record), field) = place + 1")
    )
    metric_conditions = {
        "n_records": "true",
        "n_null": "text IS NULL",
        "n_not_text": f"NOT startswith(text, '{STRING_PREFIX}')",
    }
    field_counts = fields.groupBy("payload_id", "field").agg(
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in metric_conditions.items()
        ]
    )
    payload_counts = payloads.groupBy(
        "payload_id", "source", expr("date(fetched_at) AS fetch_date")
    ).count()
    return (
        field_counts.join(payload_counts, "payload_id")
        .groupBy(
            "source",
            "fetch_date",
            expr(f"substr(field, {len(STRING_PREFIX) + 1}) AS field"),
        )
        .agg(
            expr("count(*) AS n_payloads"),
            *[expr(f"sum({name} DIV count) AS {name}") for name in metric_conditions],
        )
        .selectExpr(
            "*",
            "fetch_date = min(fetch_date) OVER (PARTITION BY source, field) AS is_new",
        )
    )
