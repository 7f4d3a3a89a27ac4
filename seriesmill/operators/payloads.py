"""Parse raw response bodies into clean daily values.

``parse`` converts each body into two parallel arrays, ``days`` and ``numbers``, and an error code, ``flaw``.
Validation and cleaning happen within that row, so no record is shuffled and one payload cannot affect another.
``flaw`` is the first matching error below, or null for a valid payload:

=======================  ==========================================================================
``unknown_source``       the source is not one of the providers
``empty_payload``        the body is null, empty or whitespace
``malformed_json``       not one strict JSON object, or the records are not an array of objects
``missing_array``        no records: the key is absent, null or an empty array
``missing_value_field``  no record has any of the provider's value fields
``bad_date``             a date is invalid, or blank on a record that would be stored
``bad_value``            a value is infinite or too large to store
=======================  ==========================================================================
"""

from datetime import date

from pyspark.sql import DataFrame

from seriesmill.functions import texts
from seriesmill.functions.arrays import (
    first_non_null_index,
    forward_fill,
    keep_last_occurrences,
    let,
)
from seriesmill.functions.strict_json import parse_object, quote_numbers, quote_values
from seriesmill.operators.columns import with_columns_evaluated_once
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.skew import fits_broadcast, materialize_unless_small
from seriesmill.schemas import PAYLOAD_ORDER, ROUTE_KEY
from seriesmill.sources.providers import DEFAULT_INTERVAL, PROVIDERS

KNOWN_SOURCES = ", ".join(f"'{name}'" for name in PROVIDERS)
VALUE_FIELDS = sorted(
    {field for provider in PROVIDERS.values() for field in provider.value_fields}
)

# The dates in a parsed payload from its first non-null value onward, including duplicates.
RETAINED_DAYS_EXPR = f"slice(days, {first_non_null_index('numbers')} + 1, size(days))"

# The structural error, if any, that prevents reading a payload's records. Expects the parsed body in ``envelope``.
SCHEMA_ERROR_EXPR = f"""
    CASE WHEN source NOT IN ({KNOWN_SOURCES}) THEN 'unknown_source'
         WHEN envelope IS NULL AND {texts.is_blank("body")} THEN 'empty_payload'
         WHEN envelope IS NULL OR exists(envelope.records, record -> record IS NULL) THEN 'malformed_json'
         WHEN envelope.records IS NULL OR size(envelope.records) = 0 THEN 'missing_array' END"""

_RECORDS_TYPE = "array<map<string,string>>"


def get_latest_payloads(
    payloads: DataFrame, routes: DataFrame | None = None
) -> DataFrame:
    """Return the latest payload per route, valid or not, optionally restricted to ``routes``.

    The latest IDs are selected without reading any bodies, and the payloads are then semi-joined to them.
    """
    latest = get_latest_rows(
        payloads.select(*ROUTE_KEY, *PAYLOAD_ORDER), ROUTE_KEY, PAYLOAD_ORDER
    )
    if routes is not None:
        latest = latest.join(
            routes.select(*ROUTE_KEY).distinct(), ROUTE_KEY, "left_semi"
        )
    return deduplicate_payloads(
        repartition_small_input(
            payloads.join(
                materialize_unless_small(latest.select("payload_id")),
                "payload_id",
                "left_semi",
            )
        )
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``. Apply after parsing to avoid shuffling the bodies."""
    return payloads.dropDuplicates(["payload_id"])


def repartition_small_input(payloads: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since it is read by a single task but is expensive to parse."""
    if not payloads.isStreaming and fits_broadcast(payloads):
        return payloads.repartition(
            payloads.sparkSession.sparkContext.defaultParallelism, "payload_id"
        )
    return payloads


def build_envelope_expr(json_expr: str, key_prefix: str = "") -> str:
    """Build SQL that parses a body's ``records`` and ``interval`` with its source's schema; null if malformed."""
    envelope_schema = (
        f"struct<records: {_RECORDS_TYPE}, interval: string, seal: string>"
    )
    cases = []
    for provider in PROVIDERS.values():
        fields = f"`{key_prefix}{provider.records_key}` {_RECORDS_TYPE}, `{key_prefix}interval` string"
        cases.append(
            f"WHEN '{provider.name}' THEN CAST({parse_object('text', fields)} AS {envelope_schema})"
        )
    return let("text", json_expr, f"CASE source {' '.join(cases)} END")


def _open(payloads: DataFrame, json_expr: str) -> DataFrame:
    """Parse ``json_expr`` and add ``shape_flaw``, the interval, ``value_field`` and the raw date and value strings.

    ``value_field`` is the first of the provider's value fields present in any record, even if it is always null.
    """
    value_field_cases = " ".join(
        f"""WHEN source = '{provider.name}' AND exists(envelope.records, record -> map_contains_key(record, '{field}'))
            THEN '{field}'"""
        for provider in PROVIDERS.values()
        for field in provider.value_fields
    )
    struct_expr = f"""named_struct(
        'shape_flaw', {SCHEMA_ERROR_EXPR},
        'declared_interval', coalesce(envelope.interval, '{DEFAULT_INTERVAL}'),
        'value_field', field,
        'date_texts', transform(envelope.records, record -> record['date']),
        'value_texts', transform(envelope.records, record -> record[field]))"""
    extract_expr = let(
        "envelope",
        build_envelope_expr(json_expr),
        let("field", f"CASE {value_field_cases} END", struct_expr),
    )
    return repartition_small_input(payloads).selectExpr(
        "*", f"inline(array({extract_expr}))"
    )


def extract_raw_records(payloads: DataFrame) -> DataFrame:
    """Explode each distinct parseable payload into one row per record, with its raw date and value strings.

    ``pos`` is 0-based. Records are not validated or filled.
    """
    extracted = _open(payloads, quote_values("body", ["date", *VALUE_FIELDS], depth=3))
    return (
        deduplicate_payloads(
            extracted.filter("shape_flaw IS NULL AND value_field IS NOT NULL")
        )
        .selectExpr(
            "payload_id",
            "value_field",
            "posexplode(arrays_zip(date_texts, value_texts)) AS (pos, record)",
        )
        .selectExpr(
            "payload_id",
            "pos",
            "value_field",
            "record.date_texts date_text",
            "record.value_texts value_text",
        )
    )


def parse(payloads: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse and validate payloads, adding ``flaw``, ``declared_interval``, ``days`` and ``numbers``. Never raises.

    The arrays hold one element per record, in source order, with null for a blank date or a
    missing value. They are null for an invalid payload, and ``body`` is null for a valid one.
    """
    typed = with_columns_evaluated_once(
        _open(payloads, quote_numbers("body", VALUE_FIELDS)),
        days=texts.parse_dates("date_texts", date_format),
        numbers=f"transform(value_texts, text -> {texts.parse_number('text')})",
    )
    # Blank dates are allowed before the first non-null value, because those records are dropped anyway.
    invalid_dates = f"filter(days, (day, i) -> day IS NULL AND (i >= start OR NOT {texts.is_blank('date_texts[i]')}))"
    invalid_values = f"filter(numbers, (number, i) -> {texts.is_out_of_range('value_texts[i]', 'number')})"
    error_expr = f"""CASE WHEN shape_flaw IS NOT NULL THEN shape_flaw
                    WHEN value_field IS NULL THEN 'missing_value_field'
                    WHEN size({let("start", first_non_null_index("numbers"), invalid_dates)}) > 0 THEN 'bad_date'
                    WHEN size({invalid_values}) > 0 THEN 'bad_value' END"""
    return with_columns_evaluated_once(typed, flaw=error_expr).selectExpr(
        *[name for name in payloads.columns if name != "body"],
        "flaw",
        "IF(flaw IS NULL, NULL, body) AS body",
        "declared_interval",
        "IF(flaw IS NULL, days, NULL) AS days",
        "IF(flaw IS NULL, numbers, NULL) AS numbers",
    )


def with_raw_interval(payloads: DataFrame) -> DataFrame:
    """Quote each body's ``interval`` so that ``parse`` preserves the raw text of non-string values."""
    renamed = payloads.withColumnRenamed("body", "_sent")
    return with_columns_evaluated_once(
        renamed, body=quote_values("_sent", ["interval"], depth=1)
    ).drop("_sent")


def get_valid_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads and return the valid ones, deduplicated."""
    return deduplicate_payloads(parse(payloads).filter("flaw IS NULL"))


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return each distinct invalid payload with its body, and its error code as ``reason``."""
    invalid_payloads = parsed.filter("flaw IS NOT NULL")
    return deduplicate_payloads(
        invalid_payloads.selectExpr(
            "payload_id", *ROUTE_KEY, "fetched_at", "body", "flaw AS reason"
        )
    )


def since(parsed: DataFrame, start_date: date) -> DataFrame:
    """Filter each parsed payload to the records dated on or after ``start_date``."""
    return with_columns_evaluated_once(
        parsed.withColumnsRenamed({"days": "_days", "numbers": "_numbers"}),
        days=f"filter(_days, day -> day >= DATE '{start_date.isoformat()}')",
        numbers=f"filter(_numbers, (number, i) -> _days[i] >= DATE '{start_date.isoformat()}')",
    ).drop("_days", "_numbers")


def sort_records_by_date(parsed: DataFrame) -> DataFrame:
    """Sort each parsed payload's records by ascending date, so that no value is filled from a later date."""
    records_expr = "transform(days, (day, i) -> named_struct('day', day, 'i', i, 'number', numbers[i]))"
    ordered = with_columns_evaluated_once(
        parsed, _records=f"sort_array({records_expr})"
    )
    return ordered.selectExpr(
        "* EXCEPT (days, numbers, _records)",
        "_records.day days",
        "_records.number numbers",
    )


def explode_daily_values(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per valid payload and date, with ``keep_cols``, ``date``, ``pos``, ``value`` and ``filled``.

    Records are processed in source order and are not sorted by date. Missing values are forward-filled,
    records before the first non-null value are dropped, and the last record for each date is kept.
    """
    return (
        with_columns_evaluated_once(
            parsed, date=keep_last_occurrences("days"), value=forward_fill("numbers")
        )
        .selectExpr(
            *keep_cols, "posexplode(arrays_zip(date, value, numbers)) AS (pos, record)"
        )
        .filter("record.date IS NOT NULL AND record.value IS NOT NULL")
        .selectExpr(
            *keep_cols,
            "record.date",
            "pos",
            "record.value",
            "record.numbers IS NULL AS filled",
        )
    )
