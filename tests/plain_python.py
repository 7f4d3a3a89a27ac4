"""Row-by-row Python reference implementation of text and payload parsing, used to verify the Spark code."""

import json
import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

WHITESPACE = " \t\n\v\f\r"
RECORDS_KEYS = {"FRED": "observations", "ALPHA_VANTAGE": "data"}


def parse_date(text):
    text = (text or "").strip(WHITESPACE)
    if not text:
        return None, "blank"
    match = re.fullmatch(
        r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?", text, re.DOTALL
    )
    try:
        return (
            (date(*map(int, match.groups())), "valid") if match else (None, "invalid")
        )
    except ValueError:
        return None, "invalid"


def parse_value(text):
    text = (text or "").strip(WHITESPACE)
    flags = re.IGNORECASE | re.ASCII
    if re.fullmatch(r"[+-]?inf(inity)?", text, flags):
        return None, "unstorable"
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", text, flags
    ) or math.isinf(float(text)):
        return None, "missing"
    if abs(float(text)) > 1e12:
        return None, "unstorable"
    number = Decimal(text if float(text) else 0).quantize(
        Decimal("0.0001"), ROUND_HALF_UP
    )
    return (number, "number") if abs(number) < 10**11 else (None, "unstorable")


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_records(source, body):
    """Return a payload's structural error (or None) and its (date text, value text) records."""
    if source not in RECORDS_KEYS:
        return "unknown_source", []
    if not (body or "").strip(WHITESPACE):
        return "empty_payload", []
    try:
        envelope = json.loads(
            body, parse_float=str, parse_int=str, parse_constant=_reject_json_constant
        )
    except ValueError:
        return "malformed_json", []
    if not isinstance(envelope, dict):
        return "malformed_json", []
    records = envelope.get(RECORDS_KEYS[source])
    if records is None or records == []:
        return "missing_array", []
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return "malformed_json", []
    for field in ["value", "price"] if source == "ALPHA_VANTAGE" else ["value"]:
        if any(field in record for record in records):
            return None, [
                (_to_text(record.get("date")), _to_text(record.get(field)))
                for record in records
            ]
    return "missing_value_field", []


def _to_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def clean_payload(source, body):
    """Return a payload's validation error (or None) and its forward-filled values as ``{day: (value, is_filled)}``."""
    error, records = parse_records(source, body)
    values, last_value = {}, None
    for date_text, value_text in records:
        (day, date_status), (number, value_status) = parse_date(date_text), parse_value(
            value_text
        )
        last_value = last_value if number is None else number
        if date_status == "invalid" or (
            date_status == "blank" and last_value is not None
        ):
            return "bad_date", {}
        if value_status == "unstorable":
            error = "bad_value"
        if last_value is not None:
            values[day] = (last_value, number is None)
    return error, {} if error else values
