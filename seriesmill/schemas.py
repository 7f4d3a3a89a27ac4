"""Explicit schemas for the input and stored tables. This package never uses schema inference.

Timestamps are UTC values stored as TIMESTAMP_NTZ, so results do not depend on the session time zone.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
VALUE = DecimalType(15, 4)


def columns(**column_types: DataType) -> StructType:
    """Build a schema from the given column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SERIES_KEY = ["indicator_symbol", "indicator_name"]
OBSERVATION_KEY = ["indicator_id", "date"]
ROUTE_KEY = ["source", "series_key"]

# Sort keys from oldest to newest: the row that sorts last takes precedence.
PAYLOAD_ORDER = ["fetched_at", "payload_id"]
FETCH_ORDER = ["fetched_at", "fetch_id", "pos"]

SERIES_CONFIG = columns(
    config_pos=LONG,
    indicator_symbol=STRING,
    indicator_name=STRING,
    indicator_source=STRING,
    indicator_unit=STRING,
    request_symbol=STRING,
)

INDICATORS = columns(
    indicator_id=LONG,
    indicator_symbol=STRING,
    indicator_name=STRING,
    indicator_source=STRING,
    indicator_unit=STRING,
)

# Stored indicators also record the action applied and the route assigned by the latest config.
STORED_INDICATORS = StructType(
    [*INDICATORS, *columns(action=STRING, series_key=STRING)]
)

OBSERVATIONS = columns(indicator_id=LONG, date=DATE, value=VALUE)

# Stored observations include fetch lineage. Rows without it are treated as older than any fetch.
STORED_OBSERVATIONS = columns(
    indicator_id=LONG,
    date=DATE,
    value=VALUE,
    fetched_at=TIMESTAMP,
    fetch_id=LONG,
    pos=INT,
)

PAYLOADS = columns(
    payload_id=LONG, source=STRING, series_key=STRING, fetched_at=TIMESTAMP, body=STRING
)

HISTORY_RECORDS = columns(series_key=STRING, pos=LONG, date=STRING, value=STRING)

STAGED_OBSERVATIONS = columns(
    fetch_id=LONG,
    pos=INT,
    batch_seq=LONG,
    fetched_at=TIMESTAMP,
    indicator_id=LONG,
    date=TIMESTAMP,
    value=DoubleType(),
)

VIEW_REQUESTS = columns(
    view_id=LONG,
    requested_at=TIMESTAMP,
    start_date=DATE,
    end_date=DATE,
    transformation=STRING,
    resample_interval=STRING,
)

VIEW_PICKS = columns(view_id=LONG, indicator_id=LONG)

FAILED_CALLS = columns(
    call_id=LONG, source=STRING, series_key=STRING, called_at=TIMESTAMP, http_status=INT
)

SOURCE_RESPONSES = columns(
    response_id=LONG, source=STRING, series_key=STRING, http_status=INT, body=STRING
)

UNIT_TERMS = columns(term_id=LONG, term=STRING, base_unit=STRING, size=DoubleType())

EXCHANGE_RATES = columns(rate_id=LONG, currency=STRING, date=DATE, rate=DoubleType())

# In data exported from another store, ``row_id`` records the write order.
EXPORTED_INDICATORS = StructType([*columns(row_id=LONG), *INDICATORS])
EXPORTED_OBSERVATIONS = StructType([*columns(row_id=LONG), *OBSERVATIONS])


def require_columns(df: DataFrame, column_names: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing every required column missing from ``df``."""
    missing_columns = [name for name in column_names if name not in df.columns]
    if missing_columns:
        raise ValueError(f"required columns are absent: {', '.join(missing_columns)}")
