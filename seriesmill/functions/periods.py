"""Calendar arithmetic. Periods are numbered consecutively, so adjacent periods differ by exactly one."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import add_months, floor, last_day, lit, month, year

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def period_number(date_col: Column | str, months: Column | int = 1) -> Column:
    """Return the index of the ``months``-month period containing the date. Period 0 starts on 1970-01-01."""
    month_index = (year(date_col) - 1970) * 12 + month(date_col) - 1
    return floor(month_index / months).cast("int")


def month_number(date_expr: str) -> str:
    """Return the monthly ``period_number`` as a SQL expression."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - {1970 * 12 + 1})"


def period_end(period: Column, months: Column | int = 1) -> Column:
    """Return the last day of the period with the given ``period_number``."""
    return last_day(add_months(lit(date(1970, 1, 1)), (period + 1) * months - 1))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ values, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
