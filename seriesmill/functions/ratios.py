"""Arithmetic on stored values. Ratios are doubles, and division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide

# Changes whose range is below this threshold are treated as constant in statistics.
MIN_SPAN = 1e-9


def ratio(value: Column, base: Column) -> Column:
    """Return ``value / base``."""
    return try_divide(value.cast("double"), base.cast("double"))


def rebase_to_100(value: Column, base: Column) -> Column:
    """Rebase ``value`` to an index where ``base`` equals 100."""
    return ratio(value, base) * 100


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``value``."""
    return (ratio(value, previous) - 1) * 100


def has_variation(column: str) -> Column:
    """Return an aggregate that checks whether a group's values vary enough for correlation or regression."""
    return F.max(column) - F.min(column) >= MIN_SPAN


def to_fixed_point(value: Column) -> Column:
    """Convert a stored value to a fixed-point integer scaled by 10,000, for exact and cheap arithmetic.

    Fifteen digits fit within double precision, so the intermediate cast is lossless.
    """
    return rint(value.cast("double") * 10_000).cast("long")


def from_fixed_point(scaled_value: Column, precision: int = 15) -> Column:
    """Convert a ``to_fixed_point`` result back to a decimal with scale 4."""
    return (scaled_value * lit(Decimal("0.0001"))).cast(f"decimal({precision},4)")
