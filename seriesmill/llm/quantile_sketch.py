"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically, so every estimate is within
``RELATIVE_ERROR`` of the true quantile. It has about 115 rows per order of magnitude that its values span. Merging
sums the counts and is lossless, so results do not depend on partitioning or merge order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from seriesmill.operators.ordering import ALL_ROWS_FRAME, over

RELATIVE_ERROR = 0.01

_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -100_000


def build_sketch(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a sketch of each group's non-null values. Returns the ``keys``, ``bucket`` and ``count``."""
    bucket_expr = f"IF({column} > 0, ceil(ln({column}) / {math.log(_GROWTH_FACTOR)}D), {_ZERO_BUCKET}) AS bucket"
    return df.filter(f"{column} IS NOT NULL").groupBy(*keys, expr(bucket_expr)).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across crawls or subgroups."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's value count ``n`` and one quantile column per ``name=probability`` argument."""
    cumulative_counts = merge(sketches, keys).selectExpr(
        *keys,
        f"pow({_GROWTH_FACTOR}D, bucket) * {2 / (1 + _GROWTH_FACTOR)}D AS value",
        f"sum(count) {over(keys, ['bucket'])} AS n_up_to",
        f"sum(count) {over(keys, ['bucket'], ALL_ROWS_FRAME)} AS n",
    )
    quantile_exprs = (
        expr(f"min(value) FILTER (WHERE n_up_to >= {p} * n) AS {name}")
        for name, p in probabilities.items()
    )
    return cumulative_counts.groupBy(*keys, "n").agg(*quantile_exprs)
