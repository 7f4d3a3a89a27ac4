"""Descriptive statistics over the stored series."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    lit,
    ln,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    row_number,
    unix_date,
    when,
    year,
)

from seriesmill.functions.labels import display_text
from seriesmill.functions.periods import period_end
from seriesmill.functions.ratios import percent_change, ratio, to_fixed_point
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.transforms import (
    get_lagged_monthly_values,
    compute_monthly_changes,
    with_pct_change,
    get_period_end_values,
    with_empty_periods,
)

# The two sorts in ``compute_rolling_statistics`` use about 400 bytes of task memory per observation.
ROLLING_ROWS_PER_TASK = 500_000


def compute_latest_change(rows: DataFrame) -> DataFrame:
    """Return each series' latest and previous date and value, and the percentage change between them."""
    has_previous = count("*") > 1
    return (
        get_latest_rows(rows, ["indicator_id"], ["date"], count=2)
        .groupBy("indicator_id")
        .agg(
            F.max("date").alias("date"),
            max_by("value", "date").alias("value"),
            when(has_previous, F.min("date")).alias("previous_date"),
            when(has_previous, min_by("value", "date")).alias("previous_value"),
        )
        .withColumn(
            "pct_change_value", percent_change(col("value"), col("previous_value"))
        )
    )


def latest_values(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each series' latest value, its change from the previous value, and its chart display text."""
    text = display_text(col("value"), col("indicator_unit"))
    return indicators.join(
        compute_latest_change(observations), "indicator_id", "left"
    ).select(
        "indicator_id",
        "date",
        "value",
        "previous_value",
        "pct_change_value",
        text.alias("display_text"),
    )


def compute_year_over_year(observations: DataFrame) -> DataFrame:
    """Compute each month's percentage change from the same calendar month a year earlier."""
    year_ago_window = (
        Window.partitionBy("indicator_id").orderBy("period").rangeBetween(-12, -12)
    )
    return (
        get_period_end_values(observations)
        .select(
            "indicator_id",
            period_end(col("period")).alias("date"),
            "value",
            F.max("value").over(year_ago_window).alias("year_ago_value"),
        )
        .withColumn("yoy_pct", percent_change(col("value"), col("year_ago_value")))
    )


def find_top_movers(
    observations: DataFrame, indicators: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` series by absolute monthly change for each source and month.

    Changes are compared at six decimals so that floating-point error does not break ties; ties go to the lower id.
    Spark applies the rank limit per partition first, so no single task receives all rows for a source and month.
    """
    # Round to millionths with double arithmetic: ``round`` would convert every change to a decimal.
    scaled_change = F.abs("change") * 1e6 + 0.5
    magnitude = scaled_change - scaled_change % 1
    rank_window = Window.partitionBy("indicator_source", "period").orderBy(
        magnitude.desc(), "indicator_id"
    )
    return (
        compute_monthly_changes(observations)
        .join(indicators, "indicator_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "indicator_source",
            period_end(col("period")).alias("date"),
            "place",
            "indicator_id",
            col("change").alias("pct_change_value"),
        )
    )


def compute_rolling_statistics(observations: DataFrame, days: int = 365) -> DataFrame:
    """Compute the rolling count, min, max and mean over the trailing ``days`` days, including the current row.

    Spark recomputes a sliding frame for every row. Splitting the series into blocks of ``days`` days makes
    each frame the tail of one block plus the head of the next. Both are running aggregates, so the cost
    is independent of the frame length. Each row is duplicated into the next block to supply the tail.

    Spark would size partitions by shuffle bytes, about 1/40 of the memory the sorts need. The partition
    count is derived from the row count instead, so larger inputs get more tasks rather than larger ones.
    """
    default_parallelism = observations.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(observations.count() / ROLLING_ROWS_PER_TASK), default_parallelism
    )
    epoch_day = unix_date("date")
    exploded = observations.repartition(num_partitions, "indicator_id").withColumn(
        "is_tail", explode(lit([False, True]))
    )
    with_blocks = exploded.select(
        "*",
        to_fixed_point(col("value")).alias("ticks"),
        (floor(epoch_day / days) + col("is_tail").cast("int")).alias("block"),
        # A tail row at the same offset is exactly ``days`` days old, so it falls outside the frame.
        (pmod(epoch_day, days) * 2 - col("is_tail").cast("int")).alias("offset"),
    )
    block_window = Window.partitionBy("indicator_id", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def build_running_aggregates(
        prefix: str, condition: Column, window: WindowSpec
    ) -> dict[str, Column]:
        value = when(condition, col("value"))
        return {
            f"{prefix}_count": count(value).over(window),
            f"{prefix}_low": F.min(value).over(window),
            f"{prefix}_high": F.max(value).over(window),
            f"{prefix}_ticks": F.sum(when(condition, col("ticks")).otherwise(0)).over(
                window
            ),
        }

    rolling_stats = (
        with_blocks.withColumns(
            build_running_aggregates(
                "tail", col("is_tail"), block_window.orderBy(desc("offset"))
            )
        )
        .filter("NOT is_tail")
        .withColumns(
            build_running_aggregates("head", lit(True), block_window.orderBy("offset"))
        )
        .selectExpr(
            "indicator_id",
            "date",
            "value",
            "head_count + tail_count AS n_values",
            "least(head_low, tail_low) AS low",
            "greatest(head_high, tail_high) AS high",
            "(head_ticks + tail_ticks) / 1e4 / (head_count + tail_count) AS mean",
        )
    )
    pct_below_high = when(col("high") > 0, (1 - ratio(col("value"), col("high"))) * 100)
    return rolling_stats.withColumn("pct_below_high", pct_below_high).drop("value")


def compute_unit_composite(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute a chain-linked index per unit from the geometric mean of its series' month-over-month ratios.

    Monthly chain-linking avoids discontinuities in the index when series start, end or have gaps.
    """
    monthly_log_changes = (
        get_lagged_monthly_values(observations)
        .filter("value > 0 AND previous_value > 0")
        .join(indicators, "indicator_id")
        .groupBy("indicator_unit", "period")
        .agg(
            count("*").alias("n_series"),
            avg(ln(ratio(col("value"), col("previous_value")))).alias("step"),
        )
    )
    unit_window = Window.partitionBy("indicator_unit").orderBy("period")
    chained = with_empty_periods(monthly_log_changes, ["indicator_unit"]).select(
        "indicator_unit",
        "period",
        coalesce("n_series", lit(0)).alias("n_series"),
        (100 * exp(F.sum("step").over(unit_window))).alias("index_value"),
        (row_number().over(unit_window) == 1).alias("is_first"),
    )
    # Add a base period row (index 100) for the month before each unit's first change.
    is_opening = col("is_opening")
    return chained.withColumn(
        "is_opening", expr("explode(IF(is_first, array(true, false), array(false)))")
    ).select(
        "indicator_unit",
        period_end(col("period") - is_opening.cast("int")).alias("date"),
        when(is_opening, 0).otherwise(col("n_series")).alias("n_series"),
        when(is_opening, 100.0).otherwise(col("index_value")).alias("index_value"),
    )


def compute_change_quantiles(
    observations: DataFrame, indicators: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Compute the count and the 1%, 50% and 99% quantiles of percentage changes per unit and year.

    Quantiles are approximated with mergeable sketches; the relative rank error is at most about ``1 / accuracy``.
    """
    return (
        with_pct_change(observations, fill=False)
        .filter("pct_change_value IS NOT NULL")
        .join(indicators, "indicator_id")
        .groupBy("indicator_unit", year("date").alias("year"))
        .agg(
            count("*").alias("n_changes"),
            percentile_approx("pct_change_value", [0.01, 0.5, 0.99], accuracy).alias(
                "q"
            ),
        )
        .selectExpr(
            "indicator_unit",
            "year",
            "n_changes",
            "q[0] AS p01",
            "q[1] AS p50",
            "q[2] AS p99",
        )
    )
