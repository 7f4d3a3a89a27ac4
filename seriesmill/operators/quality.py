"""Data quality checks on stored series: coverage, gaps, flat runs, duplicates and spikes."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    first,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
)

from seriesmill.functions.ratios import from_fixed_point, to_fixed_point
from seriesmill.operators.columns import with_columns_evaluated_once
from seriesmill.operators.ordering import over
from seriesmill.operators.skew import join_skewed_lookup
from seriesmill.operators.transforms import window_by_date
from seriesmill.sources.scratch import materialize

# The lower median of the number of days between consecutive observations.
_MEDIAN_STEP_EXPR = "percentile_disc(0.5) WITHIN GROUP (ORDER BY step)"
_FINGERPRINT = "bit_xor(xxhash64(date, value))"


def _with_steps(observations: DataFrame) -> DataFrame:
    with_previous = observations.withColumn(
        "previous_date", lag("date").over(window_by_date())
    )
    return with_previous.withColumn("step", datediff("date", "previous_date"))


def compute_control_totals(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute each series' row count, date range and exact sum, for reconciling two stores."""
    totals = observations.groupBy("indicator_id").agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("value").alias("value_sum"),
    )
    return indicators.join(totals, "indicator_id", "left").fillna(0, ["n_rows"])


def compute_coverage(
    observations: DataFrame, indicators: DataFrame, as_of_date: date
) -> DataFrame:
    """Profile every series, even empty ones: row count, date and value ranges, median interval and staleness in days."""
    profiles = (
        _with_steps(observations)
        .groupBy("indicator_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.expr(f"int({_MEDIAN_STEP_EXPR}) AS usual_step"),
            datediff(lit(as_of_date), F.max("date")).alias("days_idle"),
        )
    )
    return (
        indicators.select("indicator_id")
        .join(profiles, "indicator_id", "left")
        .fillna(0, ["n_rows"])
    )


def gaps(
    observations: DataFrame, factor: float = 1.5, tolerance_days: int = 4
) -> DataFrame:
    """Find gaps longer than both ``factor`` times the series' median interval and ``tolerance_days``.

    The default tolerance allows for a long weekend.
    """
    return (
        _with_steps(observations)
        .selectExpr(
            "indicator_id",
            "previous_date AS after_date",
            "date AS before_date",
            "step AS gap_days",
            f"int({_MEDIAN_STEP_EXPR} OVER (PARTITION BY indicator_id)) AS usual_step",
        )
        .filter(
            (col("gap_days") > factor * col("usual_step"))
            & (col("gap_days") > tolerance_days)
        )
    )


def find_flat_runs(observations: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` equal values, a sign of forward filling after a source stopped updating.

    ``is_open`` flags a run that extends to the series' last observation.
    """
    series_window = window_by_date()
    run_ends = observations.select(
        "*",
        row_number().over(series_window).alias("place"),
        first("date").over(series_window).alias("series_start"),
        lead("date").over(series_window).alias("next_date"),
        lead("value").over(series_window).alias("next_value"),
    ).filter("NOT (value <=> next_value)")
    return run_ends.select(
        "indicator_id",
        coalesce(lag("next_date").over(series_window), "series_start").alias(
            "start_date"
        ),
        col("date").alias("end_date"),
        (col("place") - lag("place", default=0).over(series_window))
        .cast("long")
        .alias("n_rows"),
        "value",
        isnull("next_date").alias("is_open"),
    ).filter(col("n_rows") >= min_rows)


def find_duplicate_series(observations: DataFrame) -> DataFrame:
    """Find series whose full history is also stored under another ID.

    A cheap fingerprint rules out nearly all series. Each remaining candidate is compared with the lowest-ID
    series sharing its fingerprint, which gives an exact result without comparing all pairs. Mismatches
    (hash collisions) are then compared among themselves in the same way. The observations are read twice.
    """
    match_keys = ["n_rows", "fingerprint"]
    fingerprints = observations.groupBy("indicator_id").agg(
        F.expr("count(*) n_rows"), F.expr(f"{_FINGERPRINT} fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    shared_fingerprints = (
        fingerprints.groupBy(*match_keys).count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        join_skewed_lookup(
            fingerprints, shared_fingerprints, match_keys, by="indicator_id"
        ),
        "suspects",
    )
    history = sort_array(collect_list(struct("date", "value"))).alias("history")
    histories = (
        observations.join(candidates, "indicator_id")
        .groupBy("indicator_id", *match_keys)
        .agg(history)
    )
    unmatched = materialize(histories, "histories")
    matched_batches = []
    while True:
        min_ids = unmatched.groupBy(*match_keys).agg(
            F.min("indicator_id").alias("indicator_id")
        )
        originals = unmatched.join(
            min_ids.select("indicator_id"), "indicator_id", "left_semi"
        )
        originals = originals.selectExpr(
            *match_keys, "indicator_id AS original_id", "history AS original"
        )
        compared = join_skewed_lookup(
            unmatched, originals, match_keys, by="indicator_id"
        )
        compared = compared.selectExpr(
            "indicator_id", "original_id", "n_rows", "history = original AS is_copy"
        )
        compared = materialize(compared, "copies")
        matched_batches.append(compared.filter("is_copy"))
        if compared.filter("NOT is_copy").isEmpty():
            break
        unmatched = materialize(
            unmatched.join(matched_batches[-1], "indicator_id", "left_anti"),
            "histories",
        )
    matches = reduce(DataFrame.union, matched_batches)
    duplicate_groups = (
        matches.groupBy("original_id")
        .agg(count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    duplicates = join_skewed_lookup(
        matches, duplicate_groups, ["original_id"], by="indicator_id"
    )
    return duplicates.select("indicator_id", "original_id", "n_copies", "n_rows")


def detect_spikes(
    observations: DataFrame, half_window: int = 5, threshold: int = 10
) -> DataFrame:
    """Find observations more than ``threshold`` median absolute deviations (MAD) from the rolling median.

    The window covers ``half_window`` rows on either side, and ``spread`` is its MAD. Rows without a full
    window, or with a MAD of zero, are never flagged.
    """
    series_window = over(["indicator_id"], ["date"])
    neighbour_exprs = {
        f"ticks_{half_window + offset}": f"lead(ticks, {offset}) {series_window}"
        for offset in range(-half_window, half_window + 1)
    }

    def build_median_expr(values: Iterable[str]) -> str:
        # Spark sorts an array much faster when its elements are non-nullable.
        return f"sort_array(array({', '.join(f'coalesce({value}, 0)' for value in values)}))[{half_window}]"

    return (
        observations.withColumn("ticks", to_fixed_point(col("value")))
        .selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in neighbour_exprs.items()]
        )
        .filter(f"ticks_0 IS NOT NULL AND ticks_{2 * half_window} IS NOT NULL")
        .transform(
            with_columns_evaluated_once, median=build_median_expr(neighbour_exprs)
        )
        .transform(
            with_columns_evaluated_once,
            spread=build_median_expr(
                f"abs({name} - median)" for name in neighbour_exprs
            ),
        )
        .filter(f"spread > 0 AND abs(ticks - median) > {threshold} * spread")
        .select(
            "indicator_id",
            "date",
            "value",
            from_fixed_point(col("median")).alias("local_median"),
            from_fixed_point(col("spread"), precision=16).alias("spread"),
        )
    )
