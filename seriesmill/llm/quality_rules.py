"""Quality rules with adaptive thresholds per language and source. Uses no Python UDFs.

A fixed cutoff tuned for English prose rejects German for its long words and code for its symbols. Instead, a
document fails if a metric is an outlier for its language and source, based on the interquartile range (IQR).
Unlike a percentile cutoff, this drops nothing from a clean source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct, when

from seriesmill.llm.corpus import WHITESPACE, save_step, split_words
from seriesmill.llm.quantile_sketch import estimate_quantiles, build_sketch
from seriesmill.operators.columns import with_columns_evaluated_once
from seriesmill.operators.skew import join_skewed_lookup

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class QualityMetric(NamedTuple):
    """A ratio of text statistics. ``least_spread`` is a floor on its IQR, since the quartiles often coincide."""

    name: str
    formula: str
    least_spread: float
    fails_when_low: bool = False


QUALITY_METRICS = (
    QualityMetric(
        "mean_word_length", "try_divide(word_chars, n_words)", 0.5, fails_when_low=True
    ),
    QualityMetric("symbols_per_word", "try_divide(n_symbols, n_words)", 0.03),
    QualityMetric("capital_share", "try_divide(n_capitals, word_chars)", 0.05),
    QualityMetric("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 0.1),
    QualityMetric("repeated_word_share", "try_divide(n_repeat_words, n_words)", 0.06),
)


def apply_quality_rules(
    docs: DataFrame,
    metrics: Sequence[QualityMetric] = QUALITY_METRICS,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Check each row against the thresholds from ``compute_thresholds`` for its ``lang`` and ``source``.

    Returns the ``compute_text_statistics`` columns, ``failed`` (the names of the failed metrics) and ``kept``
    (whether the row passed all metrics and the base rules).

    A null text has no words and fails the base rules. A null language or source forms its own group. Text
    length is unbounded. Each row is evaluated independently, even if its id is null or duplicated. Thresholds
    are inclusive, extra columns are ignored, and empty input produces empty output.
    """
    statistics = save_step(compute_text_statistics(docs), "text-statistics")
    sketches = save_step(build_metric_sketches(statistics, metrics), "sketches")
    thresholds = compute_thresholds(
        sketches, metrics, iqr_multiplier, min_docs
    ).groupBy(struct("lang", "source").alias("kind"))
    thresholds = save_step(
        thresholds.agg(
            expr("map_from_entries(collect_list((measure, (low, high)))) AS limits")
        ),
        "limits",
    )
    failure_exprs = ", ".join(
        f"IF({formula} NOT BETWEEN limits['{name}'].low AND limits['{name}'].high, '{name}', NULL)"
        for name, formula, *_ in metrics
    )
    keyed_statistics = statistics.withColumn("kind", struct("lang", "source"))
    return (
        join_skewed_lookup(
            keyed_statistics, thresholds, ["kind"], by="doc_id, word_chars", how="left"
        )
        .selectExpr(
            *statistics.columns, f"array_compact(array({failure_exprs})) AS failed"
        )
        .selectExpr("*", "NOT base_failed AND size(failed) = 0 AS kept")
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute per-row text counts and ``base_failed``, which flags texts that are too short or too repetitive."""
    texts = docs.selectExpr(
        "doc_id",
        "string(lang) lang",
        "string(source) source",
        "coalesce(string(text), '') text",
    )
    texts = texts.select("*", explode(array(split_words("text"))).alias("words"))
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(WINDOW_WORDS))
    start_words = f"slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0))"
    texts = with_columns_evaluated_once(
        texts,
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'[^{WHITESPACE}]')",
        windows=f"transform({start_words}, (word, i) -> concat_ws(' ', {ngram_words}))",
    )
    # Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    sorted_ngrams = (
        "sort_array(transform(windows, (w, i) -> named_struct('words', w, 'start', i)))"
    )
    texts = with_columns_evaluated_once(
        texts,
        sorted=f"IF(size(array_distinct(windows)) < size(windows), {sorted_ngrams}, array())",
    )
    is_duplicate = (
        "(w, k) -> w.words IN (get(sorted, k - 1).words, get(sorted, k + 1).words)"
    )
    texts = with_columns_evaluated_once(
        texts, starts=f"sort_array(filter(sorted, {is_duplicate}).start)"
    )
    covered_word_counts = f"transform(starts, (start, k) -> least({WINDOW_WORDS}, get(starts, k + 1) - start))"
    statistics = texts.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        r"bigint(regexp_count(text, r'\p{Lu}')) AS n_capitals",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"aggregate({covered_word_counts}, 0L, (total, n) -> total + n) AS n_repeat_words",
    )
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return statistics.selectExpr("*", f"{fails_base_rules} AS base_failed")


def build_metric_sketches(
    statistics: DataFrame, metrics: Sequence[QualityMetric] = QUALITY_METRICS
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``measure``. Results can be combined with a union."""
    stack_args = ", ".join(
        f"'{metric.name}', double({metric.formula})" for metric in metrics
    )
    metric_values = statistics.selectExpr(
        "lang", "source", f"stack({len(metrics)}, {stack_args}) AS (measure, value)"
    )
    return build_sketch(metric_values, ["lang", "source", "measure"], "value")


def compute_thresholds(
    sketches: DataFrame,
    metrics: Sequence[QualityMetric] = QUALITY_METRICS,
    iqr_multiplier: float = 3.0,
    min_docs: int = 50,
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per ``lang``, ``source`` and ``measure``.

    Thresholds lie ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_docs`` documents falls
    back to the quartiles of its language's merged sketches, or of the whole corpus if the language is also too small.
    """
    sketches = sketches.withColumn("language", struct("lang"))

    def estimate_quartiles(alias: str, keys: list[str], min_count: int) -> DataFrame:
        estimates = estimate_quantiles(sketches, keys, lower=0.25, upper=0.75)
        return estimates.selectExpr(
            *keys, f"IF(n >= {min_count}, struct(lower, upper), NULL) AS {alias}"
        )

    quartiles = (
        estimate_quartiles("of_group", ["measure", "language", "source"], min_docs)
        .join(
            estimate_quartiles("of_language", ["measure", "language"], min_docs),
            ["measure", "language"],
        )
        .join(estimate_quartiles("of_corpus", ["measure"], 0), "measure")
        .selectExpr(
            "language.lang",
            "source",
            "measure",
            "coalesce(of_group, of_language, of_corpus) AS q",
        )
    )
    min_iqr_entries = ", ".join(
        f"'{metric.name}', {metric.least_spread}D" for metric in metrics
    )
    margin = iqr_multiplier * expr(
        f"greatest(q.upper - q.lower, map({min_iqr_entries})[measure])"
    )
    has_lower_bound = col("measure").isin(
        [metric.name for metric in metrics if metric.fails_when_low]
    )
    low = when(has_lower_bound, col("q.lower") - margin).otherwise(0.0)
    return quartiles.select(
        "lang",
        "source",
        "measure",
        low.alias("low"),
        (col("q.upper") + margin).alias("high"),
    )
