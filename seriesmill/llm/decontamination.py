"""Detect benchmark contamination in training documents using a positional index. No Python runs on executors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from seriesmill.llm.corpus import save_step
from seriesmill.llm.positional_index import PositionalIndex, tokenize
from seriesmill.operators.skew import join_skewed_lookup


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    threshold_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's n-gram overlap with the benchmark items (``item_id``, ``text``).

    A word counts as a hit if it is part of a match of ``ngram_size`` consecutive words from an item, or of an entire
    shorter item. ASCII case and punctuation are ignored. A match may contain up to ``slop`` extra words.
    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and
    ``contaminated``, which is true if there are hits and they cover at least ``threshold_percent`` percent of the words.

    Null text is treated as empty in both inputs. Items with a null id contribute hits but are not listed. Texts may
    have any length. Duplicate items count once, documents are deduplicated as in ``deduplicate_by_id``, and other
    columns are ignored. An empty ``docs`` yields no rows; an empty ``benchmark`` yields no hits.
    """
    ngrams = save_step(build_benchmark_ngrams(benchmark, ngram_size), "windows")
    index = PositionalIndex.build(docs, ngrams.selectExpr("explode(terms) AS term"))
    matches = save_step(
        index.matches(ngrams.select("phrase_id", "terms").distinct(), slop), "matches"
    )
    hit_positions = "array_distinct(flatten(transform(collect_set((start, stop)), s -> sequence(s.start, s.stop - 1))))"
    hits = (
        join_skewed_lookup(
            matches,
            ngrams.select("phrase_id", "item_id").distinct(),
            ["phrase_id"],
            by="doc_id",
        )
        .groupBy("doc_id")
        .agg(
            expr(f"size({hit_positions}) AS n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.lengths()
        .join(hits, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0L) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .selectExpr(
            "*",
            f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words AS contaminated",
        )
    )


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per n-gram with its ``item_id``, ``terms`` and a ``phrase_id`` shared by identical n-grams."""
    items = benchmark.select("item_id", tokenize("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = (
        f"explode(sequence(1, greatest(size(words) - {ngram_size - 1}, 1))) AS start"
    )
    ngrams = items.selectExpr("*", starts).selectExpr(
        "item_id", f"slice(words, start, {ngram_size}) AS terms"
    )
    return ngrams.selectExpr("*", "unhex(md5(array_join(terms, ' '))) AS phrase_id")
