"""A positional inverted index stored as a table, with join-based phrase and proximity search. Uses no Python UDFs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    transform,
)

from seriesmill.llm.corpus import ascii_lower, deduplicate_by_id, save_step, split_words
from seriesmill.operators.ordering import over
from seriesmill.operators.skew import fits_broadcast, join_skewed_lookup

# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# End-of-document sentinel. Words are never empty, so it cannot collide with a real term.
END_TOKEN = ""


def tokenize(column: str) -> Column:
    """Split a text column into terms, normalized the same way as in the index."""
    return transform(split_words(column, SEPARATORS), ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one ``postings`` row (``term``, ``doc_id``, ``position``) per word. Save that table to reuse it."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, query_terms: DataFrame | None = None) -> Self:
        """Build the index in scratch storage from the output of ``deduplicate_by_id``. Indexing needs no shuffle.

        Pass ``query_terms`` if only its ``term`` values will ever be searched. If it is small enough to
        broadcast, postings for all other terms are dropped.
        """
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        words = posexplode(
            array_append(split_words("text", SEPARATORS), END_TOKEN)
        ).alias("position", "word")
        postings = texts.select("doc_id", words).select(
            ascii_lower(col("word")).alias("term"), "doc_id", "position"
        )
        if query_terms is not None:
            end_token_df = docs.sparkSession.range(1).select(lit(END_TOKEN))
            query_terms = save_step(
                query_terms.select("term").union(end_token_df).distinct(), "terms"
            )
            if fits_broadcast(query_terms):
                postings = postings.join(
                    broadcast(query_terms),
                    postings.term.eqNullSafe(query_terms.term),
                    "semi",
                )
        return cls(save_step(postings, "postings"))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        return self.postings.filter(col("term") == END_TOKEN).selectExpr(
            "doc_id", "bigint(position) AS n_words"
        )

    def matches(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, given as rows with a unique ``phrase_id`` and its ``terms``.

        A phrase matches at ``start`` if each term ``i`` appears at ``start + i`` or up to ``slop`` words later, and
        at least one term is not displaced. Returns ``phrase_id``, ``doc_id``, ``start``, ``stop`` (exclusive) and
        ``slack`` (the maximum displacement of any term, 0 for an exact match). An empty phrase never matches.
        """
        term_counts = save_step(self.postings.groupBy("term").count(), "term-counts")
        terms = save_step(_rank_terms_by_rarity(phrases, term_counts), "phrase-terms")
        terms = terms.selectExpr("*", f"explode(sequence(0, {slop})) AS lateness")
        # Limit the candidate positions by intersecting the offset-aligned postings of each phrase's two rarest terms.
        rarest_terms = terms.filter("rarity <= 2")
        rare_postings = join_skewed_lookup(
            self.postings,
            _materialize_distinct(rarest_terms, "term"),
            ["term"],
            by="doc_id",
            how="semi",
            counts=term_counts,
        )
        seed_matches = join_skewed_lookup(
            rare_postings, rarest_terms, ["term"], by="doc_id", counts=term_counts
        )
        grouped_by_start = seed_matches.groupBy(
            "phrase_id", "doc_id", expr("position - offset - lateness AS start")
        )
        start_positions = grouped_by_start.agg(
            expr("min(rarity) = 1 AND max(rarity) = least(max(n_terms), 2) AS has_both")
        )
        candidates = save_step(
            start_positions.filter("has_both").drop("has_both"), "candidates"
        )

        candidate_postings = self.postings.join(
            _materialize_distinct(candidates, "doc_id"), "doc_id", "semi"
        )
        return (
            join_skewed_lookup(candidates, terms, ["phrase_id"], by="doc_id")
            .selectExpr("*", "start + offset + lateness AS position")
            .join(candidate_postings, ["doc_id", "position", "term"], "semi")
            .groupBy("phrase_id", "doc_id", "start", "n_terms", "offset")
            .agg(F.min("lateness").alias("lateness"))
            .groupBy("phrase_id", "doc_id", "start", "n_terms")
            .agg(
                expr("count(*) = n_terms AND min(lateness) = 0 AS occurs"),
                expr("start + max(offset + lateness) + 1 AS stop"),
                expr("max(lateness) AS slack"),
            )
            .filter("occurs")
            .select("phrase_id", "doc_id", "start", "stop", "slack")
        )


def _materialize_distinct(df: DataFrame, column: str) -> DataFrame:
    """Materialize the distinct values of ``column`` so that they can filter a scan when there are few of them."""
    return save_step(df.select(column).distinct(), "wanted")


def _rank_terms_by_rarity(phrases: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Rank each phrase's terms by ascending frequency, dropping phrases with a term that is not in the index."""
    terms = phrases.selectExpr(
        "phrase_id", "size(terms) AS n_terms", "posexplode(terms) AS (offset, term)"
    )
    ranked = join_skewed_lookup(
        terms, term_counts, ["term"], by="phrase_id"
    ).selectExpr(
        "* EXCEPT (count)",
        f"row_number() {over(['phrase_id'], ['count', 'offset'])} AS rarity",
        "count(*) OVER (PARTITION BY phrase_id) AS n_found",
    )
    return ranked.filter("n_found = n_terms").drop("n_found")
