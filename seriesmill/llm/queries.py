"""Queries that run each corpus operator on the full tables in a directory, using the settings in ``recipe``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, greatest

from seriesmill.llm import recipe
from seriesmill.llm.corpus import read_table
from seriesmill.llm.decontamination import measure_contamination
from seriesmill.llm.html_text import extract_text
from seriesmill.llm.importance import select_by_importance
from seriesmill.llm.languages import LanguageModel, identify_languages
from seriesmill.llm.mixing import sample_mixture
from seriesmill.llm.near_duplicates import find_near_duplicates
from seriesmill.llm.quality_rules import apply_quality_rules
from seriesmill.llm.repeats import deduplicate_substrings
from seriesmill.llm.surrogates import replace_personal_data
from seriesmill.llm.url_filter import BLOCK, apply_url_rules, classify_urls, mine_rules

HOLDOUT_CONDITION = "crc32(CAST(string(doc_id) AS binary)) % 4 <=> 2"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes. Returns per-document removal counts and a hash of the kept text."""
    return deduplicate_substrings(
        read_table(spark, data_dir, "documents"), width=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents into a corpus of the same size that matches the target weights."""
    return sample_mixture(
        recipe.with_domain(read_table(spark, data_dir, "documents")),
        recipe.MIXTURE,
        None,
        recipe.MAX_EPOCHS,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules for its language and source."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "array_join(failed, ',') AS failed_measures",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by similarity to those labelled good, and flag whether importance resampling keeps it."""
    scored = select_by_importance(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.withColumnRenamed("selected", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching items."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the configured rules, falling back to rules mined from labelled pages.

    Pages are joined to labels on the document id at the end of the URL path. A page is a bad example if it is
    labelled low-quality or toxic, or if a configured rule blocks it. Pages allowed by a configured rule are good
    examples unless their labels say otherwise.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels")
    doc_id_expr = r"try_cast(regexp_extract(path, r'/(\d+)(?:\.html|/)?$', 1) AS bigint) AS doc_id"
    rule_verdicts = apply_url_rules(pages.select("url"), recipe.URL_RULES).selectExpr(
        "url", "verdict", doc_id_expr
    )
    label_flags = labels.selectExpr(
        "doc_id", "greatest(int(quality) = 0, int(toxic) = 1) AS is_flagged"
    )
    examples = rule_verdicts.join(label_flags, "doc_id", "left")
    mined_rules = mine_rules(
        examples.select(
            "url", greatest(col("verdict") == BLOCK, "is_flagged").alias("is_bad")
        )
    )
    return classify_urls(pages, recipe.URL_RULES, mined_rules).withColumn(
        "mined_tokens", array_join("mined_tokens", " ")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"), percent=75)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, using a model trained with a quarter of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, LanguageModel.fit(docs.filter(f"NOT ({HOLDOUT_CONDITION})"))
    )
    mixture_expr = "array_join(transform(languages, l -> concat(l.lang, ':', round(l.share, 3))), ' ') AS mixture"
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", mixture_expr
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and flag whether the text changed."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "xxhash64(text) AS before"
    )
    pseudonymized = replace_personal_data(docs, recipe.get_surrogate_secret(spark))
    return pseudonymized.selectExpr(
        "doc_id", "text", "xxhash64(text) <> before AS changed"
    )
