"""Shared helpers for corpus operators, including document deduplication and word tokenization."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    octet_length,
    split,
    translate,
    when,
)

from seriesmill.operators.ordering import get_latest_rows
from seriesmill.sources.scratch import materialize

WHITESPACE = r"\x20\x09-\x0D"

# Maximum number of rows that ``prefilter_by_ids`` broadcasts, each holding one 64-bit bitmap word.
BITMAP_WORDS = 1 << 21

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def save_step(rows: DataFrame, step_name: str) -> DataFrame:
    """Materialize the rows in shared scratch space with Spark's shuffle file cleanup enabled.

    Without cleanup, shuffle files from every step of an operator would accumulate until garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, step_name)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with all columns, for operators that refer to documents by id.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Detecting duplicates reads only the id column, and only the duplicate rows are shuffled.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    duplicate_rows = docs.join(duplicate_ids, "doc_id", "semi").selectExpr(
        "doc_id", "struct(*) AS row"
    )
    deduplicated = get_latest_rows(
        duplicate_rows, ["doc_id"], ["row.text", "to_json(row)"]
    ).select("row.*")
    columns = [f"`{name.replace('`', '``')}`" for name in docs.columns]
    return (
        docs.join(duplicate_ids, "doc_id", "anti")
        .unionByName(deduplicated)
        .select(columns)
    )


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return all rows whose ``doc_id`` is in ``ids``, possibly with a few false positives.

    A fixed-size broadcast bitmap acts as a Bloom filter to prune the wide side of a join.
    """
    word_index = f"pmod(hash(doc_id), {BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(xxhash64(doc_id) & 63))"
    bitmap = ids.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"{word_index} = _word AND _bits & {bit_mask} <> 0"),
        "semi",
    )


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty byte strings."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def split_words(column: str, separators: str = WHITESPACE) -> Column:
    """Split text into non-empty words on ``separators``, the body of a regex character class. Null yields an empty array."""
    return array_remove(
        split(coalesce(col(column).cast("string"), lit("")), f"[{separators}]+"), ""
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is only safe to use on pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
