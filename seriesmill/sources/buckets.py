"""Bucketed Parquet I/O, which lets Spark avoid shuffles and prune buckets when filtering by key.

Spark only reads bucketing metadata from the catalog, so each read or write registers an external table
over the directory and drops it immediately afterwards. Dropping the table leaves the data files intact.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesmill.functions.texts import string_literal

BYTES_PER_BUCKET = 64 << 20
MIN_BUCKETS = 16
# Spark's default limit is 100,000 buckets.
MAX_BUCKETS = 65_536


def bucket_count(size_bytes: int) -> int | None:
    """Return a power-of-two bucket count for a table of this size, or None if it is too small to benefit."""
    target_buckets = min(size_bytes / BYTES_PER_BUCKET, MAX_BUCKETS)
    return (
        2 ** math.floor(math.log2(target_buckets))
        if target_buckets >= MIN_BUCKETS
        else None
    )


def write_bucketed(
    rows: DataFrame, path: str, count: int, by: Sequence[str], order: Sequence[str]
) -> None:
    """Write one file per bucket, assuming ``rows`` is already hash-partitioned on ``by`` into ``count`` partitions."""
    with _temporary_table_name(rows.sparkSession) as table_name:
        rows.write.bucketBy(count, *by).sortBy(*order).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, count: int, by: Sequence[str]
) -> DataFrame:
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(by)}) INTO {count} BUCKETS LOCATION {string_literal(path)}"""
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"seriesmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
