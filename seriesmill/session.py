"""Spark session configuration for the CLI and session utilities for jobs."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only: job results do not depend on these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Series data compresses about 10x, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # A single load or micro-batch exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Collecting series into arrays would otherwise fall back to sort-based aggregation after 128 series per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_STATE_PARTITION = 128 << 20
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("seriesmill").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def choose_shuffle_partitions(
    spark: SparkSession, target_partitions: float = math.inf
) -> int:
    """Choose a partition count for a stage that Spark cannot size automatically.

    Cap ``target_partitions`` at ``spark.sql.shuffle.partitions``, but always use at least one partition per core.
    """
    configured_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    return max(
        int(min(target_partitions, configured_partitions)),
        spark.sparkContext.defaultParallelism,
    )


def build_stateful_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Create a stateful streaming session with off-heap RocksDB state and a partition count based on input size."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER)
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"
    )
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        choose_shuffle_partitions(
            spark, input_bytes / _INPUT_BYTES_PER_STATE_PARTITION
        ),
    )
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have completed."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
