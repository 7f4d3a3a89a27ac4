"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from seriesmill.sources.files import read_parquet

SCRATCH_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, below the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    root = spark.conf.get(SCRATCH_DIR_KEY, None) or _get_fallback_root(spark)
    app_id = spark.sparkContext.applicationId
    return f"{root.rstrip('/')}/seriesmill-{app_id}/{purpose}-{uuid.uuid4().hex}"


def _get_fallback_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SCRATCH_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesmill-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows once, write them to scratch space and read them back.

    This truncates lineage, pins non-deterministic results, and gives the optimizer accurate size
    statistics for choosing between broadcast and shuffle joins.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)
