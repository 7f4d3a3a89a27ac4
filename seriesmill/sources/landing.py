"""Landing zone for raw, unparsed API responses.

Responses are stored in Parquet files partitioned by source, because one file per response would
create billions of small files. Use ``read_json_files`` to import standalone JSON files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from seriesmill.schemas import FAILED_CALLS, PAYLOADS, require_columns
from seriesmill.sources.files import (
    Folder,
    get_batch_size_option,
    read_parquet,
    stream_parquet,
)
from seriesmill.sources.table import KeyedTable

_JSON_FILES = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}


@dataclass(frozen=True)
class LandingZone:
    """API call history, made up of the payloads and failed calls stored under ``path``.

    Pass ``earlier_payloads`` and ``earlier_failures`` to include calls recorded elsewhere.
    """

    spark: SparkSession
    path: str
    earlier_payloads: DataFrame | None = None
    earlier_failures: DataFrame | None = None

    def payloads(self) -> DataFrame:
        payloads_df = open_landing(self.spark, self.path)
        return (
            payloads_df
            if self.earlier_payloads is None
            else payloads_df.unionByName(self.earlier_payloads)
        )

    def failed_calls(self) -> DataFrame:
        failed_calls_df = self._failures.scan(self._failures.locations())
        return (
            failed_calls_df
            if self.earlier_failures is None
            else failed_calls_df.unionByName(self.earlier_failures)
        )

    def record_failures(self, failed_calls_df: DataFrame) -> None:
        self._failures.upsert(failed_calls_df)

    @property
    def _failures(self) -> KeyedTable:
        # Spark ignores underscore-prefixed directories, so payload reads skip this table.
        return KeyedTable(
            self.spark, f"{self.path}/_failed_calls", FAILED_CALLS, key=["call_id"]
        )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read all payloads from a landing directory or a single Parquet file."""
    return read_parquet(spark, path, PAYLOADS).select(*PAYLOADS.names)


def open_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read all payloads from a landing directory, creating it if it does not exist."""
    Folder(spark, path).create()
    return read_payloads(spark, path)


def append_new_payloads(payloads_df: DataFrame, path: str) -> None:
    """Append the payloads that are not already in the landing directory.

    Payloads are deduplicated by ID only, so a fetch never overwrites another, and retrying an
    interrupted write appends only the missing payloads.
    """
    require_columns(payloads_df, PAYLOADS.names)
    existing_df = open_landing(payloads_df.sparkSession, path)
    deduplicated_df = payloads_df.select(*PAYLOADS.names).dropDuplicates(["payload_id"])
    # The source column keeps the original value, so the partition value only needs to be path-safe.
    partition_col = expr(
        r"IF(source RLIKE r'\A[A-Z_]{1,64}\z', source, 'other-' || md5(source))"
    )
    (
        deduplicated_df.join(existing_df, "payload_id", "left_anti")
        .withColumn("provider", partition_col)
        .write.mode("append")
        .partitionBy("provider")
        .parquet(path)
    )


def stream_payloads(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream payloads from a landing directory."""
    return stream_parquet(spark, path, PAYLOADS, files_per_batch)


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read payloads from JSON files laid out as ``<path>/<source>/<series_key>[@<suffix>].json``.

    The source is the uppercased directory name, and the fetch time is the file's modification time.
    The ID hashes the source, series key, fetch time and body, so a refetched file is a new payload.
    """
    return _files_to_payloads(spark.read.load(path, "binaryFile", **_JSON_FILES))


def stream_json_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_json_files``. Each path is read once, so every fetch needs a unique suffix."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _files_to_payloads(
        spark.readStream.load(
            path,
            "binaryFile",
            schema,
            **_JSON_FILES,
            **get_batch_size_option(files_per_batch),
        )
    )


def _files_to_payloads(files_df: DataFrame) -> DataFrame:
    path_pattern = r"r'([^/]+)/([^/@]+)(?:@[^/]*)?\.json\z'"
    payloads_df = files_df.selectExpr(
        f"upper(regexp_extract(path, {path_pattern}, 1)) AS source",
        f"regexp_extract(path, {path_pattern}, 2) AS series_key",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL '0.000001' SECOND AS fetched_at",
        "string(content) AS body",
    )
    return payloads_df.selectExpr("xxhash64(*) AS payload_id", "*")
