"""File utilities that supplement Spark's readers and writers on any Hadoop file system."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cap the micro-batch size so that a stream interrupted during a backlog loses at most one batch of work.
BYTES_PER_BATCH = 1 << 30


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, reading each new file once."""
    return spark.readStream.load(
        path,
        "parquet",
        schema,
        recursiveFileLookup=True,
        **get_batch_size_option(files_per_batch),
    )


def get_batch_size_option(files_per_batch: int | None) -> dict[str, int]:
    """Return the option that limits micro-batch size by file count if given, otherwise by bytes."""
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )


class Folder:
    """A directory on the local file system, HDFS or an object store, depending on its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def uri(self) -> str:
        """Return the fully qualified URI, which is valid from any working directory."""
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self._fs.exists(self._to_path(self.path)):
            self._fs.mkdirs(self._to_path(self.path))

    def names_descending(self) -> Iterator[str]:
        """Yield entry names in descending order, or nothing if the directory does not exist."""
        escaped_path = re.sub(r"([\\*?\[\]{},])", r"\\\1", self.path)
        entries = self._fs.globStatus(self._to_path(f"{escaped_path}/*"))
        for index in reversed(range(len(entries or ()))):
            yield entries[index].getPath().getName()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists.

        If two writers race for the same name, only one succeeds on local disk, HDFS and any other file
        system with an atomic, non-overwriting rename. S3 does not provide this guarantee.
        """
        temp_path = self._to_path(f"{self.path}/_{name}-{uuid.uuid4().hex}")
        target_path = self._to_path(f"{self.path}/{name}")
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.getUri().getScheme() == "file":
            # Use a hard link because a local rename would overwrite an existing target.
            os.link(
                *(
                    self._fs.pathToFile(path).getPath()
                    for path in (temp_path, target_path)
                )
            )
            self._fs.delete(temp_path, False)
        elif not self._fs.rename(temp_path, target_path):
            raise (FileExistsError if self._fs.exists(target_path) else OSError)(
                f"could not write {self.path}/{name}"
            )

    def read_note(self, name: str) -> str:
        with closing(self._fs.open(self._to_path(f"{self.path}/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    @cached_property
    def _to_path(self) -> JavaClass:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _fs(self) -> JavaObject:
        return self._to_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
