"""Versioned Parquet tables with atomic commits, which plain Parquet directories do not support.

Each write goes to a new directory and is published by a small numbered manifest that lists the
directories in that table version::

    observations/
        _published/0000000001          lists 0000000001-3f2a...
        _published/0000000002          lists 0000000001-3f2a... and 0000000002-9c41...
        0000000001-3f2a.../*.parquet   base data
        0000000002-9c41.../*.parquet   delta: the rows from one later upsert

Files are never modified or deleted, so readers get snapshot isolation and an interrupted write
leaves only an orphaned directory. Each table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.skew import estimate_size_in_bytes
from seriesmill.schemas import require_columns
from seriesmill.session import run_concurrently
from seriesmill.sources.buckets import bucket_count, read_bucketed, write_bucketed
from seriesmill.sources.files import Folder

# Each delta adds read overhead, so deltas are compacted once there are this many.
MAX_PARTS = 32
# A full rewrite is only worthwhile when new data exceeds this fraction of the base size.
REWRITE_SHARE = 0.1


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version while this one was being written."""


@dataclass(frozen=True)
class Draft:
    """A staged table version: the directories in ``keeps`` plus a new one. Invisible to readers until published."""

    table: "Table"
    version: int
    keeps: Sequence[str]
    path: str

    def write(self, df: DataFrame) -> "Draft":
        self.table.conform(df).write.parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """Read the staged rows so they can be validated before publishing."""
        return self.table.scan([self.path])

    def publish(self) -> None:
        self.table.publish(self.version, [*self.keeps, self.path])


class Table:
    """A table that supports overwrite and append. If ``schema`` is omitted, it is inferred from the files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._notes = Folder(spark, f"{self.path}/_published")

    def version(self) -> int:
        """Return the latest published version number, or 0 if the table does not exist."""
        return next(
            (int(name) for name in self._notes.names_descending() if name.isdigit()), 0
        )

    def exists(self) -> bool:
        return self.version() > 0

    def locations(self) -> list[str]:
        """Return the current version's data paths: the base, then the deltas from oldest to newest."""
        version = self.version()
        entries = (
            self._notes.read_note(f"{version:010d}").splitlines() if version else []
        )
        # Manifests list external data by URI and managed directories by relative path, so the table can be moved.
        return [entry if ":" in entry else f"{self.path}/{entry}" for entry in entries]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later commits."""
        return self.scan(self._existing_locations())

    def create(self, adopt: str | None = None) -> None:
        """Create the table if it does not exist, either empty or backed by the Parquet data at ``adopt``.

        External data is not copied or modified, and must stay in place until the table is rewritten.
        """
        if not self.exists():
            self.publish(1, [Folder(self.spark, adopt).uri()] if adopt else [])

    def replace(self, df: DataFrame) -> None:
        self.draft().write(df).publish()

    def stage_append(self, df: DataFrame) -> Draft:
        """Stage the rows as a new delta without merging them."""
        return self.draft(keep=slice(None)).write(df)

    def draft(self, keep: slice = slice(0)) -> Draft:
        """Create a draft of the next version that retains the ``keep`` slice of the current ``locations``."""
        version = self.version() + 1
        return Draft(
            self,
            version,
            self.locations()[keep],
            f"{self.path}/{version:010d}-{uuid.uuid4().hex}",
        )

    def publish(self, version: int, locations: Sequence[str]) -> None:
        """Commit ``locations`` as ``version``. Raises ``ConcurrentWriteError`` if that version already exists."""
        entries = [location.removeprefix(f"{self.path}/") for location in locations]
        try:
            self._notes.write_note(f"{version:010d}", "\n".join(entries))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed during the write; run the job again"
            ) from error

    def unused_folders(self) -> list[str]:
        """List directories from superseded or abandoned writes for a retention policy to remove."""
        names = Folder(self.spark, self.path).names_descending()
        # Skip directories numbered above the current version, as they may be in-progress drafts.
        version = self.version()
        data_dirs = {
            f"{self.path}/{name}"
            for name in names
            if name[:10].isdigit() and int(name[:10]) <= version
        }
        return sorted(data_dirs - set(self.locations()))

    def scan(self, locations: Sequence[str]) -> DataFrame:
        """Read the rows at ``locations`` without merging or deduplicating them."""
        if self.schema is None:
            return self.spark.read.parquet(*locations)
        if locations:
            return self.spark.read.schema(self.schema).parquet(*locations)
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. Raises if any column is missing."""
        if self.schema is None:
            return df
        require_columns(df, self.schema.names)
        return df.to(self.schema)

    def _existing_locations(self) -> list[str]:
        locations = self.locations()
        if not locations and not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return locations


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key`` that supports upserts but not deletes.

    On a key conflict, the row with the greatest ``order`` values wins and ties go to the latest write,
    so upserts are idempotent. Incoming rows must be unique by key.

    Large tables are bucketed, so merges shuffle only the incoming rows, per-group operations need no
    shuffle, and reads of a few groups benefit from bucket pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
        cluster_by: Sequence[str] | None = None,
    ):
        """``cluster_by`` co-locates each group in one file. It must be a prefix of ``key`` with bounded group sizes."""
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.order = list(order)
        self.cluster_by = list(cluster_by or key)

    def read(self) -> DataFrame:
        """Read the current rows. Filters on key columns are pushed down even when deltas are merged."""
        return self.read_with()

    def read_with(self, *incoming_dfs: DataFrame) -> DataFrame:
        """Return the result of upserting ``incoming_dfs`` without writing to the table."""
        locations = self._existing_locations()
        if len(locations) <= 1 and not incoming_dfs:
            return self._layer(locations[0]) if locations else self.scan([])
        return self._merged(
            locations,
            incoming_dfs,
            _parse_bucket_count(locations[0]) if locations else None,
        )

    def beside(self, df: DataFrame) -> DataFrame:
        """Union ``df``, flagged ``is_new``, with the base and all deltas, partitioned by ``cluster_by``."""
        locations = self._existing_locations()
        unioned_df = self._stacked(
            locations, [df], _parse_bucket_count(locations[0]) if locations else None
        )
        return unioned_df.selectExpr(
            "*", f"_layer = {len(locations)} AS is_new"
        ).withColumnRenamed("_layer", "layer")

    def upsert(self, df: DataFrame) -> None:
        self.stage_upsert(df).publish()

    def stage_upsert(self, df: DataFrame, incoming_bytes: int = 0) -> Draft:
        """Stage the rows as a delta to be merged on read.

        The table is rewritten instead if ``incoming_bytes`` exceeds the rewrite threshold. At ``MAX_PARTS``,
        deltas are compacted into one, or into the base if their total size exceeds that threshold.
        """
        locations = self.locations()
        needs_compaction = len(locations) > MAX_PARTS
        delta_bytes = incoming_bytes + (
            self._size(locations[1:]) if needs_compaction else 0
        )
        if delta_bytes and delta_bytes > REWRITE_SHARE * self._size(locations[:1]):
            return self.stage_merge(df, incoming_bytes=incoming_bytes)
        if needs_compaction:
            return self.draft(keep=slice(1)).write(
                self._merged(self.locations()[1:], [df])
            )
        return self.stage_append(df)

    def stage_merge(self, *incoming_dfs: DataFrame, incoming_bytes: int = 0) -> Draft:
        """Stage a full rewrite of the merged table so that readers can scan it without merging."""
        draft, locations = self.draft(), self.locations()
        n_buckets = bucket_count(self._size(locations) + incoming_bytes)
        merged_df = self._merged(locations, incoming_dfs, n_buckets)
        if not n_buckets:
            return draft.write(merged_df)
        draft = replace(draft, path=f"{draft.path}-{n_buckets}-buckets")
        write_bucketed(
            merged_df,
            Folder(self.spark, draft.path).uri(),
            n_buckets,
            self.cluster_by,
            self.key,
        )
        return draft

    def compact(self) -> None:
        """Merge the deltas into the base without changing the table's contents."""
        if len(self.locations()) > 1:
            self.stage_merge().publish()

    def _size(self, locations: Sequence[str]) -> int:
        return estimate_size_in_bytes(self.scan(locations)) if locations else 0

    def _layer(self, location: str) -> DataFrame:
        if n_buckets := _parse_bucket_count(location):
            return read_bucketed(
                self.spark,
                Folder(self.spark, location).uri(),
                self.schema,
                n_buckets,
                self.cluster_by,
            )
        return self.scan([location])

    def _merged(
        self,
        locations: Sequence[str],
        incoming_dfs: Sequence[DataFrame],
        n_buckets: int | None = None,
    ) -> DataFrame:
        """Return the latest row per key, partitioned by ``cluster_by`` and sorted by key within partitions."""
        unioned_df = self._stacked(locations, incoming_dfs, n_buckets)
        if len(locations) + len(incoming_dfs) == 1:
            return unioned_df.drop("_layer").sortWithinPartitions(*self.key)
        return get_latest_rows(unioned_df, self.key, [*self.order, "_layer"]).drop(
            "_layer"
        )

    def _stacked(
        self,
        locations: Sequence[str],
        incoming_dfs: Sequence[DataFrame],
        n_buckets: int | None,
    ) -> DataFrame:
        layer_dfs = [*map(self._layer, locations), *map(self.conform, incoming_dfs)]
        partitioning = [n_buckets, *self.cluster_by] if n_buckets else self.cluster_by
        first_df, *later_dfs = [
            df.selectExpr("*", f"{layer_index} AS _layer")
            for layer_index, df in enumerate(layer_dfs)
        ]
        if (
            later_dfs
            and locations
            and n_buckets
            and n_buckets == _parse_bucket_count(locations[0])
        ):
            # A union of co-partitioned inputs preserves their partitioning once toDF strips the table qualifiers.
            return first_df.union(
                reduce(DataFrame.union, later_dfs).repartition(*partitioning)
            ).toDF(*first_df.columns)
        return reduce(DataFrame.union, later_dfs, first_df).repartition(*partitioning)


def _parse_bucket_count(location: str) -> int | None:
    match = re.search(r"-[0-9a-f]{32}-([0-9]+)-buckets\Z", location)
    return int(match[1]) if match else None


def stage_and_publish(spark: SparkSession, *stage_fns: Callable[[], Draft]) -> None:
    """Write drafts concurrently, then publish them in the given order once all writes succeed."""
    for draft in run_concurrently(spark, *stage_fns):
        draft.publish()


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def publish_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish each DataFrame to ``<output_dir>/<name>`` once all are written, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    drafts = {
        name: Table(spark, f"{output_dir}/{name}", df.schema).draft()
        for name, df in tables.items()
    }
    stage_and_publish(
        spark, *[partial(drafts[name].write, df) for name, df in tables.items()]
    )
    return {name: draft.read() for name, draft in drafts.items()}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by ``publish_table`` or ``publish_tables``."""
    return Table(spark, path).read()
