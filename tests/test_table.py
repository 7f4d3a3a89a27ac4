from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from seriesmill.schemas import LONG, STRING, columns
from seriesmill.sources.files import Folder
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.table import (
    ConcurrentWriteError,
    KeyedTable,
    Table,
    publish_tables,
    read_table,
)
from tests.helpers import create_df, collect_sorted_rows, write_parquet

SCHEMA = columns(key=LONG, age=LONG, text=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA, key=["key"], order=["age"]
    )


def test_reading_missing_table_raises(keyed):
    with pytest.raises(FileNotFoundError):
        keyed.read()


def test_create_preserves_existing_rows(keyed, rows):
    keyed.create()
    assert keyed.read().isEmpty() and keyed.read().columns == SCHEMA.names
    keyed.upsert(rows((1, 1, "a")))
    keyed.create()
    assert collect_sorted_rows(keyed.read()) == [(1, 1, "a")]


def test_readers_have_snapshot_isolation(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows((1, 1, "old")))
    snapshot_df = table.read()
    old_locations = table.locations()
    staged_write = table.draft().write(rows((1, 2, "new")))
    assert collect_sorted_rows(table.read(), "text") == [("old",)]
    assert table.unused_folders() == []
    staged_write.publish()
    assert collect_sorted_rows(table.read(), "text") == [("new",)]
    assert collect_sorted_rows(snapshot_df, "text") == [("old",)]
    assert table.unused_folders() == old_locations


def test_publish_fails_after_concurrent_write(keyed, rows):
    stale_write = keyed.stage_merge(rows((1, 1, "slow")))
    keyed.upsert(rows((2, 1, "quick")))
    with pytest.raises(ConcurrentWriteError):
        stale_write.publish()
    assert collect_sorted_rows(keyed.read(), "text") == [("quick",)]


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("1", "first")
    with pytest.raises(FileExistsError):
        folder.write_note("1", "second")
    assert folder.read_note("1") == "first"


def test_no_tables_are_published_if_any_write_fails(spark, tmp_path, rows):
    valid_df = rows((1, 1, "a"))
    with pytest.raises(SparkRuntimeException):
        publish_tables(
            str(tmp_path),
            good=valid_df,
            bad=spark.range(2).selectExpr("IF(id = 0, 1, raise_error('no')) AS n"),
        )
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/good")


def test_upsert_keeps_highest_order_value_and_breaks_ties_by_latest_write(keyed, rows):
    keyed.upsert(
        rows((1, 5, "kept"), (2, 5, "tied"), (3, None, "unstamped"), (4, 1, "alone"))
    )
    keyed.upsert(rows((1, 4, "late"), (2, 5, "later"), (3, 0, "stamped")))
    expected = [(1, 5, "kept"), (2, 5, "later"), (3, 0, "stamped"), (4, 1, "alone")]
    assert collect_sorted_rows(keyed.read()) == expected
    keyed.compact()
    assert len(keyed.locations()) == 1 and collect_sorted_rows(keyed.read()) == expected


@pytest.mark.parametrize("n_rows, keeps_base", [(2, False), (50_000, True)])
def test_auto_compaction_merges_parts_without_rewriting_much_larger_base(
    keyed, rows, monkeypatch, n_rows, keeps_base
):
    monkeypatch.setattr("seriesmill.sources.table.MAX_PARTS", 2)
    keyed.upsert(
        keyed.spark.range(n_rows).selectExpr(
            "id AS key", "3 AS age", "md5(string(id)) AS text"
        )
    )
    [base_location] = keyed.locations()
    for age in (4, 2, 1, 0, 2):
        keyed.upsert(rows((age % 2, age, "x")))
        assert len(keyed.locations()) <= 3
    assert (keyed.locations()[0] == base_location) == keeps_base
    assert collect_sorted_rows(keyed.read().filter("key < 2"), "key", "age") == [
        (0, 4),
        (1, 3),
    ]
    assert keyed.read().count() == n_rows


def test_rebucketing_growing_table_preserves_rows(
    spark, tmp_path, keyed, rows, monkeypatch
):
    initial_rows = [(key, 5, f"text {key}") for key in range(200)]
    keyed.create(adopt=write_parquet(tmp_path / "given.parquet", initial_rows, SCHEMA))
    for age, n_buckets in enumerate([None, 4, 4, 8], 6):
        monkeypatch.setattr(
            "seriesmill.sources.table.bucket_count",
            lambda _, n_buckets=n_buckets: n_buckets,
        )
        keyed.upsert(rows((0, age, "newer"), (1, 4, "older"), (-1, age, "added")))
        expected = [(-1, age, "added"), (0, age, "newer"), *initial_rows[1:]]
        assert collect_sorted_rows(keyed.read()) == expected
        keyed.compact()
        assert collect_sorted_rows(keyed.read()) == expected
        assert collect_sorted_rows(keyed.read().filter("key IN (0, 7)")) == [
            expected[1],
            expected[8],
        ]
        assert len(keyed.read().inputFiles()) == (n_buckets or 1)
    assert spark.catalog.listTables() == []


def mock_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_scratch_path_uses_shared_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(spark, "work").startswith(
        "hdfs:///shared/seriesmill-app-1/work-"
    )
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")


def test_cluster_scratch_path_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "work")
