"""Tests for the published contents of snapshot, period and quarantine tables."""

import pytest

from seriesmill.jobs import quarantine
from seriesmill.jobs.housekeeping import compact_log, prune_landing
from seriesmill.jobs.period_tables import publish_period_tables
from seriesmill.operators.transforms import resample
from seriesmill.plans import staging_sql
from seriesmill.schemas import STAGED_OBSERVATIONS
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.store import open_rejected_payloads_table
from seriesmill.sources.table import Draft, read_table
from tests.helpers import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    make_staged_rows,
)

D1, D2 = "2024-01-01", "2024-01-02"


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def fold(spark, data, tmp_path):
    def run_compaction(rows):
        snapshot_df = compact_log(
            create_df(spark, rows, STAGED_OBSERVATIONS),
            data.indicators(),
            str(tmp_path),
        )
        return collect_sorted_rows(snapshot_df, "value", "fetch_id", "n_versions")

    return run_compaction


def test_incremental_compaction_matches_full_compaction(data, tmp_path):
    log_df = data.staged_observations()
    for batch_filter in ("batch_seq = 2", "batch_seq <> 1", "true", "true"):
        snapshot_df = compact_log(
            log_df.filter(batch_filter), data.indicators(), str(tmp_path)
        )
    assert_same_table(
        snapshot_df.drop("fetched_at", "pos").toArrow(),
        run_sql(staging_sql.LOG_SNAPSHOT, data.path),
    )


def test_new_batch_compacts_incrementally_unless_it_invalidates_compacted_fetch(fold):
    assert fold(make_staged_rows(1, 9, 1, {D1: 2.0})) == [(2, 1, 1)]
    assert fold(make_staged_rows(2, 0, 1, {D1: 1.0, D2: 1.0}, run=2)) == [
        (1, 2, 1),
        (2, 1, 2),
    ]
    with pytest.raises(ValueError, match="whole log"):
        fold(make_staged_rows(1, 9, 1, {D2: None}, run=3, first_pos=1))


def test_fetch_added_to_compacted_batch_is_merged(fold):
    first_fetch = make_staged_rows(1, 0, 1, {D1: 1.0})
    fold(first_fetch)
    assert fold(first_fetch + make_staged_rows(2, 0, 1, {D2: 2.0})) == [
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_compaction_interrupted_before_publish_loses_no_data(
    spark, fold, tmp_path, monkeypatch
):
    def interrupt_publish(_):
        raise InterruptedError

    first_batch = make_staged_rows(1, 0, 1, {D1: 1.0})
    second_batch = make_staged_rows(2, 9, 1, {D1: 2.0}, run=2)
    fold(first_batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", interrupt_publish)
        fold(second_batch)
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path)), "value", "n_versions"
    ) == [(1, 1)]
    assert fold(second_batch) == [(2, 2, 2)]


def test_period_tables_are_independently_readable(spark, data, tmp_path):
    publish_period_tables(data.observations(), str(tmp_path))
    for period in ("month", "quarter", "year"):
        assert collect_sorted_rows(
            read_table(spark, f"{tmp_path}/{period}")
        ) == collect_sorted_rows(resample(data.observations(), period))


def test_rejected_payloads_are_stored_once_with_bodies(spark, data, tmp_path):
    for _ in range(2):
        validation_df = quarantine.validate_payloads(data.payloads(), str(tmp_path))
    reasons_df = validation_df.filter("NOT accepted").select("payload_id", "reason")
    expected_df = data.payloads().distinct().join(reasons_df, "payload_id")
    assert collect_sorted_rows(
        open_rejected_payloads_table(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(expected_df)


def test_staged_rows_are_accepted_or_quarantined_per_fetch(spark, data, tmp_path):
    validation_df = quarantine.quarantine_invalid_fetches(
        data.staged_observations(), data.indicators(), str(tmp_path)
    )
    is_accepted = dict(collect_sorted_rows(validation_df, "fetch_id", "accepted"))
    staged_rows = collect_sorted_rows(data.staged_observations(), "fetch_id", "pos")
    for table_name, expect_accepted in (("accepted", True), ("quarantined", False)):
        written_rows = collect_sorted_rows(
            read_table(spark, f"{tmp_path}/{table_name}"), "fetch_id", "pos"
        )
        assert written_rows and written_rows == [
            row for row in staged_rows if is_accepted[row[0]] == expect_accepted
        ]


def test_load_history_is_idempotent(spark, data, tmp_path):
    def load_and_read_tables():
        quarantine.load_history(data.history_records(), str(tmp_path))
        return [
            collect_sorted_rows(read_table(spark, f"{tmp_path}/{name}"))
            for name in ("daily", "rejected_series")
        ]

    daily, rejected = load_and_read_tables()
    assert {reason for _, reason in rejected} == {"bad_date", "bad_value"}
    assert {row[0] for row in daily}.isdisjoint(key for key, _ in rejected)
    assert load_and_read_tables() == [daily, rejected]


def test_pruning_preserves_retained_payloads_and_is_idempotent(spark, data, tmp_path):
    prune_landing(data.payloads(), str(tmp_path))
    pruned_df = read_table(spark, str(tmp_path))
    assert set(collect_sorted_rows(pruned_df)) < set(
        collect_sorted_rows(data.payloads())
    )
    assert set(
        collect_sorted_rows(
            prune_landing(pruned_df, str(tmp_path)), "n_removed", "removed_bytes"
        )
    ) == {(0, 0)}
