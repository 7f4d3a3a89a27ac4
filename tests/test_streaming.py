"""Streaming results must match the reference SQL after restarts and a micro-batch replay."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seriesmill.jobs.period_tables import MonthEndTable
from seriesmill.plans import streams, streams_sql
from seriesmill.plans.defaults import AS_OF
from seriesmill.schemas import PAYLOADS, SERIES_CONFIG, STAGED_OBSERVATIONS
from seriesmill.session import build_stateful_session
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.files import stream_parquet
from seriesmill.streaming.boards import LatestChangeBoard, start_month_end_stream
from seriesmill.streaming.ingest import ingest_payloads, upsert_rows
from seriesmill.streaming.monitors import FetchHealthMonitor, FreshnessLapseMonitor
from tests.helpers import (
    assert_same_table,
    timestamp_at,
    body,
    collect_by_series,
    run_sql,
    override_spark_conf,
    make_staged_rows,
    write_parquet,
)

SCHEMAS = {"payloads": PAYLOADS, "staged_observations": STAGED_OBSERVATIONS}


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def deliver(spark, data, tmp_path):
    """Return a function that streams a table's randomly ordered rows in three overlapping micro-batches."""
    input_dir = tmp_path / "inbox"
    checkpoint_dir = tmp_path / "progress"
    input_dir.mkdir()

    def run(table_name, start_query):
        def resume():
            start_query(
                stream_parquet(spark, str(input_dir), SCHEMAS[table_name]),
                str(checkpoint_dir),
            ).awaitTermination()

        arrow_table = pq.read_table(data.location(table_name))
        stride = arrow_table.num_rows // 3
        for k in range(3):
            pq.write_table(
                arrow_table.slice(k * stride, stride + 10), input_dir / f"{k}.parquet"
            )
            if k == 2:
                delete_checkpoint_commit(checkpoint_dir, 1)
            resume()
        return resume

    return run


def delete_checkpoint_commit(checkpoint_dir: Path, batch_id: int):
    """Simulate a crash after a batch is applied but before it is committed to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def assert_matches_sql(result_df, sql, data):
    expected = run_sql(sql, data.path)
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)


def test_payload_ingest(data, store, deliver):
    resume = deliver(
        "payloads",
        lambda df, checkpoint_dir: ingest_payloads(
            df, data.series_config(), store, checkpoint_dir
        ),
    )
    joined_df = store.read_observations(with_fetch=True).join(
        store.read_indicators(), "indicator_id"
    )
    assert_matches_sql(
        joined_df.withColumnRenamed("fetch_id", "payload_id"),
        streams_sql.INGESTED_VALUES,
        data,
    )
    n_rejected = sum(
        run_sql(streams_sql.FETCH_HEALTH, data.path)["n_rejected"].to_pylist()
    )
    assert store.rejected_payloads.read().count() == n_rejected

    versions = [table.version() for table in store.tables()]
    resume()
    assert [table.version() for table in store.tables()] == versions


def write_input_tables(data_dir, payloads, series):
    """Write payloads, given as (id, key, hours, records), and a config of the (key, name) pairs in ``series``."""
    payload_rows = [
        (payload_id, "FRED", key, hours and timestamp_at(hours), body(records))
        for payload_id, key, hours, records in payloads
    ]
    config_rows = [
        (pos, key, name, "FRED", "Percent", None)
        for pos, (key, name) in enumerate(series)
    ]
    write_parquet(data_dir / "payloads.parquet", payload_rows, PAYLOADS)
    write_parquet(data_dir / "series_config.parquet", config_rows, SERIES_CONFIG)
    return str(data_dir)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_task_size_stays_bounded_as_batch_grows(
    spark, store, tmp_path, monkeypatch, threshold
):
    monkeypatch.setattr("seriesmill.streaming.ingest.RECORDS_PER_TASK", 500)
    dates = [str(date(2024, 1, 1) + timedelta(offset)) for offset in range(300)]
    keys = [f"S{k}" for k in range(300 * spark.sparkContext.defaultParallelism)]
    regular_payloads = [
        (k, key, 1, [(date_text, str(k)) for date_text in dates[:5]])
        for k, key in enumerate(keys)
    ]
    hot_key_payloads = [
        (
            -k,
            "BUSY",
            1 + k % 7,
            [(date_text, str(k)) for date_text in dates[k : k + 40]],
        )
        for k in range(1, 101)
    ]
    data = DataFolder(
        spark,
        write_input_tables(
            tmp_path / "data",
            regular_payloads + hot_key_payloads,
            [(key, key) for key in (*keys, "BUSY")],
        ),
    )
    with override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        ingest_payloads(
            data.payload_stream(), data.series_config(), store, f"{tmp_path}/progress"
        ).awaitTermination()

    # Each sort task writes one file, so file row counts reflect task sizes.
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(store.observations.path).rglob("*.parquet")
    ]
    assert max(row_counts) < 1_000
    joined_df = store.read_observations(with_fetch=True).join(
        store.read_indicators(), "indicator_id"
    )
    assert_matches_sql(
        joined_df.withColumnRenamed("fetch_id", "payload_id"),
        streams_sql.INGESTED_VALUES,
        data,
    )


@pytest.mark.parametrize("payloads", [[], [(1, "A", 1, [])]])
def test_batch_without_records_loads_no_rows(spark, tmp_path, payloads):
    assert streams.stream_payload_ingest(
        spark, write_input_tables(tmp_path, payloads, [("A", "a")])
    ).isEmpty()


def test_row_upserts(data, deliver):
    store = data.scratch_store()
    deliver(
        "staged_observations",
        lambda df, checkpoint_dir: upsert_rows(df, store, checkpoint_dir),
    )
    assert_matches_sql(
        store.read_observations(with_fetch=True), streams_sql.STORE_WITH_FETCHES, data
    )
    store.settle()
    assert store.open_fetches.read().isEmpty()
    assert_matches_sql(store.observations.read(), streams_sql.STORE_WITH_FETCHES, data)


def test_row_upserts_are_idempotent(data, tmp_path):
    store, row_counts = data.scratch_store(), []
    for attempt in ("first", "second"):
        upsert_rows(
            data.staged_stream(), store, f"{tmp_path}/{attempt}"
        ).awaitTermination()
        row_counts.append(store.open_fetches.read().count())
    assert (
        row_counts
        == [
            store.open_fetches.read()
            .select("fetch_id", "indicator_id", "date")
            .distinct()
            .count()
        ]
        * 2
    )


def test_backlog_is_processed_in_multiple_batches(
    spark, data, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("seriesmill.sources.files.BYTES_PER_BATCH", 1_000)
    data.payloads().repartition(3).write.parquet(f"{tmp_path}/inbox")
    backlog_df = stream_parquet(spark, f"{tmp_path}/inbox", PAYLOADS)
    query = ingest_payloads(
        backlog_df, data.series_config(), store, f"{tmp_path}/progress"
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    joined_df = store.read_observations(with_fetch=True).join(
        store.read_indicators(), "indicator_id"
    )
    assert_matches_sql(
        joined_df.withColumnRenamed("fetch_id", "payload_id"),
        streams_sql.INGESTED_VALUES,
        data,
    )


def test_deduplication_state_stores_each_payload_once_in_rocksdb(spark, data, tmp_path):
    payloads_df = DataFolder(
        build_stateful_session(spark, 0), data.path
    ).payload_stream()
    monitor = FetchHealthMonitor(spark, f"{tmp_path}/health")
    query = monitor.follow(payloads_df, f"{tmp_path}/progress")
    query.awaitTermination()
    [state] = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert (
        state.numRowsTotal
        == monitor.read().selectExpr("sum(n_payloads + n_series)").first()[0]
    )
    assert any(name.startswith("rocksdb") for name in state.customMetrics)


def test_late_invalid_row_rolls_back_its_fetch(spark, data, tmp_path):
    store = data.scratch_store()

    def upsert_and_read_value(filename, rows):
        write_parquet(tmp_path / "inbox" / filename, rows, STAGED_OBSERVATIONS)
        stream_df = stream_parquet(spark, f"{tmp_path}/inbox", STAGED_OBSERVATIONS)
        upsert_rows(stream_df, store, f"{tmp_path}/progress").awaitTermination()
        return collect_by_series(store.read_observations())[55]["2024-01-30"]

    assert (
        upsert_and_read_value(
            "head.parquet", make_staged_rows(1, 0, 55, {"2024-01-30": 6.0})
        )
        == 6
    )
    assert (
        upsert_and_read_value(
            "tail.parquet", make_staged_rows(1, 0, 55, {None: 7.0}, first_pos=1)
        )
        == 5
    )


def test_fetch_health(spark, data, deliver, tmp_path):
    monitor = FetchHealthMonitor(spark, f"{tmp_path}/health")
    deliver("payloads", monitor.follow)
    assert_matches_sql(monitor.read(), streams_sql.FETCH_HEALTH, data)


def test_freshness_lapses(spark, data, deliver, tmp_path):
    monitor = FreshnessLapseMonitor(spark, f"{tmp_path}/lapses")
    as_of_filter = f"fetched_at <= TIMESTAMP_NTZ '{AS_OF}'"
    deliver(
        "payloads",
        lambda df, checkpoint_dir: monitor.follow(
            df.filter(as_of_filter), checkpoint_dir
        ),
    )
    assert_matches_sql(monitor.read(AS_OF), streams_sql.FRESHNESS_LAPSES, data)


def test_latest_change_board(spark, data, deliver, tmp_path):
    board = LatestChangeBoard(spark, f"{tmp_path}/board")
    deliver("staged_observations", board.follow)
    assert_matches_sql(board.read(), streams_sql.LATEST_CHANGES, data)


def test_month_ends(spark, data, deliver, tmp_path):
    month_end_table = MonthEndTable(spark, f"{tmp_path}/months")
    deliver(
        "staged_observations",
        lambda df, checkpoint_dir: start_month_end_stream(
            df, month_end_table, checkpoint_dir
        ),
    )
    assert_matches_sql(month_end_table.read(), streams_sql.MONTH_END_VALUES, data)
