"""Scalability tests for large, skewed inputs: balanced tasks, minimal shuffles and pruned scans."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from seriesmill.operators import components, quality, statistics
from seriesmill.operators.history import CHUNK_BITS, HistoryBatch
from seriesmill.operators.ordering import ChunkedWindow, get_latest_rows
from seriesmill.operators.payloads import get_latest_payloads
from seriesmill.operators.skew import SaltedJoin, has_key_skew
from seriesmill.operators.transforms import with_base_100, with_pct_change, resample
from seriesmill.plans import payloads, quality_sql, series, series_sql
from seriesmill.schemas import FETCH_ORDER, LONG, OBSERVATION_KEY, OBSERVATIONS, columns
from seriesmill.sources import buckets
from seriesmill.sources.data_folder import DataFolder
from tests.helpers import (
    assert_same_table,
    create_df,
    collect_sorted_rows,
    run_sql,
    override_spark_conf,
    write_parquet,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def create_skewed_df(spark, n_rows):
    return spark.range(n_rows).selectExpr("id", "IF(id % 3 = 0, 0, id % 1000) AS key")


def get_max_partition_share(df, partition_col):
    sizes = [
        row["count"]
        for row in df.withColumn("part", partition_col)
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_hot_key_and_matches_plain_join(spark):
    skewed_df = create_skewed_df(spark, 9_000)
    other_df = spark.range(1_800).selectExpr("id AS other", "int(id % 900) AS key")
    salted_join = SaltedJoin(skewed_df, ["key"], rows_per_lane=100)
    joined_df = salted_join.join(
        salted_join.deal(skewed_df, by=["id"]), salted_join.copy(other_df), "left"
    )
    assert collect_sorted_rows(joined_df, "id", "other") == collect_sorted_rows(
        skewed_df.join(other_df, "key", "left"), "id", "other"
    )
    assert get_max_partition_share(joined_df, spark_partition_id()) < 0.17


def test_key_skew_is_detected_only_for_large_groups(spark):
    assert has_key_skew(create_skewed_df(spark, 4_000_000), ["key"])
    assert not has_key_skew(create_skewed_df(spark, 12_000_000), ["id"])
    assert not has_key_skew(create_skewed_df(spark, 9_000), ["key"])
    assert not has_key_skew(create_skewed_df(spark, 0), ["key"])


def test_chunked_window_splits_hot_key_and_matches_plain_window(spark):
    df = create_skewed_df(spark, 9_000).selectExpr(
        "*", "IF(id % 4000 < 9, id, NULL) AS sparse"
    )

    def collect_window_results(window):
        numbered_df = window.row_number(window.arrange(df), "place")
        return collect_sorted_rows(
            window.lead(
                window.last_before(numbered_df, "sparse", "seen"), "id", "next"
            ).drop("_chunk", "key")
        )

    chunked_window = ChunkedWindow(["key"], ["id"])
    assert (
        get_max_partition_share(
            chunked_window.arrange(create_skewed_df(spark, 3_000_000)), col("_chunk")
        )
        < 0.2
    )
    assert collect_window_results(chunked_window) == collect_window_results(
        ChunkedWindow(["key"], ["id"], split=False)
    )


def test_forward_fill_spans_multiple_chunks(spark):
    n_rows = 5 << CHUNK_BITS
    records_df = spark.range(n_rows).selectExpr(
        "'S' AS series_key",
        "id AS pos",
        "'2024-01-01' AS date",
        "IF(id = 3, '7', '.') AS value",
    )
    assert collect_sorted_rows(
        HistoryBatch(records_df).filled().groupBy("value", "from_pos").count()
    ) == [(7, 3, n_rows - 3)]


def test_connected_components_handles_large_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_STEP", 1)
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1200)],
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    rng.shuffle(edges)
    with override_spark_conf(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"
    ):
        actual = dict(
            collect_sorted_rows(
                components.connected_components(
                    create_df(spark, edges, columns(a=LONG, b=LONG))
                )
            )
        )
    assert actual == dict.fromkeys(chain, 0) | dict.fromkeys(
        [2000, *range(1000, 1200)], 1000
    ) | {-1: -2, -2: -2}


def test_bucketed_store_is_not_shuffled_by_merges_or_transforms(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 8_000)
    store = DataFolder(spark, sample_dir).scratch_store()
    store.observations.stage_merge().publish()
    assert (
        count_shuffles(
            plan_of(with_base_100(resample(store.read_observations(), "month")))
        )
        == 0
    )
    assert "SelectedBucketsCount: 1 out of" in plan_of(
        with_pct_change(store.read_observations().filter("indicator_id = 1"))
    )

    store.observations.upsert(store.observations.read().limit(1))
    plan = plan_of(with_pct_change(store.read_observations()))
    assert count_shuffles(plan) == 1 and "Bucketed: true" in plan


def test_base_100_and_percentage_change_share_one_shuffle(spark, sample_dir, plan_of):
    assert (
        count_shuffles(
            plan_of(
                with_base_100(
                    with_pct_change(DataFolder(spark, sample_dir).observations())
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize("series_per_core", [200, 800])
def test_rolling_task_size_stays_bounded_as_series_count_grows(
    spark, tmp_path, plan_of, monkeypatch, series_per_core
):
    monkeypatch.setattr(statistics, "ROLLING_ROWS_PER_TASK", 1_000)
    rng = random.Random(7)
    rows = [
        (
            indicator_id,
            date(1969, 1, 1) + timedelta(offset),
            Decimal(rng.randint(-500, 500)) / 4,
        )
        for indicator_id in range(
            series_per_core * spark.sparkContext.defaultParallelism
        )
        for offset in rng.sample(range(1_000), 10)
    ]
    write_parquet(tmp_path / "observations.parquet", rows, OBSERVATIONS)
    rolling_df = series.rolling_statistics(spark, str(tmp_path))
    actual = rolling_df.withColumn("task", spark_partition_id()).toArrow()
    assert max(Counter(actual["task"].to_pylist()).values()) < 1_500
    assert_same_table(
        actual.drop_columns("task"),
        run_sql(series_sql.TRAILING_YEAR_STATISTICS, tmp_path),
    )
    assert count_shuffles(plan_of(rolling_df)) == 1


def test_rolling_statistics_are_empty_for_empty_input(spark):
    assert (
        collect_sorted_rows(
            statistics.compute_rolling_statistics(create_df(spark, [], OBSERVATIONS))
        )
        == []
    )


def test_partial_aggregation_runs_before_shuffle(spark, sample_dir, plan_of):
    assert "partial_max_by" in plan_of(series.resample_year_base_100(spark, sample_dir))
    staged_df = DataFolder(spark, sample_dir).staged_observations()
    assert "Partial" in plan_of(
        get_latest_rows(staged_df, OBSERVATION_KEY, FETCH_ORDER)
    )


def test_stale_bodies_are_dropped_before_any_shuffle(spark, plan_of):
    payloads_df = spark.range(-5_000, 5_000).selectExpr(
        "id AS payload_id",
        "'FRED' AS source",
        "IF(id = -4000, 'ended', string(pmod(id, 300))) AS series_key",
        "TIMESTAMP_NTZ '2025-01-01' AS fetched_at",
        "string(id) AS body",
    )
    latest_df = get_latest_payloads(payloads_df.union(payloads_df))
    assert (
        "BroadcastHashJoin LeftSemi" in plan_of(latest_df)
        and latest_df.columns == payloads_df.columns
    )
    assert collect_sorted_rows(latest_df, "payload_id", "body") == [
        (payload_id, str(payload_id)) for payload_id in (-4_000, *range(4_700, 5_000))
    ]


def test_freshness_query_prunes_body_column(spark, sample_dir, plan_of):
    assert "body" not in plan_of(payloads.payload_freshness(spark, sample_dir))


def test_duplicate_detection_handles_fingerprint_collisions(
    spark, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(quality, "_FINGERPRINT", "max(0)")
    observations_df = DataFolder(spark, awkward_dir).observations()
    negated_df = observations_df.filter("indicator_id = 89").selectExpr(
        "-99L AS indicator_id", "date", "-value AS value"
    )
    duplicates_df = quality.find_duplicate_series(observations_df.union(negated_df))
    assert_same_table(
        duplicates_df.toArrow(), run_sql(quality_sql.DUPLICATE_SERIES, awkward_dir)
    )
    assert "observations.parquet" not in plan_of(duplicates_df)
