"""Tests for validating staged rows against store constraints: reported violations and partitioning."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from seriesmill.operators import constraints
from seriesmill.schemas import INDICATORS, STAGED_OBSERVATIONS
from tests.helpers import (
    create_df,
    observations,
    collect_sorted_rows,
    override_spark_conf,
    make_staged_rows,
)


def find_violations(spark, staged_rows, stored_series):
    indicators_df = create_df(
        spark,
        [(key, "S", str(key), "FRED", "Percent") for key in stored_series],
        INDICATORS,
    )
    return constraints.find_staged_violations(
        create_df(spark, staged_rows, STAGED_OBSERVATIONS),
        indicators_df,
        observations(spark, stored_series),
    )


def test_small_series_are_not_split_and_partition_count_scales_with_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(constraints, "STAGED_ROWS_PER_TASK", 250)
    monkeypatch.setattr(constraints, "WHOLE_SERIES_ROWS", 50)
    days = [str(date(2000, 1, 1) + timedelta(offset)) for offset in range(4_000)]
    stored_series = {
        key: dict.fromkeys(days[:10] if key else days, 1.0) for key in range(800)
    }
    rows = [
        row
        for key, values in stored_series.items()
        for row in make_staged_rows(key, 0, key, values)
    ]
    violations = collect_sorted_rows(
        find_violations(spark, rows, stored_series),
        "indicator_id",
        spark_partition_id(),
    )

    partitions_by_series = defaultdict(set)
    for key, partition_id in violations:
        partitions_by_series[key].add(partition_id)
    assert len(violations) == len(rows)
    assert [
        key for key in partitions_by_series if len(partitions_by_series[key]) > 1
    ] == [0]
    assert max(Counter(partition_id for _, partition_id in violations).values()) < 500


@pytest.mark.parametrize("whole_series_rows", [0, 100])
def test_violations_match_for_split_and_unsplit_series(
    spark, monkeypatch, whole_series_rows
):
    monkeypatch.setattr(constraints, "WHOLE_SERIES_ROWS", whole_series_rows)
    values = {"2024-01-01T08:00": 1.0, "2024-01-01T20:00": 2.0, "2024-01-02": 3.0}
    morning_row, evening_row, valid_row = make_staged_rows(1, 0, 1, values)
    [out_of_range_row] = make_staged_rows(2, 1, 1, {"2024-01-02": 1e11}, run=2)
    null_id_rows = make_staged_rows(
        3, 0, None, {"2024-01-01": 1.0, "2024-01-01T01:00": 1.0}
    )
    [null_date_row] = make_staged_rows(4, 0, 1, {None: None})
    [unknown_id_row] = make_staged_rows(5, 0, 9, {"2024-01-01": 1.0})
    rows = [
        morning_row,
        evening_row,
        valid_row,
        out_of_range_row,
        *null_id_rows,
        null_date_row,
        unknown_id_row,
    ]
    expected_by_rule = {
        "null_id": null_id_rows,
        "null_date": [null_date_row],
        "null_value": [null_date_row],
        "value_range": [out_of_range_row],
        "unknown_id": [unknown_id_row],
        "repeated_key": [morning_row, evening_row],
        "stored_key": [morning_row, evening_row],
    }
    with override_spark_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        violations = collect_sorted_rows(
            find_violations(spark, rows * 2, {1: {"2024-01-01": 5}})
        )
    assert Counter(violations) == Counter(
        (*row, rule)
        for rule, invalid_rows in expected_by_rule.items()
        for row in invalid_rows
    )


def test_empty_input_has_no_violations(spark):
    assert collect_sorted_rows(find_violations(spark, [], {1: {"2024-01-01": 5}})) == []
