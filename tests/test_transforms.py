from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from seriesmill.operators.transforms import (
    with_base_100,
    with_pct_change,
    resample,
    find_zero_base_series,
)
from seriesmill.sources.data_folder import DataFolder
from tests.helpers import collect_by_series, observations, collect_sorted_rows

SPARSE_SERIES = {
    1: {"2024-01-20": 2, "2024-01-15": 1, "2024-04-02": 4},
    2: {"2024-03-31": 5, "2024-11-05": 6},
}


def daily(spark, *series):
    values_by_series = {
        indicator_id: {
            f"2024-01-{k + 1:02}": value for k, value in enumerate(series_values)
        }
        for indicator_id, series_values in enumerate(series, 1)
    }
    return observations(spark, values_by_series)


def column(df, column_name, indicator_id=1):
    return [
        value
        for _, value in sorted(
            collect_by_series(df, value=column_name)[indicator_id].items()
        )
    ]


def test_resample_takes_latest_value_and_keeps_empty_periods(spark):
    df = observations(spark, SPARSE_SERIES)
    expected_monthly = {
        "2024-01-31": 2,
        "2024-02-29": None,
        "2024-03-31": None,
        "2024-04-30": 4,
    }
    expected_quarterly = {
        "2024-03-31": 5,
        "2024-06-30": None,
        "2024-09-30": None,
        "2024-12-31": 6,
    }
    assert collect_by_series(resample(df, "month"))[1] == expected_monthly
    assert collect_by_series(resample(df, "quarter"))[2] == expected_quarterly
    assert collect_by_series(resample(df, "year")) == {
        1: {"2024-12-31": 4},
        2: {"2024-12-31": 6},
    }


@pytest.mark.parametrize(
    "period, rule", [("month", "ME"), ("quarter", "QE"), ("year", "YE")]
)
def test_resample_matches_pandas(spark, awkward_dir, period, rule):
    df = DataFolder(spark, awkward_dir).observations()
    pandas_df = (
        df.toPandas()
        .astype({"date": "datetime64[ns]", "value": float})
        .set_index("date")
        .sort_index()
    )
    expected = (
        pandas_df.groupby("indicator_id")["value"].resample(rule).last().reset_index()
    )
    actual = (
        resample(df, period)
        .orderBy("indicator_id", "date")
        .toPandas()
        .astype(expected.dtypes)
    )
    pd.testing.assert_frame_equal(actual, expected)


def test_resample_rejects_unsupported_period(spark):
    with pytest.raises(ValueError, match="week"):
        resample(observations(spark, SPARSE_SERIES), "week")


def test_base_100_is_computed_per_series(spark):
    indexed_df = with_base_100(daily(spark, [1, 3, 0, 2], [-7, -7, -14]))
    assert column(indexed_df, "base_100_value", 1) == [100, 300, 0, 200]
    assert column(indexed_df, "base_100_value", 2) == [100, 100, 200]


def test_zero_base_raises_or_nulls_only_affected_series(spark):
    df = daily(spark, [0, 5], [2, 3])
    with pytest.raises(SparkRuntimeException, match="zero base"):
        with_base_100(df).collect()
    lenient_df = with_base_100(df, on_zero="null")
    assert column(lenient_df, "base_100_value", 1) == [None, None]
    assert column(lenient_df, "base_100_value", 2) == [100, 150]
    assert collect_sorted_rows(find_zero_base_series(df)) == [(1, date(2024, 1, 1))]


def test_pct_change_is_null_for_first_row_and_after_zero(spark):
    assert column(
        with_pct_change(daily(spark, [1, 3, 3, 0, 2])), "pct_change_value"
    ) == [None, 200, 0, -100, None]


def test_transforms_after_resampling(spark):
    monthly_df = resample(observations(spark, SPARSE_SERIES), "month")
    assert column(with_pct_change(monthly_df, fill=True), "pct_change_value") == [
        None,
        0,
        0,
        100,
    ]
    assert (
        column(with_pct_change(monthly_df, fill=False), "pct_change_value")
        == [None] * 4
    )
    assert column(with_base_100(monthly_df), "base_100_value") == [100, None, None, 200]


def test_compounded_pct_changes_match_base_100_index(spark):
    df = daily(spark, [3, 4.5, 2.25, 9, 1])
    growth = np.cumprod(
        [
            1 + (change or 0) / 100
            for change in column(with_pct_change(df), "pct_change_value")
        ]
    )
    np.testing.assert_allclose(
        100 * growth, column(with_base_100(df), "base_100_value")
    )


def test_transforms_support_custom_key_and_value_columns(spark):
    df = daily(spark, [2, 3], [5, 10]).selectExpr(
        "string(indicator_id) AS name", "date", "value AS `bid $`"
    )
    result_df = with_base_100(with_pct_change(df, ["name"], "bid $"), ["name"], "bid $")
    expected = [("1", 100, None), ("1", 150, 50), ("2", 100, None), ("2", 200, 100)]
    assert (
        collect_sorted_rows(result_df, "name", "base_100_value", "pct_change_value")
        == expected
    )
    assert collect_sorted_rows(
        resample(df, "year", ["name"], "bid $"), "name", "bid $"
    ) == [("1", 3), ("2", 10)]


def test_empty_input_keeps_all_output_columns(spark):
    result_df = with_pct_change(
        with_base_100(resample(observations(spark, {}), "month"))
    )
    assert result_df.isEmpty()
    assert {"base_100_value", "pct_change_value"} <= set(result_df.columns)
