"""Helpers for building small test inputs and comparing results."""

import json
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from seriesmill import schemas

BASE_TIME = datetime(2025, 6, 1)


def day(date_str):
    return date.fromisoformat(date_str)


def timestamp_at(hours):
    return BASE_TIME + timedelta(hours=hours)


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def collect_sorted_rows(df, *columns):
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def observations(spark, series):
    """Create an observations DataFrame from ``{indicator_id: {'2024-01-31': 1.5}}``."""
    rows = [
        (indicator_id, day(date_str), Decimal(str(value)))
        for indicator_id, values in series.items()
        for date_str, value in values.items()
    ]
    return create_df(spark, rows, schemas.OBSERVATIONS)


def collect_by_series(df, key_column="indicator_id", value="value"):
    """Collect a DataFrame as ``{indicator_id: {'2024-01-31': 1.5}}``."""
    series = {}
    for series_key, obs_date, obs_value in df.select(
        key_column, "date", value
    ).collect():
        assert str(obs_date) not in series.setdefault(
            series_key, {}
        ), "a series has a day twice"
        series[series_key][str(obs_date)] = (
            None if obs_value is None else round(float(obs_value), 9)
        )
    return series


def body(records, records_key="observations", field="value"):
    """Build a JSON response body from (date string, value string) records."""
    return json.dumps(
        {records_key: [{"date": date_str, field: value} for date_str, value in records]}
    )


def make_staged_rows(fetch_id, hours, indicator_id, values, run=1, first_pos=0):
    """Build the staged rows for one fetch from ``{'2024-01-31': 1.5}``."""
    return [
        (
            fetch_id,
            pos,
            run,
            timestamp_at(hours),
            indicator_id,
            date_str and datetime.fromisoformat(date_str),
            value,
        )
        for pos, (date_str, value) in enumerate(values.items(), first_pos)
    ]


@contextmanager
def override_spark_conf(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{actual_row} is not {expected_row}"
                    for actual_row, expected_row in row_pairs
                    if actual_row[name] != expected_row[name]
                )
            )
