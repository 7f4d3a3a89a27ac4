from decimal import Decimal

import pytest

from seriesmill import schemas
from seriesmill.jobs import nightly
from seriesmill.jobs.restore import restore
from seriesmill.jobs.upserts import ConstraintError
from seriesmill.sources.table import read_table
from tests.helpers import (
    timestamp_at,
    body,
    collect_by_series,
    day,
    create_df,
    collect_sorted_rows,
    write_parquet,
)

D1, D2 = "2024-01-01", "2024-01-02"
INDICATOR_ROWS = [
    (1, 7, "A", "a", "FRED", "old"),
    (2, 3, "A", "a", "FRED", "new"),
    (3, 4, "B", "b", "FRED", "x"),
    (4, 4, "B", "B", "FRED", "x"),
    (5, 7, "C", "c", "FRED", None),
]
OBSERVATION_ROWS = [
    (1, 7, D1, 1),
    (2, 3, D1, 2),
    (3, 4, D1, 3),
    (3, 4, D1, 3),
    (4, None, D2, 4),
]


def test_restored_store_supports_incremental_loads(spark, tmp_path):
    observation_rows = [
        (row_id, indicator_id, day(date_text), Decimal(value))
        for row_id, indicator_id, date_text, value in OBSERVATION_ROWS
    ]
    paths = (
        write_parquet(
            tmp_path / "series.parquet", INDICATOR_ROWS, schemas.EXPORTED_INDICATORS
        ),
        write_parquet(
            tmp_path / "values.parquet", observation_rows, schemas.EXPORTED_OBSERVATIONS
        ),
        f"{tmp_path}/store",
    )
    for _ in range(2):
        store = restore(spark, *paths)
        assert collect_sorted_rows(store.read_indicators()) == [
            (7, "A", "a", "FRED", "new")
        ]
        assert collect_by_series(store.read_observations()) == {7: {D1: 2}}

    def collect_quarantined_rows(name):
        return collect_sorted_rows(
            read_table(spark, f"{store.path}/quarantined_{name}"), "row_id", "reason"
        )

    assert collect_quarantined_rows("indicators") == [
        (3, "ambiguous_id"),
        (4, "ambiguous_id"),
        (5, "null_column"),
    ]
    assert collect_quarantined_rows("observations") == [
        (3, "unknown_id"),
        (4, "null_column"),
    ]
    assert [
        count
        for *_, count in collect_sorted_rows(
            read_table(spark, f"{store.path}/export_violations")
        )
    ] == [1, 2, 1, 1, 0, 0]

    config_df = create_df(
        spark,
        [(1, "A", "a", "FRED", "new", None), (2, "D", "d", "FRED", "x", None)],
        schemas.SERIES_CONFIG,
    )
    nightly.load(
        store,
        config_df,
        create_df(
            spark,
            [(1, "FRED", "A", timestamp_at(0), body([(D2, "5")]))],
            schemas.PAYLOADS,
        ),
    )
    assert collect_by_series(store.read_observations()) == {7: {D1: 2, D2: 5}}
    with pytest.raises(ConstraintError, match="other series"):
        restore(spark, *paths)
