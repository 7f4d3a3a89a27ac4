from decimal import Decimal

import pytest

from seriesmill.jobs.upserts import (
    ConstraintError,
    upsert_indicators,
    upsert_observations,
    upsert_partial_fetches,
)
from seriesmill.operators.constraints import find_store_violations
from seriesmill.schemas import (
    INDICATORS,
    OBSERVATIONS,
    SERIES_CONFIG,
    STAGED_OBSERVATIONS,
)
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.store import Store
from tests.helpers import (
    collect_by_series,
    day,
    create_df,
    collect_sorted_rows,
    make_staged_rows,
    write_parquet,
)

D1, D2 = "2024-01-01", "2024-01-02"


def create_store(spark, base_dir, *indicator_ids):
    rows = [(key, "S", str(key), "FRED", "Index") for key in indicator_ids]
    indicators_path = write_parquet(base_dir / "series.parquet", rows, INDICATORS)
    return Store(spark, f"{base_dir}/store").create(indicators=indicators_path)


def upsert_and_collect_indicators(store, *entries):
    config_rows = [
        (pos, "S", name, "FRED", unit, None) for pos, (name, unit) in enumerate(entries)
    ]
    merged_df = upsert_indicators(
        store, create_df(store.spark, config_rows, SERIES_CONFIG)
    )
    return collect_sorted_rows(
        merged_df, "indicator_name", "indicator_id", "indicator_unit", "action"
    )


def upsert(store, *fetches):
    upsert_observations(
        store,
        create_df(
            store.spark, [row for rows in fetches for row in rows], STAGED_OBSERVATIONS
        ),
    )
    return collect_by_series(store.read_observations())


def test_indicator_ids_are_stable_across_config_changes(store):
    assert upsert_and_collect_indicators(store, ("a", "x"), ("b", "x")) == [
        ("a", 1, "x", "inserted"),
        ("b", 2, "x", "inserted"),
    ]
    assert upsert_and_collect_indicators(store, ("A", "x"), ("b", "x"), ("b", "y")) == [
        ("A", 3, "x", "inserted"),
        ("a", 1, "x", "unlisted"),
        ("b", 2, "y", "updated"),
    ]


def test_new_indicators_get_unique_ids_near_int64_max(spark, tmp_path):
    ids = [
        row[1]
        for row in upsert_and_collect_indicators(
            create_store(spark, tmp_path, 2**63 - 2), ("a", "x"), ("b", "x"), ("c", "x")
        )
    ]
    assert None not in ids and len(set(ids)) == 4


def test_config_constraint_violation_leaves_store_unchanged(store):
    with pytest.raises(ConstraintError, match="null_column"):
        upsert_and_collect_indicators(store, ("a", None))
    assert store.read_indicators().isEmpty()


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    store = create_store(spark, tmp_path, 1)
    newer_fetch = make_staged_rows(1, 9, 1, {D1: 2.00005})
    older_fetch = make_staged_rows(2, 0, 1, {D1: 1.0, f"{D2} 23:59": 1.0}, run=2)
    assert upsert(store, newer_fetch) == {1: {D1: 2.0001}}
    assert upsert(store, older_fetch) == {1: {D1: 2.0001, D2: 1}}
    assert upsert(store, older_fetch, newer_fetch, older_fetch) == {
        1: {D1: 2.0001, D2: 1}
    }


def test_invalid_row_rejects_only_its_own_fetch(spark, tmp_path):
    store = create_store(spark, tmp_path, 1, 2)
    out_of_range_fetch = make_staged_rows(1, 0, 1, {D1: 1.0, D2: 1e11})
    unknown_id_fetch = make_staged_rows(3, 0, 9, {D1: 1.0})
    assert upsert(
        store,
        out_of_range_fetch,
        make_staged_rows(2, 0, 2, {D1: 5.0}),
        unknown_id_fetch,
    ) == {2: {D1: 5}}
    assert collect_sorted_rows(store.refused_fetches.read()) == [
        (1, 1, "value_range"),
        (3, 0, "unknown_id"),
    ]


def test_rejected_fetch_is_skipped_in_later_upserts(spark, tmp_path):
    store = create_store(spark, tmp_path, 1)
    upsert(store, make_staged_rows(1, 0, 1, {D1: None}))
    assert upsert(store, make_staged_rows(1, 0, 1, {D2: 1.0}, first_pos=1)) == {}


def test_late_invalid_row_rolls_back_partial_fetch_but_not_finalized_fetch(
    spark, tmp_path
):
    store = create_store(spark, tmp_path, 1, 2)
    upsert_partial_fetches(
        store,
        create_df(spark, make_staged_rows(2, 0, 2, {D1: 2.0}), STAGED_OBSERVATIONS),
    )
    assert upsert(store, make_staged_rows(1, 0, 1, {D1: 1.0})) == {
        1: {D1: 1},
        2: {D1: 2},
    }
    invalid_fetches = [
        make_staged_rows(key, 0, key, {D2: 5.0, None: 6.0}, first_pos=1)
        for key in (1, 2)
    ]
    assert upsert(store, *invalid_fetches) == {1: {D1: 1}}


def test_only_large_upsert_triggers_compaction(spark, sample_dir):
    data_folder = DataFolder(spark, sample_dir)
    store = data_folder.scratch_store()
    upsert_observations(store, data_folder.staged_observations())
    assert len(store.observations.locations()) == 1
    upsert_observations(
        store,
        create_df(spark, make_staged_rows(-1, 0, 1, {D1: 1.0}), STAGED_OBSERVATIONS),
    )
    assert len(store.observations.locations()) == 2


def test_empty_input_writes_nothing(store):
    version = store.observations.version()
    assert upsert(store) == {}
    assert (
        store.observations.version() == version and not store.refused_fetches.exists()
    )


def test_missing_columns_fail_fast_with_column_names(spark, store):
    with pytest.raises(ValueError, match="date, value"):
        upsert_observations(
            store, create_df(spark, [], STAGED_OBSERVATIONS).drop("date", "value")
        )


def test_finds_all_store_constraint_violations(spark):
    indicator_rows = [
        (1, "A", "a", "FRED", "x"),
        (1, "B", "b", "FRED", "x"),
        (2, "B", "b", "FRED", None),
    ]
    observation_rows = [
        (1, day(D1), Decimal(1)),
        (1, day(D1), Decimal(2)),
        (2, day(D1), None),
        (3, day(D1), Decimal(1)),
    ]
    violations_df = find_store_violations(
        create_df(spark, indicator_rows, INDICATORS),
        create_df(spark, observation_rows, OBSERVATIONS),
    )
    assert collect_sorted_rows(violations_df, "table_name", "rule", "indicator_id") == [
        ("indicators", "null_column", 2),
        ("indicators", "repeated_id", 1),
        ("indicators", "repeated_series", 1),
        ("observations", "null_column", 2),
        ("observations", "repeated_key", 1),
        ("observations", "unknown_id", 3),
    ]
