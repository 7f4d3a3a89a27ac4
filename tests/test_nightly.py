from decimal import Decimal
from functools import partial

import pytest

from seriesmill.jobs import nightly
from seriesmill.jobs.upserts import upsert_observations
from seriesmill.operators.constraints import find_store_violations
from seriesmill.operators.loading import CleaningOptions
from seriesmill.schemas import (
    OBSERVATIONS,
    PAYLOADS,
    SERIES_CONFIG,
    SOURCE_RESPONSES,
    STAGED_OBSERVATIONS,
)
from seriesmill.sources.landing import LandingZone
from seriesmill.sources.store import Store
from seriesmill.sources.table import read_table
from seriesmill.sources.web import replay_responses
from tests.helpers import (
    timestamp_at,
    body,
    collect_by_series,
    day,
    create_df,
    collect_sorted_rows,
    make_staged_rows,
    write_parquet,
)

D1 = "2024-01-31"
D2 = "2024-02-29"
D3 = "2024-03-31"

CONFIG = [
    (0, "RATE", "Rate", "FRED", "Percent", None),
    (1, "GOLD_SILVER_HISTORY", "Gold", "ALPHA_VANTAGE", "USD per Ounce", "GOLD"),
    (2, "GOLD_SILVER_HISTORY", "Silver", "ALPHA_VANTAGE", "USD per Ounce", "SILVER"),
    (3, "QUIET", "Quiet", "FRED", "Index", None),
    (4, "ABSENT", "Absent", "FRED", "Index", None),
    (5, "RATE", "Elsewhere", "OTHER", "Index", None),
]
FIRST_RUN_PAYLOADS = [
    (1, "FRED", "RATE", timestamp_at(0), body([(D1, "1"), (D2, "2")])),
    (
        2,
        "ALPHA_VANTAGE",
        "GOLD_HISTORY",
        timestamp_at(0),
        body([(D2, "20"), (D1, ".")], "data", "price"),
    ),
    (
        3,
        "ALPHA_VANTAGE",
        "SILVER_HISTORY",
        timestamp_at(0),
        body([(D2, "5"), (D1, "1e12")], "data", "price"),
    ),
    (4, "FRED", "QUIET", timestamp_at(0), body([(D1, ".")])),
]
# The truncated JSON body is synthetic test data.
SECOND_RUN_PAYLOADS = [
    (5, "FRED", "RATE", timestamp_at(24), body([(D2, "2.5"), (D3, ".")])),
    (6, "ALPHA_VANTAGE", "GOLD_HISTORY", timestamp_at(24), '{"data": [{"da'),
]
EXPECTED_AFTER_FIRST_RUN = {"Rate": {D1: 1, D2: 2}, "Gold": {D1: 20, D2: 20}}
EXPECTED_AFTER_SECOND_RUN = EXPECTED_AFTER_FIRST_RUN | {
    "Rate": {D1: 1, D2: 2.5, D3: 2.5}
}


def run(store, payloads, config=CONFIG, **options):
    nightly.load(
        store,
        create_df(store.spark, config, SERIES_CONFIG),
        create_df(store.spark, payloads, PAYLOADS),
        **options,
    )


def read_stored_series(store):
    return collect_by_series(
        store.read_observations().join(store.read_indicators(), "indicator_id"),
        "indicator_name",
    )


def test_bootstrap_then_refresh(spark, tmp_path):
    config_path = write_parquet(tmp_path / "config.parquet", CONFIG, SERIES_CONFIG)
    landing_path = write_parquet(
        tmp_path / "landing.parquet", FIRST_RUN_PAYLOADS, PAYLOADS
    )
    store = nightly.bootstrap(spark, config_path, landing_path, f"{tmp_path}/store")
    indicator_rows = collect_sorted_rows(store.read_indicators())

    assert read_stored_series(store) == EXPECTED_AFTER_FIRST_RUN
    assert find_store_violations(
        store.read_indicators(), store.read_observations()
    ).isEmpty()
    assert collect_sorted_rows(
        store.load_report.read(), "indicator_name", "status", "reason", "n_rows"
    ) == [
        ("Absent", "no_payload", None, 0),
        ("Elsewhere", "unknown_source", None, 0),
        ("Gold", "loaded", None, 2),
        ("Quiet", "empty", None, 0),
        ("Rate", "loaded", None, 2),
        ("Silver", "rejected", "bad_value", 0),
    ]

    nightly.refresh_and_publish(
        spark, config_path, landing_path, store.path, day(D1), day(D3)
    )
    assert collect_sorted_rows(store.read_indicators()) == indicator_rows
    assert read_stored_series(store) == EXPECTED_AFTER_FIRST_RUN
    assert collect_sorted_rows(store.rejected_payloads.read()) == [
        (*FIRST_RUN_PAYLOADS[2], "bad_value")
    ]
    monthly_index = collect_by_series(
        read_table(spark, f"{store.path}/monthly_index"),
        "indicator_name",
        "base_100_value",
    )
    assert monthly_index == {"Rate": {D1: 100, D2: 200}, "Gold": {D1: 100, D2: 100}}


def test_incremental_load_upserts_without_deleting_or_reverting_values(store):
    run(store, FIRST_RUN_PAYLOADS)
    run(store, FIRST_RUN_PAYLOADS + SECOND_RUN_PAYLOADS)
    assert read_stored_series(store) == EXPECTED_AFTER_SECOND_RUN
    run(store, FIRST_RUN_PAYLOADS, CONFIG[:1])
    assert read_stored_series(store) == EXPECTED_AFTER_SECOND_RUN
    assert collect_sorted_rows(
        store.load_report.read(), "indicator_name", "status", "n_rows"
    ) == [("Rate", "superseded", 0)]


@pytest.mark.parametrize("last_step", [nightly.REGISTERED, nightly.WRITTEN])
def test_interrupted_load_publishes_no_observations_and_can_be_retried(
    store, last_step
):
    def interrupt_load(step):
        if step == last_step:
            raise InterruptedError

    run(store, FIRST_RUN_PAYLOADS, CONFIG[:2])
    with pytest.raises(InterruptedError):
        run(store, FIRST_RUN_PAYLOADS + SECOND_RUN_PAYLOADS, on_step=interrupt_load)
    indicator_rows = collect_sorted_rows(store.read_indicators())
    assert len(indicator_rows) == len(CONFIG)
    assert read_stored_series(store) == EXPECTED_AFTER_FIRST_RUN

    run(store, FIRST_RUN_PAYLOADS + SECOND_RUN_PAYLOADS)
    assert collect_sorted_rows(store.read_indicators()) == indicator_rows
    assert read_stored_series(store) == EXPECTED_AFTER_SECOND_RUN


def test_backfill_updates_only_its_date_range_and_adds_no_series(spark, store):
    run(store, FIRST_RUN_PAYLOADS, CONFIG[:2])
    backfill_args = (
        store,
        create_df(spark, CONFIG, SERIES_CONFIG),
        create_df(spark, SECOND_RUN_PAYLOADS, PAYLOADS),
        day(D3),
        day(D3),
    )
    assert collect_sorted_rows(
        nightly.backfill(*backfill_args), "date", "old_value", "new_value"
    ) == [(day(D3), None, 2.5)]
    assert read_stored_series(store) == EXPECTED_AFTER_FIRST_RUN | {
        "Rate": {D1: 1, D2: 2, D3: 2.5}
    }
    assert store.read_indicators().count() == 2
    assert nightly.backfill(*backfill_args).isEmpty()


def test_custom_date_format_and_fill_by_date_are_opt_in(store):
    newest_first = [
        (
            1,
            "FRED",
            "RATE",
            timestamp_at(0),
            body([(" 03/31/2024", "3"), ("02/29/2024", "."), (D1, "1")]),
        )
    ]
    run(store, newest_first)
    assert read_stored_series(store) == {}
    run(
        store,
        newest_first,
        cleaning=CleaningOptions(date_format="MM'/'dd/yyyy", fill_by_date=True),
    )
    assert read_stored_series(store) == {"Rate": {D1: 1, D2: 1, D3: 3}}


def test_new_series_does_not_inherit_orphaned_observations(spark, tmp_path):
    orphans_path = write_parquet(
        tmp_path / "orphans.parquet", [(1, day(D3), Decimal(9))], OBSERVATIONS
    )
    store = Store(spark, f"{tmp_path}/store").create(observations=orphans_path)
    run(store, FIRST_RUN_PAYLOADS)
    assert read_stored_series(store) == EXPECTED_AFTER_FIRST_RUN


def test_load_writes_only_changed_rows(store, monkeypatch):
    monkeypatch.setattr("seriesmill.sources.table.REWRITE_SHARE", 10)
    run(store, FIRST_RUN_PAYLOADS)
    initial_locations = store.observations.locations()
    run(store, FIRST_RUN_PAYLOADS)
    run(
        store,
        [
            *FIRST_RUN_PAYLOADS,
            (9, "FRED", "RATE", timestamp_at(5), FIRST_RUN_PAYLOADS[0][-1]),
        ],
    )
    assert (
        store.observations.locations() == initial_locations
        and store.observations.unused_folders() == []
    )
    assert ("Rate", "loaded", 2) in collect_sorted_rows(
        store.load_report.read(), "indicator_name", "status", "n_rows"
    )

    run(
        store,
        [
            (
                10,
                "FRED",
                "RATE",
                timestamp_at(24),
                body([(D1, "1"), (D2, "7"), (D3, "8")]),
            )
        ],
    )
    assert collect_sorted_rows(
        store.observations.scan(store.observations.locations()[1:]), "value"
    ) == [(7,), (8,)]


def test_late_arriving_fetch_does_not_overwrite_value_confirmed_by_newer_load(
    spark, store
):
    run(store, FIRST_RUN_PAYLOADS[:1])
    run(store, [(9, "FRED", "RATE", timestamp_at(24), FIRST_RUN_PAYLOADS[0][-1])])
    late_rows = make_staged_rows(20, 12, 1, {D1: 5.0, "2024-02-01": 6.0})
    newer_rows = make_staged_rows(21, 30, 1, {D2: 7.0})
    upsert_observations(
        store, create_df(spark, late_rows + newer_rows, STAGED_OBSERVATIONS)
    )
    assert read_stored_series(store) == {"Rate": {D1: 1, "2024-02-01": 6, D2: 7}}


def test_changing_series_source_overwrites_values_regardless_of_fetch_time(
    spark, store
):
    new_source_config = [(0, "RATE", "Rate", "ALPHA_VANTAGE", "Percent", None)]
    payloads = [
        FIRST_RUN_PAYLOADS[0],
        (
            0,
            "ALPHA_VANTAGE",
            "RATE",
            timestamp_at(-24),
            body([(D1, "8"), (D2, "9")], "data"),
        ),
    ]
    run(store, payloads, CONFIG[:1])
    nightly.backfill(
        store,
        create_df(spark, new_source_config, SERIES_CONFIG),
        create_df(spark, payloads, PAYLOADS),
        day(D2),
        day(D2),
    )
    assert read_stored_series(store) == {"Rate": {D1: 1, D2: 9}}
    run(store, payloads, new_source_config)
    assert read_stored_series(store) == {"Rate": {D1: 8, D2: 9}}
    run(store, payloads, CONFIG[:1])
    assert read_stored_series(store) == {"Rate": {D1: 1, D2: 2}}


def test_large_initial_load_is_bucketed(store, monkeypatch):
    monkeypatch.setattr("seriesmill.sources.buckets.BYTES_PER_BUCKET", 200)
    run(store, FIRST_RUN_PAYLOADS)
    assert store.observations.locations()[0].endswith("-buckets")
    run(store, FIRST_RUN_PAYLOADS + SECOND_RUN_PAYLOADS)
    assert read_stored_series(store) == EXPECTED_AFTER_SECOND_RUN


def test_failed_fetch_does_not_fall_back_to_stale_payload(spark, store, tmp_path):
    responses_df = create_df(
        spark, [(1, "FRED", "RATE", 200, SECOND_RUN_PAYLOADS[0][-1])], SOURCE_RESPONSES
    )
    landing = LandingZone(
        spark, f"{tmp_path}/landing", create_df(spark, FIRST_RUN_PAYLOADS, PAYLOADS)
    )
    config_df = create_df(spark, CONFIG[:2], SERIES_CONFIG)
    nightly.fetch_and_load(
        store,
        config_df,
        landing,
        partial(replay_responses, responses=responses_df),
        timestamp_at(30),
    )
    assert read_stored_series(store) == {"Rate": {D2: 2.5, D3: 2.5}}
    report = collect_sorted_rows(
        store.load_report.read(), "indicator_name", "status", "reason"
    )
    assert report == [("Gold", "failed", "no_response"), ("Rate", "loaded", None)]
