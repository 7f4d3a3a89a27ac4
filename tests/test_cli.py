from decimal import Decimal

import pytest

from seriesmill import schemas
from seriesmill.cli import main
from seriesmill.sources.store import Store
from seriesmill.sources.table import read_table
from tests.helpers import (
    BASE_TIME,
    body,
    collect_by_series,
    day,
    make_staged_rows,
    write_parquet,
)

D1 = "2024-01-31"
D2 = "2024-02-29"
D3 = "2024-03-31"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def landing(run, tmp_path):
    (tmp_path / "raw" / "fred").mkdir(parents=True)
    (tmp_path / "raw" / "fred" / "UNRATE.json").write_text(body([(D1, "4"), (D2, "5")]))
    run("land", "--files", tmp_path / "raw", "--landing", tmp_path / "landing")
    return tmp_path / "landing"


def test_end_to_end_from_json_files_to_charts(
    spark, run, landing, tmp_path, monkeypatch
):
    # Raise the rewrite threshold: in a two-row store, even a one-row upsert would count as large and leave nothing to compact.
    monkeypatch.setattr("seriesmill.sources.table.REWRITE_SHARE", 10)
    store_args = ("--store", tmp_path / "store")
    assert "loaded" in run("load", "--landing", landing, *store_args)
    listing = run("list", *store_args)
    assert listing.index("Brent Crude Oil (USD per Barrel)") < listing.index(
        "Unemployment Rate (Percent)"
    )

    rows_path = write_parquet(
        tmp_path / "rows.parquet",
        make_staged_rows(1, 0, 2, {D3: 6.0}),
        schemas.STAGED_OBSERVATIONS,
    )
    run("upsert", *store_args, "--rows", rows_path)
    active_locations = Store(spark, f"{tmp_path}/store").observations.locations()
    assert (
        len(active_locations) == 2
        and run("compact", *store_args).split() == active_locations
    )
    run("check", *store_args)

    run(
        "chart",
        *store_args,
        "--ids",
        2,
        "--transformation",
        "Base 100",
        "--out",
        tmp_path / "chart",
    )
    assert collect_by_series(spark.read.parquet(f"{tmp_path}/chart"), value="y") == {
        2: {D1: 100, D2: 125, D3: 150}
    }

    request = (1, BASE_TIME, None, None, "Percentage change", "Monthly")
    requests_path = write_parquet(
        tmp_path / "requests.parquet", [request], schemas.VIEW_REQUESTS
    )
    picks_path = write_parquet(tmp_path / "picks.parquet", [(1, 2)], schemas.VIEW_PICKS)
    run("serve", *store_args, "--requests", requests_path, "--picks", picks_path)
    assert collect_by_series(
        read_table(spark, f"{tmp_path}/store/chart_rows"), value="y"
    ) == {2: {D1: None, D2: 25, D3: 20}}


@pytest.mark.parametrize("loose_files", [False, True])
def test_follow_ingests_landing_directory(spark, run, landing, tmp_path, loose_files):
    source_args = (
        ("--json", "--landing", tmp_path / "raw")
        if loose_files
        else ("--landing", landing)
    )
    run(
        "follow",
        *source_args,
        "--files-per-batch",
        1,
        "--store",
        tmp_path / "store",
        "--checkpoint",
        tmp_path / "progress",
    )
    assert collect_by_series(Store(spark, f"{tmp_path}/store").read_observations()) == {
        2: {D1: 4, D2: 5}
    }


def test_follow_accepts_same_cleaning_options_as_load(spark, run, tmp_path):
    payload = (
        1,
        "FRED",
        "UNRATE",
        BASE_TIME,
        body([("03/31/2024", "3"), (D2, "."), (D1, "1")]),
    )
    write_parquet(tmp_path / "inbox" / "payloads.parquet", [payload], schemas.PAYLOADS)
    path_args = (
        "--landing",
        tmp_path / "inbox",
        "--store",
        tmp_path / "store",
        "--checkpoint",
        tmp_path / "progress",
    )
    run("follow", *path_args, "--date-format", "MM/dd/yyyy", "--fill-by-date")
    assert collect_by_series(Store(spark, f"{tmp_path}/store").read_observations()) == {
        2: {D1: 1, D2: 1, D3: 3}
    }


def test_check_fails_on_orphaned_observations(run, tmp_path):
    orphans_path = write_parquet(
        tmp_path / "orphans.parquet", [(1, day(D1), Decimal(1))], schemas.OBSERVATIONS
    )
    run("init", "--store", tmp_path / "store", "--observations", orphans_path)
    with pytest.raises(SystemExit, match="unknown_id"):
        run("check", "--store", tmp_path / "store")


def test_fetch_fails_fast_without_api_key(run, tmp_path, monkeypatch):
    monkeypatch.delenv("FRED_API_KEY", raising=False)
    with pytest.raises(SystemExit, match="_API_KEY"):
        run("fetch", "--landing", tmp_path)
    with pytest.raises(SystemExit, match="_API_KEY"):
        run("load", "--fetch", "--landing", tmp_path, "--store", tmp_path / "store")


def test_builtin_queries_run_by_name(run, sample_dir):
    assert "display_text" in run("query", "latest_values", "--data", sample_dir)
