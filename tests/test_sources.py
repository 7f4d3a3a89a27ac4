"""Tests for the series config, landing zone and web sources. No test makes a network request."""

import os
import time
import urllib.error
from datetime import datetime
from functools import partial
from urllib.parse import parse_qs, urlsplit

import pytest
from py4j.protocol import Py4JJavaError

from seriesmill.jobs.fetch import plan_due_requests, fetch
from seriesmill.schemas import PAYLOADS, SERIES_CONFIG
from seriesmill.sources.catalog import read_config
from seriesmill.sources.landing import (
    LandingZone,
    append_new_payloads,
    read_json_files,
    read_payloads,
)
from seriesmill.sources.web import HttpClient, download
from tests.helpers import timestamp_at, create_df, collect_sorted_rows


def test_read_config_supports_csv_and_json_lines(spark, tmp_path):
    (tmp_path / "series.csv").write_text(
        ",".join(SERIES_CONFIG.names) + '\n1,A,"Oil, ""light""",FRED,Index,\n'
    )
    (tmp_path / "series.jsonl").write_text(
        '{"config_pos": 1, "indicator_symbol": "A", "indicator_name": "Oil, \\"light\\"",'
        ' "indicator_source": "FRED", "indicator_unit": "Index"}'
    )
    for name in ("series.csv", "series.jsonl"):
        assert collect_sorted_rows(read_config(spark, str(tmp_path / name))) == [
            (1, "A", 'Oil, "light"', "FRED", "Index", None)
        ]


def test_read_config_raises_on_schema_mismatch(spark, tmp_path):
    (tmp_path / "series.csv").write_text(
        ",".join(SERIES_CONFIG.names) + "\nfirst,A,Oil,FRED,Index,\n"
    )
    with pytest.raises(Py4JJavaError):
        read_config(spark, str(tmp_path / "series.csv")).collect()


def test_payload_append_is_idempotent_lossless_and_partitioned_by_source(
    spark, tmp_path
):
    # Synthetic data: keys that are unsafe as file names, and bodies that are not JSON.
    payloads = [
        (1, "FRED", "../a b", timestamp_at(0), "line\r\nline\x00😀\n"),
        (2, "FRED", "../a b", timestamp_at(0), None),
        (3, "0/=%", "", timestamp_at(0.000001), ""),
    ]
    append_new_payloads(create_df(spark, payloads[:2] * 2, PAYLOADS), str(tmp_path))
    append_new_payloads(create_df(spark, payloads, PAYLOADS), str(tmp_path))
    files = sorted(tmp_path.rglob("*.parquet"))
    append_new_payloads(create_df(spark, payloads, PAYLOADS), str(tmp_path))
    assert sorted(tmp_path.rglob("*.parquet")) == files
    assert len({file.parent for file in files}) == 2
    assert collect_sorted_rows(read_payloads(spark, str(tmp_path))) == payloads


def test_json_files_are_read_as_payloads(spark, tmp_path):
    file = tmp_path / "alpha_vantage" / "GOLD_HISTORY.json"
    file.parent.mkdir()
    file.write_text('{\n"data": []}')
    os.utime(file, (86_400, 86_400))
    [(first_id, *payload)] = collect_sorted_rows(read_json_files(spark, str(tmp_path)))
    assert payload == [
        "ALPHA_VANTAGE",
        "GOLD_HISTORY",
        datetime(1970, 1, 2),
        '{\n"data": []}',
    ]
    os.utime(file, (90_000, 90_000))
    assert read_json_files(spark, str(tmp_path)).first().payload_id != first_id


def test_request_parameters_depend_on_series_type(spark, tmp_path):
    requests = plan_due_requests(
        read_config(spark),
        LandingZone(spark, str(tmp_path)),
        timestamp_at(0),
        "2000-01-01",
        "weekly",
    ).collect()
    params_by_series = {
        request.series_key: {
            k: v for k, [v] in parse_qs(urlsplit(request.url).query).items()
        }
        for request in requests
    }
    assert len({request.payload_id for request in requests}) == 13
    assert params_by_series["UNRATE"] == {
        "series_id": "UNRATE",
        "file_type": "json",
        "observation_start": "2000-01-01",
    }
    assert params_by_series["WTI"] == {
        "function": "WTI",
        "interval": "weekly",
        "datatype": "json",
    }
    assert params_by_series["GOLD_HISTORY"] == {
        "function": "GOLD_SILVER_HISTORY",
        "symbol": "GOLD",
        "interval": "weekly",
    }


def make_fetch_runner(spark, landing_dir, series):
    """Return a function that runs the fetch job against a stub source, where keys starting with DOWN get HTTP 503."""

    def stub_client(request):
        if request["series_key"].startswith("DOWN"):
            raise urllib.error.HTTPError(request["url"], 503, "unavailable", None, None)
        return (
            "<html>"
            if request["series_key"] == "PAGE"
            else f'["{request["series_key"]}"]'
        )

    config_df = create_df(
        spark,
        [(k, key, key, source, "x", None) for k, (key, source) in enumerate(series)],
        SERIES_CONFIG,
    )
    landing = LandingZone(spark, str(landing_dir))
    transport = partial(download, client=stub_client, pause_seconds=0)

    def run(now):
        results_df = fetch(
            plan_due_requests(config_df, landing, now), transport, landing, now
        )
        return {row.series_key: row.error or row.status for row in results_df.collect()}

    return run


def test_fetch_respects_cache_ttl_and_daily_quota(spark, tmp_path):
    series = [
        ("UP", "FRED"),
        ("DOWN", "FRED"),
        ("PAGE", "FRED"),
        *[(f"C{k:02}", "ALPHA_VANTAGE") for k in range(27)],
    ]
    run = make_fetch_runner(spark, tmp_path, series)
    failed = {"DOWN": "http_error", "PAGE": "not_json"}
    pending = failed | {"C25": "deferred", "C26": "deferred"}
    all_landed = {key: "landed" for key, _ in series}
    assert run(timestamp_at(0)) == all_landed | pending
    assert run(timestamp_at(23.9)) == pending
    assert run(timestamp_at(24)) == all_landed | failed | {
        "C23": "deferred",
        "C24": "deferred",
    }
    landed_rows = read_payloads(spark, str(tmp_path)).collect()
    assert len({row.payload_id for row in landed_rows}) == len(landed_rows) == 52
    assert all(row.body == f'["{row.series_key}"]' for row in landed_rows)


def test_failed_requests_consume_quota_without_starving_other_series(spark, tmp_path):
    run = make_fetch_runner(
        spark,
        tmp_path,
        [(key, "ALPHA_VANTAGE") for key in [*(f"DOWN{k}" for k in range(25)), "UP"]],
    )
    assert run(timestamp_at(0))["UP"] == "deferred"
    assert set(run(timestamp_at(1)).values()) == {"deferred"}
    assert run(timestamp_at(24))["UP"] == "landed"


def test_requests_are_rate_limited_per_source(spark):
    requests_df = spark.range(4).selectExpr(
        "id AS payload_id", "'FRED' AS source", "string(id) AS series_key"
    )
    responses_df = download(
        requests_df, lambda _: str(time.monotonic()), pause_seconds=0.2, connections=1
    )
    times = sorted(float(row.body) for row in responses_df.collect())
    assert min(later - earlier for earlier, later in zip(times, times[1:])) >= 0.19


def test_api_key_is_added_to_requests_and_not_leaked(spark, tmp_path):
    # The API key is a dummy value. A local file matching the request URL stubs the source.
    client = HttpClient({"FRED": "made up"})
    (tmp_path / "0&api_key=made+up").write_text("answer")
    requests_df = spark.range(2).selectExpr(
        "id payload_id",
        "'FRED' source",
        "'S' series_key",
        "'api_key' key_parameter",
        f"'file://{tmp_path}/' || id url",
    )
    assert collect_sorted_rows(
        download(requests_df, client, pause_seconds=0), "body", "http_status"
    ) == [(None, None), ("answer", 200)]
    assert "made up" not in repr(client)
