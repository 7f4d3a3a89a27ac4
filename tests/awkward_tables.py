"""Small synthetic input tables with frequent ties, duplicates and invalid data."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from seriesmill import schemas
from tests.helpers import write_parquet

IDS = [-7, 0, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 2**40]
UNKNOWN_ID = 999
SYMBOLS = ["A", "a", "B/é", "GOLD_HISTORY", "GOLD_SILVER_HISTORY", "C", "D", ""]
NAMES = ["Rate", "rate", "Rate ", "Ｚinc", "😀", ""]
UNITS = ["Percent", "percent", "Marks per m³", ""]
SOURCES = ["FRED", "FRED", "ALPHA_VANTAGE", "ALPHA_VANTAGE", "fred"]

MISSING_VALUES = [".", "", None, "nan", "1,204", "7d", "1e400"]
EDGE_CASE_NUMBERS = [
    " 2 ",
    "+.5",
    "5.",
    "1E3",
    "1.00005",
    "-1.00005",
    "-0.00004",
    "99999999999.99994",
    "0",
]
OUT_OF_RANGE_VALUES = ["1e12", "-Inf", "99999999999.99995"]
INVALID_DATES = ["2024-02-30", "20240105", "0000-01-01", "", None]
MALFORMED_BODIES = [
    None,
    " \n",
    "[1]",
    "{}",
    '{"data": [{"da',
    '{"data": [1], "observations": "x"}',
    '{"data": [{}]} x',
]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    series_keys = rng.sample(
        [(symbol, name) for symbol in SYMBOLS for name in NAMES], 30
    )
    series_config = [
        (
            pos * 3 - 20,
            *rng.choice(series_keys[2:]),
            rng.choice(SOURCES),
            rng.choice(UNITS),
            rng.choice(["GOLD", "X", None]),
        )
        for pos in range(60)
    ]
    indicators = [
        (indicator_id, *series_key, rng.choice(SOURCES), rng.choice(UNITS))
        for indicator_id, series_key in zip(IDS, series_keys)
    ]
    view_picks = [
        (rng.randrange(3, 64), rng.choice([1, 1, UNKNOWN_ID, *IDS])) for _ in range(220)
    ]
    tables = {
        "series_config": (series_config, schemas.SERIES_CONFIG),
        "indicators": (indicators, schemas.INDICATORS),
        "observations": (_generate_observations(rng), schemas.OBSERVATIONS),
        "payloads": (_with_duplicates(rng, _generate_payloads(rng)), schemas.PAYLOADS),
        "history_records": (
            _with_duplicates(rng, _generate_history_records(rng)),
            schemas.HISTORY_RECORDS,
        ),
        "staged_observations": (
            _with_duplicates(rng, _generate_staged_observations(rng)),
            schemas.STAGED_OBSERVATIONS,
        ),
        "view_requests": (_generate_view_requests(rng), schemas.VIEW_REQUESTS),
        "view_picks": (view_picks, schemas.VIEW_PICKS),
        "failed_calls": (
            _with_duplicates(rng, _generate_failed_calls(rng)),
            schemas.FAILED_CALLS,
        ),
        "source_responses": (_generate_responses(rng), schemas.SOURCE_RESPONSES),
        "exported_indicators": (
            _with_duplicates(rng, _generate_exported_indicators(rng, series_keys)),
            schemas.EXPORTED_INDICATORS,
        ),
        "exported_observations": (
            _with_duplicates(rng, _generate_exported_observations(rng)),
            schemas.EXPORTED_OBSERVATIONS,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(f"{data_dir}/{name}.parquet", rng.sample(rows, len(rows)), schema)
    return str(data_dir)


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 4)


def _random_date(rng):
    return date(2023, 11, 29) + timedelta(
        days=rng.choice([0, 31, 62, 91, 214, 487, 579]) + rng.randrange(4)
    )


def _random_timestamp(rng):
    days = rng.choice([-9, -5, -3, -2, -1, -1, 0, 1])
    return datetime(2025, 7, 1) + timedelta(
        days=days, microseconds=rng.choice([0, 0, 0, 1, -1, 1_500_000, -9 * 10**9])
    )


def _generate_observations(rng):
    series = {}
    for indicator_id, step_days in zip(
        [UNKNOWN_ID, *IDS], [30, 30, 29, 1, 7, 30, 30, 91, 400, 30, 3]
    ):
        start_date = date(2025, 7, 20) - timedelta(
            days=step_days * (700 if step_days < 7 else 220) + rng.randrange(200)
        )
        values, value = {}, 0.0
        for i in range(700 if step_days < 7 else rng.choice([40, 150, 220, 220])):
            obs_date = start_date + timedelta(days=i * step_days)
            if i % 40 < 33:
                value = (
                    100
                    + 9 * math.sin(obs_date.toordinal() / (40 + indicator_id % 3 * 11))
                    + rng.randrange(4)
                )
            if rng.random() > 0.02:
                values[obs_date] = round(
                    rng.choices([value, 0, -value, value * 10], [97, 1, 1, 1])[0],
                    rng.choice([0, 4]),
                )
        series[indicator_id] = values
    series[55] = {
        date(2009, 12, 31): 4,
        date(2024, 1, 2): 0,
        date(2024, 1, 30): 5,
        date(2024, 2, 29): 0,
    }
    series[89] = series[144] = series[2**40] = {
        date(1899, 12, 31): 99999999999.9999,
        date(2024, 3, 1): -0.004,
    }
    return [
        (indicator_id, obs_date, Decimal(str(value)))
        for indicator_id, values in series.items()
        for obs_date, value in values.items()
    ]


def _generate_raw_records(rng, count):
    allow_invalid = rng.random() < 0.3
    for _ in range(count):
        obs_date = _random_date(rng)
        dates = [
            str(obs_date),
            f" {obs_date.year}-{obs_date.month}-{obs_date.day}\t",
            f"{obs_date}T25:61",
            rng.choice(INVALID_DATES),
        ]
        values = [
            str(rng.randrange(4)),
            rng.choice(MISSING_VALUES),
            rng.choice(EDGE_CASE_NUMBERS),
            rng.choice(OUT_OF_RANGE_VALUES),
        ]
        yield rng.choices(dates, [9, 2, 2, allow_invalid])[0], rng.choices(
            values, [9, 9, 4, allow_invalid]
        )[0]


def _generate_payloads(rng):
    rows = []
    for payload_id in range(-5, 120):
        source = rng.choice(SOURCES)
        field = rng.choice(["value"] * 8 + ["price"] * (1 if source == "FRED" else 8))
        records = [
            {"date": date_str, field: value}
            for date_str, value in _generate_raw_records(
                rng, rng.choice([0, 1, 4, 9, 9, 14, 14])
            )
        ]
        for record in records:
            record |= rng.choices(
                [{}, {"note": {"value": 1}}, {"value": None}, {field: 2.25}],
                [80, 4, 1, 4],
            )[0]
        envelope = {
            "interval": rng.choice(["monthly", None]),
            "observations" if source == "FRED" else "data": records,
        }
        body = (
            rng.choice(MALFORMED_BODIES)
            if rng.random() < 0.12
            else json.dumps(envelope, indent=rng.choice([None, 1]))
        )
        series_key = rng.choice(SYMBOLS)
        # Backdate some routes so that they are stale and due for a refresh.
        age = timedelta(days=3 if series_key in SYMBOLS[:4] else 0)
        rows.append(
            (payload_id, source, series_key, _random_timestamp(rng) - age, body)
        )
    return rows


def _generate_failed_calls(rng):
    rate_limited_today = [
        (call_id, "ALPHA_VANTAGE", "gone", datetime(2025, 7, 1, 1), 429)
        for call_id in range(20)
    ]
    return rate_limited_today + [
        (
            call_id,
            rng.choice(SOURCES),
            rng.choice(SYMBOLS),
            _random_timestamp(rng),
            None,
        )
        for call_id in range(200, 210)
    ]


def _generate_responses(rng):
    bodies = {
        (source, series_key): body
        for _, source, series_key, _, body in _generate_payloads(rng)
    }
    statuses = [200] * 5 + [304, 500, None]
    return [
        (i, *route, rng.choice(statuses), body)
        for i, (route, body) in enumerate(bodies.items())
    ]


def _with_nulls(rng, row):
    return [None if rng.random() < 0.04 else cell for cell in row]


def _generate_exported_indicators(rng, series_keys):
    ids = rng.choices(range(20), k=45)
    rows = [
        (
            indicator_id,
            *series_keys[indicator_id % 9 if rng.random() < 0.9 else 9],
            rng.choice(SOURCES),
            rng.choice(UNITS),
        )
        for indicator_id in ids
    ]
    return [(row_id, *_with_nulls(rng, row)) for row_id, row in enumerate(rows, -3)]


def _generate_exported_observations(rng):
    return [
        (
            row_id,
            *_with_nulls(
                rng, (rng.randrange(22), _random_date(rng), Decimal(rng.randrange(9)))
            ),
        )
        for row_id in range(700)
    ]


def _generate_history_records(rng):
    rows = []
    for series_index in range(40):
        spacing = rng.choice([1, 30_000, 2**39, 2**57])
        positions = sorted(rng.sample(range(-30, 30), rng.choice([1, 3, 20])))
        rows += [
            (f"S{series_index}", pos * spacing, *record)
            for pos, record in zip(
                positions, _generate_raw_records(rng, len(positions))
            )
        ]
    return rows


def _generate_staged_observations(rng):
    rows = []
    for fetch_id in range(-3, 110):
        run_id = rng.randrange(4)
        fetched_at = _random_timestamp(rng)
        indicator_id = rng.choice([1, 1, 1, 1, *IDS])
        for pos in rng.sample(range(-70, 70), rng.randrange(1, 12)):
            if rng.random() < 0.1:
                run_id = rng.randrange(4)
                fetched_at = _random_timestamp(rng)
                indicator_id = rng.choice([indicator_id, 1])
            observed_at = datetime.fromisoformat(
                f"{_random_date(rng)} {rng.choice(['00:00', '23:59:59.999999'])}"
            )
            value = rng.choice([0.0, 1.0, 1.0, 2.00005, -2.00015, 99999999999.9999])
            row = [fetch_id, pos, run_id, fetched_at, indicator_id, observed_at, value]
            if rng.random() < 0.04:
                column_index, invalid_value = rng.choice(
                    [
                        (4, None),
                        (4, UNKNOWN_ID),
                        (5, None),
                        (6, None),
                        (6, math.nan),
                        (6, -math.inf),
                        (6, 1e11 - 3e-5),
                    ]
                )
                row[column_index] = invalid_value
            rows.append(tuple(row))
    return rows


def _generate_view_requests(rng):
    return [
        (
            view_id,
            _random_timestamp(rng),
            rng.choice([None, date(1890, 1, 1), _random_date(rng), _random_date(rng)]),
            rng.choice([None, _random_date(rng), date(9999, 12, 31)]),
            rng.choice(
                [
                    "Absolute values",
                    "Base 100",
                    "Base 100",
                    "Percentage change",
                    "base 100",
                ]
            ),
            rng.choice(["Daily", "Monthly", "Quarterly", "Yearly", "Weekly"]),
        )
        for view_id in range(60)
    ]
