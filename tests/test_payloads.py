"""All payload bodies in this module, valid or malformed, are synthetic test data."""

import random
from datetime import date, timedelta

import pytest

from seriesmill.operators.payload_audits import (
    compute_cleaning_metrics,
    profile_record_fields,
)
from seriesmill.operators.payloads import (
    explode_daily_values,
    parse,
    extract_raw_records,
    since,
)
from seriesmill.schemas import PAYLOADS
from tests import plain_python
from tests.helpers import (
    BASE_TIME,
    body,
    collect_by_series,
    day,
    create_df,
    collect_sorted_rows,
)

D1 = "2024-01-01"
D2 = "2024-01-02"
D3 = "2024-01-03"

EXPECTED_ERROR_BY_PAYLOAD = {
    None: "empty_payload",
    " \r\n": "empty_payload",
    '{"data": [{"da': "malformed_json",
    "[1]": "malformed_json",
    "null": "malformed_json",
    '[{"data": [{"date": "2024-01-01", "value": "1"}]}]': "malformed_json",
    '{"data": "oops"}': "malformed_json",
    '{"data": ""}': "malformed_json",
    '{"data": {"date": "2024-01-01", "value": "1"}}': "malformed_json",
    '{"data": [null]}': "malformed_json",
    '{"data": [[]]}': "malformed_json",
    "{'data': []}": "malformed_json",
    '{"data": [],}': "malformed_json",
    '{"data": []} {}': "malformed_json",
    '{"data": []}, {"_seal": 1}]}': "malformed_json",
    '{"data": [{"date": "2024-01-01", "value": NaN}]}': "malformed_json",
    '{"data": [{"date": "2024-01-01", "value": 01}]}': "malformed_json",
    '{"Information": "No more calls today."}': "missing_array",
    '{"data": null}': "missing_array",
    '{"data": []}': "missing_array",
    '{"Data": [{"date": "2024-01-01", "value": "1"}]}': "missing_array",
    '{"data": [{"date": "2024-01-01", "Value": "1", "extra": {"value": "1"}}]}': "missing_value_field",
    body([(D1, "1e12"), ("2024-13-01", ".")], "data"): "bad_date",
    body([(D1, "1"), (None, ".")], "data"): "bad_date",
    body([(D1, "1"), (D2, "inf")], "data"): "bad_value",
    body([("", "."), (D2, "1")], "data"): None,
    body([(D1, "."), (D2, ".")], "data"): None,
    '{"observations": 5, "_seal": [], "data": [{"date": "2024-01-01", "val\\u0075e": "1"}]}': None,
}


def payloads(spark, bodies, source="ALPHA_VANTAGE"):
    return create_df(
        spark,
        [
            (payload_id, source, "S", BASE_TIME, text)
            for payload_id, text in enumerate(bodies)
        ],
        PAYLOADS,
    )


def collect_daily_values(spark, text):
    return collect_by_series(
        explode_daily_values(parse(payloads(spark, [text])), "payload_id"), "payload_id"
    ).get(0, {})


def test_parse_reports_first_applicable_error(spark):
    errors = [
        error
        for _, error in collect_sorted_rows(
            parse(payloads(spark, EXPECTED_ERROR_BY_PAYLOAD)), "payload_id", "flaw"
        )
    ]
    assert dict(zip(EXPECTED_ERROR_BY_PAYLOAD, errors)) == EXPECTED_ERROR_BY_PAYLOAD


def test_source_determines_payload_schema(spark):
    bodies = [
        body([(D1, "1")]),
        body([(D1, "1")], "data"),
        body([(D1, "1")], field="price"),
    ]
    parsed_df = parse(
        payloads(spark, bodies, "FRED").union(payloads(spark, bodies[:1], "fred"))
    )
    errors = [
        row[-1]
        for row in collect_sorted_rows(parsed_df, "source", "payload_id", "flaw")
    ]
    assert errors == [None, "missing_array", "missing_value_field", "unknown_source"]


@pytest.mark.parametrize(
    "records, expected",
    [
        pytest.param(
            [(D1, "."), (D2, "1.5"), (D3, ".")], {D2: 1.5, D3: 1.5}, id="oldest first"
        ),
        pytest.param(
            [(D3, "."), (D2, "70"), (D1, ".")], {D2: 70, D1: 70}, id="newest first"
        ),
        pytest.param([(D1, "."), (D2, ".")], {}, id="no number"),
        pytest.param(
            [(f"{D1} 12:00", "1"), (f"{D1} 10:00", "2")],
            {D1: 2},
            id="last record of a day wins",
        ),
        pytest.param(
            [(D1, "1"), (D2, "2"), (D1, None)],
            {D1: 2, D2: 2},
            id="even if it was filled",
        ),
    ],
)
def test_missing_values_are_forward_filled_in_record_order(spark, records, expected):
    assert collect_daily_values(spark, body(records, "data")) == expected


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ('"value": "1", "price": "7"', '"price": "8"', {D1: 1, D2: 1}),
        ('"value": null, "price": "7"', '"price": "8"', {}),
        ('"price": "7"', '"price": 8', {D1: 7, D2: 8}),
    ],
)
def test_value_field_is_selected_once_per_payload(spark, first, second, expected):
    assert (
        collect_daily_values(
            spark,
            f'{{"data": [{{"date": "{D1}", {first}}}, {{"date": "{D2}", {second}}}]}}',
        )
        == expected
    )


def test_non_string_values_preserve_raw_json(spark):
    raw_values = ["1.50", "-0", "1E+2", "12345678901234567890.123456789", "true"]
    raw_values += ['{"a": 1.0, "b": "]}"}', "[ 1.50,\n[] ]"]
    records = ", ".join(
        f'{{"date": " x ", "value" : {raw_value}}}' for raw_value in raw_values
    )
    records_df = extract_raw_records(payloads(spark, [f'{{"data": [{records}]}}']))
    assert collect_sorted_rows(records_df, "pos", "date_text", "value_text") == [
        (k, " x ", text) for k, text in enumerate(raw_values)
    ]


def test_raw_json_is_preserved_with_deep_nesting_and_escaped_keys(spark):
    nested, deeply_nested = (
        "[" * depth + '1.50, {"value": [2 ]}' + "]" * depth for depth in (40, 3_000)
    )
    records = rf"""{{"date": {nested}, "value": {deeply_nested}}}, {{"d\u0061te": {{ }}, "va\u006Cue": 1.50, "x": [1.0]}}"""
    records_df = extract_raw_records(payloads(spark, [f'{{"data": [{records}]}} ']))
    assert collect_sorted_rows(records_df, "pos", "date_text", "value_text") == [
        (0, nested, deeply_nested),
        (1, "{ }", "1.50"),
    ]
    assert collect_daily_values(
        spark,
        rf'{{"data": [{{"date": "{D1}", "\u0076alue": 1.000049999999999999999}}]}}',
    ) == {D1: 1}


def test_raw_extraction_rejects_malformed_json(spark):
    # The malformed bodies are synthetic test data.
    values = [
        "[1,]",
        "[1}",
        "[[1]",
        "[1]]",
        '["a]',
        "[1] [2]",
        "{[1]: 2}",
        '1, [1]: "x", "date": []',
    ]
    bodies = [
        *(f'{{"data": [{{"value": {value}}}]}}' for value in values),
        '{"data": [{"value": [',
        '"value": [',
    ]
    assert extract_raw_records(payloads(spark, bodies)).isEmpty()


def test_non_string_interval_preserves_raw_json(spark):
    intervals = ["1.50", '{"value":5}', '[ {"interval": [1.0]} ]', "true"]
    bodies = [
        f'{{"interval": {text}, "data": [{{"date": "{D1}", "value": 1}}]}}'
        for text in intervals
    ]
    metrics_df = compute_cleaning_metrics(payloads(spark, bodies))
    assert collect_sorted_rows(metrics_df, "payload_id", "declared_interval") == list(
        enumerate(intervals)
    )


def test_forward_fill_ignores_values_before_start_date(spark):
    parsed_df = parse(
        payloads(spark, [body([(D1, "1"), (D2, "."), (D3, "3")], "data")])
    )
    assert collect_by_series(
        explode_daily_values(since(parsed_df, day(D2)), "payload_id"), "payload_id"
    ) == {0: {D3: 3}}


def test_large_payload_is_fully_forward_filled(spark):
    dates = [str(date(1800, 1, 1) + timedelta(days=k)) for k in range(60_000)]
    records = [(text, "." if k else "4") for k, text in enumerate([*dates, dates[0]])]
    assert collect_daily_values(spark, body(records, "data")) == dict.fromkeys(dates, 4)


def test_field_profile_counts_null_and_non_string_values(spark):
    text = r'{"data": [{"a": "1", "b\"": {"c": "x"}}, {"a": 1, "b\"": null}, {"a": "\\", "": ""}]}'
    profile_df = profile_record_fields(payloads(spark, [text]))
    expected = [("", 1, 0, 0), ("a", 3, 0, 1), ('b"', 2, 1, 1)]
    assert (
        collect_sorted_rows(profile_df, "field", "n_records", "n_null", "n_not_text")
        == expected
    )


def test_fuzzed_payloads_match_python_reference(spark):
    rng = random.Random(2)
    valid_body = '{"n":[1,{"value":2}],'
    valid_body += '"data":[{"date":"2024-01-02","price":-1.5e1,"x":"\\""},{"date":"2000-01-01","price":null}]}'
    tokens = [
        *"{}[]\",:\\ \t\n\x00'/.-e0",
        "",
        "",
        "null",
        "NaN",
        "true",
        '"value":',
        '"value":3,',
        "{},",
        "\ufeff",
    ]
    bodies = []
    for _ in range(6_000):
        text = valid_body
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(tokens) + text[pos + rng.choice([0, 0, 1, 4]) :]
            )
        bodies.append(text)
    parsed_df = parse(payloads(spark, bodies))
    actual = {
        payload_id: (error, {})
        for payload_id, error in collect_sorted_rows(parsed_df, "payload_id", "flaw")
    }
    for row in explode_daily_values(parsed_df, "payload_id").collect():
        actual[row.payload_id][1][row.date] = (row.value, row.filled)
    for payload_id, text in enumerate(bodies):
        assert actual[payload_id] == plain_python.clean_payload(
            "ALPHA_VANTAGE", text
        ), text
