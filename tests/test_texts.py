import random
from datetime import date
from decimal import Decimal

import pytest

from seriesmill.operators.history import coerce_records
from seriesmill.schemas import HISTORY_RECORDS
from tests.helpers import create_df, override_spark_conf
from tests.plain_python import parse_date, parse_value

VALID_NUMBER_CASES = {
    "1.5": "1.5",
    " 2\t": "2",
    "1e3": "1000",
    "+3": "3",
    ".5": "0.5",
    "5.": "5",
    "5.E-1": "0.5",
    "1.00005": "1.0001",
    "-1.00005": "-1.0001",
    "1.000049999999999999999999999999999999999999999": "1",
    "5e-5": "0.0001",
    "1e-99999999999": "0",
    "0e99999999999": "0",
    "0" * 60 + "7": "7",
    "99999999999.99994": "99999999999.9999",
}
MISSING_VALUES = [
    None,
    "",
    ".",
    "1,000",
    "1_000",
    "N/A",
    "null",
    "True",
    "0x1A",
    "1.5%",
]
MISSING_VALUES += ["nan", "1d", "1f", "1e400", "１", "\xa01"]
OUT_OF_RANGE_VALUES = [
    "inf",
    "-Infinity",
    "+INF ",
    "1e12",
    "1e308",
    "-100000000000",
    "99999999999.99995",
]

VALID_DATE_CASES = {
    "2024-01-05": date(2024, 1, 5),
    "\n2024-1-5 ": date(2024, 1, 5),
    "2024-02-29T23:59:59-11:00": date(2024, 2, 29),
    "2024-01-05 whenever": date(2024, 1, 5),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
}
INVALID_DATES = ["2023-02-29", "2024-13-01", "0000-01-01", "2024", "2024-01"]
INVALID_DATES += ["20240105", "01/05/2024", "2024-01-05t1", "+2024-1-5"]


def collect_coerced_rows(spark, texts):
    records_df = create_df(
        spark,
        [("S", pos, text, text) for pos, text in enumerate(texts)],
        HISTORY_RECORDS,
    )
    return sorted(coerce_records(records_df).collect(), key=lambda row: row.pos)


def test_numbers_are_rounded_half_away_from_zero(spark):
    expected = [(Decimal(number), "number") for number in VALID_NUMBER_CASES.values()]
    assert [
        (row.value, row.value_class)
        for row in collect_coerced_rows(spark, VALID_NUMBER_CASES)
    ] == expected


@pytest.mark.parametrize(
    "texts, kind", [(MISSING_VALUES, "missing"), (OUT_OF_RANGE_VALUES, "unstorable")]
)
def test_missing_and_out_of_range_values_become_null_with_reason(spark, texts, kind):
    assert {
        (row.value, row.value_class) for row in collect_coerced_rows(spark, texts)
    } == {(None, kind)}


def test_date_parsing_drops_time_component(spark):
    assert [
        (row.date, row.date_class)
        for row in collect_coerced_rows(spark, VALID_DATE_CASES)
    ] == [(day, "valid") for day in VALID_DATE_CASES.values()]


@pytest.mark.parametrize(
    "texts, kind", [([None, "", " \t"], "blank"), (INVALID_DATES, "invalid")]
)
def test_blank_and_invalid_dates_become_null_with_reason(spark, texts, kind):
    assert {
        (row.date, row.date_class) for row in collect_coerced_rows(spark, texts)
    } == {(None, kind)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fuzzed_strings_match_python_reference(spark, ansi):
    # Synthetic data: well-formed strings with a few random character mutations.
    rng = random.Random(1)
    texts = []
    for _ in range(8_000):
        chars = list(
            rng.choice(
                [
                    *VALID_NUMBER_CASES,
                    *OUT_OF_RANGE_VALUES,
                    *VALID_DATE_CASES,
                    *VALID_DATE_CASES,
                ]
            )
        )
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                [*"0159+-.eET \t\n\x0b\x00\x1c\x85\xa0ıİ٣", ""]
            )
        texts.append("".join(chars))
    with override_spark_conf(spark, "spark.sql.ansi.enabled", ansi):
        for text, row in zip(texts, collect_coerced_rows(spark, texts), strict=True):
            assert tuple(row[2:]) == (*parse_date(text), *parse_value(text)), repr(text)
