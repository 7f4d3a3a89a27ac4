import math

import pytest

from seriesmill.operators.units import harmonize, convert_to_home_currency
from seriesmill.plans.series import harmonize_units
from seriesmill.schemas import EXCHANGE_RATES, INDICATORS, UNIT_TERMS
from tests.helpers import collect_by_series, day, create_df, observations

UNIT_CASES = {
    "Index Points": ("index points", 1),
    "  index   points": ("index points", 1),
    "Points, Base Year 100": ("index points", 1),
    "Per cent": ("percent", 1),
    "Basis Points per Year": ("percent per year", 0.01),
    "Percent of Total": ("percent of total", 1),
    "Crowns": ("crowns", 1),
    "Millions of Crowns": ("crowns", 1e6),
    "Billion of Chained 2017 Dollars": ("chained 2017 dollars", 1e9),
    "Thousand Tonnes": ("kg", 1e6),
    "Crowns per Tonne": ("crowns per kg", 0.001),
    "USD/Barrel": ("usd per m³", 1 / 0.158987294928),
    "Dollars per Barrel": ("usd per m³", 6.289811),
    "USD per Ounce": ("usd per kg", 32.150747),
    "USD per Bushel": ("usd per m³", 28.377593),
    "USD per MMBtu": ("usd per gj", 0.947817),
    "Dollars per Million BTU": ("usd per gj", 0.947817),
    "Thousands": ("units", 1e3),
    "Millions": ("units", 1e6),
    "Index 1982-1984=100": ("index points, 1982-1984=100", 1),
    "Index 2017=100": ("index points, 2017=100", 1),
    "Index (2017 = 100)": ("index points, 2017=100", 1),
    "Marks per Bale": ("marks per bale", 1),
    "円": ("円", 1),
    "": ("", 1),
}


def test_harmonize_normalizes_unit_names_and_scales(spark):
    indicators_df = create_df(
        spark,
        [(key, "S", unit, "FRED", unit) for key, unit in enumerate(UNIT_CASES)],
        INDICATORS,
    )
    observations_df = observations(
        spark, {key: {"2024-01-01": -2} for key in range(len(UNIT_CASES))}
    )
    actual = {
        row.indicator_unit: (row.common_unit, row.common_value)
        for row in harmonize(observations_df, indicators_df).collect()
    }
    assert actual == {
        unit: (common_unit, pytest.approx(-2 * factor))
        for unit, (common_unit, factor) in UNIT_CASES.items()
    }


def test_applies_glossary_terms_and_exchange_rates(spark):
    units = ["Thousand Marks per Bale", "Crowns per Cask", "Rings"]
    indicators_df = create_df(
        spark,
        [(key, "S", unit, "FRED", unit) for key, unit in enumerate(units)],
        INDICATORS,
    )
    dates = ["2024-01-01", "2024-01-02", "2024-01-04", "2030-01-01"]
    glossary_df = create_df(
        spark, [(1, "bale", "tonne", 0.25), (2, "cask", "m³", math.nan)], UNIT_TERMS
    )
    quotes = [
        ("marks", "2024-01-02", 9.0),
        ("marks", "2024-01-02", 2.0),
        ("marks", "2024-01-03", -1.0),
    ]
    quotes += [
        ("marks", "2024-01-05", 3.0),
        ("marks", "2024-01-09", math.inf),
        ("rings", "2020-01-01", None),
    ]
    rate_rows = [
        (rate_id, currency, day(date_str), rate)
        for rate_id, (currency, date_str, rate) in enumerate(quotes)
    ]
    observations_df = observations(
        spark, {key: dict.fromkeys(dates, 1) for key in range(3)}
    )
    converted_df = convert_to_home_currency(
        harmonize(observations_df, indicators_df, glossary_df),
        create_df(spark, rate_rows * 2, EXCHANGE_RATES),
        "crowns",
    )
    assert collect_by_series(converted_df, "home_unit", "home_value") == {
        "crowns per kg": dict(zip(dates, [None, 8, 8, 12])),
        "crowns per cask": dict.fromkeys(dates, 1),
        "crowns": dict.fromkeys(dates),
    }
