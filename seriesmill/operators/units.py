"""Convert series to common units so that more of them can be plotted in absolute values on one axis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seriesmill.functions.texts import string_literal
from seriesmill.functions.units import to_canonical_unit, unit_terms
from seriesmill.operators.ordering import get_latest_rows, over
from seriesmill.operators.skew import join_skewed_lookup
from seriesmill.sources.scratch import materialize


def harmonize(
    observations: DataFrame, indicators: DataFrame, glossary: DataFrame | None = None
) -> DataFrame:
    """Return each observation with its ``common_unit``, conversion ``factor`` and ``common_value``.

    The optional ``glossary`` maps unit terms to a ``size`` in a ``base_unit`` and overrides built-in conversions.
    Glossary rows without a finite, positive size are ignored. Each distinct unit string is parsed once.
    """
    distinct_units = indicators.select("indicator_unit").distinct()
    terms = distinct_units.selectExpr(
        "*", f"posexplode({unit_terms('indicator_unit')}) AS (place, side)"
    )
    terms = terms.select("indicator_unit", "place", "side.*")
    if glossary is not None:
        terms = terms.join(
            glossary.filter(_is_finite_positive("size")), "term", "left"
        ).selectExpr(
            "indicator_unit",
            "place",
            "scale * coalesce(size, 1) AS scale",
            "coalesce(base_unit, term) AS term",
        )
    conversions = (
        terms.selectExpr("*", f"inline(array({to_canonical_unit('term')}))")
        .groupBy("indicator_unit")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, name, scale * size AS size))) AS sides"
            )
        )
        .selectExpr(
            "indicator_unit",
            "array_join(sides.name, ' per ') AS common_unit",
            "try_divide(sides[0].size, coalesce(get(sides, 1).size, 1)) AS factor",
        )
    )
    unit_lookup = join_skewed_lookup(
        indicators, conversions, ["indicator_unit"], by="indicator_id"
    )
    # Materialize the lookup so Spark knows its size and can broadcast it if small, avoiding an observations shuffle.
    unit_lookup = materialize(
        unit_lookup.select("indicator_id", *conversions.columns), "units"
    )
    return observations.join(unit_lookup, "indicator_id").selectExpr(
        "indicator_id",
        "date",
        "value",
        *conversions.columns,
        "double(value) * factor AS common_value",
    )


def convert_to_home_currency(
    harmonized: DataFrame, rates: DataFrame, home_currency: str
) -> DataFrame:
    """Add ``home_unit`` and ``home_value``, converting each quoted ``currency`` at its as-of exchange ``rate``.

    The as-of rate is the latest finite, positive rate by ``date`` and ``rate_id``, with no staleness limit.
    ``home_value`` is null before a currency's first valid rate. Values in other units pass through unchanged.
    """
    valid_rates = get_latest_rows(
        rates.filter(_is_finite_positive("rate")), ["currency", "date"], ["rate_id"]
    )
    rate_intervals = valid_rates.selectExpr(
        "*", f"coalesce(lead(date) {over(['currency'], ['date'])} - 1, date) AS through"
    )
    daily_rates = materialize(
        rate_intervals.selectExpr(
            "currency", "explode(sequence(date, through)) AS rate_day", "rate"
        ),
        "rates",
    )
    last_rate_date_expr = (
        f"struct(max(date) FILTER (WHERE {_is_finite_positive('rate')}) AS day) AS last"
    )
    currencies = rates.groupBy("currency").agg(expr(last_rate_date_expr))
    amounts = harmonized.selectExpr(
        "*", "substring_index(common_unit, ' per ', 1) AS currency"
    )
    amounts = join_skewed_lookup(
        amounts,
        materialize(currencies, "currencies"),
        ["currency"],
        by="indicator_id",
        how="left",
    )
    amounts = amounts.selectExpr("*", "least(date, last.day) AS rate_day")
    return join_skewed_lookup(
        amounts, daily_rates, ["currency", "rate_day"], by="indicator_id", how="left"
    ).selectExpr(
        *harmonized.columns,
        f"IF(last IS NULL, common_unit, {string_literal(home_currency)} || substr(common_unit, length(currency) + 1)) AS home_unit",
        "common_value * IF(last IS NULL, 1, rate) AS home_value",
    )


def _is_finite_positive(column: str) -> str:
    """Build a SQL predicate for finite, positive values. It excludes NaN, which Spark orders above infinity."""
    return f"{column} > 0 AND {column} < double('Infinity')"
