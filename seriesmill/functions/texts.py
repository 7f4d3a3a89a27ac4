"""Parse raw date and value strings into typed values. Malformed input never raises an error.

A date string is valid, blank or invalid. A value string is a number, unstorable (out of range for
the stored type) or missing (everything else, such as the common placeholder ``.``). Leading and
trailing ASCII whitespace is ignored.
"""

from seriesmill.schemas import VALUE

# Spark's casts are more lenient than these patterns: they read "2024" as a date, and "7d" or
# full-width digits as numbers. Strings are therefore validated against a pattern before casting.
_DATE = r"\A\s*+(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:\s*+\z|[ T])"
_ISO_DATE_LIST = r"\A(?:(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2},)*+\z"
_DIGITS = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A\s*+{_DIGITS}\s*+\z"
_NUMBER = rf"\A\s*+{_DIGITS}(?:[eE][+-]?+[0-9]++)?+\s*+\z"
_INFINITY = r"(?i)\A\s*+[+-]?inf(?:inity)?\s*+\z"
_PADDING = r"\A\s++|\s++\z"
_BLANK = r"\A\s*+\z"


def string_literal(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return f"({text} IS NULL OR {text} RLIKE r'{_BLANK}')"


def parse_date(text: str, fallback_format: str | None = None) -> str:
    """Parse a year-month-day string as a date, ignoring any time component. Return null if it is invalid.

    Formats are never inferred. ``fallback_format`` is an extra Spark pattern to accept, such as ``MM/dd/yyyy``.
    """
    trimmed = f"regexp_replace({text}, r'{_PADDING}', '')"
    fallback = (
        f"try_to_date({trimmed}, {string_literal(fallback_format)})"
        if fallback_format
        else "NULL"
    )
    return f"IF({text} RLIKE r'{_DATE}', try_cast({text} AS DATE), {fallback})"


def parse_dates(texts: str, fallback_format: str | None = None) -> str:
    """Apply ``parse_date`` to an array of strings, with a single-match fast path when all are ISO dates."""
    elementwise = f"transform({texts}, text -> {parse_date('text', fallback_format)})"
    if fallback_format:
        return elementwise
    all_iso_dates = f"concat(array_join({texts}, ','), ',') RLIKE r'{_ISO_DATE_LIST}'"
    return f"IF({all_iso_dates}, try_cast({texts} AS ARRAY<DATE>), {elementwise})"


def parse_number(text: str) -> str:
    """Parse a numeric string as a stored value, rounding half away from zero. Return null if invalid or too large.

    Scientific notation is range-checked first, because the cast could build a number with billions of digits.
    """
    decimal_value = f"try_cast({text} AS {VALUE.simpleString()})"
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN {decimal_value}
                    WHEN {text} NOT RLIKE r'{_NUMBER}' THEN NULL
                    WHEN {magnitude} < 1e-5 THEN 0
                    WHEN {magnitude} < 1e12 THEN {decimal_value} END"""


def is_out_of_range(text: str, parsed_number: str) -> str:
    """Check whether the text is infinite or too large to store, given its ``parse_number`` result."""
    return f"""CASE WHEN {parsed_number} IS NOT NULL OR {text} IS NULL THEN false
                    WHEN {text} RLIKE r'{_NUMBER}' THEN abs(try_cast({text} AS DOUBLE)) < double('Infinity')
                    ELSE {text} RLIKE r'{_INFINITY}' END"""


def date_class(text: str, parsed_date: str) -> str:
    """Classify the text as 'valid', 'blank' or 'invalid', given its ``parse_date`` result."""
    return f"CASE WHEN {parsed_date} IS NOT NULL THEN 'valid' WHEN {is_blank(text)} THEN 'blank' ELSE 'invalid' END"


def value_class(text: str, parsed_number: str) -> str:
    """Classify the text as 'number', 'unstorable' or 'missing', given its ``parse_number`` result."""
    return f"""CASE WHEN {parsed_number} IS NOT NULL THEN 'number'
                    WHEN {is_out_of_range(text, parsed_number)} THEN 'unstorable' ELSE 'missing' END"""
