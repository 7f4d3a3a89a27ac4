"""Strict, standard-compliant ``from_json`` parsing that preserves the original text of values.

By default, Spark accepts single quotes, ``NaN`` and trailing content after the closing brace, and it
reformats values that are read as strings: ``1.50`` is parsed as a double and becomes ``1.5``.
"""

from collections.abc import Sequence

from seriesmill.functions.arrays import let

_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'maxNestingDepth', '2147483647', 'columnNameOfCorruptRecord', 'unreadable')"""
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_ESCAPED_LETTER = r"\\u00[67]"

STRING_PREFIX = "~"


def parse_object(text: str, fields: str) -> str:
    """Parse the text into a struct of ``fields`` (DDL) and ``_seal``; null unless it is exactly one matching object.

    The text is parsed as the first element of a two-element array. The other is a sentinel holding the
    text's hash, which ends up second only if the text is one complete value with no trailing content.
    """
    checksum = f"string(xxhash64({text}))"
    wrapped = f"""concat('{{"sealed":[', {text}, ',{{"_seal":', {checksum}, '}}]}}')"""
    parsed = f"from_json({wrapped}, 'sealed array<struct<{fields}, _seal string>>, unreadable string', {_JSON_OPTIONS})"
    is_valid = f"parsed.unreadable IS NULL AND get(parsed.sealed, 1)._seal = {checksum}"
    return let("parsed", parsed, f"IF({is_valid}, get(parsed.sealed, 0), NULL)")


def is_json(text: str) -> str:
    """Check that the text is exactly one JSON value. Nothing else parses both as a field value and inside an array."""
    wrapped = f"""concat('{{"keyed":', {text}, ',"listed":[', {text}, ']}}')"""
    return f"({parse_object(wrapped, 'unused string')} IS NOT NULL)"


def quote_numbers(text: str, keys: Sequence[str]) -> str:
    """Quote the numeric values of ``keys`` so that parsing preserves every digit.

    Valid JSON stays valid and invalid JSON stays invalid.
    """
    pattern = f"({_key_pattern(keys)})({_NUMBER})"
    return f"""IF({_may_have_value(text, keys, "[-0-9]")}, regexp_replace({text}, r'{pattern}', '$1"$2"'), {text})"""


def quote_values(text: str, keys: Sequence[str], depth: int) -> str:
    """Apply ``quote_numbers``, and also quote array and object values of ``keys`` at nesting level ``depth``.

    The text is split after each bracket outside a string. If bracket k is the j-th opening bracket, the depth
    before it is 2j - k, so opening and closing brackets are matched without recursion at any nesting depth.
    """
    chunks = rf"""regexp_extract_all({text}, r'(?s)\G(?:[^"\[\]{{}}]++|"{_STRING_REST})*+(?:[\[\]{{}}]|.*+)', 0)"""

    def find_brackets(bracket_chars: str, depth_expr: str) -> str:
        indices = f"filter(sequence(0, size(chunks) - 1), k -> right(chunks[k], 1) IN ({bracket_chars}))"
        return f"filter({indices}, (k, j) -> {depth_expr} = {depth})"

    open_indices = find_brackets("'[', '{'", "2 * j - k")
    close_indices = find_brackets("']', '}'", "k - 2 * j - 1")
    boundaries = f"array_distinct(sort_array(concat(array(-1, size(chunks) - 1), {open_indices}, {close_indices})))"
    segment = (
        "array_join(transform(sequence(cut + 1, cuts[i + 1]), k -> chunks[k]), '')"
    )
    # Even-indexed segments end with a value's opening bracket; odd-indexed segments hold the rest of that value.
    segments = let(
        "cuts",
        boundaries,
        f"transform(slice(cuts, 1, size(cuts) - 1), (cut, i) -> {segment})",
    )
    should_quote = rf"lead RLIKE r'{_key_pattern(keys)}.\z' AND {is_json('held')}"
    value = f"left(lead, length(lead) - 1) || IF(i + 1 < size(parts) AND {should_quote}, {_to_json_string('held')}, held)"
    segment_pair = let(
        "held", "concat_ws('', right(lead, 1), get(parts, i + 1))", value
    )
    quoted = let(
        "parts",
        segments,
        f"array_join(transform(parts, (lead, i) -> IF(i % 2 = 0, {segment_pair}, '')), '')",
    )
    flattened = f"IF({_may_have_value(text, keys, r'[\[{]')}, {let('chunks', chunks, quoted)}, {text})"
    return let("flat", flattened, quote_numbers("flat", keys))


def _to_json_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"


def _key_pattern(keys: Sequence[str]) -> str:
    """Build a regex matching any of the keys followed by a colon. Each letter may be a Unicode escape."""
    patterns = (
        "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in key)
        for key in keys
    )
    return rf'"(?:{"|".join(patterns)})"\s*+:\s*+'


def _may_have_value(text: str, keys: Sequence[str], value_start: str) -> str:
    """Check whether the text may need rewriting. Most do not, and a search per key is several times faster."""
    patterns = [*(rf'"{key}"\s*+:\s*+{value_start}' for key in keys), _ESCAPED_LETTER]
    return " OR ".join(f"{text} RLIKE r'{pattern}'" for pattern in patterns)


def prefix_strings(text: str) -> str:
    """Prefix every key and string with ``STRING_PREFIX`` to distinguish ``"1"`` from ``1`` after parsing."""
    return rf"""regexp_replace({text}, r'(?s)\G([^"]*+")({_STRING_REST})', '$1{STRING_PREFIX}$2')"""
