"""Parse unit strings such as ``Billions of Marks`` or ``USD per Ounce``.

A unit is parsed as ``[scale] quantity [per [scale] quantity]``. Scales and physical measures convert by fixed
factors. Other terms only have their spelling normalized, and indices with different stated bases remain distinct.
"""

from seriesmill.functions.arrays import let

SCALES = {
    "hundred": 1e2,
    "thousand": 1e3,
    "million": 1e6,
    "billion": 1e9,
    "trillion": 1e12,
}

# Each entry is (lowercase regex, canonical unit, conversion factor).
# Ambiguous names follow commodity market conventions: the troy ounce, US bushel and oil barrel.
UNIT_CONVERSIONS = (
    (r"index( points?)?|points?(,? base year 100)?", "index points", 1.0),
    (r"percent|pct|%", "percent", 1.0),
    (r"basis points?|bps?", "percent", 0.01),
    (r"units?|number|count", "units", 1.0),
    (r"persons?|people", "persons", 1.0),
    (r"usd|(u\.?s\.? ?)?(dollars?|\$)", "usd", 1.0),
    (r"(u\.?s\.? )?cents?", "usd", 0.01),
    (r"kilograms?|kg", "kg", 1.0),
    (r"tonnes?|metric tons?", "kg", 1_000.0),
    (r"grams?", "kg", 0.001),
    (r"grains?", "kg", 0.00006479891),
    (r"(troy )?(ounces?|oz)", "kg", 0.0311034768),
    (r"lbs?", "kg", 0.45359237),
    (r"m³|m3|cubic met(re|er)s?", "m³", 1.0),
    (r"lit(re|er)s?", "m³", 0.001),
    (r"gallons?", "m³", 0.003785411784),
    (r"bushels?|bu", "m³", 0.03523907016688),
    (r"barrels?|bbl", "m³", 0.158987294928),
    (r"gigajoules?|gj", "gj", 1.0),
    (r"btus?", "gj", 1.05505585262e-6),
    (r"mmbtu", "gj", 1.05505585262),
    (r"megawatt[ -]hours?|mwh", "gj", 3.6),
    (r"years?|annum", "year", 1.0),
)

_SCALE_PATTERN = rf"\A({'|'.join(SCALES)})s?(?: of | |\z)"
_INDEX_BASE_PATTERN = r"\A(?:index|points?)(?: points?)?[ ,(]+(?:base (?:year )?)?(.*[0-9].*?) ?= ?100\)?\z"


def unit_terms(unit: str) -> str:
    """Split a unit into its numerator and optional denominator, each a struct of ``scale`` and lowercase ``term``."""
    normalized = rf"regexp_replace(trim(regexp_replace(lower({unit}), r'\s+', ' ')), r'\bper cent\b', 'percent')"
    scale_cases = " ".join(
        f"WHEN '{word}' THEN {factor}D" for word, factor in SCALES.items()
    )
    scale = (
        f"CASE regexp_extract(side, r'{_SCALE_PATTERN}', 1) {scale_cases} ELSE 1D END"
    )
    term = let(
        "rest",
        f"regexp_replace(side, r'{_SCALE_PATTERN}', '')",
        "IF(rest = '' AND side <> '', 'units', rest)",
    )
    parts = f"split({normalized}, ' per | ?/ ?(?![0-9])', 2)"
    return f"transform({parts}, side -> named_struct('scale', {scale}, 'term', {term}))"


def to_canonical_unit(term: str) -> str:
    """Map a term to a struct of its canonical unit (``name``) and conversion factor (``size``)."""
    conversion_cases = " ".join(
        rf"WHEN {term} RLIKE r'\A(?:{pattern})\z' THEN named_struct('name', '{name}', 'size', {factor}D)"
        for pattern, name, factor in UNIT_CONVERSIONS
    )
    name = f"regexp_replace({term}, r'{_INDEX_BASE_PATTERN}', 'index points, $1=100')"
    return f"CASE {conversion_cases} ELSE named_struct('name', {name}, 'size', 1D) END"
