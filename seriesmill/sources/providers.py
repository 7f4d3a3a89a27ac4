"""Definitions of the two data providers: names, payload formats, endpoints and rate limits."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Provider:
    """Configuration for a data provider's API.

    ``records_key`` is the top-level key that holds a payload's records, and ``value_fields`` lists the
    candidate value fields in priority order. ``calls_per_day`` is None if there is no daily quota.
    """

    name: str
    records_key: str
    value_fields: tuple[str, ...]
    url: str
    key_parameter: str
    calls_per_day: int | None


FRED = Provider(
    name="FRED",
    records_key="observations",
    value_fields=("value",),
    url="https://api.stlouisfed.org/fred/series/observations",
    key_parameter="api_key",
    calls_per_day=None,
)

ALPHA_VANTAGE = Provider(
    name="ALPHA_VANTAGE",
    records_key="data",
    value_fields=("value", "price"),
    url="https://www.alphavantage.co/query",
    key_parameter="apikey",
    calls_per_day=25,
)

PROVIDERS = {provider.name: provider for provider in (FRED, ALPHA_VANTAGE)}

# All precious metals share one symbol, so a metal's payloads are keyed by its request symbol plus
# this suffix, e.g. GOLD_HISTORY.
METALS_SYMBOL = "GOLD_SILVER_HISTORY"
METALS_SUFFIX = "_HISTORY"

# Cache TTL: payloads newer than this are not refetched.
CACHE_SECONDS = 86_400

# Request defaults: daily values, starting from the earliest supported date.
DEFAULT_INTERVAL = "daily"
FULL_HISTORY_START = "1776-07-04"
