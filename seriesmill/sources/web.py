"""Rate-limited calls to provider APIs from Spark tasks."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, url_encode, when
from pyspark.sql.pandas.types import to_arrow_schema

from seriesmill.schemas import INT, LONG, ROUTE_KEY, STRING, columns
from seriesmill.sources.providers import (
    ALPHA_VANTAGE,
    DEFAULT_INTERVAL,
    FRED,
    FULL_HISTORY_START,
    METALS_SYMBOL,
)

# Takes one call's columns and returns the response body, or raises ``OSError``.
Client = Callable[[Mapping[str, Any]], str]

# Maps each call to its ID, route key, ``http_status`` (null if there was no response) and ``body``.
Transport = Callable[[DataFrame], DataFrame]

_RESPONSES = columns(
    payload_id=LONG, source=STRING, series_key=STRING, http_status=INT, body=STRING
)


def build_request_url(
    start_date: str = FULL_HISTORY_START, interval: str = DEFAULT_INTERVAL
) -> Column:
    """Build the URL that requests a config entry's history, excluding the API key."""
    source = col("indicator_source")
    symbol = col("indicator_symbol")

    def build_url(
        base_url: str, param_name: str, param_value: Column, **static_params: str
    ) -> Column:
        return concat(
            lit(f"{base_url}?{urllib.parse.urlencode(static_params)}&{param_name}="),
            url_encode(param_value),
        )

    fred_url = build_url(
        FRED.url, "series_id", symbol, file_type="json", observation_start=start_date
    )
    metal_url = build_url(
        ALPHA_VANTAGE.url,
        "symbol",
        col("request_symbol"),
        function=METALS_SYMBOL,
        interval=interval,
    )
    commodity_url = build_url(
        ALPHA_VANTAGE.url, "function", symbol, interval=interval, datatype="json"
    )
    return (
        when(source == FRED.name, fred_url)
        .when(symbol == METALS_SYMBOL, metal_url)
        .otherwise(commodity_url)
    )


@dataclass(frozen=True)
class HttpClient:
    """Sends a GET request to a call's ``url``. The API key is added only here to keep it out of tables and query plans."""

    api_keys: Mapping[str, str] = field(repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, call: Mapping[str, Any]) -> str:
        api_key_param = urllib.parse.urlencode(
            {call["key_parameter"]: self.api_keys[call["source"]]}
        )
        with urllib.request.urlopen(
            f"{call['url']}&{api_key_param}", timeout=self.timeout_seconds
        ) as response:
            return response.read().decode("utf-8", errors="replace")


def download(
    calls: DataFrame, client: Client, pause_seconds: float = 0.5, connections: int = 8
) -> DataFrame:
    """Execute the calls and return responses in ``Transport`` format. A failed call does not stop the others.

    Calls are distributed across ``connections`` tasks, throttled to a combined rate of one call per
    ``pause_seconds`` for each source. Every Spark action on the result repeats the calls, so
    materialize it before use.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_call_at = (
            time.monotonic() + pause_seconds * TaskContext.get().partitionId()
        )
        next_call_at = defaultdict(lambda: first_call_at)
        for call in (call for batch in batches for call in batch.to_pylist()):
            time.sleep(max(next_call_at[call["source"]] - time.monotonic(), 0))
            next_call_at[call["source"]] = (
                time.monotonic() + pause_seconds * connections
            )
            yield pa.RecordBatch.from_pylist(
                [call | _execute_call(client, call)], to_arrow_schema(_RESPONSES)
            )

    partitioned_df = calls.repartition(connections, "payload_id").sortWithinPartitions(
        "payload_id"
    )
    return partitioned_df.mapInArrow(fetch_partition, _RESPONSES)


def replay_responses(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Join calls to pre-downloaded responses, one per route, as a ``Transport`` for clusters without internet access."""
    return calls.join(responses, ROUTE_KEY, "left").select(*_RESPONSES.names)


def _execute_call(
    client: Client, call: Mapping[str, Any]
) -> dict[str, int | str | None]:
    """Return a call's HTTP status and body. Error messages are discarded because they may expose the API key in the URL."""
    try:
        return {"http_status": 200, "body": client(call)}
    except urllib.error.HTTPError as error:
        return {"http_status": error.code, "body": None}
    except (OSError, http.client.HTTPException):
        return {"http_status": None, "body": None}
