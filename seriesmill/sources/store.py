"""Storage for the indicators and observations tables and their load audit tables."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill import schemas
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.skew import estimate_size_in_bytes
from seriesmill.schemas import (
    DATE,
    FETCH_ORDER,
    INT,
    LONG,
    OBSERVATION_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from seriesmill.sources.table import KeyedTable, Table

REJECTED_PAYLOADS = columns(
    payload_id=LONG,
    source=STRING,
    series_key=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
    reason=STRING,
)
REJECTED_FETCHES = columns(fetch_id=LONG, first_pos=INT, reason=STRING)
LOAD_REPORT = columns(
    indicator_symbol=STRING,
    indicator_name=STRING,
    payload_id=LONG,
    status=STRING,
    reason=STRING,
    n_rows=LONG,
)
LAST_LOADS = columns(
    indicator_id=LONG,
    last_load=columns(
        source=STRING,
        series_key=STRING,
        fetched_at=TIMESTAMP,
        payload_id=LONG,
        cleaning=STRING,
        first_date=DATE,
        last_date=DATE,
    ),
)


class Store:
    """A collection of tables, each stored at ``<path>/<table name>``.

    ``indicators``, ``observations``
        The series and their values. A series has at most one row per day, so its size is bounded
        regardless of the store's size. Each series is stored in a single file, sorted by date.
    ``open_fetches``
        Pending fetches that an invalid row could still cause to be rejected, with one row per fetch,
        series and date. Readers see these rows, but the rows they replace are retained until ``settle``.
    ``last_loads``
        The payload that each series was last loaded from, and the date range it covered.
    ``rejected_payloads``, ``refused_fetches``
        Rejected input and the rejection reasons.
    ``load_report``
        The outcome of the latest nightly load for every configured series.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.indicators = Table(
            spark, f"{self.path}/indicators", schemas.STORED_INDICATORS
        )
        self.observations = KeyedTable(
            spark,
            f"{self.path}/observations",
            schemas.STORED_OBSERVATIONS,
            key=OBSERVATION_KEY,
            order=FETCH_ORDER,
            cluster_by=["indicator_id"],
        )
        self.open_fetches = KeyedTable(
            spark,
            f"{self.path}/open_fetches",
            schemas.STORED_OBSERVATIONS,
            ["fetch_id", *OBSERVATION_KEY],
            FETCH_ORDER,
        )
        self.last_loads = KeyedTable(
            spark, f"{self.path}/last_loads", LAST_LOADS, key=["indicator_id"]
        )
        self.rejected_payloads = open_rejected_payloads_table(
            spark, f"{self.path}/rejected_payloads"
        )
        self.refused_fetches = KeyedTable(
            spark, f"{self.path}/refused_fetches", REJECTED_FETCHES, key=["fetch_id"]
        )
        self.load_report = Table(spark, f"{self.path}/load_report", LOAD_REPORT)

    def create(
        self, indicators: str | None = None, observations: str | None = None
    ) -> "Store":
        """Create the two main tables if they do not exist, optionally backed by existing Parquet data."""
        self.indicators.create(adopt=indicators)
        self.observations.create(adopt=observations)
        return self

    def tables(self) -> list[Table]:
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def read_indicators(self) -> DataFrame:
        """Return all stored series."""
        return self.indicators.read().select(*schemas.INDICATORS.names)

    def read_routes(self) -> DataFrame:
        """Return each series in the latest registered config with the route key of its payloads."""
        configured_df = self.indicators.read().filter("action <> 'unlisted'")
        return configured_df.selectExpr(
            "indicator_id",
            *schemas.SERIES_KEY,
            "indicator_source AS source",
            "series_key",
        )

    def read_observations(self, with_fetch: bool = False) -> DataFrame:
        """Return the current value per series and date. ``with_fetch`` adds the fetch metadata columns."""
        # Read open fetches first so that a concurrent settle() causes them to be read twice rather than missed.
        streamed_df = self._streamed_rows()
        observations_df = (
            self.observations.read()
            if streamed_df is None
            else self.observations.read_with(streamed_df)
        )
        return (
            observations_df
            if with_fetch
            else observations_df.select(*schemas.OBSERVATIONS.names)
        )

    def settle(self) -> None:
        """Commit open fetches to the observations table. Call only after all their rows have arrived."""
        version = self.open_fetches.version()
        streamed_df = self._streamed_rows()
        if streamed_df is not None:
            open_fetch_bytes = estimate_size_in_bytes(
                self.open_fetches.scan(self.open_fetches.locations())
            )
            self.observations.stage_upsert(streamed_df, open_fetch_bytes).publish()
            self.open_fetches.publish(version + 1, [])

    def without_refused(self, df: DataFrame) -> DataFrame:
        """Filter out rows that belong to rejected fetches."""
        if not self.refused_fetches.exists():
            return df
        return df.join(
            self.refused_fetches.scan(self.refused_fetches.locations()),
            "fetch_id",
            "left_anti",
        )

    def behind_loads(self, df: DataFrame) -> DataFrame:
        """Null out ``fetched_at`` on late-arriving rows so they can add dates but not overwrite loaded values.

        A row is late if it was fetched before its series' last load and falls within that load's date range.
        Loads do not rewrite unchanged values, which keep an old fetch time and could otherwise lose to a late row.
        """
        if not self.last_loads.exists():
            return df
        is_late = """(fetched_at, fetch_id) < (last_load.fetched_at, last_load.payload_id)
                     AND date BETWEEN last_load.first_date AND last_load.last_date"""
        joined_df = df.join(self.last_loads.read(), "indicator_id", "left")
        return joined_df.selectExpr(
            "* EXCEPT (last_load, fetched_at)",
            f"IF({is_late}, NULL, fetched_at) AS fetched_at",
        )

    def _streamed_rows(self) -> DataFrame | None:
        if not self.open_fetches.locations():
            return None
        valid_df = self.without_refused(
            self.open_fetches.scan(self.open_fetches.locations())
        )
        return self.behind_loads(
            get_latest_rows(valid_df, OBSERVATION_KEY, FETCH_ORDER)
        )


def open_rejected_payloads_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table, which has one row per payload with its body and rejection reason."""
    return KeyedTable(spark, path, REJECTED_PAYLOADS, key=["payload_id"])
