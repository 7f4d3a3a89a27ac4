"""Readers for a directory of input tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesmill import schemas
from seriesmill.sources.files import read_parquet, stream_parquet
from seriesmill.sources.landing import LandingZone, read_payloads, stream_payloads
from seriesmill.sources.scratch import new_scratch_path
from seriesmill.sources.store import Store


class DataFolder:
    """Read-only access to the input tables, using their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def location(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"

    def series_config(self) -> DataFrame:
        return self._read("series_config", schemas.SERIES_CONFIG)

    def indicators(self) -> DataFrame:
        return self._read("indicators", schemas.INDICATORS)

    def observations(self) -> DataFrame:
        return self._read("observations", schemas.OBSERVATIONS)

    def payloads(self) -> DataFrame:
        return read_payloads(self.spark, self.location("payloads"))

    def history_records(self) -> DataFrame:
        return self._read("history_records", schemas.HISTORY_RECORDS)

    def staged_observations(self) -> DataFrame:
        return self._read("staged_observations", schemas.STAGED_OBSERVATIONS)

    def view_requests(self) -> DataFrame:
        return self._read("view_requests", schemas.VIEW_REQUESTS)

    def view_picks(self) -> DataFrame:
        return self._read("view_picks", schemas.VIEW_PICKS)

    def source_responses(self) -> DataFrame:
        return self._read("source_responses", schemas.SOURCE_RESPONSES)

    def unit_terms(self) -> DataFrame:
        return self._read("unit_terms", schemas.UNIT_TERMS)

    def exchange_rates(self) -> DataFrame:
        return self._read("exchange_rates", schemas.EXCHANGE_RATES)

    def payload_stream(self) -> DataFrame:
        return stream_payloads(self.spark, self.location("payloads"))

    def staged_stream(self) -> DataFrame:
        return stream_parquet(
            self.spark,
            self.location("staged_observations"),
            schemas.STAGED_OBSERVATIONS,
        )

    def scratch_store(self) -> Store:
        """Create a store in scratch space, seeded with this directory's indicators and observations."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        return store.create(self.location("indicators"), self.location("observations"))

    def scratch_landing(self) -> LandingZone:
        """Create a landing zone in scratch space, seeded with this directory's payloads and failed calls."""
        failed_calls_df = self._read("failed_calls", schemas.FAILED_CALLS)
        return LandingZone(
            self.spark,
            new_scratch_path(self.spark, "landing"),
            self.payloads(),
            failed_calls_df,
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, self.location(table_name), schema)
