"""Ingestion, validation, cleaning and auditing of raw payloads."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from seriesmill.jobs import housekeeping, quarantine
from seriesmill.operators import payload_audits, payloads, routing
from seriesmill.plans.defaults import AS_OF
from seriesmill.schemas import ROUTE_KEY
from seriesmill.sources.data_folder import DataFolder
from seriesmill.sources.landing import append_new_payloads, read_payloads
from seriesmill.sources.scratch import new_scratch_path


def land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payloads to the landing zone, read them back, and return the size and digest of each body."""
    landing_path = new_scratch_path(spark, "landing")
    append_new_payloads(DataFolder(spark, data_dir).payloads(), landing_path)
    return payload_audits.compute_digests(read_payloads(spark, landing_path))


def prune_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain only the latest payload per route and report the size of the pruned payloads."""
    return housekeeping.prune_landing(
        DataFolder(spark, data_dir).payloads(), new_scratch_path(spark, "payload-cache")
    )


def payload_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report whether the latest payload for each config entry is within the cache TTL."""
    data = DataFolder(spark, data_dir)
    return routing.compute_freshness(data.series_config(), data.payloads(), now)


def plan_next_fetches(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Schedule route fetches, most overdue first, across days to stay within each source's daily quota."""
    data = DataFolder(spark, data_dir)
    return routing.build_fetch_plan(data.series_config(), data.payloads(), now)


def explode_payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the records of all payload formats into one table, preserving their raw strings."""
    return payloads.extract_raw_records(DataFolder(spark, data_dir).payloads())


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every payload and quarantine the rejected ones."""
    return quarantine.validate_payloads(
        DataFolder(spark, data_dir).payloads(), new_scratch_path(spark, "quarantine")
    )


def normalize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid payload to one decimal value per date, forward-filling missing values in record order."""
    valid_df = payloads.get_valid_payloads(DataFolder(spark, data_dir).payloads())
    return payloads.explode_daily_values(valid_df, "payload_id", *ROUTE_KEY).select(
        "payload_id", "date", *ROUTE_KEY, "value", "filled"
    )


def normalize_from_start_date(
    spark: SparkSession, data_dir: str, start: date = date(2020, 1, 1)
) -> DataFrame:
    """Normalize the latest payload per route after dropping records dated before ``start``."""
    latest_df = payloads.parse(
        payloads.get_latest_payloads(DataFolder(spark, data_dir).payloads())
    )
    return payloads.explode_daily_values(
        payloads.since(latest_df, start), *ROUTE_KEY
    ).select(*ROUTE_KEY, "date", "value")


def payload_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped, filled and overwritten when cleaning each valid payload."""
    return payload_audits.compute_cleaning_metrics(
        DataFolder(spark, data_dir).payloads()
    )


def last_good_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest loadable payload per route, as a fallback when newer ones are unusable."""
    return payload_audits.find_last_usable_payloads(
        DataFolder(spark, data_dir).payloads()
    )


def fill_direction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forward-filling in record order and in date order to detect look-ahead bias."""
    return payload_audits.compare_fill_directions(
        DataFolder(spark, data_dir).payloads()
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile record fields by source and day to detect schema drift (new fields or changed types)."""
    return payload_audits.profile_record_fields(DataFolder(spark, data_dir).payloads())
