"""Input validation jobs. Invalid data is quarantined with a reason and never raises an exception."""

from pyspark.sql import DataFrame

from seriesmill.operators.constraints import find_staged_violations, count_violations
from seriesmill.operators.history import HistoryBatch
from seriesmill.operators.payloads import (
    deduplicate_payloads,
    parse,
    get_rejected_payloads,
)
from seriesmill.operators.staging import StagedRows
from seriesmill.schemas import PAYLOADS, ROUTE_KEY
from seriesmill.sources.scratch import materialize
from seriesmill.sources.store import open_rejected_payloads_table
from seriesmill.sources.table import publish_table, publish_tables


def validate_payloads(payloads: DataFrame, quarantine_path: str) -> DataFrame:
    """Return a validation result for each distinct payload, and upsert rejected payloads into the quarantine table."""
    validated = materialize(
        deduplicate_payloads(parse(payloads).select(*PAYLOADS.names, "flaw")),
        "judged-payloads",
    )
    open_rejected_payloads_table(payloads.sparkSession, quarantine_path).upsert(
        get_rejected_payloads(validated)
    )
    return validated.selectExpr(
        "payload_id", *ROUTE_KEY, "flaw IS NULL AS accepted", "flaw AS reason"
    )


def quarantine_invalid_fetches(
    staged: DataFrame, indicators: DataFrame, output_dir: str
) -> DataFrame:
    """Publish all rows of each fetch to either ``accepted`` or ``quarantined``, and return the validation summary."""
    staged_rows = StagedRows(staged, indicators)
    publish_tables(
        output_dir,
        accepted=staged_rows.accepted_rows(),
        quarantined=staged_rows.refused_rows(),
    )
    return staged_rows.summary()


def check_staged_rows(
    staged: DataFrame, indicators: DataFrame, observations: DataFrame, path: str
) -> DataFrame:
    """Publish the rows that would violate a constraint on a plain insert, and return counts per run and rule."""
    return count_violations(
        staged,
        publish_table(find_staged_violations(staged, indicators, observations), path),
    )


def load_history(records: DataFrame, output_dir: str) -> DataFrame:
    """Publish and return the ``daily`` table for a historical batch. Invalid series go to ``rejected_series``."""
    batch = HistoryBatch(records)
    return publish_tables(
        output_dir, daily=batch.daily(), rejected_series=batch.rejected()
    )["daily"]
