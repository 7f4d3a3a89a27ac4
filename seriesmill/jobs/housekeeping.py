"""Maintenance jobs for the staging log, its revision history and the landed payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from seriesmill.operators.payload_audits import compute_pruning_savings
from seriesmill.operators.payloads import get_latest_payloads
from seriesmill.operators.revisions import current_rows, fold, versions
from seriesmill.operators.staging import StagedRows, conform, run_verdicts
from seriesmill.schemas import BOOLEAN, LONG, STORED_OBSERVATIONS, columns
from seriesmill.sources.files import read_parquet
from seriesmill.sources.table import Table, publish_table

SNAPSHOT_SCHEMA = StructType([*STORED_OBSERVATIONS, *columns(n_versions=LONG)])
_LEDGER_SCHEMA = columns(
    batch_seq=LONG, fetch_id=LONG, is_faulty=BOOLEAN, is_new=BOOLEAN
)


def compact_log(staging_log: DataFrame, indicators: DataFrame, path: str) -> DataFrame:
    """Merge unprocessed ``staging_log`` rows into the snapshot at ``path`` and return the new snapshot.

    The snapshot holds the current row for each series and date, and ``n_versions``, the number of log rows
    merged into it. Each snapshot version has a ledger of processed runs and fetches to prevent double
    counting. If a new run invalidates an already compacted fetch, the snapshot is rebuilt; only then must
    ``staging_log`` still contain the earlier runs.
    """
    spark = staging_log.sparkSession
    snapshot = Table(spark, path, SNAPSHOT_SCHEMA)
    draft = snapshot.draft()
    current_paths = snapshot.locations()
    previous_ledger = (
        read_parquet(spark, _ledger_path(current_paths[0]), _LEDGER_SCHEMA)
        if current_paths
        else None
    )
    new_rows = (
        _exclude_known_fetches(staging_log, previous_ledger)
        if current_paths
        else staging_log
    )

    ledger = run_verdicts(new_rows, indicators).withColumn("is_new", lit(True))
    if current_paths:
        ledger = ledger.unionByName(previous_ledger.withColumn("is_new", lit(False)))
    ledger.write.parquet(_ledger_path(draft.path))
    ledger = read_parquet(spark, _ledger_path(draft.path), _LEDGER_SCHEMA)

    needs_rebuild = not current_paths or _invalidates_compacted_fetch(ledger)
    if (
        needs_rebuild
        and current_paths
        and not _exclude_known_fetches(ledger, staging_log).isEmpty()
    ):
        raise ValueError(
            "a new run spoils a fetch that is already compacted; pass the whole log"
        )
    accepted = (staging_log if needs_rebuild else new_rows).join(
        ledger.filter("is_faulty"), "fetch_id", "left_anti"
    )
    latest_rows = current_rows(conform(accepted))
    draft.write(
        latest_rows if needs_rebuild else fold(snapshot.read().unionByName(latest_rows))
    ).publish()
    return snapshot.read()


def _ledger_path(location: str) -> str:
    table_path, _, version_name = location.rpartition("/")
    return f"{table_path}/ledgers/{version_name}"


def _exclude_known_fetches(df: DataFrame, known_fetches: DataFrame) -> DataFrame:
    return df.join(
        known_fetches.select("batch_seq", "fetch_id").distinct(),
        ["batch_seq", "fetch_id"],
        "left_anti",
    )


def _invalidates_compacted_fetch(ledger: DataFrame) -> bool:
    is_invalidated = "bool_or(is_faulty) AND NOT bool_or(is_faulty) FILTER (WHERE NOT is_new) AS is_spoiled"
    return (
        not ledger.groupBy("fetch_id")
        .agg(expr(is_invalidated))
        .filter("is_spoiled")
        .isEmpty()
    )


def publish_revisions(staged: DataFrame, indicators: DataFrame, path: str) -> DataFrame:
    """Publish and return the revision history of each observation across the accepted fetches."""
    return publish_table(versions(StagedRows(staged, indicators).accepted()), path)


def prune_landing(payloads: DataFrame, cache_path: str) -> DataFrame:
    """Publish the latest payload per route as a cache and return the storage used by superseded payloads.

    A load needs only the cache. The landing zone is not modified; its owner is responsible for retention.
    """
    publish_table(get_latest_payloads(payloads), cache_path)
    return compute_pruning_savings(payloads)
