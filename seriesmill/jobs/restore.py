"""Restore a valid store from the export of another store that may not have enforced constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, min_by

from seriesmill import schemas
from seriesmill.jobs.upserts import ConstraintError
from seriesmill.operators.constraints import (
    count_store_violations,
    find_store_violations,
)
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.skew import join_skewed_lookup, estimate_size_in_bytes
from seriesmill.schemas import OBSERVATION_KEY, SERIES_KEY
from seriesmill.sources.files import read_parquet
from seriesmill.sources.scratch import materialize
from seriesmill.sources.store import Store
from seriesmill.sources.table import publish_tables


def restore(
    spark: SparkSession, indicators_path: str, observations_path: str, store_path: str
) -> Store:
    """Restore the exported tables into the store at ``store_path``, ready for subsequent nightly loads.

    A duplicated series keeps its earliest id and its latest source and unit. Observations under its other ids
    are merged in, keeping the last value written for each date. Alongside the store's tables,
    ``export_violations`` counts constraint violations, and ``quarantined_indicators`` and ``quarantined_observations``
    hold the rejected rows with their ``reason``.

    The restore is idempotent. Raises ``ConstraintError`` if the store already contains any other series.
    """
    exported_series = read_parquet(
        spark, indicators_path, schemas.EXPORTED_INDICATORS
    ).distinct()
    exported_values = read_parquet(
        spark, observations_path, schemas.EXPORTED_OBSERVATIONS
    )
    checked_series = materialize(
        _validate_indicators(exported_series), "exported-series"
    )
    valid_series = checked_series.filter("reason IS NULL")
    series = materialize(_deduplicate_indicators(valid_series), "restored-series")
    id_mapping = valid_series.select("indicator_id", *SERIES_KEY).distinct()
    id_mapping = join_skewed_lookup(
        id_mapping,
        series.selectExpr(*SERIES_KEY, "indicator_id AS stored_id"),
        SERIES_KEY,
        by="indicator_id",
    )
    checked_values = _validate_observations(
        exported_values, materialize(id_mapping.drop(*SERIES_KEY), "restored-ids")
    )
    values = checked_values.filter("reason IS NULL").selectExpr(
        "stored_id AS indicator_id", "date", "value", "row_id"
    )
    values = get_latest_rows(values, OBSERVATION_KEY, ["row_id"])

    store = Store(spark, store_path).create()
    if (
        not store.read_indicators()
        .join(series, ["indicator_id", *SERIES_KEY], "left_anti")
        .isEmpty()
    ):
        raise ConstraintError(f"{store.path} already holds other series")
    indicators_draft = store.indicators.draft().write(
        series.unionByName(store.indicators.scan([]), allowMissingColumns=True)
    )
    values = values.unionByName(store.observations.scan([]), allowMissingColumns=True)
    observations_draft = store.observations.stage_merge(
        values, incoming_bytes=estimate_size_in_bytes(exported_values)
    )
    if violation := find_store_violations(
        indicators_draft.read(), observations_draft.read()
    ).first():
        raise ConstraintError(
            f"indicator {violation.indicator_id} would break the rule {violation.rule}"
        )
    publish_tables(
        store.path,
        export_violations=count_store_violations(
            exported_series, exported_values.distinct()
        ),
        quarantined_indicators=checked_series.filter("reason IS NOT NULL"),
        quarantined_observations=checked_values.filter("reason IS NOT NULL")
        .drop("stored_id")
        .distinct(),
    )
    indicators_draft.publish()
    observations_draft.publish()
    return store


def _has_null(df: DataFrame) -> str:
    return " OR ".join(f"{name} IS NULL" for name in df.columns)


def _validate_indicators(df: DataFrame) -> DataFrame:
    """Add ``reason``: 'null_column', or 'ambiguous_id' if the id maps to multiple series among rows without nulls."""
    series_key = f"struct({', '.join(SERIES_KEY)})"
    ambiguity_flags = (
        df.dropna()
        .groupBy("indicator_id")
        .agg(expr(f"min({series_key}) <> max({series_key}) AS is_ambiguous"))
    )
    reason = f"CASE WHEN {_has_null(df)} THEN 'null_column' WHEN is_ambiguous THEN 'ambiguous_id' END AS reason"
    return join_skewed_lookup(
        df, ambiguity_flags, ["indicator_id"], by="row_id", how="left"
    ).selectExpr(*df.columns, reason)


def _deduplicate_indicators(valid_series: DataFrame) -> DataFrame:
    return valid_series.groupBy(*SERIES_KEY).agg(
        min_by("indicator_id", "row_id").alias("indicator_id"),
        *(
            max_by(name, "row_id").alias(name)
            for name in ("indicator_source", "indicator_unit")
        ),
    )


def _validate_observations(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Add the ``stored_id`` of each row's series, and ``reason``: 'null_column' or 'unknown_id'."""
    reason = f"CASE WHEN {_has_null(df)} THEN 'null_column' WHEN stored_id IS NULL THEN 'unknown_id' END AS reason"
    return join_skewed_lookup(
        df, id_mapping, ["indicator_id"], by="row_id", how="left"
    ).selectExpr(*df.columns, "stored_id", reason)
