"""Queries that find violations of the store's integrity constraints, which Parquet does not enforce."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
)

from seriesmill.operators.ordering import ChunkedWindow
from seriesmill.operators.skew import (
    BYTES_PER_SALT,
    MAX_HOT_KEYS,
    has_key_skew,
    join_skewed_lookup,
    estimate_size_in_bytes,
    materialize_unless_small,
)
from seriesmill.operators.staging import ROW_RULES
from seriesmill.schemas import INDICATORS, OBSERVATION_KEY, SERIES_KEY
from seriesmill.session import choose_shuffle_partitions

STAGED_ROWS_PER_TASK = 500_000
# A series with more staged rows than this is salted by day across all partitions.
WHOLE_SERIES_ROWS = 10_000

_STAGED_RULES = ROW_RULES | {
    "unknown_id": "indicator_id IS NOT NULL AND is_unknown",
    "repeated_key": "indicator_id IS NOT NULL AND day IS NOT NULL AND batch_seq IN (previous_run, next_run)",
    "stored_key": "stored_day IS NOT NULL",
}

_STORED_RULES = {
    "indicators": {
        "null_column": "is_id AND has_null",
        "repeated_id": "is_id AND n_rows > 1",
        "repeated_series": "NOT is_id AND n_rows > 1",
    },
    "observations": {
        "null_column": "indicator_id IS NULL OR date IS NULL OR n_values < n_rows",
        "repeated_key": "n_rows > 1",
        "unknown_id": "indicator_id IS NOT NULL AND is_known IS NULL",
    },
}


def _explode_violated_rules(rules: dict[str, str]) -> Column:
    """Explode into one row per rule, with ``rule`` set to the rule's name if violated and null otherwise."""
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return expr(f"explode(array({rule_exprs})) AS rule")


def _copartition_by_series(
    staged: DataFrame, stored: DataFrame, series_counts: DataFrame
) -> list[DataFrame]:
    """Co-partition both tables so that rows with the same series and day share a partition id, ``lane``.

    Adjacent rows of a series share most column values, which compress well in the shuffle only if the rows stay
    together. A series is therefore split only if its ``count`` in ``series_counts`` is large or its id is null.
    """
    n_rows = series_counts.selectExpr("coalesce(sum(count), 0)").first()[0]
    min_partitions = choose_shuffle_partitions(
        staged.sparkSession,
        (estimate_size_in_bytes(staged) + estimate_size_in_bytes(stored))
        / BYTES_PER_SALT,
    )
    n_partitions = max(math.ceil(n_rows / STAGED_ROWS_PER_TASK), min_partitions)
    hot_keys = (
        series_counts.filter(f"count > {WHOLE_SERIES_ROWS}")
        .orderBy(desc("count"), "indicator_id")
        .limit(MAX_HOT_KEYS)
    )
    hot_key_flags = broadcast(hot_keys.selectExpr("indicator_id", "true AS is_large"))
    partition_expr = f"pmod(hash(bigint(indicator_id), IF(is_large OR indicator_id IS NULL, date(date), NULL)), {n_partitions}) AS lane"

    def repartition(df: DataFrame, *varying_cols: str) -> DataFrame:
        repeated_cols = f"* EXCEPT (is_large, {', '.join(varying_cols)})"
        with_partition_id = df.join(hot_key_flags, "indicator_id", "left").selectExpr(
            partition_expr, repeated_cols, *varying_cols
        )
        return with_partition_id.repartitionById(n_partitions, "lane")

    return [repartition(staged, "pos", "date", "value"), repartition(stored, "date")]


def find_staged_violations(
    staged: DataFrame, indicators: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each distinct staged row once per ``rule`` that inserting it as is would violate.

    In addition to row-level rules, this checks 'repeated_key' (the same run has another row for that series
    and day) and 'stored_key' (the key already exists in the store).
    """
    df = staged
    stored = observations.select(*OBSERVATION_KEY)
    series_counts = materialize_unless_small(staged.groupBy("indicator_id").count())
    join_key = ["indicator_id", "day"]
    day_expr = "date(date) AS day"
    is_skewed = has_key_skew(df.selectExpr("*", day_expr), join_key)
    if not is_skewed:
        df, stored = _copartition_by_series(df, stored, series_counts)
        join_key = [*join_key, "lane"]
    window = ChunkedWindow(join_key, ["batch_seq", "fetch_id", "pos"], is_skewed)
    deduplicated = window.arrange(df.selectExpr("*", day_expr), distinct=True)
    with_adjacent_runs = window.lead(
        window.last_before(deduplicated, "batch_seq", "previous_run"),
        "batch_seq",
        "next_run",
    )
    stored = stored.withColumnRenamed("date", "day")
    joined = (
        with_adjacent_runs.join(stored, join_key, "left")
        .withColumn("stored_day", stored["day"])
        .drop("lane")
    )
    # There are few unknown ids even when the catalog is large, so joining against them rarely needs a shuffle.
    unknown_ids = materialize_unless_small(
        series_counts.select("indicator_id").join(
            indicators, "indicator_id", "left_anti"
        )
    )
    return (
        join_skewed_lookup(
            joined,
            unknown_ids.selectExpr("*", "true AS is_unknown"),
            ["indicator_id"],
            "fetch_id, pos",
            "left",
        )
        .select(*staged.columns, _explode_violated_rules(_STAGED_RULES))
        .filter("rule IS NOT NULL")
    )


def count_violations(staged: DataFrame, violations: DataFrame) -> DataFrame:
    """Count violating rows and their distinct fetches per run and rule, including zero counts."""
    run_rules = (
        staged.select("batch_seq")
        .distinct()
        .withColumn("rule", explode(lit(list(_STAGED_RULES))))
    )
    counts = violations.groupBy("batch_seq", "rule").agg(
        count("*").alias("n_rows"), count_distinct("fetch_id").alias("n_fetches")
    )
    return run_rules.join(counts, ["batch_seq", "rule"], "left").fillna(0)


def find_indicator_violations(indicators: DataFrame) -> DataFrame:
    """Return ``indicator_id`` and ``rule`` for nulls, duplicate ids and duplicate series keys in the catalog."""
    has_null = " OR ".join(f"{name} IS NULL" for name in INDICATORS.names)
    # Unpivot each row into its id and its series key so that one aggregation checks both for duplicates.
    stacked_keys = indicators.selectExpr(
        "indicator_id",
        f"{has_null} AS has_null",
        f"stack(2, true, indicator_id, NULL, NULL, false, NULL, {', '.join(SERIES_KEY)}) AS (is_id, id, symbol, name)",
    )
    return (
        stacked_keys.groupBy("is_id", "id", "symbol", "name")
        .agg(
            expr("min(indicator_id) indicator_id"),
            expr("count(*) n_rows"),
            expr("bool_or(has_null) has_null"),
        )
        .select("indicator_id", _explode_violated_rules(_STORED_RULES["indicators"]))
        .filter("rule IS NOT NULL")
    )


def find_observation_violations(
    observations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return ``indicator_id``, ``date`` and ``rule`` for stored keys that are duplicated, orphaned or have nulls."""
    return (
        observations.groupBy(*OBSERVATION_KEY)
        .agg(count("*").alias("n_rows"), count("value").alias("n_values"))
        .join(
            indicators.selectExpr("indicator_id", "true AS is_known").distinct(),
            "indicator_id",
            "left",
        )
        .select(
            *OBSERVATION_KEY, _explode_violated_rules(_STORED_RULES["observations"])
        )
        .filter("rule IS NOT NULL")
    )


def find_store_violations(indicators: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the violations in both stored tables, tagged with ``table_name``. A valid store has none."""
    indicator_violations = find_indicator_violations(indicators).selectExpr(
        "'indicators' AS table_name", "*"
    )
    observation_violations = find_observation_violations(
        observations, indicators
    ).selectExpr("'observations' AS table_name", "*")
    return observation_violations.unionByName(
        indicator_violations, allowMissingColumns=True
    )


def count_store_violations(indicators: DataFrame, observations: DataFrame) -> DataFrame:
    """Count violating keys as ``n_keys`` per stored ``table_name`` and ``rule``, including zero counts."""
    values_sql = ", ".join(
        f"('{table}', '{rule}', 0)"
        for table, rules in _STORED_RULES.items()
        for rule in rules
    )
    violations = find_store_violations(indicators, observations).selectExpr(
        "table_name", "rule", "1 AS n_keys"
    )
    zero_counts = indicators.sparkSession.sql(f"VALUES {values_sql}")
    return (
        violations.union(zero_counts)
        .groupBy("table_name", "rule")
        .agg(expr("sum(n_keys) AS n_keys"))
    )
