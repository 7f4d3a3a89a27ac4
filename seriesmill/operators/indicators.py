"""Series catalog operations: config upserts, id lookups and listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    try_add,
    try_subtract,
    xxhash64,
)

from seriesmill.functions.labels import series_label
from seriesmill.operators.ordering import number_rows
from seriesmill.operators.routing import get_configured_series
from seriesmill.operators.skew import join_skewed_lookup
from seriesmill.schemas import INDICATORS, ROUTE_KEY, SERIES_KEY


def merge_config(
    config: DataFrame, indicators: DataFrame, used_ids: DataFrame | None = None
) -> DataFrame:
    """Upsert the config into the indicators table and return all rows with their ``action`` and ``series_key``.

    Existing series keep their id and take the config's source and unit ('updated' or 'unchanged'). Series
    missing from the config are left as is ('unlisted'). A new series ('inserted') gets the maximum id in
    ``indicators`` or ``used_ids`` plus its position in the config, which is unique without row numbering.
    On overflow, the id falls back to a hash of its symbol and name.
    """
    entries = get_configured_series(config).selectExpr(
        "config_pos", *SERIES_KEY, *ROUTE_KEY, "indicator_unit AS unit"
    )
    max_id_expr = "coalesce(max(indicator_id), 0)"
    max_id = indicators.selectExpr(max_id_expr).scalar()
    if used_ids is not None:
        # This filter is pushed down to file statistics, so almost none of ``used_ids`` is scanned.
        max_id = greatest(
            max_id,
            used_ids.filter(col("indicator_id") > max_id)
            .selectExpr(max_id_expr)
            .scalar(),
        )
    id_offset = try_subtract(
        "config_pos", config.selectExpr("try_subtract(min(config_pos), 1)").scalar()
    )
    return (
        indicators.join(entries, SERIES_KEY, "full")
        .withColumn(
            "new_id", coalesce(try_add(max_id, id_offset), xxhash64(*SERIES_KEY))
        )
        .selectExpr(
            "coalesce(indicator_id, new_id) AS indicator_id",
            *SERIES_KEY,
            "coalesce(source, indicator_source) AS indicator_source",
            "coalesce(unit, indicator_unit) AS indicator_unit",
            """CASE WHEN indicator_id IS NULL THEN 'inserted'
                    WHEN config_pos IS NULL THEN 'unlisted'
                    WHEN source = indicator_source AND unit = indicator_unit THEN 'unchanged'
                    ELSE 'updated' END AS action""",
            "series_key",
        )
    )


def resolve_ids(config: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each config entry's stored id and the result of a name-only lookup.

    Loads use symbol and name as a composite key because a name alone can be 'unknown', be 'ambiguous'
    or match an 'other_series'. ``name_lookup`` reports which case applies, or 'same' if both lookups agree.
    """
    by_name = indicators.groupBy("indicator_name").agg(
        count("*").alias("n_name_matches"), F.min("indicator_id").alias("named_id")
    )
    with_id = config.join(
        indicators.select("indicator_id", *SERIES_KEY), SERIES_KEY, "left"
    )
    return join_skewed_lookup(
        with_id, by_name, ["indicator_name"], by="config_pos", how="left"
    ).selectExpr(
        "config_pos",
        "indicator_id",
        "coalesce(n_name_matches, 0) AS n_name_matches",
        """CASE WHEN n_name_matches IS NULL THEN 'unknown'
                WHEN n_name_matches > 1 THEN 'ambiguous'
                WHEN named_id = indicator_id THEN 'same'
                ELSE 'other_series' END AS name_lookup""",
        "IF(n_name_matches = 1, named_id, NULL) AS id_by_name",
    )


def build_picker_list(indicators: DataFrame) -> DataFrame:
    """Return all series with their picker ``label`` and ``list_pos``, the row number by name in code point order."""
    numbered = number_rows(indicators, ["indicator_name", "indicator_id"], "list_pos")
    label = series_label("indicator_name", "indicator_unit")
    return numbered.select(*INDICATORS.names, label.alias("label"), "list_pos")
