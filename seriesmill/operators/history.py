"""Parsing, validation and forward-filling of bulk history loads, with one raw record per row.

Unlike a stored series, a series in a bulk load is unbounded, since it may contain any number of intraday
quotes. No operation here therefore processes an entire series in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, max_by, shiftright

from seriesmill.functions import texts
from seriesmill.operators.ordering import PRECEDING_ROWS_FRAME, over
from seriesmill.sources.scratch import materialize

# Records are grouped by the high bits of their position: 2^16 positions per chunk, 2^24 chunks per
# section, and 2^24 sections per series. This bounds every window partition, with headroom for duplicates.
CHUNK_BITS = 16
SECTION_BITS = 24
MAX_CHUNK_ROWS = 4 << CHUNK_BITS


def _parse_records(records: DataFrame) -> DataFrame:
    parsed = records.selectExpr(
        "series_key",
        "pos",
        "date AS date_text",
        "value AS value_text",
        f"{texts.parse_date('date')} AS date",
        f"{texts.parse_number('value')} AS value",
    )
    return parsed.selectExpr(
        "series_key",
        "pos",
        "date",
        f"{texts.date_class('date_text', 'date')} AS date_class",
        "value",
        f"{texts.value_class('value_text', 'value')} AS value_class",
    )


def coerce_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, then parse and classify their ``date`` and ``value`` strings."""
    return _parse_records(records.distinct())


class HistoryBatch:
    """A batch of history records with per-chunk statistics, computed once for validation and forward-filling."""

    def __init__(self, records: DataFrame, check_dates: bool = True):
        """Materialize the chunk statistics. If ``check_dates`` is false, series are rejected only for bad values."""
        self._records = records
        parsed = _parse_records(records)
        if not check_dates:
            parsed = parsed.withColumn("date_class", lit("valid"))
        chunk_stats = parsed.groupBy(
            "series_key", shiftright("pos", CHUNK_BITS).alias("chunk")
        ).agg(
            expr("count(*) AS n_rows"),
            expr("min(pos) FILTER (WHERE value IS NOT NULL) AS first_number_pos"),
            expr("max(pos) FILTER (WHERE value IS NOT NULL) AS last_number_pos"),
            expr("max_by(value, pos) FILTER (WHERE value IS NOT NULL) AS last_number"),
            expr("max(pos) FILTER (WHERE date_class = 'blank') AS last_blank_pos"),
            expr("bool_or(date_class = 'invalid') AS any_invalid"),
            expr("bool_or(value_class = 'unstorable') AS any_unstorable"),
        )
        self._chunks = materialize(chunk_stats, "history-chunks")

    def rejected(self) -> DataFrame:
        """Return the series with at least one invalid record, with ``reason`` set to 'bad_date' or 'bad_value'."""
        reason = """CASE WHEN bool_or(any_invalid) OR max(last_blank_pos) >= min(first_number_pos) THEN 'bad_date'
                         WHEN bool_or(any_unstorable) THEN 'bad_value' END AS reason"""
        return (
            self._chunks.groupBy("series_key")
            .agg(expr(reason))
            .filter("reason IS NOT NULL")
        )

    def filled(self) -> DataFrame:
        """Deduplicate and forward-fill the records of non-rejected series, dropping leading nulls.

        ``value`` is the last non-null value at or before the record, and ``from_pos`` is that value's position.
        """
        chunk_key = ["series_key", "chunk"]
        seeds = self._seeds().join(self.rejected(), "series_key", "left_anti")
        # The window also drops duplicates, so deduplicate up front only if they make a chunk too large.
        has_oversized_chunk = not self._chunks.filter(
            f"n_rows > {MAX_CHUNK_ROWS}"
        ).isEmpty()
        chunk_window = over(chunk_key, ["pos"])
        running_window = over(chunk_key, ["pos"], "ROWS UNBOUNDED PRECEDING")
        return (
            _parse_records(
                self._records.distinct() if has_oversized_chunk else self._records
            )
            .selectExpr("*", f"shiftright(pos, {CHUNK_BITS}) AS chunk")
            .selectExpr(
                *chunk_key,
                "pos",
                "date",
                f"last(value, true) {running_window} AS value",
                f"max(IF(value IS NULL, NULL, pos)) {running_window} AS from_pos",
                f"lag(pos) {chunk_window} <=> pos AS is_copy",
            )
            .filter("NOT is_copy")
            .join(seeds, chunk_key)
            .selectExpr(
                "series_key",
                "pos",
                "date",
                "coalesce(value, seed.number) AS value",
                "coalesce(from_pos, seed.pos) AS from_pos",
            )
            .filter("value IS NOT NULL")
        )

    def daily(self) -> DataFrame:
        """Aggregate ``filled`` to the last value and record count per series and day."""
        return (
            self.filled()
            .groupBy("series_key", "date")
            .agg(max_by("value", "pos").alias("value"), count("*").alias("n_records"))
        )

    def _seeds(self) -> DataFrame:
        """Return each chunk's forward-fill ``seed``: the series' last non-null value before the chunk."""

        def get_previous_value(
            df: DataFrame, partition_cols: Sequence[str], order_col: str, alias: str
        ) -> DataFrame:
            return df.selectExpr(
                *partition_cols,
                order_col,
                f"max(last) {over(partition_cols, [order_col], PRECEDING_ROWS_FRAME)} AS {alias}",
            )

        section_key = ["series_key", "section"]
        chunks = self._chunks.select(
            "series_key",
            "chunk",
            shiftright("chunk", SECTION_BITS).alias("section"),
            expr("named_struct('pos', last_number_pos, 'number', last_number) AS last"),
        )
        sections = chunks.groupBy(*section_key).agg(F.max("last").alias("last"))
        return (
            get_previous_value(chunks, section_key, "chunk", "in_section")
            .join(
                get_previous_value(
                    sections, ["series_key"], "section", "before_section"
                ),
                section_key,
            )
            .select(
                "series_key",
                "chunk",
                greatest("in_section", "before_section").alias("seed"),
            )
        )
