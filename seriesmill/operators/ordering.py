"""Order-dependent operations on groups of any size.

A standard window processes each group in a single task. That is fine for stored series, which have
at most one row per day, but not for raw records, fetches or a whole catalog. The operations here
either reduce a group before the shuffle or split it into chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from seriesmill.sources.scratch import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause partitioned by ``keys``."""
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {frame})"
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked by ``order_by`` descending with nulls last.

    Spark applies the rank limit within each input partition first, so a hot key shuffles at most
    ``count`` rows per partition.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() {over(keys, [f'{name} DESC' for name in order_by])} AS _rank",
    )
    return ranked.filter(f"_rank <= {count}").drop("_rank")


@dataclass(frozen=True)
class ChunkedWindow:
    """Window functions that split large groups into chunks while matching the results of a standard window.

    Each chunk is aggregated to one row per group, a window over those aggregates carries values across chunk
    boundaries, and the rest is computed within each chunk. Call ``arrange`` on the input first. If no group
    is large, ``split=False`` gives the same results using standard windows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    split: bool = True

    def arrange(self, df: DataFrame, distinct: bool = False) -> DataFrame:
        """Range-partition the rows into evenly sized chunks.

        Partition bounds come from a random sample, so the result is materialized to keep them stable.
        Rows that tie in ``order`` must be exact duplicates; ``distinct`` deduplicates them.
        """
        if self.split:
            partitioned = (df.distinct() if distinct else df).repartitionByRange(
                *self.keys, *self.order
            )
            return materialize(
                partitioned.withColumn("_chunk", spark_partition_id()), "chunks"
            )
        if distinct:
            is_duplicate = f"row_number() {self._inside()} > rank() {self._inside()}"
            return (
                df.selectExpr("*", f"{is_duplicate} AS _is_copy")
                .filter("NOT _is_copy")
                .drop("_is_copy")
            )
        return df

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        row_number_expr = f"bigint(row_number() {self._inside()})"
        if self.split:
            df = self._with_outside(
                df, "count(*)", f"sum(_summary) {self._across(PRECEDING_ROWS_FRAME)}"
            )
            row_number_expr = f"{row_number_expr} + coalesce(_outside, 0)"
        return df.selectExpr("*", f"{row_number_expr} AS {output_col}").drop("_outside")

    def last_before(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the last non-null ``input_col`` value from the preceding rows in each group."""
        last_value_expr = (
            f"last({input_col}, true) {self._inside(PRECEDING_ROWS_FRAME)}"
        )
        if self.split:
            last_in_chunk = f"max_by({input_col}, struct({', '.join(self.order)})) FILTER (WHERE {input_col} IS NOT NULL)"
            df = self._with_outside(
                df,
                last_in_chunk,
                f"last(_summary, true) {self._across(PRECEDING_ROWS_FRAME)}",
            )
            last_value_expr = f"coalesce({last_value_expr}, _outside)"
        return df.selectExpr("*", f"{last_value_expr} AS {output_col}").drop("_outside")

    def lead(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the next row's ``input_col`` value. The input column must not contain nulls."""
        lead_expr = f"lead({input_col}) {self._inside()}"
        if self.split:
            first_in_chunk = f"min_by({input_col}, struct({', '.join(self.order)}))"
            df = self._with_outside(
                df, first_in_chunk, f"lead(_summary) {self._across()}"
            )
            lead_expr = f"coalesce({lead_expr}, _outside)"
        return df.selectExpr("*", f"{lead_expr} AS {output_col}").drop("_outside")

    def _with_outside(
        self, df: DataFrame, chunk_agg_expr: str, cross_chunk_expr: str
    ) -> DataFrame:
        # Only one group can span a given chunk boundary, so at most one row per chunk is broadcast.
        group_key = f"struct({', '.join(self.keys)})"
        boundary_values = (
            df.groupBy(*self.keys, "_chunk")
            .agg(expr(f"{chunk_agg_expr} AS _summary"))
            .selectExpr(
                "_chunk", f"{group_key} AS _group", f"{cross_chunk_expr} AS _found"
            )
            .filter("_found IS NOT NULL")
        )
        return df.join(broadcast(boundary_values), "_chunk", "left").selectExpr(
            "* EXCEPT (_group, _found)",
            f"IF(_group <=> {group_key}, _found, NULL) AS _outside",
        )

    def _inside(self, frame: str = "") -> str:
        return over(
            [*self.keys, "_chunk"] if self.split else self.keys, self.order, frame
        )

    def _across(self, frame: str = "") -> str:
        return over(self.keys, ["_chunk"], frame)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, per group or globally, sorted by ``order_by`` ascending with nulls first."""
    window = ChunkedWindow(keys or ["_all"], order_by)
    return window.row_number(
        window.arrange(df.selectExpr("*", "0 AS _all")), output_col
    ).drop("_chunk", "_all")
