"""Helpers for adding expensive columns without repeated evaluation."""

from pyspark.sql import DataFrame


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from expensive SQL expressions, evaluating each once per row.

    The optimizer inlines ordinary column expressions into every filter and lambda that references them. A
    generator acts as an optimization barrier, even if it yields a single row.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")
