"""Common monthly factor across series, computed as the first principal component of their shapes."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seriesmill.functions.periods import period_end, period_number
from seriesmill.models.arrow import to_matrix


def extract_common_factor(shapes: DataFrame, first_year: int) -> DataFrame:
    """Return the monthly ``factor``, with the series count and explained variance ratio.

    Tasks sum outer products into a months-by-months Gram matrix, whose size is independent of the number of
    series. Only this matrix is decomposed. The sign is chosen so that the largest-magnitude entry is positive.
    """
    gram_cells = (
        shapes.select("shape")
        .mapInArrow(_partial_products, "cell int, product double, n_series long")
        .groupBy("cell")
        .agg(F.sum("product").alias("product"), F.sum("n_series").alias("n_series"))
    )
    factor = gram_cells.groupBy().applyInArrow(
        _leading_eigenvector,
        "month int, factor double, n_series long, explained_share double",
    )
    month = period_number(lit(date(first_year, 1, 1))) + col("month")
    return factor.select(
        period_end(month).alias("date"), "factor", "n_series", "explained_share"
    )


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram_matrix, n_series = 0.0, 0
    for batch in batches:
        shapes = to_matrix(batch["shape"])
        gram_matrix += shapes.T @ shapes
        n_series += len(shapes)
    if n_series:
        cells = np.arange(gram_matrix.size, dtype=np.int32)
        yield pa.record_batch(
            {
                "cell": cells,
                "product": gram_matrix.ravel(),
                "n_series": np.full(len(cells), n_series),
            }
        )


def _leading_eigenvector(cells: pa.Table) -> pa.Table:
    n_months = round(cells.num_rows**0.5)
    n_series = cells["n_series"][0].as_py()
    eigenvalues, eigenvectors = np.linalg.eigh(
        cells.sort_by("cell")["product"].to_numpy().reshape(n_months, n_months)
    )
    factor = eigenvectors[:, -1]
    return pa.table(
        {
            "month": np.arange(n_months, dtype=np.int32),
            "factor": factor * np.sign(factor[np.abs(factor).argmax()]),
            "n_series": np.full(n_months, n_series),
            "explained_share": np.full(
                n_months, eigenvalues[-1] / (n_months * n_series)
            ),
        }
    )
