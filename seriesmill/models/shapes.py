"""Shape vectors: a series' monthly changes over a range of years, standardized to zero mean and unit variance.

The dot product of two shape vectors, divided by their dimension, is the correlation of the two series.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, try_divide

from seriesmill.functions.ratios import has_variation
from seriesmill.operators.transforms import compute_monthly_changes
from seriesmill.sources.scratch import materialize


def build_shape_vectors(
    observations: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return ``indicator_id`` and ``shape`` for every positive, complete, non-constant series.

    A series is complete if it has a value for every month in the year range and for the preceding December.
    """
    n_months = 12 * (last_year - first_year + 1)
    in_range = observations.filter(
        col("date").between(date(first_year - 1, 12, 1), date(last_year, 12, 31))
    )
    window = Window.partitionBy("indicator_id")
    z_score = try_divide(
        col("change") - avg("change").over(window), stddev_pop("change").over(window)
    )
    shapes = (
        compute_monthly_changes(in_range, only_positive=True)
        .withColumn("score", z_score)
        .groupBy("indicator_id")
        .agg(
            ((count("*") == n_months) & has_variation("change")).alias("takes_part"),
            expr("sort_array(collect_list((period, score))).score AS shape"),
        )
    )
    return materialize(shapes.filter("takes_part").drop("takes_part"), "shapes")


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    partial_distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    labels = partial_distances.argmin(axis=1)
    return labels, ((points - centroids[labels]) ** 2).sum(axis=1)


def sums_by_label(
    points: np.ndarray, labels: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and vector sum of the points for each label."""
    sums = np.stack(
        [
            np.bincount(labels, weights=column, minlength=n_labels)
            for column in points.T
        ],
        axis=1,
    )
    return np.bincount(labels, minlength=n_labels), sums
