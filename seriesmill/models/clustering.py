"""K-means clustering of series by shape."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from seriesmill.models.arrow import to_list_array, to_matrix
from seriesmill.models.shapes import find_nearest_centroids, sums_by_label

# Squared distances below this threshold are treated as rounding error.
DISTANCE_EPSILON = 1e-12


def cluster_shapes(shapes: DataFrame, k: int = 8, tolerance: float = 0.01) -> DataFrame:
    """Return each series' ``cluster_id`` and its ``distance`` from the cluster's mean shape.

    Uses k-means++ initialisation (Arthur and Vassilvitskii, 2007): each new centroid is sampled from all shapes,
    weighted by squared distance to the nearest existing centroid. Lloyd iterations then run until at most a
    ``tolerance`` fraction of series would be reassigned. Each iteration lowers the sum of squares, which guarantees
    convergence. All ``k`` clusters are used if there are enough distinct shapes, and the result is independent
    of row order and partitioning.
    """
    n_dims = shapes.selectExpr("max(size(shape))").first()[0]
    if n_dims is None:
        return shapes.selectExpr("indicator_id", "0 AS cluster_id", "0D AS distance")

    # All shapes are equidistant from the origin, so the first centroid is sampled uniformly.
    origin = np.zeros((1, n_dims))
    centroids = _run_iteration(shapes, origin, origin).drawn[None]
    result = _run_iteration(shapes, centroids, centroids, seed=1)
    while True:
        if len(result.labels) < k and result.drawn is not None:
            centroids = np.vstack([centroids[result.labels], result.drawn])
            result = _run_iteration(shapes, centroids, centroids, seed=len(centroids))
            continue
        next_result = _run_iteration(shapes, result.means, centroids[result.labels])
        if next_result.moved_share <= tolerance:
            return _assign_clusters(shapes, centroids[result.labels], result.means)
        centroids, result = result.means, next_result


@dataclass(frozen=True)
class _IterationResult:
    """Labels and means of non-empty clusters, the fraction of series reassigned, and a sampled candidate centroid."""

    labels: np.ndarray
    means: np.ndarray
    moved_share: float
    drawn: np.ndarray | None


def _run_iteration(
    shapes: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray, seed: int = 0
) -> _IterationResult:
    """Assign each shape to its nearest centroid and count reassignments relative to ``prev_centroids``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["shape"])
            labels, distances = find_nearest_centroids(points, centroids)
            counts, sums = sums_by_label(points, labels, len(centroids))
            n_reassigned = np.bincount(
                labels[labels != find_nearest_centroids(points, prev_centroids)[0]],
                minlength=len(centroids),
            )
            nonempty_labels = np.flatnonzero(counts)
            # Weighted sampling: the argmax of weight / exponential noise has probability proportional to weight.
            priorities = np.where(
                distances > DISTANCE_EPSILON, distances / batch["noise"].to_numpy(), 0
            )
            sample_indices = [
                np.where(labels == label, priorities, -1).argmax()
                for label in nonempty_labels
            ]
            yield pa.record_batch(
                {
                    "label": nonempty_labels,
                    "size": counts[nonempty_labels],
                    "moved": n_reassigned[nonempty_labels],
                    "total": to_list_array(sums[nonempty_labels]),
                    "bid": priorities[sample_indices],
                    "shape": to_list_array(points[sample_indices]),
                }
            )

    schema = "label long, size long, moved long, total array<double>, bid double, shape array<double>"
    means = ", ".join(
        f"sum(total[{month}]) / sum(size)" for month in range(centroids.shape[1])
    )
    noise = f"-ln((shiftrightunsigned(xxhash64(indicator_id, {seed}), 12) + 0.5D) / {1 << 52}) AS noise"
    clusters = sorted(
        shapes.selectExpr("shape", noise)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("label")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            expr(f"array({means}) AS mean"),
            F.max(struct("bid", "shape")).alias("winner"),
        )
        .collect()
    )
    sample = max(cluster.winner for cluster in clusters)
    return _IterationResult(
        labels=np.array([cluster.label for cluster in clusters]),
        means=np.array([cluster.mean for cluster in clusters]),
        moved_share=sum(cluster.moved for cluster in clusters)
        / sum(cluster.size for cluster in clusters),
        drawn=np.array(sample.shape) if sample.bid else None,
    )


def _assign_clusters(
    shapes: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["shape"])
            labels = find_nearest_centroids(points, centroids)[0]
            yield pa.record_batch(
                {
                    "indicator_id": batch["indicator_id"],
                    "cluster_id": labels.astype(np.int32),
                    "distance": np.linalg.norm(points - means[labels], axis=1),
                }
            )

    return shapes.mapInArrow(
        assign, "indicator_id long, cluster_id int, distance double"
    )
