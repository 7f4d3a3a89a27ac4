"""Approximate nearest-neighbour search for similar series, avoiding an all-pairs comparison.

This uses an inverted file (IVF) index (Jegou et al., 2011). The n shape vectors are partitioned into sqrt(n) cells
whose centroids are fitted on the full dataset. Each series probes its nearest cells first, then probes more
for as long as its matches keep improving. The same algorithm is used for all input sizes.

Only the centroids are collected to the driver: sqrt(n) rows of 480 bytes, or 15 MB for a billion series.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, explode, expr, row_number

from seriesmill.models.arrow import to_list_array, to_matrix
from seriesmill.models.shapes import sums_by_label
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.session import choose_shuffle_partitions
from seriesmill.sources.scratch import materialize

FIT_ITERATIONS = 3

# Initial number of cells probed per series, and the factor by which that number grows each round.
PROBE_GROWTH_FACTOR = 4

# A cell with more candidates or queries than this is split into tiles and searched by multiple tasks.
TILE_ROWS = 20_000
# Number of score matrix entries held in memory at once.
BLOCK_ENTRIES = 4_000_000

_MATCH_SCHEMA = pa.schema(
    {"indicator_id": "int64", "similar_id": "int64", "correlation": "float64"}
)


def find_similar_series(
    shapes: DataFrame, count: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return each series' top ``count`` matches, ranked in ``place`` by descending ``correlation``.

    Correlations are exact. If a true nearest neighbour is missed, the next best match replaces it.
    The search for a series stops once another round improves its mean correlation by at most ``tolerance``.
    A series gets fewer than ``count`` matches only if there are not enough other series.
    """
    centroids = fit_centroids(shapes)
    # Series with identical shapes are interchangeable, so keep ``count`` of them plus one for the excluded self-match.
    candidate_shapes = get_latest_rows(shapes, ["shape"], ["indicator_id"], count + 1)
    candidates = _assign_to_cells(candidate_shapes, centroids, slice(1))
    top_matches = materialize(
        _filter_top_matches(
            _search_cells(
                _assign_to_cells(shapes, centroids, slice(PROBE_GROWTH_FACTOR)),
                candidates,
                count,
            ),
            count,
        ),
        "matches",
    )
    pending, n_probes = shapes, PROBE_GROWTH_FACTOR
    while n_probes < len(centroids.value) and not pending.isEmpty():
        matches = _search_cells(
            _assign_to_cells(
                pending, centroids, slice(n_probes, n_probes * PROBE_GROWTH_FACTOR)
            ),
            candidates,
            count,
        )
        previous_matches = top_matches
        top_matches = materialize(
            _filter_top_matches(matches.unionByName(top_matches.drop("place")), count),
            "matches",
        )
        deltas = top_matches.union(
            previous_matches.withColumn("correlation", -col("correlation"))
        )
        is_done = expr(
            f"count(*) = {2 * count} AND sum(correlation) <= {count * tolerance} AS is_done"
        )
        pending = pending.join(
            deltas.groupBy("indicator_id").agg(is_done).filter("is_done"),
            "indicator_id",
            "anti",
        )
        n_probes *= PROBE_GROWTH_FACTOR
    return top_matches


def fit_centroids(shapes: DataFrame) -> Broadcast:
    """Fit unit-length centroids to all shapes with randomly initialized spherical k-means, and broadcast them."""
    sc = shapes.sparkSession.sparkContext
    n_series, n_months = shapes.selectExpr(
        "count(*)", "coalesce(max(size(shape)), 1)"
    ).first()
    centroids = np.random.default_rng(0).normal(size=(math.isqrt(n_series), n_months))
    vector_sum = expr(
        f"array({', '.join(f'sum(total[{month}])' for month in range(n_months))}) AS total"
    )
    for _ in range(FIT_ITERATIONS if n_series else 0):
        cell_sums = (
            _sums_by_cell(shapes, _l2_normalize(centroids))
            .groupBy("cell")
            .agg(vector_sum)
        )
        centroids = to_matrix(cell_sums.toArrow().sort_by("cell")["total"])
    return sc.broadcast(_l2_normalize(centroids))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _iter_row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    block_size = max(BLOCK_ENTRIES // n_columns, 1)
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


def _find_cells_by_rank(
    points: np.ndarray, centroids: np.ndarray, ranks: slice
) -> np.ndarray:
    """For each point, return the cells whose distance rank falls within ``ranks``, in arbitrary order."""
    kth_indices = [
        rank - 1
        for rank in (ranks.start, ranks.stop)
        if rank and rank <= len(centroids)
    ] or [0]
    return np.argpartition(-points @ centroids.T, kth_indices, axis=1)[:, ranks].copy()


def _sums_by_cell(shapes: DataFrame, centroids: np.ndarray) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(centroids)
        is_used = np.zeros(len(centroids), bool)
        for batch in batches:
            points = to_matrix(batch["shape"])
            cells = np.concatenate(
                [
                    (points[b] @ centroids.T).argmax(axis=1)
                    for b in _iter_row_blocks(len(points), len(centroids))
                ]
            )
            totals += sums_by_label(points, cells, len(centroids))[1]
            is_used[cells] = True
        yield pa.record_batch(
            {"cell": np.flatnonzero(is_used), "total": to_list_array(totals[is_used])}
        )

    return shapes.select("shape").mapInArrow(
        sum_partition, "cell long, total array<double>"
    )


def _assign_to_cells(
    shapes: DataFrame, centroids: Broadcast, ranks: slice
) -> DataFrame:
    """For each shape, return one row per ``cell`` whose distance rank falls within ``ranks``."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[block]
            for batch in batches
            for block in _iter_row_blocks(len(batch), len(centroids.value))
        ):
            yield rows.append_column(
                "cells",
                to_list_array(
                    _find_cells_by_rank(
                        to_matrix(rows["shape"]), centroids.value, ranks
                    )
                ),
            )

    assigned = materialize(
        shapes.mapInArrow(
            add_cells, "indicator_id long, shape array<double>, cells array<long>"
        ),
        "cells",
    )
    return assigned.select("indicator_id", "shape", explode("cells").alias("cell"))


def _search_cells(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Match queries to candidates within each cell. Large cells are split into tiles that cover every pair."""
    cell_rows = queries.selectExpr("cell", "true AS visits").union(
        candidates.selectExpr("cell", "false")
    )
    tile_counts = cell_rows.groupBy("cell").agg(
        expr(f"count_if(visits) DIV {TILE_ROWS} + 1 AS visitor_tiles"),
        expr(f"count_if(NOT visits) DIV {TILE_ROWS} + 1 AS member_tiles"),
    )
    tile_key = ["cell", "visitor_tile", "member_tile"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = df.join(broadcast(tile_counts), "cell").selectExpr(
            "indicator_id",
            "shape",
            "cell",
            f"pmod(xxhash64(indicator_id, cell), {side}_tiles) AS {side}_tile",
            f"explode(sequence(0L, {other_side}_tiles - 1)) AS {other_side}_tile",
        )
        return tiled.repartition(choose_shuffle_partitions(df.sparkSession), *tile_key)

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return (
            _find_top_matches(query_tile, candidate_tile, count)
            if len(query_tile) and len(candidate_tile)
            else _MATCH_SCHEMA.empty_table()
        )

    return (
        partition_by_tile(queries, "visitor", "member")
        .groupBy(*tile_key)
        .cogroup(partition_by_tile(candidates, "member", "visitor").groupBy(*tile_key))
        .applyInArrow(
            search_tile, "indicator_id long, similar_id long, correlation double"
        )
    )


def _find_top_matches(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Return the ``count`` most correlated candidates for each query, excluding self-matches."""
    candidates = candidates.sort_by("indicator_id")
    query_ids = queries["indicator_id"].to_numpy()
    query_points = to_matrix(queries["shape"])
    candidate_ids = candidates["indicator_id"].to_numpy()
    candidate_points = to_matrix(candidates["shape"])
    results = []
    for block in _iter_row_blocks(len(query_ids), len(candidate_ids)):
        scores = query_points[block] @ candidate_points.T / query_points.shape[1]
        scores[query_ids[block, None] == candidate_ids] = -np.inf
        k = min(count, len(candidate_ids))
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_scores = np.take_along_axis(scores, top_indices, axis=1).ravel()
        matches = pa.table(
            [
                np.repeat(query_ids[block], k),
                candidate_ids[top_indices.ravel()],
                top_scores,
            ],
            schema=_MATCH_SCHEMA,
        )
        results.append(matches.filter(np.isfinite(top_scores)))
    return pa.concat_tables(results)


def _filter_top_matches(matches: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("indicator_id").orderBy(
        desc("correlation"), "similar_id"
    )
    ranked = matches.select(
        "indicator_id",
        row_number().over(rank_window).alias("place"),
        "similar_id",
        "correlation",
    )
    return ranked.filter(col("place") <= count)
