"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration redirects edges towards smaller ids while preserving connectivity, until every component
is a star rooted at its minimum id. The number of iterations grows with the logarithm of a component's size,
not with its diameter.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seriesmill.operators.skew import join_skewed_lookup
from seriesmill.sources.scratch import materialize

# Number of Arrow batches a task buffers at once: half a million edges at the default batch size.
BATCHES_PER_STEP = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component``, the minimum node id in its component."""
    edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        # Sort so that a retried task produces identical edges.
        contracted = edges.sortWithinPartitions("low", "high").mapInArrow(
            _contract_locally, "high long, low long"
        )
        edges = materialize(contracted.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.union(edges.select("low", "low").distinct()).toDF(
                "node", "component"
            )
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_skewed_lookup(
        edges, min_neighbours, ["low"], by="high", how="left"
    ).selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    with_min_neighbour = join_skewed_lookup(edges, min_neighbours, ["high"], by="low")
    return with_min_neighbour.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr(
        "inline(array((high AS node, true AS is_leaf), (low AS node, false AS is_leaf)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a task's buffered edges into stars with union-find, which avoids most distributed iterations."""
    while buffered := list(islice(batches, BATCHES_PER_STEP)):
        table = pa.Table.from_batches(buffered)
        nodes, endpoints = np.unique(
            [table["high"].to_numpy(), table["low"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            roots = parent[endpoints]
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        is_leaf = nodes[parent] != nodes
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent][is_leaf]})
