"""Near-duplicate detection with MinHash LSH and exact Jaccard verification, without materializing all pairs.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each bucket member is compared with the bucket's leader (its smallest id). This resolves most buckets.
3. A bucket is *unresolved* if its non-leader members span multiple connected components. A member that shares
   too few shingles with all other components combined cannot match any of them, and is pruned. This
   eliminates buckets caused only by boilerplate.
4. In the remaining buckets, members outside the largest component are compared with all members, in
   bounded-size tiles that return only the components to merge.

Any two similar documents that share a bucket therefore end up in the same group, regardless of bucket size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from seriesmill.llm.corpus import (
    prefilter_by_ids,
    deduplicate_by_id,
    save_step,
    utf8_bytes,
)
from seriesmill.llm.minhash import (
    SHINGLE_SET_SCHEMA,
    SIGNATURE_SCHEMA,
    CirculantMinHash,
)
from seriesmill.operators.components import connected_components
from seriesmill.operators.ordering import get_latest_rows
from seriesmill.operators.skew import SKEW_ROW_THRESHOLD, join_skewed_lookup

# Approximate number of shingles per block. Each tile holds two blocks of a bucket's documents.
SHINGLES_PER_BLOCK = 200_000


def find_near_duplicates(
    docs: DataFrame, percent: int = 75, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Group documents into connected components, where an edge is a Jaccard similarity of at least ``percent``.

    Similarity is computed on distinct word shingles, with A-Z lowercased. Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` (whether it has that id).

    Null texts and texts without words never match. Text length is unbounded. Input is deduplicated with
    ``deduplicate_by_id``, extra columns are ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), utf8_bytes("text"))
    )
    signatures = save_step(
        texts.mapInArrow(minhash.sign, SIGNATURE_SCHEMA), "signatures"
    )
    representatives = save_step(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(expr("min(doc_id) AS node")),
        "sets",
    )
    members = _find_candidate_buckets(
        signatures.filter("n_shingles > 0"), representatives
    )
    candidates = prefilter_by_ids(texts, members).join(
        members.select("doc_id").distinct(), "doc_id", "semi"
    )
    shingle_sets = save_step(
        candidates.mapInArrow(minhash.full_sets, SHINGLE_SET_SCHEMA), "shingles"
    )

    leader_components = connected_components(
        save_step(_find_leader_edges(members, shingle_sets, percent), "links")
    )
    non_leaders = members.filter("doc_id <> leader").selectExpr(
        "bucket", "doc_id", "n_shingles", "doc_id AS node"
    )
    unresolved = _filter_unresolved_buckets(_merged(non_leaders, leader_components))
    unresolved = _filter_unresolved_buckets(
        _prune_candidates(unresolved, shingle_sets, percent)
    )
    tile_components = connected_components(
        save_step(_find_bucket_edges(unresolved, shingle_sets, percent), "links")
    )

    groups = save_step(_merged(representatives, leader_components), "groups")
    groups = join_skewed_lookup(
        groups, tile_components, ["node"], by="digest", how="left"
    )
    groups = save_step(
        groups.selectExpr("digest", "coalesce(component, node) AS component"), "groups"
    )
    doc_groups = join_skewed_lookup(
        signatures.select("doc_id", "n_shingles", "digest"),
        groups,
        ["digest"],
        by="doc_id",
        how="left",
    )
    doc_groups = doc_groups.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )
    return doc_groups.selectExpr("*", "doc_id = component_id AS kept")


def _find_candidate_buckets(
    signatures: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return one row per representative and bucket, with its leader, for buckets with multiple representatives."""
    members = signatures.selectExpr(
        "doc_id", "n_shingles", "xxhash64(digest) AS node", "explode(buckets) AS bucket"
    )
    members = _filter_multi_node_keys(
        members, "bucket", F.min("doc_id").alias("leader")
    ).drop("node")
    # Unlike a semi join, an inner join is not pushed below the previous join, so its input is small and narrow.
    return save_step(
        members.join(representatives.selectExpr("node AS doc_id"), "doc_id"), "members"
    )


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    pairs = save_step(
        members.select("doc_id", "leader", "n_shingles").distinct(), "pairs"
    )
    leader_sets = prefilter_by_ids(
        shingle_sets, pairs.selectExpr("leader AS doc_id")
    ).selectExpr(
        "doc_id AS leader", "shingles AS theirs", "bigint(size(shingles)) AS n_theirs"
    )
    return (
        join_skewed_lookup(
            pairs.filter("doc_id <> leader"),
            save_step(leader_sets, "leader-sets"),
            ["leader"],
            by="doc_id",
        )
        .filter(
            f"100 * least(n_shingles, n_theirs) >= {percent} * greatest(n_shingles, n_theirs)"
        )
        .join(shingle_sets, "doc_id")
        .filter(
            f"{100 + percent}L * size(array_intersect(shingles, theirs)) >= {percent} * (n_shingles + n_theirs)"
        )
        .select("doc_id", "leader")
    )


def _merged(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``node`` with its component, if any. Skew is bounded, as a node has at most one row per band."""
    return (
        df.join(components, "node", "left")
        .withColumn("node", coalesce("component", "node"))
        .drop("component")
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's minimum set size as ``smallest``."""
    unresolved = _filter_multi_node_keys(
        members.drop("smallest"), "bucket", F.min("n_shingles").alias("smallest")
    )
    return save_step(unresolved, "unsettled")


def _filter_multi_node_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Keep rows whose ``key`` has multiple distinct ``node`` values, adding the per-key ``aggregates``.

    The same aggregation counts the rows per key, and those counts are used to salt the join back to the input.
    """
    key_stats = df.groupBy(key).agg(
        expr("min(node) < max(node) AS spans"), count("*").alias("count"), *aggregates
    )
    key_stats = save_step(
        key_stats.filter(f"spans OR count > {SKEW_ROW_THRESHOLD}"), "spanning"
    )
    return join_skewed_lookup(
        df,
        key_stats.filter("spans").drop("spans", "count"),
        [key],
        by="doc_id",
        counts=key_stats,
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Keep members whose Jaccard upper bound, from all shingles shared with other components, reaches ``percent``."""
    docs = (
        members.select("doc_id", "node")
        .distinct()
        .join(prefilter_by_ids(shingle_sets, members), "doc_id")
    )
    shingles = docs.selectExpr("doc_id", "node", "explode(shingles) AS shingle")
    shared_counts = (
        _filter_multi_node_keys(shingles, "shingle").groupBy("doc_id").count()
    )
    min_union_size = "n_shingles + greatest(smallest - count, 0)"
    return members.join(save_step(shared_counts, "shared"), "doc_id").filter(
        f"100 * count >= {percent} * ({min_union_size})"
    )


def _find_bucket_edges(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Find edges between components by splitting each bucket's comparisons into a grid of tiles.

    Every member is replicated across one grid column. Probes (members outside the largest component) are also
    replicated across one grid row.
    """
    component_stats = members.groupBy("bucket", "node").agg(
        expr("sum(n_shingles) AS size"),
        expr("bit_xor(xxhash64(doc_id)) AS fingerprint"),
    )
    grids = component_stats.groupBy("bucket").agg(
        expr("max(struct(size, node)).node AS largest"),
        expr(f"ceil(sum(size) / {SHINGLES_PER_BLOCK}) AS n_columns"),
        expr(f"ceil((sum(size) - max(size)) / {SHINGLES_PER_BLOCK}) AS n_rows"),
        expr("bit_xor(fingerprint) AS fingerprint"),
    )
    # The same documents often collide in many bands, so deduplicate the buckets to compare them only once.
    grids = save_step(
        get_latest_rows(grids, ["fingerprint", "largest"], ["bucket"]), "grids"
    )
    column_tiles = "transform(sequence(0L, n_rows - 1), r -> r * n_columns + pmod(hash(doc_id), n_columns))"
    probe_row = "IF(node <> largest, pmod(xxhash64(doc_id), n_rows), NULL)"
    row_tiles = f"coalesce(sequence({probe_row} * n_columns, ({probe_row} + 1) * n_columns - 1), array())"
    assignments = join_skewed_lookup(members, grids, ["bucket"], by="doc_id")
    assignments = assignments.selectExpr(
        "*", f"explode(array_union({column_tiles}, {row_tiles})) AS tile"
    )
    assignments = assignments.selectExpr(
        "bucket",
        "tile",
        "doc_id",
        "node",
        f"tile DIV n_columns <=> {probe_row} AS is_probe",
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, percent)

    tiles = assignments.join(prefilter_by_ids(shingle_sets, members), "doc_id").groupBy(
        "bucket", "tile"
    )
    return tiles.applyInArrow(find_edges, "node long, merged long")


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    unique_shingles, codes = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    labels = nodes.copy()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        probe_mask = np.zeros(len(unique_shingles), bool)
        probe_mask[codes[offsets[probe] : offsets[probe] + sizes[probe]]] = True
        overlaps = np.add.reduceat(probe_mask[codes], offsets, dtype=np.int64)
        matched_labels = labels[
            node_indices[100 * overlaps >= percent * (sizes + sizes[probe] - overlaps)]
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table({"node": nodes, "merged": labels}).filter(nodes != labels)
