"""Sample a corpus to match target weights over a hierarchy, such as domain, language and source.

Each node's token budget is split among its children by weight. A child's shortfall is redistributed to its
siblings, and propagates up the tree only if all of them are exhausted. Each leaf then reads its documents in a
seeded random order per epoch until it reaches its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    lit,
    size,
    when,
)

from seriesmill.llm.corpus import deduplicate_by_id, save_step, split_words
from seriesmill.operators.ordering import ALL_ROWS_FRAME, PRECEDING_ROWS_FRAME, over
from seriesmill.operators.skew import join_skewed_lookup


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a ``column`` and the weight of each of its values relative to its siblings."""

    column: str
    weights: Mapping[str | None, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self):
        if min(self.other_weight, *self.weights.values(), 0) < 0:
            raise ValueError(f"weights of {self.column} must not be negative")

    def weight(self, value: Column) -> Column:
        weight_cases = (
            when(value.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*weight_cases, lit(float(self.other_weight)))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 0,
    n_tokens: Column | None = None,
) -> DataFrame:
    """Sample ``total_tokens`` tokens (default: the corpus size), using each document at most ``max_epochs`` times.

    Tokens are counted as words unless ``n_tokens`` is given. Returns one row per sampled document and epoch:
    ``doc_id``, the level columns, ``epoch``, ``token_offset`` (offset in the leaf's token stream), ``n_tokens`` and
    ``n_taken``. The last two differ only in a leaf's last row, when the budget truncates the document.

    Documents without tokens, including null texts, are never sampled. A null level value forms its own branch.
    Text length is unbounded. Ordering ties are broken by the smaller id. Input is deduplicated with
    ``deduplicate_by_id``, extra columns are ignored, and empty input produces empty output.
    """
    n_tokens = size(split_words("text")) if n_tokens is None else n_tokens
    path = array(*(col(level.column).cast("string") for level in levels))
    doc_sizes = deduplicate_by_id(docs).select(
        "doc_id", path.alias("path"), n_tokens.cast("long").alias("n_tokens")
    )
    doc_sizes = save_step(doc_sizes, "token-counts").filter("n_tokens > 0")
    leaves = doc_sizes.groupBy("path").agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
    )
    budgets = save_step(
        allocate_leaf_budgets(
            save_step(leaves, "leaves"), levels, total_tokens, max_epochs
        ),
        "budgets",
    )
    counts = budgets.selectExpr("path", "n_docs AS count")
    sampled = _sample_to_budget(
        join_skewed_lookup(
            doc_sizes,
            budgets.filter("budget > 0"),
            ["path"],
            by="doc_id",
            counts=counts,
        ),
        seed,
    )
    level_columns = (
        col("path")[depth].alias(level.column) for depth, level in enumerate(levels)
    )
    return sampled.select(
        "doc_id", *level_columns, "epoch", "token_offset", "n_tokens", "n_taken"
    )


def allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None,
    max_epochs: int,
) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` in the hierarchy and available tokens (``supply``)."""
    if total_tokens is None:
        total_tokens = leaves.selectExpr("coalesce(sum(supply), 0)").first()[0]
    weights = [level.weight(col("path")[depth]) for depth, level in enumerate(levels)]
    capacity = when(
        array_min(array(*weights)) > 0, col("supply") * max_epochs
    ).otherwise(0)
    parent_budgets = None
    for depth, weight in enumerate(weights):
        nodes = leaves.select(
            F.slice("path", 1, depth + 1).alias("path"), capacity.alias("capacity")
        )
        nodes = (
            nodes.groupBy("path")
            .agg(F.sum("capacity").alias("capacity"))
            .filter("capacity > 0")
        )
        nodes = nodes.withColumns(
            {"weight": weight, "parent": F.slice("path", 1, depth)}
        )
        if parent_budgets is None:
            parent_budgets = _allocate_sibling_budgets(
                nodes.withColumn("to_share", lit(total_tokens))
            )
        else:
            parent_budgets = _allocate_sibling_budgets(
                nodes.join(parent_budgets.toDF("parent", "to_share"), "parent")
            )
    return leaves.join(parent_budgets, "path", "left").fillna({"budget": 0})


def _allocate_sibling_budgets(siblings: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling: each node gets ``min(capacity, level * weight)``.

    Nodes are sorted by capacity per unit of weight. Each yields a candidate water level, assuming that exactly
    the preceding nodes are saturated. The highest candidate is the level that exhausts the budget. Rounding the
    running totals keeps the sums exact.
    """

    def build_window_clause(frame: str) -> str:
        return over(["parent"], ["capacity / weight", "path"], frame)

    remaining_budget = f"to_share - coalesce(sum(capacity) {build_window_clause(PRECEDING_ROWS_FRAME)}, 0)"
    remaining_weight = (
        f"sum(weight) {over(['parent'], ['capacity / weight DESC', 'path DESC'])}"
    )
    return (
        siblings.selectExpr("*", f"({remaining_budget}) / {remaining_weight} AS level")
        .selectExpr(
            "*",
            f"least(capacity, weight * max(level) {build_window_clause(ALL_ROWS_FRAME)}) AS share",
        )
        .selectExpr(
            "*",
            f"floor(0.5D + sum(share) {build_window_clause('ROWS UNBOUNDED PRECEDING')}) AS running",
        )
        .selectExpr(
            "path",
            f"least(capacity, running - lag(running, 1, 0) {build_window_clause('')}) AS budget",
        )
    )


def _sample_to_budget(docs: DataFrame, seed: int) -> DataFrame:
    """Sample each leaf's documents, epoch by epoch, until its token budget is reached.

    Each epoch is ordered by a random chunk id first. A leaf of n documents has sqrt(n) chunks, so the running
    totals across and within chunks both use window partitions of only about sqrt(n) rows.
    """
    randomized = (
        docs.selectExpr(
            "*", "explode(sequence(0, int((budget - 1) DIV supply))) AS epoch"
        )
        .selectExpr("*", f"xxhash64({seed}L, epoch, doc_id) AS draw")
        .selectExpr("*", "pmod(draw, ceil(sqrt(n_docs))) AS chunk")
    )
    chunk_keys = ["path", "epoch", "chunk"]
    chunks = randomized.groupBy(*chunk_keys).agg(F.sum("n_tokens").alias("size"))
    chunks = chunks.selectExpr(
        *chunk_keys,
        f"sum(size) {over(['path', 'epoch'], ['chunk'])} - size AS chunk_offset",
    )
    offset_in_chunk = f"sum(n_tokens) {over(chunk_keys, ['draw', 'doc_id'])} - n_tokens"
    return (
        randomized.join(chunks, chunk_keys)
        .selectExpr(
            "*", f"epoch * supply + chunk_offset + {offset_in_chunk} AS token_offset"
        )
        .filter("token_offset < budget")
        .selectExpr("*", "least(n_tokens, budget - token_offset) AS n_taken")
    )
