"""Correlations between series that users chart together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    stddev_pop,
    try_divide,
    when,
)

from seriesmill.functions.ratios import has_variation
from seriesmill.operators.components import connected_components
from seriesmill.operators.skew import SaltedJoin, join_skewed_lookup
from seriesmill.operators.transforms import compute_monthly_changes, with_empty_periods
from seriesmill.operators.views import PICK
from seriesmill.session import run_concurrently
from seriesmill.sources.scratch import materialize

MIN_MONTHS = 24
ROWS_PER_SALT = 512


def count_charted_pairs(picks: DataFrame) -> DataFrame:
    """Count the views in which each pair of series ``id_a < id_b`` co-occurs.

    The output requires every pair, and a view usually has fewer than ten series. If one has
    thousands, salting distributes its self-join across many tasks.
    """
    distinct_picks = picks.select(*PICK).distinct()
    salted_join = SaltedJoin(picks, ["view_id"], ROWS_PER_SALT)
    left = salted_join.deal(distinct_picks, by=["indicator_id"]).withColumnRenamed(
        "indicator_id", "id_a"
    )
    right = salted_join.copy(distinct_picks).withColumnRenamed("indicator_id", "id_b")
    return (
        salted_join.join(left, right)
        .filter("id_a < id_b")
        .groupBy("id_a", "id_b")
        .agg(count("*").alias("n_views"))
    )


def _build_change_vectors(observations: DataFrame) -> DataFrame:
    """Return each series' change ``vector`` and its ``length`` in months.

    A vector is a struct of the ``first`` month with a change and the ``changes`` for every month from then on.
    """
    changes_expr = "sort_array(collect_list((period, change))).change"
    return (
        with_empty_periods(compute_monthly_changes(observations))
        .groupBy("indicator_id")
        .agg(
            expr(f"struct(min(period) AS first, {changes_expr} AS changes) AS vector"),
            count("*").alias("length"),
        )
    )


def _with_vector(
    pairs: DataFrame, salted_join: SaltedJoin, vectors: DataFrame, id_expr: str
) -> DataFrame:
    """Left-join ``vectors`` to ``pairs`` on the series id given by the SQL expression ``id_expr``."""
    keyed = pairs.drop("lane").withColumn("indicator_id", expr(id_expr))
    return salted_join.join(
        salted_join.deal(keyed, by=["id_a", "id_b"]), salted_join.copy(vectors), "left"
    ).drop("indicator_id")


def _with_both_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add change vectors ``a`` and ``b`` to each pair, salting by ``lane`` since one series may be in most pairs.

    The shorter vector is joined first because it is shuffled again with the pair in the second join.
    """
    exploded_pairs = pairs.selectExpr("*", "explode(array(id_a, id_b)) AS indicator_id")
    salted_join = SaltedJoin(exploded_pairs, ["indicator_id"], ROWS_PER_SALT)
    lengths = vectors.drop("vector")
    vectors = vectors.drop("length")
    for side in "ab":
        pairs = _with_vector(
            pairs, salted_join, lengths, f"id_{side}"
        ).withColumnRenamed("length", f"length_{side}")
    a_first = "coalesce(length_a, 0) <= coalesce(length_b, 0) AS a_first"
    pairs = pairs.selectExpr("* EXCEPT (length_a, length_b)", a_first)
    pairs = _with_vector(
        pairs, salted_join, vectors, "IF(a_first, id_a, id_b)"
    ).withColumnRenamed("vector", "shorter")
    pairs = _with_vector(
        pairs, salted_join, vectors, "IF(a_first, id_b, id_a)"
    ).withColumnRenamed("vector", "longer")
    return pairs.selectExpr(
        "*", "IF(a_first, shorter, longer) AS a", "IF(a_first, longer, shorter) AS b"
    )


def compute_pair_correlations(picks: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each charted pair's monthly changes over their overlapping months.

    The correlation is null if fewer than ``MIN_MONTHS`` months overlap or either series is constant over them.
    Each series is packed into one vector, so the shuffle has one row per pair rather than per pair and month.
    """
    charted_observations = observations.join(
        picks.select("indicator_id").distinct(), "indicator_id", "left_semi"
    )
    pairs, vectors = run_concurrently(
        picks.sparkSession,
        lambda: materialize(count_charted_pairs(picks), "charted-pairs"),
        lambda: materialize(
            _build_change_vectors(charted_observations), "change-vectors"
        ),
    )
    pair_vectors = _with_both_vectors(pairs, vectors)

    start = "greatest(a.first, b.first)"
    length = f"greatest(least(a.first + size(a.changes), b.first + size(b.changes)) - {start}, 0)"
    overlaps = ", ".join(
        f"slice({side}.changes, {start} - {side}.first + 1, {length})" for side in "ab"
    )
    months = pair_vectors.selectExpr(
        "id_a",
        "id_b",
        "n_views",
        "lane",
        f"inline_outer(arrays_zip({overlaps})) AS (x, y)",
    )
    shared_months = months.withColumns(
        {"x": expr("IF(y IS NULL, NULL, x)"), "y": expr("IF(x IS NULL, NULL, y)")}
    )

    is_valid_sample = (
        (count("x") >= MIN_MONTHS) & has_variation("x") & has_variation("y")
    )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = shared_months.groupBy("id_a", "id_b", "n_views", "lane").agg(
        count("x").alias("n_months"),
        when(is_valid_sample, pearson).alias("correlation"),
    )
    return correlations.drop("lane")


def find_comovement_groups(
    picks: DataFrame,
    observations: DataFrame,
    indicators: DataFrame,
    threshold: float = 0.5,
) -> DataFrame:
    """Group all series into connected components, using charted pairs with correlation >= ``threshold`` as edges.

    ``group_id`` is the component's minimum id, and ``n_links`` is the series' degree.
    """
    known_picks = join_skewed_lookup(
        picks, indicators.select("indicator_id"), ["indicator_id"], by="view_id"
    )
    correlated_pairs = compute_pair_correlations(known_picks, observations).filter(
        col("correlation") >= threshold
    )
    edges = materialize(correlated_pairs.select("id_a", "id_b"), "links")
    degrees = (
        edges.selectExpr("explode(array(id_a, id_b)) AS indicator_id")
        .groupBy("indicator_id")
        .count()
    )
    components = connected_components(edges).toDF("indicator_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    node_stats = join_skewed_lookup(
        components, group_sizes, ["group_id"], by="indicator_id"
    ).join(degrees, "indicator_id")
    return indicators.join(node_stats, "indicator_id", "left").selectExpr(
        "indicator_id",
        "coalesce(group_id, indicator_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(count, 0) AS n_links",
    )
