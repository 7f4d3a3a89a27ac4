import random
from collections import Counter
from itertools import accumulate

import pytest

from seriesmill.llm.mixing import MixtureLevel, allocate_leaf_budgets, sample_mixture
from tests.llm import brute_force
from tests.llm.tables import create_documents_df, generate_text

LEVELS = [
    MixtureLevel("lang", {"en": 3, "barred": 0}),
    MixtureLevel("source", {"b": 2}),
]


def collect_leaf_budgets(spark, supplies, levels, total_budget, max_epochs=1):
    leaves_df = spark.createDataFrame(
        supplies.items(), "path array<string>, supply long"
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(
            leaves_df, levels, total_budget, max_epochs
        ).collect()
    }


@pytest.mark.parametrize(
    "supplies, expected",
    [
        ([900, 900, 900, 900], [300, 600, 300, 0]),
        ([100, 900, 900, 900], [100, 800, 300, 0]),
        ([100, 500, 900, 900], [100, 500, 600, 0]),
        ([100, 500, 200, 900], [100, 500, 200, 0]),
    ],
    ids=["plenty", "a sibling makes up", "then an ancestor", "too little in all"],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(
    spark, supplies, expected
):
    paths = [("en", "a"), ("en", "b"), (None, None), ("barred", "a")]
    assert collect_leaf_budgets(
        spark, dict(zip(paths, supplies)), LEVELS, 1_200
    ) == dict(zip(paths, expected))


def test_random_tree_budgets_sum_to_total_and_match_brute_force(spark):
    rng = random.Random(1)
    supplies = {
        tuple(rng.choices("abcd", k=3)): int(10 ** rng.uniform(2, 6)) for _ in range(50)
    }
    levels = [
        MixtureLevel(f"level{depth}", {name: rng.uniform(0.1, 5) for name in "abcd"})
        for depth in range(3)
    ]
    total_supply = sum(supplies.values())
    capacities = {path: 2 * supply for path, supply in supplies.items()}
    actual = collect_leaf_budgets(spark, supplies, levels, None, max_epochs=2)
    assert sum(actual.values()) == total_supply
    expected = brute_force.allocate_budgets(
        capacities, lambda depth, name: levels[depth].weights[name], total_supply
    )
    assert actual == pytest.approx(expected, abs=3)


def test_token_count_equals_word_count_of_full_text(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 70_000), "en"), (2, None, "en"), (3, "", "de")]
    )
    assert Counter(
        (row.doc_id, row.n_taken) for row in sample_mixture(docs_df, LEVELS).collect()
    ) == {(1, 70_000): 1}
