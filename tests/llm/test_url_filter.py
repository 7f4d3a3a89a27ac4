import random
from itertools import combinations

import pytest

from seriesmill.llm.recipe import URL_RULES
from seriesmill.llm.url_filter import mine_rules

LABELLED_URLS_SCHEMA = "url string, is_bad boolean"


@pytest.fixture(scope="module")
def examples():
    """Generate synthetic URLs, labelled bad if they contain 'casino' or both 'free' and 'pills', with 3% label noise."""
    rng, rows = random.Random(1), []
    for _ in range(600):
        host = rng.sample(["casino", "free", "news", "shop", "wiki"], 2)
        path = rng.sample(["pills", "a", "b", "c"], 2)
        is_bad = ("casino" in host or ("free" in host and "pills" in path)) != (
            rng.random() < 0.03
        )
        tokens = {
            "host:test",
            "path:0",
            *(f"host:{word}" for word in host),
            *(f"path:{word}" for word in path),
        }
        rows.append(
            (
                f"http://{'-'.join(host)}.test/{'/'.join(path)}/{rng.randrange(999)}",
                is_bad,
                tokens,
            )
        )
    return rows


@pytest.fixture(scope="module")
def rules(spark, examples):
    return mine_rules(
        spark.createDataFrame(
            [*(row[:2] for row in examples), (None, False), ("x://a", None)],
            LABELLED_URLS_SCHEMA,
        )
    )


def test_mined_rules_are_minimal_high_confidence_itemsets(rules, examples):
    vocabulary = sorted(set().union(*(tokens for *_, tokens in examples)))
    expected = {}
    for itemset in (
        itemset for size in range(1, 4) for itemset in combinations(vocabulary, size)
    ):
        matched_labels = [
            is_bad for _, is_bad, tokens in examples if tokens.issuperset(itemset)
        ]
        if sum(matched_labels) >= max(10, 0.9 * len(matched_labels)) and not any(
            set(rule) < set(itemset) for rule in expected
        ):
            expected[itemset] = sum(matched_labels) / len(matched_labels)
    assert {("host:casino",), ("host:free", "path:pills")} <= expected.keys()
    assert {
        tuple(row.itemset): row.confidence for row in rules.collect()
    } == pytest.approx(expected)


def test_mines_all_rules_from_long_urls_with_mostly_shared_tokens(spark):
    prefix = "http://site.test/" + "/".join(
        first + second for first in "mnopq" for second in "abcdef"
    )
    label_by_suffix = {"/aa/zz": True, "/aa": False, "/zz": False, "/spam": True}
    rules_df = mine_rules(
        spark.createDataFrame(
            [(prefix + suffix, is_bad) for suffix, is_bad in label_by_suffix.items()]
            * 10,
            LABELLED_URLS_SCHEMA,
        )
    )
    assert sorted(row.itemset for row in rules_df.collect()) == [
        ["path:aa", "path:zz"],
        ["path:spam"],
    ]
