"""URL filtering with manual allow/block rules, falling back to mined association rules. Uses no Python UDFs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)

from seriesmill.llm.corpus import ascii_lower, save_step
from seriesmill.operators.skew import join_skewed_lookup
from seriesmill.session import choose_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_GROUP_TOKENS = 3


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame, manual_rules: Sequence[UrlRule], mined_rules: DataFrame
) -> DataFrame:
    """Allow or block each ``url`` by the longest match in ``manual_rules``, falling back to ``mined_rules``.

    Returns ``page_id``, ``host``, ``path``, the manual ``rule`` and ``verdict``, plus ``mined_tokens`` and
    ``confidence`` when a mined rule applies. Mined rules are ranked by highest confidence, then highest
    support, then token order. URLs that match no rule are allowed.

    Null URLs and URLs without ``://`` get an empty host and path and are allowed. URL length is unlimited.
    Each input row produces one output row, even if its ID is null or duplicated. Other columns are ignored,
    and empty input gives empty output.
    """
    parsed = apply_url_rules(
        pages.select("page_id", col("url").cast("string")), manual_rules
    )
    unmatched = (
        parsed.filter("rule IS NULL")
        .select("url")
        .distinct()
        .select("url", tokenize_url("url").alias("tokens"))
    )
    best_rule = expr(
        "min_by(struct(itemset AS mined_tokens, confidence), (-confidence, -support, itemset)) AS best"
    )
    blocked = save_step(
        match_itemsets(unmatched, mined_rules)
        .groupBy("url")
        .agg(best_rule)
        .select("url", "best.*"),
        "blocked",
    )
    verdict = coalesce(
        "verdict", when(col("confidence").isNull(), ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    classified = join_skewed_lookup(parsed, blocked, ["url"], by="page_id", how="left")
    return classified.select(
        "page_id", "host", "path", "rule", verdict, "mined_tokens", "confidence"
    )


def apply_url_rules(urls: DataFrame, manual_rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``host`` and ``path`` from ``url``, and add the longest matching ``rule`` and its ``verdict``, if any."""
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            manual_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host)),
            reverse=True,
        )
    )
    longest_match = coalesce(*matches, lit(None).cast("array<string>"))
    parsed = urls.withColumns(
        {
            "host": ascii_lower(_extract_url_part("url", 1)),
            "path": _extract_url_part("url", 2),
        }
    )
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def tokenize_url(column: str) -> Column:
    """Return distinct host, path and query tokens, prefixed by part (``host:casino``). Digit runs become ``0``."""

    def tokenize_part(group: int, part: str) -> Column:
        text = regexp_replace(lower(_extract_url_part(column, group)), "[0-9]+", "0")
        words = regexp_extract_all(text, lit(r"[\p{L}0]+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_examples: int = 10,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine association rules that predict bad URLs from ``url`` and ``is_bad`` (null means unlabelled).

    A rule has at most ``max_rule_tokens`` tokens. It must match at least a ``min_support`` fraction of the bad URLs
    and at least ``min_examples`` of them, and at least a ``min_confidence`` fraction of its labelled matches must
    be bad. Rules are minimal: no proper subset is itself a rule. Returns each rule's ``itemset``, ``support``,
    ``confidence`` and the join ``key`` required by ``match_itemsets``.
    """
    examples = labelled_urls.filter("is_bad IS NOT NULL").select(
        tokenize_url("url").alias("tokens"), "is_bad"
    )
    examples = save_step(
        examples.withColumn("example", monotonically_increasing_id()), "examples"
    )
    n_bad = max(examples.filter("is_bad").count(), 1)
    min_count = max(min_examples, min_support * n_bad, 1)

    def score_frequent_groups(df: DataFrame, *keys: str) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            count("*").alias("n"), count_if("is_bad").alias("n_bad")
        )
        return counts.filter(col("n_bad") >= min_count).selectExpr(
            "*", f"n_bad / {n_bad} support", "n_bad / n confidence"
        )

    occurrences = examples.selectExpr("example", "is_bad", "explode(tokens) AS token")
    frequent_tokens = save_step(score_frequent_groups(occurrences, "token"), "tokens")
    # A single-token rule cannot be part of a larger minimal rule, so put it in its own basket.
    singleton_rule = when(col("confidence") >= min_confidence, col("token"))
    baskets = join_skewed_lookup(
        occurrences.filter("is_bad"), frequent_tokens, ["token"], by="example"
    ).groupBy("example", singleton_rule)
    itemsets = _mine_frequent_itemsets(
        baskets.agg(expr("sort_array(collect_list(token)) tokens")),
        min_count,
        max_rule_tokens,
    )

    itemset_tokens = itemsets.selectExpr("itemset", "explode(itemset) AS token").join(
        frequent_tokens, "token"
    )
    candidates = save_step(
        itemset_tokens.groupBy("itemset").agg(expr("min_by(token, (n, token)) AS key")),
        "itemsets",
    )
    rules = score_frequent_groups(
        match_itemsets(examples, candidates, by="example"), "itemset", "key"
    ).drop("n", "n_bad")
    rules = save_step(rules.filter(col("confidence") >= min_confidence), "rules")
    redundant_rules = match_itemsets(
        rules.selectExpr("itemset AS tokens"), rules
    ).filter("size(itemset) < size(tokens)")
    return save_step(
        rules.join(redundant_rules.selectExpr("tokens AS itemset"), "itemset", "anti"),
        "rules",
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: float, max_size: int
) -> DataFrame:
    """Use FP-growth to find all itemsets of up to ``max_size`` tokens that occur in at least ``min_count`` baskets.

    FP-growth would enumerate all 2 ** n subsets of a long, frequent basket. To avoid this, tokens are grouped and
    each long basket is replaced by one basket per combination of ``max_size`` groups. This preserves every
    required itemset, but the result may also include infrequent ones.
    """
    n_groups = f"int(greatest(ceil(size(tokens) / {_GROUP_TOKENS}), {max_size}))"
    baskets = baskets.selectExpr(
        "tokens", "slice(tokens, 1, 0) AS items", "-1 AS chosen"
    )
    for n_remaining in range(max_size, 0, -1):
        next_group_expr = (
            f"explode(sequence(chosen + 1, {n_groups} - {n_remaining})) AS chosen"
        )
        items_expr = f"concat(items, slice(tokens, chosen * {_GROUP_TOKENS} + 1, {_GROUP_TOKENS})) AS items"
        baskets = baskets.selectExpr("tokens", "items", next_group_expr).selectExpr(
            "tokens", items_expr, "chosen"
        )
    baskets = save_step(baskets.select("items"), "baskets")
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    itemsets = (
        FPGrowth(
            minSupport=min_support,
            numPartitions=choose_shuffle_partitions(baskets.sparkSession),
        )
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(size("items") <= max_size).select(
        sort_array("items").alias("itemset")
    )


def match_itemsets(df: DataFrame, itemsets: DataFrame, by: str = "tokens") -> DataFrame:
    """Join each row to every ``itemset`` that is a subset of its ``tokens``.

    The itemsets form an inverted index on ``key``, their rarest token, so each is checked only against rows
    containing that token. Rows with a skewed key are distributed across tasks using the ``by`` column.
    """
    candidates = join_skewed_lookup(
        df.selectExpr("*", "explode(tokens) AS key"), itemsets, ["key"], by
    )
    return candidates.filter("forall(itemset, token -> array_contains(tokens, token))")


def _extract_url_part(column: str, group: int) -> Column:
    return regexp_extract(
        coalesce(col(column).cast("string"), lit("")), _URL_PATTERN, group
    )
