"""Select documents that resemble a trusted target set using importance resampling (Xie et al., 2023).

The target set and raw corpus are each modelled as a bag of hashed unigrams and bigrams. A document's weight is
its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, with probability proportional to weight.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from seriesmill.llm.blocks import (
    TextBlock,
    hash_spans,
    is_whitespace,
    find_run_starts,
    mix64,
    iter_text_blocks,
)
from seriesmill.llm.corpus import deduplicate_by_id, save_step, utf8_bytes
from seriesmill.operators.ordering import number_rows

# Hash buckets per model. This bounds the data collected to the driver or sent to tasks.
N_BUCKETS = 1 << 14

# Smoothing prior: the target model deviates from the raw model only where a bucket's observed or expected
# count is large relative to this value.
PRIOR_COUNT = 32

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if is_whitespace(byte)
        else _WORD if byte > 0x7F or chr(byte).isalnum() else _PUNCTUATION
    )
    for byte in range(256)
)
_REPEAT_TOKEN = 1

# Languages are hashed into this many strata to bound the number of counts each task holds in memory.
_N_STRATA = 251


def select_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_target_docs: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents that resemble those labelled good (``labels``: ``doc_id``, ``quality``, ``toxic``).

    The target model is fitted on a seeded sample of at most ``max_target_docs`` documents labelled high-quality
    and not toxic. The raw model is fitted on all documents. By default, ``k`` is the number that rejection
    sampling would accept, with a lower bound set by the fraction labelled good minus two standard errors.
    Returns one row per document: ``doc_id``, ``n_grams``, ``log_weight`` and the columns added by ``gumbel_top_k``.

    Null or blank texts have a null weight and are never selected. Null labels are ignored. If the target set is
    empty, all weights are equal and all documents are selected by default. There is no limit on text length.
    Rows are deduplicated with ``deduplicate_by_id``. Other columns are ignored, and empty input produces empty
    output.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "lang", utf8_bytes("text"))
    )
    doc_labels = labels.groupBy("doc_id").agg(
        expr("min(int(quality)) = 1 AS is_good"),
        expr("max(int(toxic)) <=> 1 AS is_toxic"),
    )
    doc_labels = save_step(
        doc_labels.join(texts.select("doc_id"), "doc_id", "semi"), "labels"
    )
    candidates = doc_labels.filter("is_good AND NOT is_toxic").orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    )
    target_ids = broadcast(
        candidates.limit(max_target_docs).selectExpr("doc_id", "true AS is_target")
    )
    weights = save_step(
        compute_log_importance_weights(texts.join(target_ids, "doc_id", "left")),
        "weights",
    )
    if k is None:
        lower_bound_expr = "avg(int(is_good)) - 2 * sqrt(try_divide(var_pop(int(is_good)), count(is_good)))"
        min_good_fraction = doc_labels.selectExpr(
            f"coalesce({lower_bound_expr}, 0)"
        ).first()[0]
        n_accepted_expr = (
            "sum(exp(least(log_weight, 0))) FILTER (WHERE log_weight IS NOT NULL)"
        )
        k = round(
            weights.selectExpr(
                f"greatest({n_accepted_expr}, {min_good_fraction}D * count(*))"
            ).first()[0]
        )
    return gumbel_top_k(weights, k, seed)


def compute_log_importance_weights(texts: DataFrame) -> DataFrame:
    """Compute log weights for rows of ``doc_id``, ``lang`` and binary ``text``; ``is_target`` marks the target set.

    Target counts are compared with raw counts reweighted to the same language distribution. Otherwise, every
    long document in a language with few labels would be rejected.
    """
    stratified = texts.selectExpr(
        "text",
        f"pmod(hash(lang), {_N_STRATA}) AS stratum",
        "is_target <=> true AS is_target",
    )
    counts = (
        stratified.mapInArrow(
            _count_ngrams, "stratum long, bucket long, raw long, target long"
        )
        .groupBy("stratum", "bucket")
        .agg(expr("sum(raw) AS raw"), expr("sum(target) AS target"))
        .selectExpr(
            "*",
            "sum(target) OVER (PARTITION BY stratum) / sum(raw) OVER (PARTITION BY stratum) AS rate",
        )
        .groupBy("bucket")
        .agg(
            expr("sum(raw) AS raw"),
            expr("sum(target) AS target"),
            expr("sum(raw * rate) AS expected"),
        )
        .toArrow()
    )
    raw, target, expected = (
        np.bincount(counts["bucket"], column, N_BUCKETS)
        for column in counts.columns[1:]
    )
    raw_probs = (raw + 1) / (raw.sum() + N_BUCKETS)
    target_probs = raw_probs * (target + PRIOR_COUNT) / (expected + PRIOR_COUNT)
    score_batches = partial(
        _score_documents,
        log_ratios=np.log(target_probs / target_probs.sum() / raw_probs),
    )
    return texts.select("doc_id", "text").mapInArrow(
        score_batches, "doc_id long, n_grams long, log_weight double"
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``draw``, each row's rank in a weighted random order, and ``selected``, which flags the first ``k``.

    The noise depends only on ``seed`` and ``doc_id``, so task retries are deterministic. Ties are broken by
    ascending id. Rows with a null ``log_weight`` rank last and are never selected.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id), 12) + 0.5D) / {1 << 52}"
    )
    perturbed = weights.selectExpr(
        "*", f"coalesce(ln(-ln({uniform_expr})) - log_weight, double('inf')) AS _order"
    )
    ranked = number_rows(perturbed, ["_order", "doc_id"], "draw")
    return ranked.selectExpr(
        *weights.columns, "draw", f"draw <= {k} AND log_weight IS NOT NULL AS selected"
    )


def hash_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram.

    Tokens are case-sensitive words and runs of punctuation. A token equal to either of the previous two is
    replaced with ``_REPEAT_TOKEN``, since a bag of words cannot otherwise distinguish repetitive text from prose.
    """
    byte_classes = np.frombuffer(
        block.data.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    run_starts = find_run_starts(byte_classes)
    is_token = byte_classes[run_starts[:-1]] != _SPACE
    token_starts = run_starts[:-1][is_token]
    hashes = hash_spans(block.data, token_starts, run_starts[1:][is_token])
    row_ids = np.repeat(
        np.arange(len(block.rows)), np.diff(np.searchsorted(token_starts, block.bounds))
    )
    tokens = hashes.copy()
    for lag in (1, 2):
        tokens[lag:][
            (hashes[lag:] == hashes[:-lag]) & (row_ids[lag:] == row_ids[:-lag])
        ] = _REPEAT_TOKEN
    is_same_row = row_ids[1:] == row_ids[:-1]
    ngrams = np.concatenate([tokens, (mix64(tokens[:-1]) + tokens[1:])[is_same_row]])
    return ngrams.view(np.int64) & (N_BUCKETS - 1), np.concatenate(
        [row_ids, row_ids[1:][is_same_row]]
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for block in iter_text_blocks(batches):
        buckets, row_ids = hash_ngrams(block)
        strata, stratum_indices = np.unique(block.rows["stratum"], return_inverse=True)
        group_ids = 2 * stratum_indices + block.rows["is_target"].to_numpy(
            zero_copy_only=False
        )
        histograms = np.bincount(
            group_ids[row_ids] * N_BUCKETS + buckets,
            minlength=2 * len(strata) * N_BUCKETS,
        )
        for stratum, stratum_counts in zip(
            strata.tolist(), histograms.reshape(-1, 2, N_BUCKETS), strict=True
        ):
            counts[stratum] += stratum_counts
    for stratum, (non_target, target) in counts.items():
        raw = non_target + target
        columns = {
            "stratum": np.full(N_BUCKETS, stratum),
            "bucket": np.arange(N_BUCKETS),
            "raw": raw,
            "target": target,
        }
        yield pa.record_batch(columns).filter(raw > 0)


def _score_documents(
    batches: Iterable[pa.RecordBatch], log_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        buckets, row_ids = hash_ngrams(block)
        n_grams = np.bincount(row_ids, minlength=len(block.rows))
        log_ratio_sums = np.bincount(row_ids, log_ratios[buckets], len(block.rows))
        log_weights = pa.array(log_ratio_sums, pa.float64(), mask=n_grams == 0)
        yield pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "n_grams": n_grams,
                "log_weight": log_weights,
            }
        )
