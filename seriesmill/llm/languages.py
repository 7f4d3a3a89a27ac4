"""Language identification for documents that may mix languages (based on Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood given by its byte n-grams. Expectation-
maximisation (EM) estimates each document's language proportions. Starting from the most likely single language,
another is added only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from seriesmill.llm.blocks import TextBlock, iter_text_blocks
from seriesmill.llm.corpus import utf8_bytes

UNDETERMINED = "und"

# A language's model has 2 ** 16 buckets of 4 bytes, so the broadcast of all models stays within 128 MB.
BUCKET_BITS = 16
MAX_LANGUAGES = 512

# EM has converged once an iteration improves the per-word log-likelihood by less than this.
TOLERANCE = 1e-3

_GRAM_BYTES = 3
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed byte trigrams for each of ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.01) -> Self:
        """Fit on trigram counts from the full ``text`` of rows with a non-null ``lang``. Other columns are ignored.

        Each language is interpolated with the mean of all languages, with weight ``smoothing``, so that no trigram
        has zero probability. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
        """
        labelled = docs.select(col("lang").cast("string"), utf8_bytes("text")).filter(
            "lang IS NOT NULL"
        )
        labels = sorted(
            row.lang
            for row in labelled.select("lang").distinct().head(MAX_LANGUAGES + 1)
        )
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        indexed = labelled.select(
            (array_position(lit(labels), col("lang")) - 1).alias("label"), "text"
        )
        partial_counts = indexed.mapInArrow(_count_trigrams, "cell long, count long")
        total_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(labels), 1 << BUCKET_BITS), np.float32)
        counts.flat[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
        nonempty = np.flatnonzero(counts.any(axis=1))
        probs = counts[nonempty] / counts[nonempty].sum(axis=1, keepdims=True)
        background = (probs.sum(axis=0) + 0.5**BUCKET_BITS) / (len(nonempty) + 1)
        return cls(
            [labels[label] for label in nonempty],
            np.log((1 - smoothing) * probs + smoothing * background),
        )

    def word_likelihoods(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's likelihood per language, scaled by its maximum, and the word count of each text."""
        buckets, word_starts, bounds = _hash_trigrams(block)
        loglik = np.array(
            [
                np.add.reduceat(table.take(buckets), word_starts)
                for table in self.log_probabilities
            ]
        )
        # Clip so that one outlier word cannot dominate a text and every mixture's likelihood stays positive.
        return np.exp(np.maximum(loglik - loglik.max(axis=0), -12)), np.diff(
            np.searchsorted(word_starts, bounds)
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 20.0,
    penalty_per_word: float = 0.02,
) -> DataFrame:
    """Identify the languages in each row's full ``text``, independently of other rows and columns.

    Each additional language must improve the log-likelihood by more than ``penalty`` plus ``penalty_per_word``
    times the word count. Returns ``doc_id``, ``languages`` (each ``lang`` with its ``share`` of the words, sorted
    by descending share, then name), ``lang_pred`` (the top language) and ``score`` (the top language's share
    times its probability relative to the excluded languages).

    Null texts and texts with no letters return ``und`` with score 0, as do all texts if the model has no
    languages. There is no limit on text length. Each input row produces one output row, even if its id is null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_probabilities)
    )

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield _identify_block(
                block, LanguageModel(*broadcast_model.value), penalty, penalty_per_word
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        r"IF(string(text) RLIKE r'\p{L}', text, NULL) AS text",
    )
    predictions = texts.select("doc_id", utf8_bytes("text")).mapInArrow(
        predict_batches,
        "doc_id long, languages array<struct<lang: string, share: double>>, score double",
    )
    return predictions.selectExpr(
        "*", f"coalesce(get(languages, 0).lang, '{UNDETERMINED}') AS lang_pred"
    )


def choose_mixtures(
    likelihoods: np.ndarray, n_words: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select languages greedily. Return their proportions (language by text) and all monolingual log-likelihoods."""
    mono_loglik = _sum_by_text(np.log(likelihoods), n_words)
    lang_ids = np.arange(len(likelihoods))[:, None]
    shares = (lang_ids == mono_loglik.argmax(axis=0)).astype(float)
    best_loglik = mono_loglik.max(axis=0)
    active = np.arange(len(n_words))
    for _ in range(len(likelihoods) - 1):
        # Try the language with the largest potential gain, assuming it is assigned every word it explains better.
        marginal = (
            likelihoods * shares[:, active].astype(np.float32).repeat(n_words, axis=1)
        ).sum(axis=0)
        gains = _sum_by_text(np.log(np.maximum(likelihoods / marginal, 1)), n_words) * (
            shares[:, active] == 0
        )
        candidate_mask = (shares[:, active] > 0) | (lang_ids == gains.argmax(axis=0))
        eligible = gains.max(axis=0) > penalties[active]
        likelihoods = _filter_likelihoods(likelihoods, n_words, eligible)
        n_words = n_words[eligible]
        active = active[eligible]
        fitted_shares, loglik = fit_proportions(
            likelihoods, n_words, candidate_mask[:, eligible]
        )
        improved = loglik - best_loglik[active] > penalties[active]
        likelihoods = _filter_likelihoods(likelihoods, n_words, improved)
        n_words = n_words[improved]
        active = active[improved]
        shares[:, active], best_loglik[active] = (
            fitted_shares[:, improved],
            loglik[improved],
        )
        if not len(active):
            break
    return shares, mono_loglik


def fit_proportions(
    likelihoods: np.ndarray, n_words: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``allowed`` languages and return the proportions and their log-likelihood."""
    shares = allowed / allowed.sum(axis=0)
    loglik = np.full(len(n_words), -np.inf)
    active = np.arange(len(n_words))
    while len(active):
        joint = likelihoods * shares[:, active].astype(np.float32).repeat(
            n_words, axis=1
        )
        marginal = joint.sum(axis=0)
        shares[:, active] = _sum_by_text(joint / marginal, n_words) / n_words
        new_loglik = _sum_by_text(np.log(marginal), n_words)
        improved = new_loglik - loglik[active] > TOLERANCE * n_words
        loglik[active] = new_loglik
        likelihoods = _filter_likelihoods(likelihoods, n_words, improved)
        n_words = n_words[improved]
        active = active[improved]
    return shares, loglik


def _sum_by_text(values: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(n_words) - n_words, axis=-1, dtype=float)


def _filter_likelihoods(
    likelihoods: np.ndarray, n_words: np.ndarray, text_mask: np.ndarray
) -> np.ndarray:
    return (
        likelihoods
        if text_mask.all()
        else likelihoods.compress(text_mask.repeat(n_words), axis=1)
    )


def _identify_block(
    block: TextBlock, model: LanguageModel, penalty: float, penalty_per_word: float
) -> pa.RecordBatch:
    shares = np.zeros((len(model.languages), len(block.rows)))
    scores = np.zeros(len(block.rows))
    if model.languages:
        likelihoods, n_words = model.word_likelihoods(block)
        has_words = n_words > 0
        fitted_shares, mono_loglik = choose_mixtures(
            likelihoods,
            n_words[has_words],
            penalty + penalty_per_word * n_words[has_words],
        )
        top_loglik = np.take_along_axis(
            mono_loglik, fitted_shares.argmax(axis=0)[None], axis=0
        )[0]
        excluded_loglik = np.logaddexp.reduce(
            np.where(fitted_shares > 0, -np.inf, mono_loglik), axis=0
        )
        shares[:, has_words] = fitted_shares
        scores[has_words] = np.minimum(fitted_shares.max(axis=0), 1) * np.exp(
            top_loglik - np.logaddexp(top_loglik, excluded_loglik)
        )
    mixtures = [
        [
            (model.languages[i], text_shares[i])
            for i in np.argsort(-text_shares, kind="stable")
            if text_shares[i]
        ]
        for text_shares in shares.T
    ]
    mixtures = pa.array(
        mixtures, pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
    )
    return pa.record_batch(
        {"doc_id": block.rows["doc_id"], "languages": mixtures, "score": scores}
    )


def _hash_trigrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centred on each word byte, plus word and text start offsets into that array."""
    data = np.frombuffer(
        b" " + block.data.tobytes().translate(_LETTERS_ONLY) + b"  ", np.uint8
    )
    centres = np.flatnonzero(data[1:] != 0x20)
    trigrams = (
        np.ndarray(len(block.data), "<u4", data, strides=(1,)).copy().take(centres)
        & (1 << 8 * _GRAM_BYTES) - 1
    )
    buckets = (trigrams * 0x9E3779B1) >> (32 - BUCKET_BITS)
    return (
        buckets.astype(np.intp),
        np.flatnonzero(trigrams & 0xFF == 0x20),
        np.searchsorted(centres, block.bounds),
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for block in iter_text_blocks(batches):
        buckets, _, bounds = _hash_trigrams(block)
        labels = block.rows["label"].to_numpy()
        for label in set(labels.tolist()):
            counts[label] += np.bincount(
                buckets[(labels == label).repeat(np.diff(bounds))],
                minlength=1 << BUCKET_BITS,
            )
    for label, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {"cell": (label << BUCKET_BITS) + nonzero, "count": bucket_counts[nonzero]}
        )
