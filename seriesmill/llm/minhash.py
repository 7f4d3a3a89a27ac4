"""Compute word shingle sets and their circulant MinHash signatures (Li and Li, 2022)."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from seriesmill.llm.blocks import (
    TextBlock,
    hash_spans,
    is_whitespace,
    find_run_starts,
    mix64,
    iter_text_blocks,
)
from seriesmill.models.arrow import to_list_array

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of length ``bands * rows_per_band`` using only two permutations of size ``universe``.

    The first permutation randomises the positions of a set's shingles. Signature value ``k`` is the minimum over
    those positions of the second permutation, circularly shifted by ``k``. Two sets with Jaccard similarity ``s``
    match in no band with probability about ``(1 - s ** rows_per_band) ** bands``: two in a million at 0.75 with
    the defaults.
    """

    shingle_words: int = 5
    bands: int = 48
    rows_per_band: int = 5
    universe: int = 1 << 22
    seed: int = 0

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size and digest of each text's shingle set, and its LSH bucket in every band."""
        permutations = None
        for block in iter_text_blocks(batches):
            permutations = permutations or self.permutations()
            shingle_sets = self.shingle_sets(block)
            signatures = np.array(
                [self.signature(shingles, *permutations) for shingles in shingle_sets],
                np.uint64,
            )
            buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
            for row in range(self.rows_per_band):
                buckets = mix64(buckets + signatures[:, row :: self.rows_per_band])
            yield pa.record_batch(
                {
                    "doc_id": block.rows["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "buckets": to_list_array(buckets.view(np.int64)),
                }
            )

    def full_sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = pa.array(self.shingle_sets(block), pa.list_(pa.int64()))
            yield pa.record_batch(
                {"doc_id": block.rows["doc_id"], "shingles": shingle_sets}
            )

    def shingle_sets(self, block: TextBlock) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        data = np.frombuffer(block.data.tobytes().lower(), np.uint8)
        starts, stops = (
            np.flatnonzero(np.diff(is_whitespace(data), prepend=True)).reshape(-1, 2).T
        )
        word_hashes = hash_spans(data, starts, stops)
        hashes_by_length = [word_hashes[:0], word_hashes]
        for length in range(1, self.shingle_words):
            hashes_by_length.append(
                mix64(hashes_by_length[-1][:-1]) + word_hashes[length:]
            )
        shingle_sets = []
        for start, stop in pairwise(np.searchsorted(starts, block.bounds).tolist()):
            length = min(self.shingle_words, stop - start)
            shingles = np.sort(
                hashes_by_length[length][start : stop - length + 1].view(np.int64)
            )
            shingle_sets.append(shingles[find_run_starts(shingles)])
        return shingle_sets

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first permutation and a view of the second whose column ``k`` is its circular shift by ``k``."""
        rng = np.random.default_rng(self.seed)
        first_perm, second_perm = (
            rng.permutation(self.universe).astype(np.int32) for _ in range(2)
        )
        n_hashes = self.bands * self.rows_per_band
        return first_perm, sliding_window_view(
            np.r_[second_perm, second_perm[: n_hashes - 1]], n_hashes
        )

    def signature(
        self, shingles: np.ndarray, first_perm: np.ndarray, shifted_perms: np.ndarray
    ) -> np.ndarray:
        positions = first_perm[shingles % self.universe]
        min_hashes = np.full(shifted_perms.shape[1], self.universe, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                shifted_perms[positions[start : start + _SHINGLES_PER_BATCH]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes
