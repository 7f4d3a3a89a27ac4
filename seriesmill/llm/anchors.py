"""Content-defined chunking in which identical byte windows always fall in chunks with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of the n-grams it contains.
It depends only on the window's bytes. A chunk is a run of consecutive windows that share an anchor.
"""

from typing import NamedTuple

import numpy as np

from seriesmill.llm.blocks import (
    TextBlock,
    sliding_uint64,
    keep_low_bytes,
    find_run_starts,
    mix64,
)

# Number of windows hashed per batch. This also caps the chunk size, even for long, repetitive texts.
WINDOWS_PER_BATCH = 1 << 15


class Chunks(NamedTuple):
    """Parallel arrays of chunks. Each chunk covers the windows of text ``row`` that begin in ``[start, stop)``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    has_anchor_twice: np.ndarray


def split_into_chunks(block: TextBlock, width: int, gram: int) -> Chunks:
    """Group all sliding windows of ``width`` bytes in the block's texts into chunks."""
    text_starts = block.bounds[:-1]
    text_stops = np.maximum(block.bounds[1:] - width, text_starts)
    boundaries = np.union1d(text_starts, text_stops)
    padded = np.concatenate([block.data, np.zeros(width - 1, np.uint8)])
    batch_results = []
    for offset in range(0, len(block.data), WINDOWS_PER_BATCH):
        hashes = _hash_ngrams(
            padded[offset : offset + WINDOWS_PER_BATCH + width - 1], gram
        )
        anchors = _sliding_minimum(hashes, width - gram + 1)
        boundaries_in_batch = (
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(anchors)]))
            ]
            - offset
        )
        starts = np.union1d(find_run_starts(anchors), boundaries_in_batch)
        is_anchor_repeated = hashes[width - gram :] == anchors
        is_anchor_repeated[starts] = False
        batch_results.append(
            (
                starts + offset,
                anchors[starts],
                np.logical_or.reduceat(is_anchor_repeated, starts),
            )
        )
    starts, anchors, has_anchor_twice = map(
        np.concatenate, zip(*batch_results, strict=True)
    )
    stops = np.append(starts[1:], len(block.data))
    rows = np.searchsorted(text_starts, starts, side="right") - 1
    chunk_columns = (
        rows,
        starts - text_starts[rows],
        stops - text_starts[rows],
        anchors.view(np.int64),
        has_anchor_twice,
    )
    is_within_text = starts < text_stops[rows]
    return Chunks(*(column[is_within_text] for column in chunk_columns))


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    current_width = min(gram, 8)
    hashes = mix64(
        keep_low_bytes(
            sliding_uint64(data)[: len(data) - current_width + 1], current_width
        )
    )
    while current_width < gram:
        step = min(current_width, gram - current_width)
        hashes = (
            hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * current_width**5 % (1 << 32))
            + hashes[step:]
        )
        current_width += step
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_width = 1
    while current_width < window_size:
        step = min(current_width, window_size - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
