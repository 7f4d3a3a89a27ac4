"""Pack texts into flat byte arrays for vectorized NumPy processing within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TextBlock:
    """Rows with a binary ``text`` column. In ``data``, text ``i`` starts at ``bounds[i]`` and is followed by one space."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self.rows = rows
        self.data = np.frombuffer(b" ".join([*rows["text"].to_pylist(), b""]), np.uint8)
        self.bounds = compute_text_offsets(rows)


def compute_text_offsets(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.r_[
        0, np.cumsum(pc.binary_length(rows["text"]).to_numpy() + 1, dtype=np.int64)
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield blocks of whole texts, each at most ``block_bytes`` in size excluding its last text."""
    for batch in batches:
        for start, stop in pairwise(
            [
                *find_run_starts(compute_text_offsets(batch)[:-1] // block_bytes),
                len(batch),
            ]
        ):
            yield TextBlock(batch.slice(start, stop - start))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including offset ``len(data)``."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def keep_low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep only the lowest ``num_bytes`` bytes of each value from ``sliding_uint64``."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    chunk_counts = (stops - starts + 7) >> 3
    first_chunk_indices = np.cumsum(chunk_counts) - chunk_counts
    byte_offsets = np.repeat(
        starts - 8 * first_chunk_indices, chunk_counts
    ) + 8 * np.arange(chunk_counts.sum())
    remaining_bytes = np.repeat(stops, chunk_counts) - byte_offsets
    chunk_hashes = mix64(
        keep_low_bytes(sliding_uint64(data)[byte_offsets], remaining_bytes)
    )
    prefix_sums = np.cumsum(mix64(chunk_hashes + remaining_bytes.astype(np.uint64)))
    return np.diff(
        prefix_sums[first_chunk_indices + chunk_counts - 1], prepend=np.uint64(0)
    )
