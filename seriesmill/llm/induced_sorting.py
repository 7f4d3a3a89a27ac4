"""Build a shard's suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and its PLCP array."""

import numpy as np

from seriesmill.llm.blocks import sliding_uint64, find_run_starts

_EMPTY = -1

# A scan processes consecutive filled slots as one vectorised batch, unless too few to justify the NumPy overhead.
_MIN_BATCH_SIZE = 384
_MAX_BATCH_SIZE = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of the byte array, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def build_plcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its suffix array predecessor.

    Bytes are compared only where the two suffixes are preceded by different bytes (irreducible positions). Every
    other length is one less than at the previous position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    predecessors = np.empty(size, np.intp)
    predecessors[suffixes] = np.r_[size, suffixes][:-1]
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessors])
    match_ends = np.zeros(size, np.intp)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``text``, which must end with a unique sentinel of 0."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.r_[True, is_s_type[:-1]]
    lms_positions = np.flatnonzero(is_lms)
    l_pass = _InductionPass(text, ~is_s_type)
    s_pass = _InductionPass(text.max() - text, np.r_[is_s_type[:-1], False])

    def induce(seeds: np.ndarray) -> np.ndarray:
        ascending = l_pass.run(seeds)
        descending = s_pass.run(ascending[~is_s_type[ascending]][::-1])
        return np.r_[len(text) - 1, descending[::-1]]

    order = induce(lms_positions[np.argsort(text[lms_positions], kind="stable")])
    order = order[is_lms[order]]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = lms_positions[_sort_suffixes(ranks)]
    return induce(order)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has the type of its last position."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.r_[symbols[:-1] < symbols[1:], True], np.diff(starts, append=len(text))
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return, in text order, the rank of each substring between consecutive leftmost S-type (LMS) positions."""
    by_position = np.zeros(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1])
    lengths = by_position[sorted_lms]
    is_new_rank = np.r_[False, lengths[1:] != lengths[:-1]]
    tied, offset = np.flatnonzero(~is_new_rank)[1:], 0
    while len(tied):
        differs = text[sorted_lms[tied] + offset] != text[sorted_lms[tied - 1] + offset]
        is_new_rank[tied[differs]] = True
        tied = tied[~differs & (lengths[tied] > offset)]
        offset = offset + 1
    by_position[sorted_lms] = np.cumsum(is_new_rank)
    return by_position[lms_positions]


class _InductionPass:
    """One induced sorting pass: scanning suffix ``i`` appends suffix ``i - 1`` to its bucket if in ``induce_mask``.

    The right-to-left pass is equivalent to the left-to-right pass with the alphabet reversed.
    """

    def __init__(self, symbols: np.ndarray, induce_mask: np.ndarray):
        self._symbols = symbols
        self._bucket_before = np.roll(np.where(induce_mask, symbols, _EMPTY), 1)
        self._sizes = np.bincount(
            self._bucket_before + 1, minlength=int(symbols.max()) + 2
        )[1:]

    def run(self, seeds: np.ndarray) -> np.ndarray:
        """Return the presorted ``seeds`` and all suffixes induced from them, in sorted order."""
        seed_buckets = self._symbols[seeds]
        sizes = self._sizes + np.bincount(seed_buckets, minlength=len(self._sizes))
        heads = np.cumsum(sizes) - sizes
        slots = np.full(sizes.sum(), _EMPTY)
        slots[np.cumsum(self._sizes)[seed_buckets] + np.arange(len(seeds))] = seeds
        pos, batch_size = 0, _MIN_BATCH_SIZE
        while pos < len(slots):
            lookahead = slots[pos : pos + min(4 * batch_size, _MAX_BATCH_SIZE)]
            batch_size = int((lookahead == _EMPTY).argmax()) or len(lookahead)
            if batch_size < _MIN_BATCH_SIZE:
                batch_size = _MIN_BATCH_SIZE
                self._one_by_one(slots[pos : pos + batch_size], slots, heads)
            else:
                self._all_at_once(lookahead[:batch_size], slots, heads)
            pos += batch_size
        return slots

    def _one_by_one(
        self, suffixes: np.ndarray, slots: np.ndarray, heads: np.ndarray
    ) -> None:
        bucket_before = self._bucket_before.data
        slots = slots.data
        heads = heads.data
        for suffix in suffixes.data:
            if (bucket := bucket_before[suffix]) >= 0:
                head = heads[bucket]
                slots[head], heads[bucket] = suffix - 1, head + 1

    def _all_at_once(
        self, suffixes: np.ndarray, slots: np.ndarray, heads: np.ndarray
    ) -> None:
        buckets = self._bucket_before[suffixes]
        order = buckets.argsort(kind="stable")[np.count_nonzero(buckets == _EMPTY) :]
        buckets = buckets[order]
        starts = find_run_starts(buckets)
        unique_buckets = buckets[starts]
        counts = np.append(starts, len(buckets))[1:] - starts
        slots[
            (heads[unique_buckets] - starts).repeat(counts) + np.arange(len(buckets))
        ] = (suffixes[order] - 1)
        heads[unique_buckets] += counts


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of positions, comparing eight bytes at a time."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.intp)
    active, offset = np.arange(len(left)), 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
