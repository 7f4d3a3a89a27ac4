"""Exact corpus-wide substring deduplication using suffix arrays.

A *window* is a substring of ``width`` bytes. A single suffix array over the corpus would group equal windows,
but would not fit on one machine. Instead, windows are sharded by their anchor (see ``anchors``), which is the
same for equal windows, and a suffix array is built per shard:

1. Shuffle only the anchors. A window whose anchor occurs once is unique; the rest are duplicate *candidates*.
2. Split candidates into chunks. Deduplicate identical chunks before the shuffle, keeping the earliest.
3. Find the first occurrence of each window using the shard's suffix array and longest common prefixes (LCP).
4. Treat all remaining candidates as duplicates.

Hashes are used only for partitioning. Removal depends solely on byte comparisons.
Sets of window offsets are encoded as ``edges``: the start and stop of each run of consecutive offsets.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, length, lit

from seriesmill.llm.anchors import split_into_chunks
from seriesmill.llm.blocks import (
    TextBlock,
    find_run_starts,
    mix64,
    iter_text_blocks,
    compute_text_offsets,
)
from seriesmill.llm.corpus import deduplicate_by_id, save_step, utf8_bytes
from seriesmill.llm.induced_sorting import build_plcp_array, build_suffix_array

# Target shard size, chosen so that a shard's arrays fit in the CPU cache.
SHARD_BYTES = 1 << 18

# A single anchor may exceed SHARD_BYTES, up to this limit. Sorting needs about 70 bytes of memory per input byte.
ANCHOR_BYTES = 4 << 20

# Each text block of this size sends only one row per anchor to the task that counts that anchor.
CHUNK_METADATA_BYTES = 8 << 20

_CHUNK_METADATA_SCHEMA = (
    "anchor long, doc_id long, start int, stop int, is_suspect boolean"
)
_CHUNK_SCHEMA = (
    "anchor long, doc_id long, start int, text binary, has_anchor_twice boolean"
)
_RUN_SCHEMA = "doc_id long, start int, stop int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"


def deduplicate_substrings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches may overlap, never cross documents,
    and are computed on the original input. Returns one row per document with ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans and the ``kept`` bytes. Removal may split a character; use ``make_valid_utf8`` to repair it.

    Null texts are treated as empty, and texts shorter than ``width`` are unchanged. Text length is unlimited. Rows
    are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input gives empty output.
    """
    if width < 1:
        raise ValueError("width must be positive")
    gram_sizes = [max(1, width // 3), max(1, 4 * width // 5), width]
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), utf8_bytes("text"))
    )
    candidates = save_step(_find_candidates(texts, width, gram_sizes[0]), "suspects")
    first_occurrences = _find_first_occurrences(
        texts.join(candidates, "doc_id").withColumn("start", lit(0)), width, gram_sizes
    )
    all_edges = candidates.union(
        first_occurrences.selectExpr("doc_id", "array(start, stop)")
    )
    doc_edges = all_edges.groupBy("doc_id").agg(
        flatten(collect_list("edges")).alias("edges")
    )
    return texts.join(doc_edges, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, width=width), _RESULT_SCHEMA
    )


def _find_candidates(texts: DataFrame, width: int, gram: int) -> DataFrame:
    # Sort so that block boundaries are deterministic across task retries.
    metadata = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_extract_chunk_metadata, width=width, gram=gram), _CHUNK_METADATA_SCHEMA
    )
    with_counts = metadata.selectExpr(
        "*", "count(*) OVER (PARTITION BY anchor) AS n_pieces"
    )
    return (
        with_counts.filter("is_suspect OR n_pieces > 1")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"), collect_list("stop").alias("stops"))
        .selectExpr(
            "doc_id",
            "sort_array(concat(array_except(starts, stops), array_except(stops, starts))) AS edges",
        )
    )


def _find_first_occurrences(
    candidates: DataFrame, width: int, gram_sizes: list[int]
) -> DataFrame:
    """Return the runs of candidate windows that have no earlier occurrence.

    A skewed anchor, such as one in a very common line, has too many distinct chunks for one shard. Its chunks are
    re-split using longer n-grams, and finally whole windows, which distinct chunks never share. Re-splitting
    multiplies the data volume, so it is applied only to anchors that exceed the memory limit.
    """
    chunk_dfs = []
    for gram in gram_sizes:
        chunks = candidates.mapInArrow(
            partial(_extract_chunks, width=width, gram=gram), _CHUNK_SCHEMA
        )
        earliest = chunks.groupBy("anchor", "text").agg(
            expr("min(struct(doc_id, start, has_anchor_twice)) AS at")
        )
        chunks = save_step(earliest.select("anchor", "text", "at.*"), "pieces")
        anchor_sizes = chunks.groupBy("anchor").agg(
            F.sum(length("text")).alias("n_bytes")
        )
        skewed_anchors = save_step(
            anchor_sizes.filter(f"n_bytes > {ANCHOR_BYTES}").select("anchor"),
            "crowded-anchors",
        )
        if gram == width or skewed_anchors.isEmpty():
            chunk_dfs.append(chunks)
            break
        chunk_dfs.append(chunks.join(skewed_anchors, "anchor", "anti"))
        candidates = chunks.join(skewed_anchors, "anchor", "semi").selectExpr(
            "doc_id", "start", "text", f"array(0, length(text) - {width - 1}) AS edges"
        )
        candidates = candidates.repartition("doc_id")
    shards = (
        reduce(DataFrame.unionByName, chunk_dfs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return shards.mapInArrow(partial(_search_shards, width=width), _RUN_SCHEMA)


def _extract_chunk_metadata(
    batches: Iterable[pa.RecordBatch], width: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunk metadata without text. Repeats of an anchor within a block are flagged as candidates and salted."""
    for block in iter_text_blocks(batches, CHUNK_METADATA_BYTES):
        chunks = split_into_chunks(block, width, gram)
        doc_ids = block.rows["doc_id"].to_numpy()[chunks.row]
        _, first_indices, counts = np.unique(
            chunks.anchor, return_index=True, return_counts=True
        )
        anchors = mix64(
            mix64(doc_ids.view(np.uint64)) + chunks.start.view(np.uint64)
        ).view(np.int64)
        anchors[first_indices] = chunks.anchor[first_indices]
        is_candidate = np.ones(len(anchors), bool)
        is_candidate[first_indices] = (counts > 1) | chunks.has_anchor_twice[
            first_indices
        ]
        columns = [
            anchors,
            doc_ids,
            chunks.start.astype(np.int32),
            chunks.stop.astype(np.int32),
            is_candidate,
        ]
        yield pa.record_batch(
            columns, ["anchor", "doc_id", "start", "stop", "is_suspect"]
        )


def _extract_chunks(
    batches: Iterable[pa.RecordBatch], width: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(_extract_passages(batch, width) for batch in batches):
        chunks = split_into_chunks(block, width, gram)
        data, offsets = block.data.tobytes(), block.bounds[chunks.row]
        spans = zip(
            (offsets + chunks.start).tolist(),
            (offsets + chunks.stop + width - 1).tolist(),
            strict=True,
        )
        yield pa.record_batch(
            {
                "anchor": chunks.anchor,
                "doc_id": block.rows["doc_id"].take(chunks.row),
                "start": (
                    block.rows["start"].to_numpy()[chunks.row] + chunks.start
                ).astype(np.int32),
                "text": pa.array(
                    [data[start:stop] for start, stop in spans], pa.binary()
                ),
                "has_anchor_twice": chunks.has_anchor_twice,
            }
        )


def _extract_passages(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per run in ``edges``, with the bytes covered by its windows."""
    passages = [
        {
            "doc_id": row["doc_id"],
            "start": row["start"] + start,
            "text": row["text"][start : stop + width - 1],
        }
        for row in batch.to_pylist()
        for start, stop in batched(row["edges"], 2)
    ]
    return pa.RecordBatch.from_pylist(
        passages, pa.schema({"doc_id": "int64", "start": "int64", "text": "binary"})
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunks in _rebatch_by_anchor(batches):
        counts = np.diff(
            find_run_starts(chunks["anchor"].to_numpy()), append=len(chunks)
        )
        is_candidate = (
            np.repeat(counts > 1, counts) | chunks["has_anchor_twice"].to_numpy()
        )
        singletons = chunks.filter(~is_candidate)
        candidates = chunks.filter(is_candidate)
        starts = singletons["start"].to_numpy()
        yield _build_run_batch(
            singletons["doc_id"].to_numpy(),
            starts,
            starts + pc.binary_length(singletons["text"]).to_numpy() - width + 1,
        )
        group_starts = find_run_starts(candidates["anchor"].to_numpy())
        shard_starts = group_starts[
            find_run_starts(
                compute_text_offsets(candidates)[group_starts] // SHARD_BYTES
            )
        ]
        for start, stop in pairwise([*shard_starts, len(candidates)]):
            yield _find_first_in_shard(candidates.slice(start, stop - start), width)


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by anchor so that no anchor spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        chunks = pa.Table.from_batches([*buffered, batch])
        last_group_start = find_run_starts(chunks["anchor"].to_numpy())[-1]
        yield chunks.slice(0, last_group_start)
        buffered = chunks.slice(last_group_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_first_in_shard(chunks: pa.Table, width: int) -> pa.RecordBatch:
    """Find each window's first occurrence by grouping adjacent suffixes with an LCP of at least ``width``."""
    shard = TextBlock(chunks.sort_by([("doc_id", "ascending"), ("start", "ascending")]))
    size = len(shard.data)
    suffix_array = build_suffix_array(shard.data)
    group_starts = np.flatnonzero(
        build_plcp_array(shard.data, suffix_array)[suffix_array] < width
    )
    is_window = np.arange(size) < np.repeat(
        shard.bounds[1:] - width, np.diff(shard.bounds)
    )
    is_first = np.zeros(size + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(is_window[suffix_array], suffix_array, size), group_starts
        )
    ] = True
    starts, stops = (
        np.flatnonzero(np.diff(is_first[:size], prepend=False)).reshape(-1, 2).T
    )
    row_indices = np.searchsorted(shard.bounds, starts, side="right") - 1
    shift = shard.rows["start"].to_numpy()[row_indices] - shard.bounds[row_indices]
    return _build_run_batch(
        shard.rows["doc_id"].to_numpy()[row_indices], starts + shift, stops + shift
    )


def _build_run_batch(
    doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for block in iter_text_blocks(batches):
        removed_spans = [
            _get_duplicate_spans(edges or [], width)
            for edges in block.rows["edges"].to_pylist()
        ]
        deduplicated_texts = [
            b"".join(
                text[stop:start]
                for (_, stop), (start, _) in pairwise([(0, 0), *spans, (len(text), 0)])
            )
            for text, spans in zip(
                block.rows["text"].to_pylist(), removed_spans, strict=True
            )
        ]
        columns = [
            block.rows["doc_id"],
            np.diff(block.bounds) - 1,
            pa.array(removed_spans, span_list_type),
            pa.array(deduplicated_texts),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def _get_duplicate_spans(edges: list[int], width: int) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by duplicate windows.

    First occurrences are a subset of the candidates, so pairing the sorted edges subtracts them.
    """
    spans = []
    for start, stop in batched(sorted(edges), 2):
        if start < stop:
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, stop + width - 1))
    return spans
