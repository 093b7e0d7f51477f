"""Split documents into segments for suffix-based deduplication, using Arrow batches.

A *window* is a ``length``-byte substring of a document. Its *anchor* is the minimum hash among
its substrings of a fixed shorter size (Schleimer, Wilkerson and Aiken 2003, "Winnowing"). Equal
windows have equal anchors, and adjacent windows usually share an anchor.

A *segment* is a run of windows assigned to the same ``bucket``, with their bytes in ``text``. A row
where both are null is a *removal span*: it marks bytes ``start`` to ``end`` of its block for removal.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadreel.llm import batches, bwt

SEGMENT_SCHEMA = (
    "bucket BIGINT, doc_id BIGINT, block BIGINT, start BIGINT, end BIGINT, text BINARY"
)
_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("bucket", "doc_id", "block", "start", "end")]
    + [("text", pa.binary())]
)

WORD_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 14
_WINDOWS_PER_SEGMENT = 640


def find_anchor_runs(
    parents: pa.RecordBatch, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor of each same-anchor window run in the concatenated texts."""
    data = batches.get_byte_view(parents["text"])
    sizes = np.diff(batches.get_offsets(parents["text"]))
    window_counts = np.maximum(sizes - length + 1, 0)
    repeat_counts = np.column_stack([window_counts, sizes - window_counts]).ravel()
    in_bounds = np.repeat(np.tile([True, False], len(sizes)), repeat_counts)
    starts = [np.zeros(0, np.intp)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + length - 1]
        min_hashes = _sliding_minimum(
            _hashes(chunk, anchor_bytes), length - anchor_bytes + 1
        )
        # Anchor 0 is a sentinel reserved for windows that extend past the end of their text.
        min_hashes = (min_hashes | 1) * in_bounds[offset : offset + len(min_hashes)]
        run_starts = batches.find_run_starts(min_hashes)
        starts.append(offset + run_starts)
        anchors.append(min_hashes[run_starts])
    bounds = np.concatenate([*starts, [len(data) - length + 1]])
    anchors = np.concatenate(anchors)
    is_valid = anchors != 0
    return bounds[:-1][is_valid], bounds[1:][is_valid], batches.mix64(anchors[is_valid])


def documents_to_segments(
    block: int, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    """Convert a block's documents to segments, dropping null ids since they cannot be compared."""
    offsets = batches.get_offsets(texts)
    block_ids = np.full(len(texts), block)
    columns = block_ids, doc_ids, block_ids, offsets[:-1], offsets[1:], texts
    return batches.to_record_batch(columns, _ARROW_SCHEMA).filter(doc_ids.is_valid())


def cut(
    parents: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Build segments from runs of windows, given as offsets into the parents' concatenated texts."""
    first_idx = batches.find_run_starts(
        buckets, starts - batches.sizes_to_offsets(ends - starts)[:-1]
    )
    window_counts = np.add.reduceat(ends - starts, first_idx)
    segment_counts = -(-window_counts // _WINDOWS_PER_SEGMENT)
    window_offsets = (
        batches.expand_ranges(np.zeros_like(segment_counts), segment_counts)
        * _WINDOWS_PER_SEGMENT
    )
    starts = np.repeat(starts[first_idx], segment_counts) + window_offsets
    sizes = (
        np.minimum(
            np.repeat(window_counts, segment_counts) - window_offsets,
            _WINDOWS_PER_SEGMENT,
        )
        + length
        - 1
    )
    data = batches.get_byte_view(parents["text"])[batches.expand_ranges(starts, sizes)]
    texts = batches.byte_strings(data, batches.sizes_to_offsets(sizes))
    return _slice_segments(
        parents,
        starts,
        sizes,
        np.repeat(buckets[first_idx], segment_counts).view(np.int64),
        texts,
    )


def deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the segments with the smallest doc_id per text, and removal spans for the rest."""
    codes = segments["text"].dictionary_encode().indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    is_duplicate = doc_ids > _min_per_group(codes, doc_ids)
    return segments.filter(~is_duplicate), _to_removal_spans(
        segments.filter(is_duplicate)
    )


def trim_to_shared_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Trim segments to the windows whose hash also occurs under another doc_id.

    The larger the corpus, the more windows share an anchor by chance without being duplicates.
    Equal windows have equal hashes, so this filter has no false negatives.
    """
    if not segments:
        return segments
    data = batches.get_byte_view(segments["text"])
    offsets = batches.get_offsets(segments["text"])
    sizes = np.diff(offsets)
    offset_bits = len(data).bit_length()
    starts = batches.expand_ranges(offsets[:-1], sizes - length + 1)
    keys = np.sort(
        _hashes(data, length)[starts] >> offset_bits << offset_bits
        | starts.view(np.uint64)
    )
    starts = (keys & (1 << offset_bits) - 1).view(np.intp)
    hashes = keys >> offset_bits

    # Find adjacent pairs with equal hashes, then group the pairs by hash.
    pairs = np.flatnonzero(hashes[1:] == hashes[:-1])
    group_ids = np.cumsum(np.diff(pairs, prepend=-1) > 1)
    doc_ids = np.repeat(segments["doc_id"].to_numpy(), sizes)
    is_shared = (
        np.bincount(group_ids, doc_ids[starts[pairs]] != doc_ids[starts[pairs + 1]]) > 0
    )
    pairs = pairs[is_shared[group_ids]]
    keep_mask = np.zeros(len(data), bool)
    keep_mask[starts[pairs]] = keep_mask[starts[pairs + 1]] = True

    starts = np.flatnonzero(keep_mask)
    first_idx, merged_ends = merge_overlapping_spans(starts, starts + length)
    buckets = segments["bucket"].to_numpy()[
        offsets.searchsorted(starts[first_idx], "right") - 1
    ]
    return cut(segments, starts[first_idx], merged_ends - length + 1, buckets, length)


def find_repeats(
    segments: pa.RecordBatch, length: int, shard_bytes: int
) -> pa.RecordBatch:
    """Return removal spans for windows that also occur in an input segment with a smaller doc_id."""
    if not (segments := trim_to_shared_windows(segments, length)):
        return segments
    data = batches.get_byte_view(segments["text"])
    offsets = batches.get_offsets(segments["text"])
    shards = [
        bwt.Transform.of(data, offsets[shard.start : shard.stop + 1])
        for shard in batches.balanced_slices(offsets, shard_bytes)
    ]
    merged, lcp = bwt.merge(shards, length)

    # All suffixes in a longest common prefix (LCP) interval begin with the same window.
    positions = merged.positions[merged.strings :]
    interval_ids = np.cumsum(lcp[merged.strings :] < length) - 1
    doc_ids = np.repeat(segments["doc_id"].to_numpy(), np.diff(offsets))[positions]
    duplicate_positions = np.sort(
        positions[doc_ids > _min_per_group(interval_ids, doc_ids)]
    )
    run_starts = batches.find_run_starts(
        duplicate_positions - np.arange(len(duplicate_positions))
    )
    sizes = np.diff(run_starts, append=len(duplicate_positions)) + length - 1
    nulls = pa.nulls(len(run_starts))
    return _slice_segments(
        segments, duplicate_positions[run_starts], sizes, nulls, nulls
    )


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given spans sorted by start, return each overlapping group's first index and end offset."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    first_idx = np.flatnonzero(is_group_start)
    return first_idx, np.maximum.reduceat(ends, first_idx)


def _to_removal_spans(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Convert segments to removal spans, merging those that overlap within a block."""
    order = pc.sort_indices(segments, [("block", "ascending"), ("start", "ascending")])
    sorted_segments = segments.drop_columns("text").take(order)
    block_ids, starts, ends = (
        sorted_segments[name].to_numpy() for name in ("block", "start", "end")
    )
    block_offsets = block_ids.searchsorted(block_ids) << 32
    first_idx, merged_ends = merge_overlapping_spans(
        starts + block_offsets, ends + block_offsets
    )
    nulls = pa.nulls(len(first_idx))
    doc_ids = sorted_segments["doc_id"].take(first_idx)
    columns = (
        nulls,
        doc_ids,
        block_ids[first_idx],
        starts[first_idx],
        merged_ends - block_offsets[first_idx],
        nulls,
    )
    return batches.to_record_batch(columns, _ARROW_SCHEMA)


def _slice_segments(
    parents: pa.RecordBatch, positions, sizes, buckets, texts
) -> pa.RecordBatch:
    """Build rows for slices of the parents' concatenated texts, with block-relative offsets."""
    offsets = batches.get_offsets(parents["text"])
    parent_idx = offsets.searchsorted(positions, "right") - 1
    starts = parents["start"].to_numpy()[parent_idx] + positions - offsets[parent_idx]
    doc_ids = parents["doc_id"].take(parent_idx)
    block_ids = parents["block"].take(parent_idx)
    return batches.to_record_batch(
        [buckets, doc_ids, block_ids, starts, starts + sizes, texts], _ARROW_SCHEMA
    )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    group_mins = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``size`` bytes."""
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - size + 1, np.uint64)
    for offset in (*range(0, size - WORD_BYTES, WORD_BYTES), size - WORD_BYTES):
        hashes ^= hashes >> 32
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
