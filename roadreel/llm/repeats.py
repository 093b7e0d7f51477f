"""Exact substring deduplication: remove passages that already occur in an earlier document.

Merging Burrows-Wheeler transforms (BWTs) across a whole corpus would take one full shuffle per
byte of match length. Instead, the text is partitioned so that equal windows land in the same task:

1. Documents are packed into compressed blocks.
2. The blocks' anchors are shuffled (see ``segments``). An anchor shared by several documents is
   assigned a bucket, keyed by the first page of the corpus that contains it. Windows with any
   other anchor cannot be duplicates and are skipped.
3. Consecutive windows in the same bucket form a segment, so a passage is shuffled as a unit.
   Segments are deduplicated before the shuffle, and skewed buckets are split by anchor.
4. Each task trims its segments to the windows whose hash occurs in another document. It builds a
   BWT per shard, merges the BWTs (see ``bwt``) and finds the duplicate intervals from the longest
   common prefixes.
5. The resulting removal spans are applied to their blocks.

Hashes are only used to partition and prefilter. Removals are always based on comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from roadreel.llm import batches, segments
from roadreel.llm.segments import SEGMENT_SCHEMA
from roadreel.runtime import broadcast_if_small, scratch, stage, task_count
from roadreel.storage import Folder
from roadreel.workers import arrow_schema, map_batches

_BLOCK_BYTES = 4 << 20
# Bytes of input text per anchor resolution task.
_TEXT_BYTES_PER_ANCHOR_TASK = 12 << 20

# An anchor is packed for the shuffle as a 56-bit hash, a 7-bit page index within its block, and a
# 1-bit flag that is set if it occurs in several documents of the block.
_PAGES = 128
_HASH_SHIFT = 8

_RESULT_SCHEMA = """doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT,
    removed ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept BINARY"""


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    merge_bytes: int = 256 << 10,
    shard_bytes: int = 48 << 10,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans as
    byte offsets and the ``kept`` bytes, which may begin or end mid-character. Substrings are always
    matched against the original input. Duplicates within a document, or between rows with the same
    id, are retained. A row with a null id is left intact and causes no removals from other rows.

    Each merge processes about ``merge_bytes`` of text, in shards of about ``shard_bytes``. Neither
    setting affects the result.
    """
    if length < segments.WORD_BYTES:
        raise ValueError(f"length must be at least {segments.WORD_BYTES}")
    anchor_sizes = [
        max(segments.WORD_BYTES, round(length * ratio)) for ratio in (0.48, 0.8, 1)
    ]
    text_df = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        batches.sanitize_text(text_col).alias("text"),
    )
    blocks_df = stage(_pack_blocks(text_df))
    with scratch(docs.sparkSession) as scratch_dir:
        anchors_df = _find_shared_anchors(blocks_df, length, anchor_sizes[0])
        segments_df = stage(
            _segment_blocks(blocks_df, anchors_df, length, anchor_sizes[0]), scratch_dir
        )
        segments_df = _split_skewed_buckets(
            segments_df, length, anchor_sizes, 4 * merge_bytes, scratch_dir
        )
        merged_df = _merge_buckets(
            segments_df.where("bucket IS NOT NULL"), length, merge_bytes, shard_bytes
        )
        removals_df = stage(
            merged_df.union(segments_df.where("bucket IS NULL")).select(
                "block", "start", "end"
            )
        )
    return _apply_removals(blocks_df, removals_df)


def _pack_blocks(text_df: DataFrame) -> DataFrame:
    def compress_batches(text_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in text_batches:
            data, sizes = batches.get_byte_view(batch["text"]), pc.binary_length(
                batch["text"]
            )
            list_arrays = [
                batches.to_list_array(values, [0, len(batch)])
                for values in (batch["doc_id"], sizes)
            ]
            yield *list_arrays, [len(data)], [zstandard.compress(data.tobytes(), 2)]

    schema = "doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, n_bytes BIGINT, packed BINARY"
    blocks_df = batches.map_text_batches(
        text_df, compress_batches, schema, _BLOCK_BYTES
    )
    return blocks_df.withColumn("block", monotonically_increasing_id())


def _unpack_block(block: pa.RecordBatch | pa.Table) -> tuple[int, pa.Array, pa.Array]:
    data = np.frombuffer(zstandard.decompress(block["packed"][0].as_py()), np.uint8)
    texts = batches.byte_strings(
        data, batches.sizes_to_offsets(block["sizes"][0].values.to_numpy())
    )
    return block["block"][0].as_py(), block["doc_ids"][0].values, texts


def _find_shared_anchors(
    blocks_df: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the anchors shared across documents and their buckets, in several rows per ``block``."""
    (total_bytes,) = blocks_df.selectExpr("nvl(sum(n_bytes), 0)").first()
    num_tasks = max(
        task_count(blocks_df.sparkSession), total_bytes // _TEXT_BYTES_PER_ANCHOR_TASK
    )
    anchor_ddl = "task INT, block BIGINT, anchors BINARY"
    assignment_ddl = "block BIGINT, hashes BINARY, buckets BINARY"
    anchor_schema = arrow_schema(anchor_ddl)
    assignment_schema = arrow_schema(assignment_ddl)

    def emit_anchors(
        block_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in block_batches:
            for row in range(len(batch)):
                block_id, *content = _unpack_block(batch[row : row + 1])
                documents = segments.documents_to_segments(block_id, *content)
                anchors = _distinct_anchors(documents, length, anchor_bytes)
                task_ids = (anchors >> 32) * num_tasks >> 32
                run_starts = batches.find_run_starts(task_ids)
                packed = batches.byte_strings(
                    anchors, np.append(run_starts, len(anchors))
                )
                columns = (
                    task_ids[run_starts].astype(np.int32),
                    np.full(len(run_starts), block_id),
                    packed,
                )
                yield batches.to_record_batch(columns, anchor_schema)

    def assign_buckets(group: pa.Table) -> pa.Table:
        (group,) = group.sort_by("block").combine_chunks().to_batches()
        anchors = batches.get_byte_view(group["anchors"]).view(np.uint64)
        offsets = batches.get_offsets(group["anchors"]) // anchors.itemsize
        hashes = anchors >> _HASH_SHIFT
        # Dictionary codes are assigned in order, so each first appears in its anchor's first block.
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        shared_idx = np.flatnonzero(
            (np.bincount(codes)[codes] > 1) | (anchors & 1 == 1)
        )
        first_idx = batches.find_run_starts(np.maximum.accumulate(codes))[
            codes[shared_idx]
        ]

        first_blocks = group["block"].to_numpy()[
            offsets.searchsorted(first_idx, "right") - 1
        ]
        buckets = (
            first_blocks * _PAGES + (anchors[first_idx] >> 1).view(np.int64) % _PAGES
        )
        shared_offsets = shared_idx.searchsorted(offsets)
        columns = [
            batches.byte_strings(values, shared_offsets)
            for values in (hashes[shared_idx], buckets)
        ]
        table = batches.to_arrow_table([group["block"], *columns], assignment_schema)
        return table.filter(np.diff(shared_offsets) > 0)

    partitioned_df = map_batches(blocks_df, emit_anchors, anchor_ddl).repartitionById(
        num_tasks, "task"
    )
    return partitioned_df.groupBy("task").applyInArrow(assign_buckets, assignment_ddl)


def _distinct_anchors(
    documents: pa.RecordBatch, length: int, anchor_bytes: int
) -> np.ndarray:
    """Return a block's packed anchors, sorted and deduplicated to limit skew from hot keys."""
    starts, _, anchors = segments.find_anchor_runs(documents, length, anchor_bytes)
    order = np.argsort(anchors)
    starts = starts[order]
    hashes = anchors[order] >> _HASH_SHIFT
    group_starts = batches.find_run_starts(hashes)
    offsets = batches.get_offsets(documents["text"])
    earliest = np.minimum.reduceat(starts, group_starts)
    latest = np.maximum.reduceat(starts, group_starts)
    is_shared = earliest < latest
    is_shared[is_shared] = (
        offsets[offsets.searchsorted(earliest[is_shared], "right")] <= latest[is_shared]
    )
    pages = earliest * _PAGES // max(offsets[-1], 1)
    return hashes[group_starts] << _HASH_SHIFT | (pages << 1 | is_shared).astype(
        np.uint64
    )


def _segment_blocks(
    blocks_df: DataFrame, anchors_df: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    def segment_block(block: pa.Table, assignments: pa.Table) -> pa.Table:
        documents = segments.documents_to_segments(*_unpack_block(block))
        starts, ends, anchors = segments.find_anchor_runs(
            documents, length, anchor_bytes
        )
        hashes, buckets = (
            batches.get_byte_view(assignments[name].combine_chunks()).view(np.uint64)
            for name in ("hashes", "buckets")
        )
        match_idx = pc.index_in(anchors >> _HASH_SHIFT, pa.array(hashes))
        is_shared = match_idx.is_valid().to_numpy(zero_copy_only=False)
        buckets = buckets[match_idx.drop_null().to_numpy()]
        segment_batch = segments.cut(
            documents, starts[is_shared], ends[is_shared], buckets, length
        )
        return pa.Table.from_batches(segments.deduplicate_segments(segment_batch))

    return (
        blocks_df.groupBy("block")
        .cogroup(anchors_df.groupBy("block"))
        .applyInArrow(segment_block, SEGMENT_SCHEMA)
    )


def _split_skewed_buckets(
    segments_df: DataFrame,
    length: int,
    anchor_sizes: list[int],
    max_bytes: int,
    scratch_dir: Folder,
) -> DataFrame:
    """Resegment buckets larger than ``max_bytes`` into one bucket per anchor.

    Most skew comes from pages that hold the first occurrence of many common anchors, and is
    resolved in the first pass. Only buckets that remain skewed are split further with longer
    anchors. The last anchor size is the whole window, so equal windows are deduplicated.
    """
    balanced_dfs = []
    for anchor_bytes in anchor_sizes:
        sizes_df = segments_df.groupBy("bucket").agg(expr("sum(end - start) AS size"))
        skewed_df = stage(
            sizes_df.where(f"bucket IS NOT NULL AND size > {max_bytes}").drop("size"),
            scratch_dir,
        )
        if not skewed_df.count():
            break
        skewed_df = broadcast_if_small(skewed_df)
        balanced_dfs.append(segments_df.join(skewed_df, "bucket", "anti"))
        segments_df = stage(
            _resegment_by_anchor(
                segments_df.join(skewed_df, "bucket", "semi"), length, anchor_bytes
            ),
            scratch_dir,
        )
    return reduce(lambda acc, df: acc.union(df), balanced_dfs, segments_df)


def _resegment_by_anchor(
    segments_df: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    def resegment(
        segment_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.Array]]:
        for parents in segment_batches:
            runs = segments.find_anchor_runs(parents, length, anchor_bytes)
            children = segments.cut(parents, *runs, length)
            yield from (
                batch.columns for batch in segments.deduplicate_segments(children)
            )

    # Shorter runs overlap more, so process fewer parent segments per batch.
    batch_bytes = _BLOCK_BYTES * (length - anchor_bytes + 2) // (2 * length)
    return batches.map_text_batches(
        segments_df.sortWithinPartitions("bucket"),
        resegment,
        SEGMENT_SCHEMA,
        batch_bytes,
    )


def _merge_buckets(
    segments_df: DataFrame, length: int, merge_bytes: int, shard_bytes: int
) -> DataFrame:
    def find_removal_spans(group: pa.Table) -> pa.Table:
        (batch,) = group.drop_columns("merge").combine_chunks().to_batches()
        deduplicated, duplicate_spans = segments.deduplicate_segments(batch)
        return pa.Table.from_batches(
            [duplicate_spans, segments.find_repeats(deduplicated, length, shard_bytes)]
        )

    (total_bytes,) = segments_df.selectExpr("nvl(sum(end - start), 0)").first()
    num_merges = total_bytes // merge_bytes + 1
    # Set the partition count explicitly: the cost per byte is far higher than in a plain shuffle.
    num_tasks = min(num_merges, task_count(segments_df.sparkSession, 64 * total_bytes))
    return (
        segments_df.withColumn(
            "merge", pmod(xxhash64("bucket"), lit(num_merges)).cast("int")
        )
        .repartitionById(num_tasks, "merge")
        .groupBy("merge")
        .applyInArrow(find_removal_spans, SEGMENT_SCHEMA)
    )


def _apply_removals(blocks_df: DataFrame, removals_df: DataFrame) -> DataFrame:
    schema = arrow_schema(_RESULT_SCHEMA)

    def remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
        _, doc_ids, texts = _unpack_block(block)
        data = batches.get_byte_view(texts)
        offsets = batches.get_offsets(texts)
        spans = spans.sort_by("start")
        starts = spans["start"].to_numpy()
        ends = spans["end"].to_numpy()
        # Merge overlapping or adjacent spans, but never across a document boundary.
        doc_idx = offsets.searchsorted(starts, "right") - 1
        first_idx, merged_ends = segments.merge_overlapping_spans(
            starts + doc_idx, ends + doc_idx + 1
        )
        starts = starts[first_idx]
        ends = merged_ends - doc_idx[first_idx] - 1
        doc_idx = doc_idx[first_idx]

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = doc_idx.searchsorted(np.arange(len(offsets)))
        removed_offsets = batches.sizes_to_offsets(ends - starts)[span_offsets]
        relative_spans = pa.record_batch(
            {"start": starts - offsets[doc_idx], "end": ends - offsets[doc_idx]}
        )
        removed_spans = batches.to_list_array(
            relative_spans.to_struct_array(), span_offsets
        )
        retained_texts = batches.byte_strings(
            data[keep_mask], offsets - removed_offsets
        )
        return batches.to_arrow_table(
            [
                doc_ids,
                np.diff(offsets),
                np.diff(removed_offsets),
                removed_spans,
                retained_texts,
            ],
            schema,
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(removals_df.groupBy("block"))
        .applyInArrow(remove_spans, _RESULT_SCHEMA)
    )
