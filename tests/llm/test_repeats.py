"""Tests for BWT merging against suffix sorting, and span removal against a brute-force window scan."""

import random
import re
from hashlib import sha256
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadreel.llm import bwt, queries, segments
from roadreel.llm.batches import sizes_to_offsets
from roadreel.llm.repeats import remove_repeats
from tests.compare import assert_same_rows, select_columns
from tests.llm import corpora


def brute_force_repeats(rows: list[dict], min_length: int) -> list[dict]:
    first_doc_by_window, results = {}, []
    for row in sorted(rows, key=lambda row: row.get("doc_id") or 0):
        doc_id = row.get("doc_id")
        data = (row.get("text") or "").encode()
        keep_mask = bytearray(b"\x01" * len(data))
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                keep_mask[start : start + min_length] = bytes(min_length)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        kept_bytes = bytes(compress(data, keep_mask))
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "n_removed": len(data) - len(kept_bytes),
            }
            | {"removed": spans, "n_spans": len(spans)}
            | {"kept": kept_bytes, "kept_sha256": sha256(kept_bytes).hexdigest()}
        )
    return results


strings = st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=30).map(bytes)


@given(
    st.lists(st.lists(strings, min_size=1, max_size=4), min_size=1), st.integers(1, 32)
)
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
def test_merging_shards_equals_sorting_all_suffixes(shards, depth):
    texts = [text for shard in shards for text in shard]
    joined = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    bounds = sizes_to_offsets([len(shard) for shard in shards])
    transforms = [
        bwt.Transform.of(data, offsets[a : b + 1]) for a, b in pairwise(bounds)
    ]

    merged, lcp = bwt.merge(transforms, depth)

    positions = merged.positions[len(texts) :]
    prefixes = [
        joined[start : offsets[offsets > start][0]][:depth] for start in positions
    ]
    assert sorted(positions) == list(range(len(joined))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert lcp.tolist() == [0] * len(texts) + expected_lcp
    if depth > 30:
        assert (merged.preceding == bwt.Transform.of(data, offsets).preceding).all()


def test_query_removes_spans_seen_in_earlier_documents(spark, texts):
    columns = "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    expected = select_columns(brute_force_repeats(corpora.stored(texts), 50), *columns)
    assert_same_rows(queries.removed_repeats(spark, texts), expected)


def test_match_requires_fifty_bytes_within_one_earlier_document(spark):
    first, second = (random.Random(seed).randbytes(25).hex() for seed in (1, 2))
    texts = [
        first[:25],
        first[25:],
        first,
        second,
        f"<{first[:49]}>",
        f"{first}{second}|{first}",
        f"{second}é",
    ]
    result = remove_repeats(
        corpora.frame(spark, corpora.make_documents(texts)).coalesce(1)
    )
    spans = {
        row.doc_id: list(map(tuple, row.removed))
        for row in result.collect()
        if row.removed
    }
    assert spans == {5: [(0, 100), (101, 151)], 6: [(0, 50)]}


@pytest.mark.parametrize(
    ("length", "merge_bytes"), [(50, 256 << 10), (50, 1500), (9, 4000)]
)
def test_spans_for_frequent_passages_are_independent_of_partitioning(
    spark, length, merge_bytes
):
    passage = corpora.random_text(40, 0)
    rng = random.Random(0)
    texts = [
        f"{corpora.random_text(6, n)} {passage} {corpora.random_text(6, n + 500)}"
        for n in range(1, 150)
    ]
    texts += [corpora.random_text(300, 1000)] * 20 + [
        "ab" * 400,
        "x" + "ab" * 30,
        "a" * 60,
    ]
    texts += [
        "".join(rng.choices(["abc" * 6, "é" * 11, "z" * 17], k=12)) for _ in range(30)
    ]
    rows = [{"doc_id": rng.randrange(-50, 400), "text": text} for text in texts]
    rows += [{"text": passage}, {"doc_id": 1}]

    result = remove_repeats(
        corpora.frame(spark, rows), length, merge_bytes=merge_bytes, shard_bytes=700
    )
    expected = select_columns(
        brute_force_repeats(rows, length), "doc_id", "n_removed", "removed", "kept"
    )
    assert_same_rows(result, expected)


def segments_with_shared_phrase() -> pa.RecordBatch:
    """Build 104-byte texts around a shared phrase. The last repeats 60 bytes of the first."""
    phrase = b"of the and that it is as"
    rng = random.Random(0)
    texts = [rng.randbytes(40) + phrase + rng.randbytes(40) for _ in range(99)]
    texts.append(texts[0][:60] + bytes(44))
    return segments.documents_to_segments(0, pa.array(range(100)), pa.array(texts))


def test_text_that_shares_only_a_short_phrase_is_not_merged(monkeypatch):
    original_merge, merged_bytes = bwt.merge, []

    def merge_spy(shards, depth):
        merged_bytes.append(
            sum(len(shard.preceding) - shard.strings for shard in shards)
        )
        return original_merge(shards, depth)

    monkeypatch.setattr(bwt, "merge", merge_spy)
    spans = segments.find_repeats(segments_with_shared_phrase(), 50, 700).to_pylist()
    assert select_columns(spans, "doc_id", "start", "end") == [
        dict(doc_id=99, start=10296, end=10356)
    ]
    assert merged_bytes == [2 * 60]


def test_window_hash_collisions_do_not_cause_false_positives(monkeypatch):
    expected = segments.find_repeats(segments_with_shared_phrase(), 50, 700)
    monkeypatch.setattr(
        segments, "_hashes", lambda data, size: np.zeros(len(data), np.uint64)
    )
    assert segments.find_repeats(segments_with_shared_phrase(), 50, 700) == expected
