"""Tests for the Hamming join and near-duplicate grouping against all-pairs comparisons."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadreel.llm import near_duplicates, queries
from roadreel.llm.hamming import HammingJoin
from roadreel.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora


def brute_force_components(rows: list[dict], threshold: Fraction) -> list[dict]:
    sets = []
    for row in rows:
        words = re.findall(
            rb"[^\x20\x09-\x0D]+", (row.get("text") or "").encode().lower()
        )
        sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    ids = [row.get("doc_id") for row in rows]
    groups = [{i} for i in range(len(rows))]
    candidates = [i for i in range(len(rows)) if sets[i] and ids[i] is not None]
    for a, b in combinations(candidates, 2):
        if b not in groups[a] and len(sets[a] & sets[b]) >= threshold * len(
            sets[a] | sets[b]
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [min(ids[member] for member in group) for group in groups]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }
        for doc_id, shingles, min_id in zip(ids, sets, component_ids)
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_hamming_join_returns_each_pair_within_radius_once(spark, errors):
    rng = np.random.default_rng(errors)
    signatures = rng.integers(0, 4, (3, 26)).repeat(50, axis=0)
    signatures = np.where(
        rng.random((150, 26)) < 0.2, rng.integers(0, 4, (150, 26)), signatures
    )
    packed = [signature.astype("<u2").tobytes() for signature in signatures]
    signatures_df = spark.createDataFrame(
        pa.table({"id": range(150), "signature": packed})
    )

    pairs_df = HammingJoin(symbols=26, radius=6, errors=errors, block=7).pairs(
        signatures_df
    )

    actual = sorted(
        tuple(sorted([row["a"]["id"], row["b"]["id"]]))
        for row in collect_rows(pairs_df)
    )
    distances = (signatures[:, None] != signatures).sum(axis=2)
    assert actual == [
        (a, b) for a, b in combinations(range(150), 2) if distances[a, b] <= 6
    ]


def test_hot_keys_are_salted_without_losing_members(spark):
    signatures = [np.full(4, max(i, 99), "<u2").tobytes() for i in range(300)]
    signatures_df = spark.createDataFrame(
        pa.table({"id": range(300), "signature": signatures})
    )
    join = HammingJoin(symbols=4, radius=1, errors=0)
    assert join._hot_keys(signatures_df).count() == 2
    members = sorted(row.id for row in join.shared_buckets(signatures_df).collect())
    assert members == sorted(2 * [*range(100)])


def test_radius_bounds_false_negative_rate():
    assert [MinHash(threshold).join.radius for threshold in (0.8, 0.85, 1)] == [
        49,
        41,
        0,
    ]


def test_parity_bound_keeps_all_similar_pairs_with_few_false_positives():
    minhash = MinHash(threshold=0.85)
    base_words = corpora.random_words(280, 0)
    texts = [
        replace_random_words(base_words[: 245 + seed % 35], seed % 5, seed)
        for seed in range(120)
    ]
    sets = list(minhash.shingle_sets(pa.array(texts)))
    sketches = [
        {
            "size": len(shingles),
            "parity": near_duplicates._build_parity_bitmap(shingles),
        }
        for shingles in sets
    ]
    a, b = np.triu_indices(len(sets), 1)

    passed = minhash.may_be_similar(pa.array(sketches), a, b)

    similar = np.array([minhash.are_similar(sets[i], sets[j]) for i, j in zip(a, b)])
    assert similar.any() and passed[similar].all() and passed[~similar].mean() < 0.05


def test_shingle_overlap_filter_keeps_only_possible_near_duplicates(spark):
    suffix_lengths = {1: 0, 2: 15, 3: 16, 4: 300}
    rows = [
        (
            doc_id,
            f"{corpora.random_text(89, 0)} {corpora.random_text(num_words, doc_id)}",
            85 + num_words,
        )
        for doc_id, num_words in suffix_lengths.items()
    ]
    texts_df = spark.createDataFrame(rows, "id BIGINT, text STRING, size BIGINT")
    candidates_df = near_duplicates._filter_by_shingle_overlap(
        texts_df, MinHash(threshold=0.85)
    )
    assert sorted(row.id for row in candidates_df.collect()) == [1, 2]


def test_query_matches_reference_sql(spark, small_corpus):
    expected = corpora.sql_rows(queries.NEAR_DUPLICATE_COMPONENTS_SQL, small_corpus)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(queries.near_duplicate_components(spark, small_corpus), expected)


def test_chains_dense_clusters_and_borderline_pairs_match_brute_force(spark):
    base = corpora.random_words(200, 10)
    chain = corpora.random_words(700, 11)
    borderline = corpora.random_words(104, 12)
    texts = [
        *(replace_random_words(base, 1 + seed % 4, seed) for seed in range(150)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 600, 6)),
        *(
            f"{corpora.random_text(60, 13)} {corpora.random_text(4 + n % 9, n)}"
            for n in range(100, 200)
        ),
        *(" ".join(borderline[:end]) for end in (104, 89)),
        " ".join(borderline[16:]),
        *["Same\tFEW words", "same few  words\n", "same few", "É É", "é é"] * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = [
        row | {"doc_id": row["doc_id"] + 100} for row in corpora.make_documents(texts)
    ]
    rows += [*corpora.edge_case_documents(), {"text": texts[0]}]

    groups_df = find_near_duplicate_groups(
        corpora.frame(spark, rows), MinHash(threshold=0.85)
    )
    assert_same_rows(groups_df, brute_force_components(rows, Fraction(85, 100)))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = corpora.random_words(200, 20)
    original = " ".join(words)
    similar = replace_random_words(words, 3, 1)
    unrelated = corpora.random_text(80, 21)
    expected = [
        (1, original, "x"),
        (3, unrelated, "y"),
        (4, None, "z"),
        (5, "", "z"),
        (None, original, "z"),
    ]
    duplicates = [
        (1, original, "x"),
        (2, similar, "y"),
        (6, original.replace("a", "A"), "y"),
    ]
    docs = spark.createDataFrame(
        expected + duplicates, "doc_id BIGINT, text STRING, text_hash STRING"
    )
    assert_same_rows(
        drop_near_duplicates(docs), [dict(zip(docs.columns, row)) for row in expected]
    )
