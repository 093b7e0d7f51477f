"""Tests for nearest-neighbour search over posting lists, using brute force as the reference."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from roadreel.llm import queries
from roadreel.llm.centroids import CentroidGraph
from roadreel.llm.neighbours import _top_k_scores, build_index
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def clustered(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(25, 16))
    return (
        centres[rng.integers(0, 25, count)] + rng.normal(0, 0.6, (count, 16))
    ).astype("f4")


def brute_force_neighbours(rows: list[dict]) -> list[dict]:
    ids = [row["vec_id"] for row in rows]
    vectors = l2_normalize(
        np.array([row["embedding"] for row in rows], "f4").astype("f8")
    )
    neighbours = []
    for query_id, vector in zip(ids, vectors):
        if query_id % 50 == 0:
            scores = (vectors * vector).sum(axis=1).tolist()
            ranked = sorted(
                (-score, vec_id)
                for score, vec_id in zip(scores, ids)
                if vec_id != query_id
            )
            neighbours += [
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
                for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
            ]
    return neighbours


def to_embedding_rows(vectors) -> list[dict]:
    return [
        {"vec_id": vec_id, "embedding": list(vector)}
        for vec_id, vector in enumerate(vectors)
    ]


def test_query_matches_brute_force(spark, small_corpus):
    expected = brute_force_neighbours(corpora.stored(small_corpus, "embeddings"))
    assert_same_rows(queries.nearest_embeddings(spark, small_corpus), expected)


@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_pruned_search_meets_recall_target_with_many_duplicates(spark, shape):
    uniform = np.random.default_rng(1).normal(size=(6000, 32)).astype("f4")
    vectors = clustered(6000, seed=1) if shape == "clustered" else uniform
    vectors[::3] = vectors[0]
    embeddings_df = corpora.frame(
        spark, rows := to_embedding_rows(vectors), corpora.EMBEDDINGS
    )

    index = build_index(embeddings_df, list_size=40, sample_size=2000)
    actual = collect_rows(index.search(embeddings_df.where("vec_id % 50 = 0"), k=5))

    exact = {
        (row["query_id"], row["vec_id"]): row["score"]
        for row in brute_force_neighbours(rows)
    }
    hits = [row for row in actual if (row["query_id"], row["vec_id"]) in exact]
    assert len(actual) == len(exact) and len(hits) >= 0.95 * len(exact)
    assert all(
        row["score"] == pytest.approx(exact[row["query_id"], row["vec_id"]])
        for row in hits
    )
    assert [row["vec_id"] for row in actual if row["query_id"] == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]
    replica_counts = [len(row.lists) for row in index.entries.collect()]
    assert (
        len(replica_counts) == 4011
        and min(replica_counts) == 1
        and 1 < max(replica_counts) <= 4
    )
    assert index.postings.selectExpr("max(size(members))").first()[0] <= 200


def test_centroid_graph_balances_lists_and_finds_nearby_centroids():
    points = l2_normalize(clustered(5000, seed=2))
    graph = CentroidGraph.fit(points, 250)
    distances = 1 - points @ graph.centroids.T
    assert np.bincount(distances.argmin(axis=1)).max() < 3 * 20

    rows, nodes, _ = graph.search(points[:500], beam=4, ratio=1.5)
    expected = np.argwhere(
        distances[:500] <= 1.5 * distances[:500].min(axis=1, keepdims=True)
    )
    assert len(set(zip(rows, nodes)) & set(map(tuple, expected))) > 0.95 * len(expected)
    assert len(rows) < 500 * 25


def test_top_k_limits_results_and_breaks_ties_by_id_for_parallel_vectors():
    rows = pa.array([{"id": n, "vector": [n + 1.0, 0.0]} for n in reversed(range(600))])
    ((query_ids, neighbour_ids, scores),) = _top_k_scores(rows, rows, k=5)
    assert len(neighbour_ids) == 5 * 600 and (scores == 1).all()
    assert neighbour_ids[query_ids == 2].tolist() == [0, 1, 3, 4, 5]


def test_invalid_vectors_are_ignored(spark, tmp_path):
    valid_rows = to_embedding_rows(
        [[1.0, 0.0], [2.0, 0.0], [1e-30, 0.0], [-3e30, 4e30]]
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        {"vec_id": 50 * i, "embedding": vector}
        for i, vector in enumerate(invalid_vectors, 1)
    ]
    rows += [*valid_rows, *valid_rows, {"embedding": [1.0, 0.0]}]
    corpus_dir = corpora.write_corpus(tmp_path, embeddings=rows)
    assert_same_rows(
        queries.nearest_embeddings(spark, corpus_dir),
        brute_force_neighbours(valid_rows),
    )
