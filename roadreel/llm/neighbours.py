"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Based on Chen et al. (2021), "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor
Search". Every task holds the centroids and their graph, while the posting lists are a DataFrame.
Queries are joined to the lists they probe, and only each list's top results are shuffled for the
final ranking.

A row is ignored, both as a query and as a candidate, if its id is null, or if its vector is null or
zero, has a null or non-finite component, or does not have the most common dimension in the index.
Rows that share an id are deduplicated, keeping the best score.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    mode,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from roadreel.llm.batches import to_list_array, to_record_batch, with_batch_columns
from roadreel.llm.centroids import CentroidGraph
from roadreel.runtime import empty_dataframe, stage
from roadreel.workers import arrow_schema, map_batches

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
_SCORE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

_MIN_LISTS = 4
_MIN_SAMPLES_PER_LIST = 8
_QUERIES_PER_TILE = 1024
_CANDIDATES_PER_BATCH = 2048
_PRODUCTS_PER_BATCH = 1 << 18
_RATIOS = (*(1 + 0.02 * 1.15**step for step in range(48)), inf)


@dataclass(frozen=True)
class PostingIndex:
    """Inverted index of vectors, with one posting list per centroid.

    ``entries`` holds each vector with its assigned ``lists``; ``postings`` holds the lists in chunks.
    """

    graph: CentroidGraph | None
    entries: DataFrame
    postings: DataFrame | None
    max_k: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        ratio: float | None = None,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        A query probes the lists whose centroids are within ``ratio`` times its distance to the
        nearest centroid; by default ``calibrate`` sets the ratio. A query never matches its own id.
        Scores are double-precision cosine similarities of the original vectors, and ties go to the
        smaller id.
        """
        if k > self.max_k:
            raise ValueError(
                f"this index was built for at most {self.max_k} neighbours"
            )
        if self.graph is None:
            return empty_dataframe(queries.sparkSession, _RESULT_SCHEMA)
        if ratio is None:
            ratio, _ = self.calibrate(queries, k, id_col=id_col, vector_col=vector_col)
        graph = self.graph
        schema = arrow_schema(_SCORE_SCHEMA)

        def score_tiles(
            tile_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in tile_batches:
                for query_tile, candidates in zip(batch["queries"], batch["members"]):
                    for scores in _top_k_scores(
                        query_tile.values, candidates.values, k
                    ):
                        yield to_record_batch(scores, schema)

        routed_queries = _assign_posting_lists(
            self._usable(queries, id_col, vector_col),
            lambda points: graph.search(points, _MIN_LISTS, ratio)[:2],
        )
        tiles = _split_posting_lists(stage(routed_queries), _QUERIES_PER_TILE).toDF(
            "list", "queries"
        )
        return _rank_neighbours(
            map_batches(tiles.join(self.postings, "list"), score_tiles, _SCORE_SCHEMA),
            k,
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_size: int = 256,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> tuple[float, float]:
        """Return the smallest pruning ratio that reaches ``recall``, and its measured recall.

        Ground truth is computed by brute force over all entries for at most ``sample_size`` queries.
        """
        if self.graph is None:
            return 1.0, 1.0
        sample = _sample_by_hash(self._usable(queries, id_col, vector_col), sample_size)
        if not len(sample):
            return 1.0, 1.0
        schema = arrow_schema(_SCORE_SCHEMA)

        def score_entries(
            entry_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in entry_batches:
                for scores in _top_k_scores(sample, batch.to_struct_array(), k):
                    yield to_record_batch(scores, schema)

        exact = _rank_neighbours(
            map_batches(self.entries.drop("lists"), score_entries, _SCORE_SCHEMA), k
        )
        ground_truth = self.entries.join(broadcast(exact), expr("id = vec_id"))
        ground_truth = (
            ground_truth.groupBy("query_id", "vec_id").agg(F.min("lists")).collect()
        )

        points = _l2_normalize(sample.field("vector"))
        ids = sample.field("id").to_numpy()
        for ratio in _RATIOS:
            rows, lists, _ = self.graph.search(points, _MIN_LISTS, ratio)
            probes = set(zip(ids[rows].tolist(), lists.tolist()))
            hits = sum(
                any((query, i) in probes for i in list_ids)
                for query, _, list_ids in ground_truth
            )
            if hits >= recall * len(ground_truth):
                break
        hit_rate = hits / len(ground_truth) if ground_truth else 1.0
        avg_probes = len(probes) / len(sample)
        log.info(
            "ratio %.2f reads %.1f lists a query, at recall %.3f",
            ratio,
            avg_probes,
            hit_rate,
        )
        return ratio, hit_rate

    def _usable(self, queries: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        valid_queries = _usable(queries, id_col, vector_col)
        return valid_queries.where(
            F.size("vector") == self.graph.centroids.shape[1]
        ).distinct()


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_k: int = 10,
    list_size: int = 512,
    replicas: int = 4,
    boundary_ratio: float = 1.25,
    sample_size: int = 65_536,
) -> PostingIndex:
    """Fit centroids on at most ``sample_size`` vectors and assign every vector to posting lists.

    There is one centroid per ``list_size`` vectors, capped by what the sample can support. A vector
    with other centroids within ``boundary_ratio`` of its nearest is replicated to up to ``replicas``
    lists. Oversized lists are split into chunks, which are searched in parallel.

    For exact duplicates of a vector, only the ``max_k + 1`` smallest ids are indexed. This does not
    affect results, since ties go to the smaller id.
    """
    rows = _usable(vectors, id_col, vector_col)
    (dimension,) = rows.select(mode(F.size("vector"), deterministic=True)).first()
    rows = stage(
        rows.where(F.size("vector") == lit(dimension))
        .distinct()
        .withColumn(
            "copy", row_number().over(Window.partitionBy("vector").orderBy("id"))
        )
        .where(col("copy") <= max_k + 1)
        .drop("copy")
    )
    if dimension is None:
        return PostingIndex(None, rows, None, max_k)
    sample = _l2_normalize(_sample_by_hash(rows, sample_size).field("vector"))
    n_centroids = min(
        -(-rows.count() // list_size), -(-len(sample) // _MIN_SAMPLES_PER_LIST)
    )
    graph = CentroidGraph.fit(sample, n_centroids)
    entries = _assign_posting_lists(
        rows, lambda points: graph.assign(points, replicas, boundary_ratio)
    )
    entries = stage(entries)
    return PostingIndex(
        graph,
        entries,
        stage(_split_posting_lists(entries, replicas * list_size)),
        max_k,
    )


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        vectors.select(
            col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
        )
        .where("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .where("forall(vector, x -> abs(double(x)) < double('Infinity'))")
    )


def _sample_by_hash(rows: DataFrame, size: int) -> pa.StructArray:
    """Collect a deterministic, hash-based sample of up to ``size`` rows."""
    hash_bucket = pmod(xxhash64("id", "vector"), lit(max(rows.count(), 1)))
    sample = rows.withColumn("draw", hash_bucket).where(col("draw") < size)
    sample = sample.orderBy("draw", "id").limit(size)
    return sample.select(struct("id", "vector")).toArrow()[0].combine_chunks()


def _assign_posting_lists(
    rows: DataFrame, assign_fn: Callable[[np.ndarray], tuple]
) -> DataFrame:
    def assign_batch(vectors: pa.Array) -> list[pa.Array]:
        row_indices, list_ids = assign_fn(_l2_normalize(vectors))
        return [
            to_list_array(
                list_ids, row_indices.searchsorted(np.arange(len(vectors) + 1))
            )
        ]

    return with_batch_columns(
        rows, col("vector"), assign_batch, "lists ARRAY<INT>", 1 << 18
    )


def _split_posting_lists(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Split each posting list into (``list``, ``members``) rows of up to about ``chunk_size`` members."""
    members = entries.select(
        explode("lists").alias("list"), struct("id", "vector").alias("row")
    )
    # One row per centroid, so this is small enough to broadcast.
    chunk_counts = members.groupBy("list").agg(
        ceil(count("*") / chunk_size).alias("parts")
    )
    return (
        members.join(broadcast(chunk_counts), "list")
        .groupBy("list", expr("pmod(xxhash64(row), parts)"))
        .agg(collect_list("row").alias("members"))
        .select("list", "members")
    )


def _top_k_scores(
    queries: pa.StructArray, candidates: pa.StructArray, k: int
) -> Iterator[tuple]:
    """Yield each query's top ``k`` ids and scores per candidate block, regardless of how many tie."""
    query_ids, (query_vecs, query_norms) = queries.field(
        "id"
    ).to_numpy(), _scale_with_norms(queries)
    for start in range(0, len(candidates), _CANDIDATES_PER_BATCH):
        block = candidates[start : start + _CANDIDATES_PER_BATCH]
        ids, (block_vecs, block_norms) = block.field(
            "id"
        ).to_numpy(), _scale_with_norms(block)
        cosines = (query_vecs / query_norms[:, None]) @ (
            block_vecs / block_norms[:, None]
        ).T
        not_self = query_ids[:, None] != ids
        limit = min(len(ids), k + len(ids) - len(np.unique(ids)))
        cutoffs = np.partition(np.where(not_self, cosines, -inf), -limit)[
            :, -limit, None
        ]
        # Rounding in a matrix product depends on position, so rescore the shortlist pair by pair.
        rows, columns = np.nonzero(not_self & (cosines >= cutoffs - 1e-12))
        n_chunks = len(rows) * block_vecs.shape[1] // _PRODUCTS_PER_BATCH + 1
        pairs = zip(np.array_split(rows, n_chunks), np.array_split(columns, n_chunks))
        dots = np.concatenate(
            [
                (query_vecs[row] * block_vecs[column]).sum(axis=1)
                for row, column in pairs
            ]
        )
        scores = dots / (query_norms[rows] * block_norms[columns])
        order = np.lexsort((ids[columns], -scores, rows))
        top_indices = order[np.arange(len(rows)) - rows.searchsorted(rows) < limit]
        yield query_ids[rows[top_indices]], ids[columns[top_indices]], scores[
            top_indices
        ]


def _rank_neighbours(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        scores.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _scale_with_norms(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    matrix = _matrix(rows.field("vector"))
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = _matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix.

    Each row is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
