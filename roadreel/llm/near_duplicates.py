"""Near-duplicate document detection using b-bit MinHash signatures and a Hamming join.

Signatures follow Li and König (2010), "b-Bit Minwise Hashing". The job has these steps:

1. Sketch each text in a single pass. Documents with the same shingle set form one equivalence
   *class*.
2. Bucket the class signatures with a ``HammingJoin``. Prune classes that share a bucket but have
   too many unique shingles to be similar to any other class.
3. Compare each class with the *hubs* of its buckets, the members with the most shared buckets.
   The original of a group of near duplicates is such a hub, and connects the group in linear time.
4. Use the join to find all remaining pairs within its radius that are not yet in the same group.
   A filter with no false negatives prunes these candidates as they are generated.

A candidate pair becomes an edge only after its similarity is verified on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, struct, xxhash64

from roadreel.llm import batches
from roadreel.llm.hamming import SYMBOL, HammingJoin
from roadreel.llm.words import Words
from roadreel.operators.components import connected_components
from roadreel.runtime import broadcast_if_small, scratch, stage
from roadreel.storage import Folder
from roadreel.workers import arrow_schema, map_batches, values_of

_SHINGLES_PER_BATCH = 1024
# Texts are verified in blocks of about this many bytes, with at most about 64 texts per block.
_BLOCK_BYTES = 1 << 18
_MIN_TEXT_BYTES = _BLOCK_BYTES // 64

_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and candidate search settings for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, ASCII-lowercased.
    A shorter text is a single shingle. Two sets match if their Jaccard similarity is at least
    ``threshold``. The join radius is chosen so that a pair exactly at the threshold is missed with
    probability at most ``miss_rate``; more similar pairs are even less likely to be missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 128
    bits: int = 16
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.bits <= 8 * SYMBOL.itemsize):
            raise ValueError("threshold must be in (0, 1] and bits in 1 to 16")

    @cached_property
    def join(self) -> HammingJoin:
        p_match = self._least_similarity
        n_hashes = self.hashes
        radius, p_miss = -1, Fraction(1)
        while p_miss > self.miss_rate:
            radius += 1
            p_miss -= (
                comb(n_hashes, radius)
                * (1 - p_match) ** radius
                * p_match ** (n_hashes - radius)
            )
        return HammingJoin(n_hashes, radius)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        vocabulary = values_of(words.distinct.cast(pa.binary()))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        multipliers = _generate_odd_multipliers(self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            shingles = hashes[start:end]
            if end > start:
                shingles = np.sort(np.correlate(shingles, multipliers[: end - start]))
            yield shingles[batches.find_run_starts(shingles)]

    def signature(self, shingles: np.ndarray) -> bytes:
        values = (shingles >> 32).astype(np.uint32)
        batch_minima = (
            np.outer(
                self._permutations, values[start : start + _SHINGLES_PER_BATCH]
            ).min(axis=1)
            for start in range(0, len(values), _SHINGLES_PER_BATCH)
        )
        min_hashes = batches.mix64(reduce(np.minimum, batch_minima).astype(np.uint64))
        return (min_hashes % (1 << self.bits)).astype(SYMBOL).tobytes()

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        threshold = self._least_similarity
        union_size = len(left) + len(right) - int(overlap)
        return int(overlap) * threshold.denominator >= threshold.numerator * union_size

    def may_be_similar(
        self, sets: pa.StructArray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs within the ``size`` and ``parity`` bounds, with no false negatives.

        Each bit that differs between two parity bitmaps implies a shingle in the symmetric
        difference of the sets (Sandes, Teodoro and Melo 2020, "Bitmap filter").
        """
        threshold = self._least_similarity
        sizes = sets.field("size").to_numpy()
        max_distances = (sizes[a] + sizes[b]) * float(
            (1 - threshold) / (1 + threshold)
        ) + 1e-6
        indices = np.union1d(a, b)
        bitmaps = dict(
            zip(indices.tolist(), values_of(sets.field("parity").take(indices)))
        )
        distances = [
            _parity_hamming_distance(bitmaps[x], bitmaps[y])
            for x, y in zip(a.tolist(), b.tolist())
        ]
        return np.maximum(distances, abs(sizes[a] - sizes[b])) <= max_distances

    @cached_property
    def _least_similarity(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def _permutations(self) -> np.ndarray:
        return _generate_odd_multipliers(self.hashes).astype(np.uint32)


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Rows with no words or a null id are never matched and always kept.
    Rows that share an id are evaluated separately, each on its own text.
    """
    return _compute_groups(_prepare_texts(docs, id_col, text_col), minhash).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all their columns.

    If a group's kept document appears in several rows, only one of them is retained.
    """
    rows = _prepare_texts(docs, id_col, text_col)
    duplicate_keys = stage(
        _compute_groups(rows, minhash)
        .where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*_ROW_KEY, "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    result = rows.join(broadcast_if_small(duplicate_keys), _ROW_KEY, "anti").select(
        "row"
    )
    if not (kept_keys := duplicate_keys.where("kept")).isEmpty():
        deduped = rows.join(
            broadcast_if_small(kept_keys), _ROW_KEY, "semi"
        ).dropDuplicates(_ROW_KEY)
        result = result.union(deduped.select("row"))
    return result.select("row.*")


def _prepare_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        struct("*").alias("row"),
        col(id_col).cast("long").alias("doc_id"),
        xxhash64(text_col).alias("text_hash"),
        col(text_col).alias("text"),
    )


def _compute_groups(rows: DataFrame, minhash: MinHash) -> DataFrame:
    with scratch(rows.sparkSession) as folder:
        sketches = stage(_compute_sketches(rows, minhash), folder)
        classes = stage(
            sketches.where("set_hash IS NOT NULL")
            .withColumnRenamed("n_shingles", "size")
            .groupBy("set_hash")
            .agg(
                expr(
                    "min(struct(doc_id, text_hash, n_bytes, size, signature)) AS first"
                )
            )
            .selectExpr("monotonically_increasing_id() AS id", "set_hash", "first.*"),
            folder,
        )
        labelled = classes.join(
            _find_class_components(classes, rows, minhash, folder), "id", "left"
        )
        labelled = stage(
            labelled.selectExpr("set_hash", "doc_id", "nvl(label, id) AS id"), folder
        )
        min_doc_ids = stage(
            labelled.groupBy("id").agg(F.min("doc_id").alias("leader")), folder
        )
        return stage(
            sketches.join(
                labelled.drop("doc_id").join(min_doc_ids, "id"), "set_hash", "left"
            )
            .selectExpr(
                "doc_id",
                "text_hash",
                "n_shingles",
                "nvl(leader, doc_id) AS component_id",
            )
            .withColumn("kept", expr("doc_id <=> component_id"))
        )


def _compute_sketches(rows: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list[list]:
        shingle_sets = list(minhash.shingle_sets(texts))
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            [
                minhash.signature(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
        ]

    ddl = "n_shingles BIGINT, set_hash BINARY, signature BINARY"
    return batches.with_batch_columns(
        rows, batches.sanitize_text("text"), sketch_batch, ddl
    ).selectExpr(
        *_ROW_KEY,
        "octet_length(text) AS n_bytes",
        "n_shingles",
        "IF(n_shingles > 0 AND doc_id IS NOT NULL, set_hash, NULL) AS set_hash",
        "signature",
    )


def _find_class_components(
    classes: DataFrame, rows: DataFrame, minhash: MinHash, folder: Folder
) -> DataFrame:
    """Return ``id`` and component ``label`` for each class transitively connected to a smaller id."""
    buckets = stage(minhash.join.shared_buckets(classes), folder)
    texts = _join_texts(stage(classes.join(buckets, "id", "semi"), folder), rows)
    texts = stage(_filter_by_shingle_overlap(stage(texts, folder), minhash), folder)

    buckets = buckets.join(texts.select("id").hint("merge"), "id", "semi")
    bucket_count = F.count("*").over(Window.partitionBy("id"))
    buckets = stage(buckets.withColumn("shared", bucket_count), folder)
    hubs = stage(
        buckets.groupBy("key").agg(expr("min(struct(-shared, id)).id AS hub")), folder
    )
    hub_edges = stage(buckets.join(hubs, "key").groupBy("hub", "id").count(), folder)
    items = stage(_assign_blocks(hub_edges, texts.drop("text"), folder), folder)

    hub_pairs = minhash.join.pairs_among(
        hub_edges.where("hub != id").drop("count"), items.drop("parity")
    )
    groups = connected_components(
        _verify_candidate_pairs(hub_pairs, texts, minhash)
    ).toDF("id", "label")
    labelled = buckets.join(groups, "id", "left").selectExpr(
        "key", "id", "nvl(label, id) AS label"
    )
    remaining_pairs = minhash.join.pairs_across(
        stage(labelled, folder), items, minhash.may_be_similar
    )
    edges = groups.union(_verify_candidate_pairs(remaining_pairs, texts, minhash))
    return connected_components(edges).toDF("id", "label")


def _join_texts(classes: DataFrame, rows: DataFrame) -> DataFrame:
    class_keys = broadcast_if_small(classes.select(*_ROW_KEY, "id"))
    texts = rows.join(class_keys, _ROW_KEY).select(
        "id", batches.sanitize_text("text").alias("text")
    )
    metadata = classes.select("id", "n_bytes", "size", "signature")
    return texts.dropDuplicates(["id"]).join(metadata, "id")


def _filter_by_shingle_overlap(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep texts that share enough shingles with all others combined, and add a ``parity`` bitmap.

    Without this filter, all texts that contain one common passage would be compared pairwise.
    """

    def compute_shingles(batch: pa.Array) -> list[list[np.ndarray]]:
        return [[hashes.view(np.int64) for hashes in minhash.shingle_sets(batch)]]

    def build_bitmaps(batch: pa.Array) -> list[list[bytes]]:
        return [list(map(_build_parity_bitmap, minhash.shingle_sets(batch)))]

    unique_counts = (
        batches.with_batch_columns(
            texts, col("text"), compute_shingles, "shingles ARRAY<BIGINT>"
        )
        .select("id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(expr("IF(min(id) = max(id), min(id), NULL) AS id"))
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    has_min_overlap = (
        expr("size - nvl(own, 0)") >= col("size") * minhash.threshold - 1e-6
    )
    candidates = (
        texts.join(unique_counts, "id", "left").where(has_min_overlap).drop("own")
    )
    return batches.with_batch_columns(
        candidates, col("text"), build_bitmaps, "parity BINARY"
    )


def _assign_blocks(hub_edges: DataFrame, items: DataFrame, folder: Folder) -> DataFrame:
    """Assign each item to a size-bounded ``block`` together with its likely matches."""
    primary_hubs = hub_edges.groupBy("id").agg(
        expr("max(struct(count, hub)).hub AS home")
    )
    primary_hubs = stage(primary_hubs.join(items, "id"), folder)
    count_sql = (
        f"ceil(sum(greatest(n_bytes, {_MIN_TEXT_BYTES})) / {_BLOCK_BYTES}) AS blocks"
    )
    block_counts = stage(
        primary_hubs.groupBy("home").agg(expr(count_sql)).where("blocks > 1"), folder
    )
    block = expr("xxhash64(home, pmod(hash(id), nvl(blocks, 1)))").alias("block")
    return primary_hubs.join(block_counts, "home", "left").select(
        "id", "signature", "size", "parity", block
    )


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each bit is set if an odd number of shingles hash to it.

    Its length is a power of two, with more than four bits per shingle.
    """
    n_bits = 4 << max(len(shingles), 64).bit_length()
    counts = np.bincount((shingles >> 24).view(np.int64) % n_bits, minlength=n_bits)
    return np.packbits(counts % 2).tobytes()


def _parity_hamming_distance(left: bytes, right: bytes) -> int:
    """Return the Hamming distance of two bitmaps, XOR-folding the longer to the shorter's length."""
    width = min(len(left), len(right))
    concatenated = left + right
    difference = 0
    for start in range(0, len(concatenated), width):
        difference ^= int.from_bytes(concatenated[start : start + width])
    return difference.bit_count()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify ``pairs`` by exact similarity and return edges that span the resulting components.

    Pairs are grouped into tiles by their two blocks, so a text is shuffled once per tile rather
    than once per pair.
    """
    ddl = "a BIGINT, b BIGINT"
    schema = arrow_schema(ddl)

    def verify_tiles(
        tile_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tile_batches:
            tiles = batch["members"]
            offsets = batches.get_offsets(tiles.flatten().field("text"))[
                batches.get_offsets(tiles)
            ]
            for tile_slice in batches.balanced_slices(offsets, _BLOCK_BYTES):
                if edges := list(
                    _find_spanning_edges(tiles[tile_slice].flatten(), minhash)
                ):
                    yield batches.to_record_batch(list(zip(*edges)), schema)

    tiles = (
        pairs.selectExpr(
            "xxhash64(least(a.block, b.block), greatest(a.block, b.block)) AS tile",
            "stack(2, a.id, b.id, b.id, NULL) AS (id, partner)",
        )
        .groupBy("tile", "id")
        .agg(collect_list("partner").alias("partners"))
        .join(texts.select("id", "text"), "id")
        .groupBy("tile")
        .agg(collect_list(struct("id", "partners", "text")).alias("members"))
    )
    return map_batches(tiles, verify_tiles, ddl)


def _find_spanning_edges(
    members: pa.StructArray, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    ids = values_of(members.field("id"))
    sets = dict(zip(ids, minhash.shingle_sets(members.field("text"))))
    parents = dict(zip(ids, ids))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for left, candidates in zip(ids, members.field("partners").to_pylist()):
        for right in candidates:
            if find_root(left) != find_root(right) and minhash.are_similar(
                sets[left], sets[right]
            ):
                min_root, max_root = sorted([find_root(left), find_root(right)])
                parents[max_root] = min_root
    return ((find_root(node), node) for node in sets if parents[node] != node)


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return batches.mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
