"""Hamming-distance similarity join over signatures, using multi-index hashing.

Based on Norouzi, Punjani and Fleet (2012), "Fast Search in Hamming Space with Multi-Index Hashing".
Each signature is split into ``radius // (errors + 1) + 1`` chunks. By the pigeonhole principle, two
signatures within ``radius`` of each other have a chunk with at most ``errors`` mismatches. A
*probe* is a chunk with ``errors`` positions omitted, so the two match exactly on at least one probe
and hash to the same bucket. There are no false negatives, and buckets are never truncated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadreel.llm import batches
from roadreel.runtime import stage, task_count
from roadreel.workers import arrow_schema, map_batches

SYMBOL = np.dtype("<u2")

# Takes a struct array of items and two index arrays into it; returns a mask of the pairs to keep.
PairFilter = Callable[[pa.StructArray, np.ndarray, np.ndarray], np.ndarray]

_PAIRS_PER_BATCH = 1 << 13
# The sample used to detect hot keys is sized so that each one appears about this many times.
_SIGHTINGS = 24


@dataclass(frozen=True)
class HammingJoin:
    """A self-join of *items*: rows with a unique ``id`` and a ``signature`` of 16-bit symbols.

    Pairs are returned as structs ``a`` and ``b`` with every column except ``signature``. Buckets are
    compared in tiles of about ``block`` by ``block`` items, which emit only pairs within the radius.
    """

    symbols: int
    radius: int
    errors: int = 1
    block: int = 512

    @cached_property
    def probes(self) -> np.ndarray:
        """The signature positions of each probe. Shorter probes are padded with ``symbols``."""
        chunks = np.array_split(
            np.arange(self.symbols), self.radius // (self.errors + 1) + 1
        )
        if len(chunks[-1]) <= self.errors:
            raise ValueError(
                f"{self.symbols} symbols are too few for a radius of {self.radius}"
            )
        probes = [
            probe
            for chunk in chunks
            for probe in combinations(chunk, len(chunk) - self.errors)
        ]
        return np.array([[*probe, self.symbols][: len(probes[0])] for probe in probes])

    def pairs(self, items: DataFrame) -> DataFrame:
        """Return each pair within the radius exactly once."""
        buckets = stage(self.shared_buckets(items))
        return self.pairs_across(buckets.withColumn("label", col("id")), items)

    def shared_buckets(self, items: DataFrame) -> DataFrame:
        """Return ``key`` and ``id`` for all members of non-singleton buckets, in a single shuffle."""
        salt = when(col("hot"), col("id"))
        return (
            self._keyed(items)
            .join(broadcast(self._hot_keys(items)), "key", "left")
            .select("key", "id", salt.alias("salt"))
            .withColumn("members", count("*").over(Window.partitionBy("key", "salt")))
            .where("members > 1 OR salt IS NOT NULL")
            .select("key", "id")
        )

    def pairs_among(self, candidates: DataFrame, items: DataFrame) -> DataFrame:
        """Return the pairs in ``candidates`` (two id columns) that are within the radius."""

        def compute_distances(signature_pairs: pa.Array) -> list[np.ndarray]:
            signatures = self._matrix(signature_pairs)
            return [np.count_nonzero(signatures[::2] != signatures[1::2], axis=1)]

        packed_df = _pack_items(items)
        joined_df = (
            candidates.toDF("a_id", "b_id")
            .join(packed_df.toDF("a_id", "a_signature", "a"), "a_id")
            .join(packed_df.toDF("b_id", "b_signature", "b"), "b_id")
        )
        signature_pair = concat("a_signature", "b_signature")
        distances_df = batches.with_batch_columns(
            joined_df, signature_pair, compute_distances, "distance INT"
        )
        return distances_df.where(col("distance") <= self.radius).select("a", "b")

    def pairs_across(
        self,
        buckets: DataFrame,
        items: DataFrame,
        pair_filter: PairFilter | None = None,
    ) -> DataFrame:
        """Return each pair within the radius that has different ``label`` values, exactly once.

        Items with a bucket's most frequent label form its core, and core blocks are compared only
        with non-core blocks. A large group that already shares a label therefore takes linear work.
        Pairs rejected by ``pair_filter`` are dropped within their tile.
        """
        block_counts = (
            buckets.groupBy("key", "label")
            .count()
            .groupBy("key")
            .agg(
                expr("max(struct(count, label)).label AS core"),
                expr(f"ceil(max(count) / {self.block}) AS core_blocks"),
                expr(f"ceil((sum(count) - max(count)) / {self.block}) AS rest_blocks"),
            )
            .where("rest_blocks > 0")
        )
        # Core blocks are numbered from -1 downwards, non-core blocks from 0 upwards.
        own_block = "IF(label = core, -1 - pmod(hash(id), core_blocks), pmod(hash(id), rest_blocks))"
        other_block = (
            "explode(sequence(IF(label = core, 0, -core_blocks), rest_blocks - 1))"
        )
        member = expr("struct(own - other AS side, label, signature, item)")
        packed_df = _pack_items(items)
        tiles = (
            # Spark splits a skewed join key only if both sides are shuffled for that join.
            buckets.join(stage(block_counts), "key")
            .join(packed_df, "id")
            .selectExpr(
                "key",
                "label",
                "signature",
                "item",
                f"{own_block} AS own",
                f"{other_block} AS other",
            )
            .groupBy("key", least("own", "other"), greatest("own", "other"))
            .agg(collect_list(member).alias("members"))
            .select("key", "members")
        )
        item_type = packed_df.schema["item"].dataType.simpleString()
        output_ddl = f"a {item_type}, b {item_type}"
        schema = arrow_schema(output_ddl)

        def compare_tiles(
            tile_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in tile_batches:
                members = batch["members"].flatten().field("item")
                for a, b in self._close_members(batch):
                    if pair_filter:
                        a, b = np.stack([a, b])[:, pair_filter(members, a, b)]
                    if len(a):
                        yield batches.to_record_batch(
                            [members.take(a), members.take(b)], schema
                        )

        return map_batches(tiles, compare_tiles, output_ddl)

    def _keyed(self, items: DataFrame) -> DataFrame:
        num_probes = len(self.probes)

        def compute_keys(signatures: pa.Array) -> list[pa.Array]:
            indexed_symbols = self._matrix(signatures) + (
                np.arange(self.symbols, dtype=np.uint64) << 16
            )
            hashes = np.pad(batches.mix64(indexed_symbols), [(0, 0), (0, 1)])
            probe_hashes = sum(hashes[:, positions] for positions in self.probes.T) >> 2
            # Encode the probe index so it can be recovered as ``key % num_probes``.
            keys = probe_hashes.view(np.int64) // num_probes * num_probes + np.arange(
                num_probes
            )
            return [
                batches.to_list_array(
                    keys.ravel(), np.arange(0, keys.size + 1, num_probes)
                )
            ]

        keyed_df = batches.with_batch_columns(
            items, col("signature"), compute_keys, "keys ARRAY<BIGINT>"
        )
        return keyed_df.select("id", explode("keys").alias("key"))

    def _hot_keys(self, items: DataFrame) -> DataFrame:
        """Find keys estimated to fill at least an eighth of a task, so at most eight per task.

        They only control salting. Each occurs at least twice in the sample, so none is a singleton.
        """
        hot_fraction = min(1, len(self.probes) / (8 * task_count(items.sparkSession)))
        stride = max(1, int(items.count() * hot_fraction / _SIGHTINGS))
        sample_df = items.where(pmod(xxhash64("id"), lit(stride)) == 0)
        min_count = max(2, sample_df.count() * hot_fraction)
        key_counts = self._keyed(sample_df).groupBy("key").count()
        return key_counts.where(col("count") >= min_count).selectExpr(
            "key", "true AS hot"
        )

    def _close_members(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened member indices of matching pairs, each from its first shared bucket only."""
        members = tiles["members"].flatten()
        offsets = batches.get_offsets(tiles["members"])
        signatures = self._matrix(members.field("signature"))
        labels, sides = (members.field(name).to_numpy() for name in ("label", "side"))
        tile_idx = batches.offsets_to_parent_indices(offsets)
        probe_idx = tiles["key"].to_numpy()[tile_idx] % len(self.probes)

        # In a two-block tile, compare the lower block with the upper. In a single-block tile,
        # compare each member with those after it.
        order = np.lexsort((sides, tile_idx))
        sides = sides[order]
        tile_ends = offsets[1:][tile_idx]
        upper_sizes = np.bincount(tile_idx[sides > 0], minlength=len(tiles))[tile_idx]
        counts = np.select(
            [sides < 0, sides == 0],
            [upper_sizes, tile_ends - np.arange(len(tile_idx)) - 1],
        )
        for batch in batches.balanced_slices(
            batches.sizes_to_offsets(counts), _PAIRS_PER_BATCH
        ):
            a = np.repeat(order[batch], counts[batch])
            b = order[
                batches.expand_ranges(tile_ends[batch] - counts[batch], counts[batch])
            ]
            mismatches = signatures[a] != signatures[b]
            is_match = (np.count_nonzero(mismatches, axis=1) <= self.radius) & (
                labels[a] != labels[b]
            )
            a = a[is_match]
            b = b[is_match]
            mismatches = np.pad(mismatches[is_match], [(0, 0), (0, 1)])
            is_first_bucket = (
                mismatches[:, self.probes].any(axis=2).argmin(axis=1) == probe_idx[a]
            )
            if is_first_bucket.any():
                yield a[is_first_bucket], b[is_first_bucket]

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return batches.get_byte_view(signatures).view(SYMBOL).reshape(-1, self.symbols)


def _pack_items(items: DataFrame) -> DataFrame:
    return items.select(
        "id", "signature", struct(*items.drop("signature").columns).alias("item")
    )
