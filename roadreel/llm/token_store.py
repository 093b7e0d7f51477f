"""On-disk store for a tokenized corpus, with compact storage and cheap reads of short documents.

Each document is compressed as a separate zstandard frame. All frames share a dictionary trained on
token ID arrays, so that short documents still compress well. A store directory contains:

    dictionary.zstd     the compression dictionary
    shard-00000.bin     8 magic bytes, the dictionary's SHA-256, then frames by ascending doc_id
    index/              Parquet: doc_id, shard, offset, size, start within the shard, n_tokens
    manifest.json       ID width, hashes and tokens per shard; written last as the commit marker
"""

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from roadreel.llm import batches
from roadreel.llm.token_ids import serializer_for
from roadreel.llm.vocabularies import Vocabulary
from roadreel.runtime import task_count
from roadreel.storage import Folder
from roadreel.workers import arrow_schema, map_batches

_MAGIC = b"RRTOKEN1"
_DICTIONARY_FILE = "dictionary.zstd"
_MANIFEST_FILE = "manifest.json"
_INDEX_SCHEMA = "doc_id BIGINT, shard INT, offset BIGINT, size BIGINT, start BIGINT, n_tokens BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"

_SAMPLED_IDS_PER_SHARD = 128
_SHORT_TEXT_BYTES = 8 << 10
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    docs_per_shard: int = 200_000,
    sample_size: int = 2_000,
    dictionary_bytes: int = 64 << 10,
) -> "TokenStore":
    """Tokenize each text, append ``end_id`` and write a store to a new or empty directory ``path``.

    The dictionary is trained on at most ``sample_size`` short documents. Only compressed frames
    are shuffled, once. A null or empty text is stored as ``end_id`` alone. Null document IDs sort
    first, and rows with duplicate IDs are all stored, ordered by a checksum of their tokens.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(tokenizer_file)
    folder = Folder.at(spark, path)
    if any(folder.entries()):
        raise FileExistsError(f"{folder.uri} is not empty")
    text_df = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        batches.sanitize_text(text_col).alias("text"),
    )

    num_docs = text_df.count()
    num_shards = max(
        1, min(num_docs, task_count(spark)), -(-num_docs // docs_per_shard)
    )
    bounds = _compute_shard_bounds(text_df, num_docs, num_shards)
    sample = _serialize(
        _sample_short_texts(text_df, num_docs, sample_size), vocabulary, end_id
    )
    dictionary = _train_dictionary(sample, dictionary_bytes)
    folder.write(_DICTIONARY_FILE, dictionary)

    frames = _compress(text_df, vocabulary, end_id, dictionary, bounds)
    sorted_df = frames.repartitionById(num_shards, "shard").sortWithinPartitions(
        "doc_id", "tie", "frame"
    )
    _write_shards(sorted_df, folder, _build_header(dictionary)).write.parquet(
        (folder / "index").uri
    )

    token_counts = dict(
        _read_index(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    manifest = {
        "tokenizer": {"name": vocabulary.name, "sha256": vocabulary.sha256},
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_bytes": serializer_for(vocabulary).width,
        "end_id": end_id,
        "shard_tokens": [token_counts.get(shard, 0) for shard in range(num_shards)],
    }
    folder.write(_MANIFEST_FILE, json.dumps(manifest).encode())
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a fully written token store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder.at(spark, path)

    @cached_property
    def manifest(self) -> dict:
        return json.loads(self.folder.read(_MANIFEST_FILE))

    def index(self) -> DataFrame:
        """Return each document's frame location, with ``start`` as its global token offset."""
        shard_offsets = batches.sizes_to_offsets(self.manifest["shard_tokens"])
        shards = pa.table(
            {
                "shard": np.arange(len(shard_offsets), dtype=np.int32),
                "before": shard_offsets,
            }
        )
        return (
            _read_index(self.spark, self.folder)
            .join(self.spark.createDataFrame(shards), "shard")
            .withColumn("start", col("before") + col("start"))
            .drop("before")
        )

    def documents(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

        If ``doc_ids`` is given, only frames matching its ``doc_id`` column are fetched. A checksum
        mismatch in the dictionary, a shard or a frame fails the job.
        """
        dictionary = self.folder.read(_DICTIONARY_FILE)
        folder = self.folder
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {folder.uri} is not the one its manifest names"
            )
        stored_dtype = f"<u{self.manifest['id_bytes']}"
        schema = arrow_schema(_DOCUMENT_SCHEMA)

        def read_partition(
            index_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            header = _build_header(dictionary)
            for index_chunk in chain.from_iterable(
                map(_group_adjacent_frames, index_batches)
            ):
                frames = _read_frames(folder, index_chunk, header)
                ids = np.frombuffer(
                    b"".join(map(codec.decompress, frames)), stored_dtype
                )
                offsets = batches.sizes_to_offsets(index_chunk["n_tokens"].to_numpy())
                if len(ids) != offsets[-1]:
                    raise ValueError(
                        f"the index in {folder.uri} does not match its shards"
                    )
                columns = index_chunk.select(["doc_id", "start", "n_tokens"]).columns
                packed_ids = batches.byte_strings(ids.astype("<u4"), offsets)
                yield batches.to_record_batch([*columns, packed_ids], schema)

        index = (
            self.index()
            if doc_ids is None
            else self.index().join(doc_ids, "doc_id", "semi")
        )
        by_shard = index.repartitionById(len(self.manifest["shard_tokens"]), "shard")
        return map_batches(
            by_shard.sortWithinPartitions("offset"), read_partition, _DOCUMENT_SCHEMA
        )


def _compute_shard_bounds(df: DataFrame, num_docs: int, num_shards: int) -> pa.Array:
    """Sample shard boundary IDs, nulls first. Spark's quantiles would round them to doubles."""
    fraction = min(1.0, _SAMPLED_IDS_PER_SHARD * num_shards / max(num_docs, 1))
    sampled = df.select("doc_id").sample(fraction=fraction, seed=0).toArrow()
    ids = sampled["doc_id"].combine_chunks().sort(null_placement="at_start")
    return ids.take(np.arange(1, num_shards) * len(ids) // num_shards)


def _assign_shards(
    doc_ids: pa.Array, checksums: np.ndarray, bounds: pa.Array
) -> np.ndarray:
    """Range-partition by ID, using the 32-bit ``checksums`` to split skewed IDs across shards."""
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    ids = doc_ids.fill_null(0).to_numpy()
    non_null_bounds = bounds.drop_null().to_numpy()
    first_shard = np.where(
        has_id, bounds.null_count + non_null_bounds.searchsorted(ids, "left"), 0
    )
    last_shard = bounds.null_count + np.where(
        has_id, non_null_bounds.searchsorted(ids, "right"), 0
    )
    return first_shard + ((last_shard - first_shard + 1) * checksums >> 32)


def _sample_short_texts(df: DataFrame, num_docs: int, sample_size: int) -> pa.Array:
    bucket = pmod(xxhash64("doc_id"), lit(max(num_docs, 1)))
    sampled = df.where(
        (bucket < sample_size) & (octet_length("text") <= _SHORT_TEXT_BYTES)
    )
    return (
        sampled.orderBy(bucket, "text")
        .limit(sample_size)
        .select("text")
        .toArrow()[0]
        .combine_chunks()
    )


def _serialize(texts: pa.Array, vocabulary: Vocabulary, end_id: int) -> list[bytes]:
    serializer = serializer_for(vocabulary)
    end_token = serializer.pack([end_id])
    return [ids + end_token for ids in serializer.encode(texts).to_pylist()]


def _train_dictionary(sample: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, sample, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the sample as a raw-content dictionary.
        return b"".join(sample)[:size]


def _compress(
    df: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    dictionary: bytes,
    bounds: pa.Array,
) -> DataFrame:
    def compress_partition(text_batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        codec = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_checksum=True, write_dict_id=False
        )
        for batch in text_batches:
            serialized = _serialize(batch["text"], vocabulary, end_id)
            checksums = np.array([crc32(ids) for ids in serialized])
            shards = _assign_shards(batch["doc_id"], checksums, bounds)
            token_counts = (
                np.array(list(map(len, serialized))) // serializer_for(vocabulary).width
            )
            yield batch["doc_id"], shards, checksums, token_counts, list(
                map(codec.compress, serialized)
            )

    schema = "doc_id BIGINT, shard INT, tie BIGINT, n_tokens BIGINT, frame BINARY"
    return batches.map_text_batches(df, compress_partition, schema, batch_bytes=4 << 20)


def _write_shards(frames: DataFrame, folder: Folder, header: bytes) -> DataFrame:
    """Write each partition as a shard and return its index rows. Task retries are idempotent."""
    schema = arrow_schema(_INDEX_SCHEMA)

    def write_partition(
        frame_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(frame_batches, None)) is None:
            return
        with folder.publishing(_shard_name(first_batch)) as shard:
            offsets, starts = [shard.write(header)], [0]
            for batch in chain([first_batch], frame_batches):
                shard.write(batches.get_byte_view(batch["frame"]))
                offsets = offsets[-1] + batches.get_offsets(batch["frame"])
                starts = starts[-1] + batches.sizes_to_offsets(
                    batch["n_tokens"].to_numpy()
                )
                locations = offsets[:-1], np.diff(offsets), starts[:-1], np.diff(starts)
                yield batches.to_record_batch(
                    [batch["doc_id"], batch["shard"], *locations], schema
                )

    return map_batches(frames, write_partition, _INDEX_SCHEMA)


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a shard's sorted index rows into contiguous chunks, one per bounded-size read."""
    skipped_bytes = (
        index["offset"].to_numpy()
        - batches.sizes_to_offsets(index["size"].to_numpy())[:-1]
    )
    read_ids = (
        batches.sizes_to_offsets(index["n_tokens"].to_numpy())[:-1] // _TOKENS_PER_READ
    )
    boundaries = [*batches.find_run_starts(skipped_bytes, read_ids), len(index)]
    return (index[start:end] for start, end in pairwise(boundaries))


def _read_frames(
    folder: Folder, index_chunk: pa.RecordBatch, header: bytes
) -> list[bytes]:
    offsets = batches.sizes_to_offsets(index_chunk["size"].to_numpy()).tolist()
    with folder.open(_shard_name(index_chunk)) as shard:
        if shard.read(len(header)) != header:
            raise ValueError(
                f"{_shard_name(index_chunk)} was written with another dictionary"
            )
        data = shard.read_at(offsets[-1], index_chunk["offset"][0].as_py())
    return [data[start:end] for start, end in pairwise(offsets)]


def _read_index(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet((folder / "index").literal_uri)


def _build_header(dictionary: bytes) -> bytes:
    return _MAGIC + hashlib.sha256(dictionary).digest()


def _shard_name(batch: pa.RecordBatch) -> str:
    return f"shard-{batch['shard'][0].as_py():05d}.bin"
