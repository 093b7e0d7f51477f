"""Read bag files into DataFrames: a catalog from their indexes and messages from their chunks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

from roadreel import schemas
from roadreel.functions.names import name_matches, parent_folder
from roadreel.runtime import task_count
from roadreel.sources.bag_format import (
    Index,
    UnreadableBagError,
    read_index,
    read_chunk_compression,
)
from roadreel.sources.files import (
    repartition_files,
    has_inline_content,
    open_file,
    total_bytes,
)
from roadreel.sources.span_decoder import SpanDecoder
from roadreel.workers import arrow_schema, flat_map, map_batches

BAG_PATTERN = "*.bag"

# A large file is split across several tasks, each of which has to re-read its index.
SPAN_BYTES = 128 << 20
_MAX_SPANS_PER_FILE = 1024

# Reduce the span size, down to a minimum, until each task has enough spans to balance the load.
_SPANS_PER_TASK = 8
_MIN_SPAN_BYTES = 8 << 20

# When fetching by key, each span holds an array of sequence numbers, so its length is capped.
_MAX_SPAN_MESSAGES = 1 << 16


def filter_bags(files: DataFrame, pattern: str = BAG_PATTERN) -> DataFrame:
    """Filter a file listing to bag files, based only on the file name."""
    return files.where(name_matches("file_path", pattern))


def _select_bag_columns(bags: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    source_col = "content" if has_inline_content(bags) else "root"
    dataset = parent_folder("file_path").alias("dataset")
    return bags.select(
        "file_path", dataset, *dict.fromkeys(["size_bytes", source_col, *keep])
    )


def _extend_schema(schema: str, bags: DataFrame, keep: Sequence[str]) -> str:
    return f"{schema}, {bags.select(*keep).schema.toDDL()}" if keep else schema


def read_catalog(bags: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one catalog row per file from its index only, passing through the ``keep`` columns.

    A file without a usable index has null times and topics, with the reason in ``problem``.
    """
    schema = _extend_schema(f"{schemas.CATALOG}, problem STRING", bags, keep)
    return flat_map(
        repartition_files(_select_bag_columns(bags, keep)), _read_catalog_row, schema
    )


def describe_bags(indexed_bags: DataFrame) -> DataFrame:
    """Return ``read_catalog`` metadata plus message types, connections and compression.

    This costs one read per chunk. A topic's type comes from the connection with the lowest ID, and
    a file's compression is the most common codec among its chunks. If any chunk header is
    unreadable, compression and both byte counts are null.
    """
    return flat_map(
        repartition_files(_select_bag_columns(indexed_bags)),
        _describe_bag,
        schemas.DESCRIPTIONS,
    )


def _read_catalog_row(file: dict) -> Iterator[dict]:
    try:
        with open_file(file) as source:
            yield _summarize_index(file, read_index(source))
    except UnreadableBagError as error:
        yield file | {"bag_path": file["file_path"], "problem": str(error)}


def _summarize_index(file: dict, index: Index) -> dict:
    topic_counts = Counter()
    for chunk in index.chunks:
        for conn_id, count in chunk.counts.items():
            topic_counts[index.connections[conn_id].topic] += count
    start = min(chunk.start_ns for chunk in index.chunks)
    end = max(chunk.end_ns for chunk in index.chunks)
    times = {"start_ns": start, "end_ns": end, "duration_ns": end - start}
    return (
        file
        | times
        | {"bag_path": file["file_path"], "topics": sorted(topic_counts.items())}
    )


def _describe_bag(file: dict) -> Iterator[dict]:
    with open_file(file) as source:
        index = read_index(source)
        entry = _summarize_index(file, index) | {"format_version": 2.0, "indexed": True}
        with suppress(UnreadableBagError):
            codecs, uncompressed, compressed = zip(
                *[read_chunk_compression(source, chunk) for chunk in index.chunks]
            )
            entry["compression"] = max(
                set(codecs), key=lambda codec: (codecs.count(codec), codec)
            )
            entry |= {
                "uncompressed_bytes": sum(uncompressed),
                "compressed_bytes": sum(compressed),
            }

    connections = [conn for _, conn in sorted(index.connections.items())]
    topics = []
    for topic, count in entry["topics"]:
        topic_conns = [conn for conn in connections if conn.topic == topic]
        topics.append(
            (
                topic,
                topic_conns[0].message_type,
                topic_conns[0].md5sum,
                count,
                len(topic_conns),
            )
        )
    types = list(
        dict.fromkeys((conn.message_type, conn.md5sum) for conn in connections)
    )
    count = sum(count for _, count in entry["topics"])
    yield entry | {"messages": count, "types": types, "topics": topics}


def decode_bags(
    bags: DataFrame,
    topics: Iterable[str] = (),
    keep: Sequence[str] = (),
    span_bytes: int = SPAN_BYTES,
    images: bool = True,
) -> DataFrame:
    """Decode messages on the given topics (all by default), with error rows for unreadable data.

    An unreadable file, chunk or message produces one error row, with ``problem`` set, instead of
    its messages. An integer that overflows 32 bits becomes null and adds an error row alongside
    its message. ``seq`` numbers all messages in the file, so it is unaffected by topic filtering
    or corruption. Chunks with no requested topic are not read. ``keep`` lists file columns to copy
    onto each message, which avoids a join. If ``images`` is false, ``camera`` is null.
    """
    return _decode_spans(
        _split_into_spans(_select_bag_columns(bags, keep), span_bytes),
        topics,
        keep,
        images,
    )


def fetch_messages(
    bags: DataFrame, keys: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Fetch messages by ``bag_path`` and ``seq``, reading only the chunks that contain them.

    ``bags`` must include the catalog's ``topics`` column, used to compute the messages per span.
    """
    num_tasks, span_bytes = _tasks_and_span_bytes(bags, SPAN_BYTES)
    count_expr = "aggregate(topics.messages, 0L, (total, count) -> total + count)"
    messages_per_span = expr(
        f"least(ceil({span_bytes} / size_bytes * {count_expr}), {_MAX_SPAN_MESSAGES})"
    )
    files = _select_bag_columns(
        bags.withColumn("length", messages_per_span), [*keep, "length"]
    )
    spans = (
        keys.selectExpr("bag_path AS file_path", "seq")
        .join(files, "file_path")
        .groupBy(*files.columns, expr("seq div length"))
        .agg(sort_array(collect_list("seq")).alias("seqs"))
        .select(*files.columns, "seqs")
        .repartition(num_tasks)
    )
    return readable_messages(_decode_spans(spans, (), keep, images=True))


def _decode_spans(
    spans: DataFrame, topics: Iterable[str], keep: Sequence[str], images: bool
) -> DataFrame:
    schema = _extend_schema(f"{schemas.MESSAGES}, problem STRING", spans, keep)
    decoder = SpanDecoder(arrow_schema(schema), frozenset(topics), tuple(keep), images)
    return map_batches(spans, decoder.decode, schema)


def _tasks_and_span_bytes(bags: DataFrame, span_bytes: int) -> tuple[int, str]:
    """Return the number of read tasks and a SQL expression for each file's span size in bytes."""
    size_bytes = total_bytes(bags)
    num_tasks = task_count(bags.sparkSession, size_bytes)
    span_bytes = min(
        span_bytes, max(size_bytes // (num_tasks * _SPANS_PER_TASK), _MIN_SPAN_BYTES)
    )
    return num_tasks, f"greatest({span_bytes}, size_bytes div {_MAX_SPANS_PER_FILE})"


def _split_into_spans(bags: DataFrame, span_bytes: int) -> DataFrame:
    """Split files into byte ranges, range-partitioned by path to keep each drive together."""
    if has_inline_content(bags):
        return bags.selectExpr("*", "0 AS span_start", "size_bytes + 1 AS span_bytes")
    num_tasks, span_bytes_expr = _tasks_and_span_bytes(bags, span_bytes)
    return (
        bags.selectExpr("*", f"{span_bytes_expr} AS span_bytes")
        .selectExpr("*", "explode(sequence(0L, size_bytes, span_bytes)) AS span_start")
        .repartitionByRange(num_tasks, "file_path", "span_start")
    )


def readable_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages from ``decode_bags`` output, dropping the error rows."""
    return decoded.where("problem IS NULL").drop("problem")


def unreadable_parts(decoded: DataFrame) -> DataFrame:
    """Return the files, chunks and messages that ``decode_bags`` could not read, with reasons."""
    errors = decoded.where("problem IS NOT NULL")
    return errors.selectExpr(
        "bag_path", "dataset", "seq AS first_seq", "problem AS reason"
    )


def read_messages(bags: DataFrame, topics: Iterable[str] = ()) -> DataFrame:
    """Read messages on the given topics (all by default), skipping unreadable data."""
    return readable_messages(decode_bags(bags, topics))
