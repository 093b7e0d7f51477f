"""Minimal parser for the version 2.0 bag format, covering what a task needs to read its chunks."""

from __future__ import annotations

import bz2
import struct
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadreel.functions.clock import SECOND

MAGIC = b"#ROSBAG V2.0\n"

# Values of the op field, which identifies the record type.
MESSAGE = b"\x02"
FILE_HEADER = b"\x03"
CHUNK_INDEX = b"\x04"
CHUNK = b"\x05"
CHUNK_INFO = b"\x06"
CONNECTION = b"\x07"

_UINT32 = struct.Struct("<I")
_UINT64 = struct.Struct("<Q")
_UINT32_PAIR = struct.Struct("<II")

# Byte offsets within a message's connection ID and timestamp, relative to the start of each value.
_VALUE_BYTES = np.array([*range(_UINT32.size), *range(_UINT32_PAIR.size)])

_LAYOUT_ERRORS = (KeyError, struct.error)


class UnreadableBagError(Exception):
    """Raised when the data does not conform to the bag format.

    Storage errors are never wrapped in this exception, so that Spark retries the affected task.
    """


class Connection(NamedTuple):
    topic: str
    message_type: str
    definition: str
    md5sum: str | None


class Chunk(NamedTuple):
    position: int
    start_ns: int
    end_ns: int
    counts: Counter[int]
    """Message count per connection ID."""


class Index(NamedTuple):
    connections: dict[int, Connection]
    chunks: list[Chunk]


class ChunkContent(NamedTuple):
    data: bytes
    messages: np.ndarray
    """One row per message: connection ID, receive time, and body start and end offsets."""
    message_starts: np.ndarray
    other_records: list[bytes]

    def connections(self) -> dict[int, bytes]:
        """Return the raw connection records in this chunk, keyed by connection ID."""
        try:
            return {
                _parse_connection(header, data)[0]: record
                for record in reversed(self.other_records)
                for header, data in _iter_records(record)
                if header[b"op"] == CONNECTION
            }
        except _LAYOUT_ERRORS as error:
            raise UnreadableBagError("damaged chunk") from error


class ChunkCompression(NamedTuple):
    compression: str
    uncompressed_bytes: int
    compressed_bytes: int


def read_index(source: pa.NativeFile) -> Index:
    """Parse a bag's index, reading only the file header and the index section at the end."""
    if _read(source, 0, len(MAGIC)) != MAGIC:
        raise UnreadableBagError("not a version 2.0 bag")
    try:
        header, _ = _read_record_at(source, len(MAGIC), FILE_HEADER)
        (position,) = _UINT64.unpack(header[b"index_pos"])
        (connection_count,) = _UINT32.unpack(header[b"conn_count"])
        (chunk_count,) = _UINT32.unpack(header[b"chunk_count"])
        if position == 0:
            raise UnreadableBagError("no index")

        index_data = _read(source, position, source.size())
        records = list(
            islice(_iter_records(index_data), connection_count + chunk_count)
        )
        connections = [
            _parse_connection(*rec) for rec in records if rec[0][b"op"] == CONNECTION
        ]
        chunks = [
            _parse_chunk_info(*rec) for rec in records if rec[0][b"op"] == CHUNK_INFO
        ]
    except _LAYOUT_ERRORS as error:
        raise UnreadableBagError("damaged index") from error

    if (len(connections), len(chunks)) != (connection_count, chunk_count):
        raise UnreadableBagError("cut short")
    if not chunks:
        raise UnreadableBagError("no messages")
    index = Index(dict(connections), sorted(chunks, key=lambda chunk: chunk.position))
    if any(chunk.counts.keys() - index.connections.keys() for chunk in chunks):
        raise UnreadableBagError("damaged index")
    return index


def read_chunk(source: pa.NativeFile, chunk: Chunk) -> ChunkContent:
    """Read a chunk's messages in stored order and validate their counts against the index."""
    content = open_chunk(source, chunk.position)
    if Counter(content.messages[:, 0].tolist()) != chunk.counts:
        raise UnreadableBagError("chunk disagrees with the index")
    return content


def open_chunk(source: pa.NativeFile, position: int) -> ChunkContent:
    try:
        header, compressed = _read_record_at(source, position, CHUNK)
        (size,) = _UINT32.unpack(header[b"size"])
        return _locate_messages(_decompress(compressed, header[b"compression"], size))
    except _LAYOUT_ERRORS as error:
        raise UnreadableBagError("damaged chunk") from error


def read_chunk_compression(source: pa.NativeFile, chunk: Chunk) -> ChunkCompression:
    """Return a chunk's compression codec and sizes, reading only its header."""
    header, start, end = _read_header_at(source, chunk.position)
    if (
        header[b"op"] != CHUNK
        or b"compression" not in header
        or len(header.get(b"size", "")) != 4
    ):
        raise UnreadableBagError("damaged chunk")
    compression = header[b"compression"].decode(errors="replace")
    return ChunkCompression(compression, *_UINT32.unpack(header[b"size"]), end - start)


def scan_records(source: pa.NativeFile) -> Iterator[tuple[bytes, int, int]]:
    """Yield each record's op code, start and end, scanning sequentially without the index."""
    if _read(source, 0, len(MAGIC)) != MAGIC:
        raise UnreadableBagError("not a version 2.0 bag")
    position = len(MAGIC)
    while position < source.size():
        header, _, end = _read_header_at(source, position)
        if end > source.size():
            raise UnreadableBagError("cut short")
        yield header[b"op"], position, end
        position = end


def _read_header_at(source: pa.NativeFile, position: int) -> tuple[dict, int, int]:
    """Return a record's header fields and the start and end offsets of its data."""
    header = _read_block_at(source, position)
    fields = _fields(header)
    start = position + len(header) + 2 * _UINT32.size
    if len(fields.get(b"op", b"")) != 1 or not all(
        b"=" in field for field in _iter_blocks(header)
    ):
        raise UnreadableBagError("malformed record")
    return fields, start, start + int.from_bytes(_read(source, start - 4, 4), "little")


def _locate_messages(data: bytes) -> ChunkContent:
    """Locate the message records in a decompressed chunk.

    Writers use the same layout for all message headers, so one is parsed and used as a template
    to match the rest.
    """
    bounds = np.array([0, *_iter_block_ends(data)])
    if len(bounds) % 2 == 0:
        raise UnreadableBagError("cut short")
    starts, ends = bounds[:-1:2], bounds[2::2]
    header_starts = starts + _UINT32.size
    body_starts = bounds[1::2] + _UINT32.size
    # Offsets of each record's connection ID and timestamp: 0 for non-messages, -1 if unresolved.
    value_offsets = np.full((len(ends), 2), -1)
    buf = np.frombuffer(data, np.uint8)
    template_applied = False
    pending = list(range(len(ends)))
    while pending:
        i = pending.pop()
        header = data[header_starts[i] : body_starts[i] - _UINT32.size]
        if (offsets := _message_field_offsets(header)) is None:
            value_offsets[i] = 0
            continue
        value_offsets[i] = header_starts[i] + offsets
        if not template_applied:
            fixed = np.delete(
                np.arange(len(header)), offsets.repeat([4, 8]) + _VALUE_BYTES
            )
            matches = np.flatnonzero(
                body_starts - header_starts == len(header) + _UINT32.size
            )
            is_equal = (
                buf[header_starts[matches, None] + fixed]
                == buf[header_starts[i] + fixed]
            )
            matches = matches[is_equal.all(axis=1)]
            value_offsets[matches] = header_starts[matches, None] + offsets
            pending = np.flatnonzero(value_offsets[:, 0] < 0).tolist()
            template_applied = True

    uint32_view = np.ndarray(max(len(data) - 3, 0), "<u4", data, strides=1)
    is_message = value_offsets[:, 0] > 0
    conn_offsets, time_offsets = value_offsets[is_message].T
    received_ns = (
        uint32_view[time_offsets].astype(np.int64) * SECOND
        + uint32_view[time_offsets + _UINT32.size]
    )
    columns = (
        uint32_view[conn_offsets],
        received_ns,
        body_starts[is_message],
        ends[is_message],
    )
    other_records = [
        data[start:end] for start, end in zip(starts[~is_message], ends[~is_message])
    ]
    return ChunkContent(
        data, np.column_stack(columns), starts[is_message], other_records
    )


def _message_field_offsets(header: bytes) -> np.ndarray | None:
    """Return the connection ID and timestamp offsets in a header, or None for a non-message."""
    fields = _fields(header)
    if fields[b"op"] != MESSAGE:
        return None
    if (len(fields[b"conn"]), len(fields[b"time"])) != (
        _UINT32.size,
        _UINT32_PAIR.size,
    ):
        raise UnreadableBagError("damaged chunk")
    ends = dict(
        zip(
            (field.partition(b"=")[0] for field in _iter_blocks(header)),
            _iter_block_ends(header),
        )
    )
    return np.array([ends[b"conn"] - _UINT32.size, ends[b"time"] - _UINT32_PAIR.size])


def _decompress(data: bytes, compression: bytes, size: int) -> bytes:
    try:
        match compression:
            case b"none":
                return data
            case b"bz2":
                return bz2.decompress(data)
            case b"lz4":
                return pa.decompress(data, size, "lz4", asbytes=True)
    except (OSError, ValueError) as error:
        raise UnreadableBagError("chunk cannot be decompressed") from error
    raise UnreadableBagError("unknown compression")


def _parse_connection(header: dict, data: bytes) -> tuple[int, Connection]:
    metadata = _fields(data)
    raw_values = header[b"topic"], metadata[b"type"], metadata[b"message_definition"]
    (conn_id,) = _UINT32.unpack(header[b"conn"])
    md5sum = (
        metadata[b"md5sum"].decode(errors="replace") if b"md5sum" in metadata else None
    )
    return conn_id, Connection(
        *(value.decode(errors="replace") for value in raw_values), md5sum
    )


def _parse_chunk_info(header: dict, data: bytes) -> Chunk:
    (position,) = _UINT64.unpack(header[b"chunk_pos"])
    counts = Counter(dict(_UINT32_PAIR.iter_unpack(data)))
    return Chunk(
        position,
        _parse_time_ns(header[b"start_time"]),
        _parse_time_ns(header[b"end_time"]),
        +counts,
    )


def _parse_time_ns(time: bytes) -> int:
    seconds, nanos = _UINT32_PAIR.unpack(time)
    return seconds * SECOND + nanos


def _iter_block_ends(data: bytes) -> Iterator[int]:
    """Yield the end offset of each length-prefixed block in ``data``."""
    end, size = 0, len(data)
    while end < size:
        end += 4 + int.from_bytes(data[end : end + 4], "little")
        if end > size:
            raise UnreadableBagError("cut short")
        yield end


def _iter_blocks(data: bytes) -> Iterator[bytes]:
    start = 4
    for end in _iter_block_ends(data):
        yield data[start:end]
        start = end + 4


def _fields(header: bytes) -> dict[bytes, bytes]:
    return dict(field.partition(b"=")[::2] for field in _iter_blocks(header))


def _iter_records(data: bytes) -> Iterator[tuple[dict, bytes]]:
    """Yield each record's header fields and data, which are stored as two consecutive blocks."""
    blocks = _iter_blocks(data)
    return ((_fields(header), body) for header, body in zip(blocks, blocks))


def _read(source: pa.NativeFile, position: int, size: int) -> bytes:
    size = min(size, source.size() - position)
    return source.read_at(size, position) if size > 0 else b""


def _read_block_at(source: pa.NativeFile, position: int) -> bytes:
    size = int.from_bytes(_read(source, position, 4), "little")
    if position + 4 + size > source.size():
        raise UnreadableBagError("cut short")
    return _read(source, position + 4, size)


def _read_record_at(
    source: pa.NativeFile, position: int, expected_op: bytes
) -> tuple[dict, bytes]:
    header = _read_block_at(source, position)
    fields = _fields(header)
    if fields.get(b"op") != expected_op:
        raise UnreadableBagError("unexpected kind of record")
    return fields, _read_block_at(source, position + 4 + len(header))
