"""Rebuild a bag from its intact chunks when its index is missing or truncated."""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from roadreel.functions.clock import SECOND
from roadreel.sources import bag_format
from roadreel.sources.bag_format import Chunk, UnreadableBagError

# Recorders pad the file header to this size, so that tools can rewrite it in place.
_FILE_HEADER_BYTES = 4096
_INDEX_ENTRY_BYTES = 12


@dataclass
class RecoveryScan:
    """Result of scanning a bag's records. It holds only metadata, so it is small for any file."""

    chunks: list[Chunk] = field(default_factory=list)
    chunk_ends: list[int] = field(default_factory=list)
    connections: dict[int, bytes] = field(default_factory=dict)
    losses: list[tuple[int, str]] = field(default_factory=list)
    """Offset and failure reason for each skipped chunk and any record that aborted the scan."""

    @classmethod
    def of(cls, source: pa.NativeFile) -> RecoveryScan:
        scan, end = cls(), 0
        try:
            for op, position, end in bag_format.scan_records(source):
                if op == bag_format.CHUNK:
                    scan._take(source, position, end)
        except UnreadableBagError as error:
            scan.losses.append((end, str(error)))
        return scan

    def rebuilt(self, source: pa.NativeFile) -> Iterator[bytes]:
        """Stream the rebuilt bag: the recovered chunks, copied verbatim, with a new index."""
        position = len(bag_format.MAGIC) + _FILE_HEADER_BYTES
        chunk_infos = []
        for chunk, end in zip(self.chunks, self.chunk_ends):
            chunk_infos.append(_encode_chunk_info(chunk, position))
            position += end - chunk.position + _INDEX_ENTRY_BYTES * chunk.counts.total()
            position += len(_encode_chunk_index(0, np.zeros(0))) * len(chunk.counts)

        header = {"conn_count": len(self.connections), "chunk_count": len(self.chunks)}
        header["index_pos"] = struct.pack("<Q", position)
        padding = b" " * (
            _FILE_HEADER_BYTES
            - len(_encode_record(bag_format.FILE_HEADER, b"", **header))
        )
        yield bag_format.MAGIC + _encode_record(
            bag_format.FILE_HEADER, padding, **header
        )
        for chunk, end in zip(self.chunks, self.chunk_ends):
            yield source.read_at(end - chunk.position, chunk.position)
            content = bag_format.open_chunk(source, chunk.position)
            conn_ids, received_ns = content.messages[:, :2].T
            entries = np.column_stack(
                [*np.divmod(received_ns, SECOND), content.message_starts]
            )
            yield from (
                _encode_chunk_index(conn_id, entries[conn_ids == conn_id])
                for conn_id in chunk.counts
            )
        yield from self.connections.values()
        yield from chunk_infos

    def _take(self, source: pa.NativeFile, position: int, end: int) -> None:
        try:
            content = bag_format.open_chunk(source, position)
            known_connections = content.connections() | self.connections
            conn_ids, received_ns = content.messages[:, :2].T.tolist()
            if not conn_ids:
                raise UnreadableBagError("no messages")
            if not known_connections.keys() >= set(conn_ids):
                raise UnreadableBagError("undefined connection")
        except UnreadableBagError as error:
            self.losses.append((position, str(error)))
            return
        self.connections = known_connections
        self.chunks.append(
            Chunk(position, min(received_ns), max(received_ns), Counter(conn_ids))
        )
        self.chunk_ends.append(end)


def _encode_chunk_index(conn_id: int, entries: np.ndarray) -> bytes:
    data = entries.astype("<u4").tobytes()
    return _encode_record(
        bag_format.CHUNK_INDEX, data, ver=1, conn=conn_id, count=len(entries)
    )


def _encode_chunk_info(chunk: Chunk, position: int) -> bytes:
    return _encode_record(
        bag_format.CHUNK_INFO,
        np.array(list(chunk.counts.items()), "<u4").tobytes(),
        ver=1,
        chunk_pos=struct.pack("<Q", position),
        start_time=_encode_time(chunk.start_ns),
        end_time=_encode_time(chunk.end_ns),
        count=len(chunk.counts),
    )


def _encode_time(nanos: int) -> bytes:
    seconds = min(nanos // SECOND, 2**32 - 1)
    return struct.pack("<II", seconds, nanos - seconds * SECOND)


def _encode_record(op: bytes, data: bytes, **fields: bytes | int) -> bytes:
    """Serialize a record, encoding plain ``int`` header fields as uint32."""
    header = b"".join(
        _add_length_prefix(
            f"{name}=".encode()
            + (struct.pack("<I", value) if type(value) is int else value)
        )
        for name, value in {"op": op, **fields}.items()
    )
    return _add_length_prefix(header) + _add_length_prefix(data)


def _add_length_prefix(block: bytes) -> bytes:
    return struct.pack("<I", len(block)) + block
