"""Decode a task's bag file splits into Arrow batches of the message table.

A *span* is a row of a file listing that describes one split. It has either ``span_start`` and
``span_bytes``, selecting the chunks that begin in that byte range, or ``seqs``, selecting the
messages with those sequence numbers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadreel.sources.bag_format import (
    Chunk,
    Connection,
    UnreadableBagError,
    read_chunk,
    read_index,
)
from roadreel.sources.files import open_file
from roadreel.sources.message_layout import PADDING, MessageBuffer, message_reader
from roadreel.topics import KIND_BY_TOPIC
from roadreel.workers import BATCH_ROWS, slice_batches

# Chunks are buffered across files and decoded together once they reach this total size.
_MAX_BATCH_BYTES = 4 << 20

_HEADER = pa.field(
    "header", pa.struct([("stamp", pa.int64()), ("frame_id", pa.string())])
)

_cached_message_reader = lru_cache(maxsize=256)(message_reader)


class _FetchedMessages(NamedTuple):
    origin: dict
    data: bytes
    messages: np.ndarray
    """One row per selected message: layout ID, receive time, body start and end, and ``seq``."""


@dataclass(frozen=True)
class SpanDecoder:
    schema: pa.Schema
    topics: frozenset[str]
    keep: tuple[str, ...]
    images: bool
    _layouts: dict[Connection, int] = field(default_factory=dict)

    def decode(self, spans: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        error_rows, pending, pending_bytes = [], [], 0
        for span in (
            span for batch in slice_batches(spans) for span in batch.to_pylist()
        ):
            for chunk in self._fetch(span, error_rows):
                pending.append(chunk)
                if (
                    pending_bytes := pending_bytes + len(chunk.data)
                ) >= _MAX_BATCH_BYTES:
                    yield self._decode_chunks(pending)
                    pending, pending_bytes = [], 0
            if len(error_rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(error_rows, self.schema)
                error_rows = []
        if pending:
            yield self._decode_chunks(pending)
        yield pa.RecordBatch.from_pylist(error_rows, self.schema)

    def _fetch(self, span: dict, error_rows: list[dict]) -> Iterator[_FetchedMessages]:
        """Yield the span's chunks with selected messages. Append read errors to ``error_rows``."""
        origin = {name: span[name] for name in ("dataset", *self.keep)}
        origin["bag_path"] = span["file_path"]
        with open_file(span) as source:
            try:
                connections, chunks = read_index(source)
            except UnreadableBagError as error:
                if not span.get("span_start"):
                    error_rows.append(origin | {"problem": str(error)})
                return

            layout_ids = {
                conn_id: self._layouts.setdefault(connection, len(self._layouts))
                for conn_id, connection in connections.items()
                if not self.topics or connection.topic in self.topics
            }
            conn_ids = np.array(sorted(connections))
            layout_lookup = np.array(
                [layout_ids.get(conn_id, -1) for conn_id in conn_ids.tolist()]
            )
            next_seq = 0
            for chunk in chunks:
                first_seq, next_seq = next_seq, next_seq + chunk.counts.total()
                seqs = _seqs_in_span(span, chunk, first_seq, next_seq)
                # Read chunks that the index reports as empty, since the index may be wrong.
                if seqs is None or (
                    chunk.counts and layout_ids.keys().isdisjoint(chunk.counts)
                ):
                    continue
                try:
                    data, messages, *_ = read_chunk(source, chunk)
                except UnreadableBagError as error:
                    error_rows.append(
                        origin | {"seq": first_seq, "problem": str(error)}
                    )
                    continue
                seqs = np.array(seqs, np.int64)
                messages = np.column_stack([messages[seqs - first_seq], seqs])
                messages[:, 0] = layout_lookup[conn_ids.searchsorted(messages[:, 0])]
                if len(messages):
                    yield _FetchedMessages(origin, data, messages[messages[:, 0] >= 0])

    def _decode_chunks(self, chunks: list[_FetchedMessages]) -> pa.RecordBatch:
        buffer = b"".join([*(chunk.data for chunk in chunks), PADDING])
        chunk_ids = np.repeat(
            np.arange(len(chunks)), [len(chunk.messages) for chunk in chunks]
        )
        offsets = np.cumsum([0, *(len(chunk.data) for chunk in chunks)])[chunk_ids]
        layout_ids, received_ns, starts, ends, seqs = np.concatenate(
            [c.messages for c in chunks]
        ).T
        origins = {
            name: pa.array(
                [chunk.origin[name] for chunk in chunks], self.schema.field(name).type
            )
            for name in chunks[0].origin
        }
        batches, connections = [], list(self._layouts)
        for layout_id in np.unique(layout_ids):
            rows, connection = (
                np.flatnonzero(layout_ids == layout_id),
                connections[layout_id],
            )
            metadata = {
                name: column.take(chunk_ids[rows]) for name, column in origins.items()
            } | {
                "seq": pa.array(seqs[rows]),
                "topic": pa.repeat(connection.topic, len(rows)),
                "received_at": pa.array(
                    received_ns[rows] // 1000, pa.timestamp("us", "UTC")
                ),
            }
            bodies = MessageBuffer(
                buffer, offsets[rows] + starts[rows], offsets[rows] + ends[rows]
            )
            batches += self._decode_bodies(bodies, connection, metadata)
        return pa.concat_batches(batches)

    def _decode_bodies(
        self,
        bodies: MessageBuffer,
        connection: Connection,
        metadata: dict[str, pa.Array],
    ) -> Iterator[pa.RecordBatch]:
        kind = KIND_BY_TOPIC.get(connection.topic)
        has_payload = kind in self.schema.names and (self.images or kind != "camera")
        payload_fields = list(self.schema.field(kind).type) if has_payload else []
        target_type = pa.struct([_HEADER, *payload_fields])
        read = _cached_message_reader(
            connection.message_type, connection.definition, target_type
        )
        header, *values = read(bodies).flatten()
        stamps, frame_ids = header.flatten()
        columns = metadata | {"stamp_ns": stamps.fill_null(0), "frame_id": frame_ids}
        if has_payload:
            columns[kind] = pa.StructArray.from_arrays(values, fields=payload_fields)
        yield self._batch(columns, bodies.fits)

        error_masks = {
            "message does not fit its definition": ~bodies.fits,
            "integer does not fit 32 bits": bodies.fits & bodies.overflows,
        }
        for error, mask in error_masks.items():
            if mask.any():
                yield self._batch(
                    metadata | {"problem": pa.repeat(error, len(mask))}, mask
                )

    def _batch(self, columns: dict[str, pa.Array], mask: np.ndarray) -> pa.RecordBatch:
        arrays = [
            columns[f.name] if f.name in columns else pa.nulls(len(mask), f.type)
            for f in self.schema
        ]
        batch = pa.RecordBatch.from_arrays(arrays, schema=self.schema)
        return batch if mask.all() else batch.filter(mask)


def _seqs_in_span(
    span: dict, chunk: Chunk, first_seq: int, next_seq: int
) -> Sequence[int] | None:
    """Return the sequence numbers a span selects from a chunk, or None if it excludes the chunk."""
    if (seqs := span.get("seqs")) is not None:
        return seqs[bisect_left(seqs, first_seq) : bisect_left(seqs, next_seq)] or None
    offset = min(chunk.position, span["size_bytes"]) - span["span_start"]
    return range(first_seq, next_seq) if 0 <= offset < span["span_bytes"] else None
