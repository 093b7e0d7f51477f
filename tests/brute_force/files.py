"""Sequential reference readers for ROS bags and TFRecord shards."""

import bz2
import io
import struct
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

from tests.brute_force import images
from tests.brute_force.drives import get_topic_kind
from tests.builders import SECOND, record_checksum

_SCALARS = {
    **{"bool": "B", "int8": "b", "uint8": "B", "uint16": "H", "uint32": "I"},
    **{"float32": "f", "float64": "d"},
}


def _take(stream: io.BytesIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("cut short")
    return data


def _number(data: bytes) -> int:
    return int.from_bytes(data, "little")


def _read_length_prefixed(stream: io.BytesIO) -> bytes:
    return _take(stream, _number(_take(stream, 4)))


def _parse_time_ns(data: bytes) -> int:
    return _number(data[:4]) * SECOND + _number(data[4:])


def _fields(data: bytes) -> dict[str, bytes]:
    stream, fields = io.BytesIO(data), {}
    while stream.tell() < len(data):
        name, value = _read_length_prefixed(stream).split(b"=", 1)
        fields[name.decode()] = value
    return fields


def _parse_bag_records(data: bytes, op: int) -> list[dict]:
    stream, records = io.BytesIO(data), []
    while stream.tell() < len(data):
        records.append(
            _fields(_read_length_prefixed(stream))
            | {"data": _read_length_prefixed(stream)}
        )
    return [record for record in records if record["op"][0] == op]


def _read_value(stream: io.BytesIO, field_type: str, definitions: dict[str, str]):
    if field_type == "uint8[]":
        return _read_length_prefixed(stream)
    if field_type.endswith("]"):
        element_type, fixed_length = field_type[:-1].split("[")
        length = int(fixed_length) if fixed_length else _number(_take(stream, 4))
        return [_read_value(stream, element_type, definitions) for _ in range(length)]
    if field_type in _SCALARS:
        return struct.unpack(
            _SCALARS[field_type], _take(stream, struct.calcsize(_SCALARS[field_type]))
        )[0]
    if field_type == "string":
        return _read_length_prefixed(stream).decode()
    if field_type == "time":
        return _parse_time_ns(_take(stream, 8))
    lines = (
        line.split("#")[0]
        for line in definitions[field_type.split("/")[-1]].splitlines()
    )
    members = [line.split() for line in lines if line.strip() and "=" not in line]
    return {
        name: _read_value(stream, member_type, definitions)
        for member_type, name in members
    }


def _decode_message(body: bytes, definition: str) -> dict:
    root, *nested = definition.split("MSG: ")
    definitions = {
        text.split()[0].split("/")[-1]: text.split("\n", 1)[1] for text in nested
    }
    return _read_value(io.BytesIO(body), "", definitions | {"": root})


def read_bags(files: dict[str, bytes]) -> tuple[list[dict], list[dict]]:
    """Return the catalog and messages for all bags in a file tree."""
    catalog, messages = [], []
    for path, content in files.items():
        if not path.endswith(".bag"):
            continue
        source = {"bag_path": path, "dataset": path.rpartition("/")[0] or "."}
        entry = source | dict(
            size_bytes=len(content), start_ns=None, end_ns=None, topics=None
        )
        catalog.append(entry)
        try:
            (header,) = _parse_bag_records(content.removeprefix(b"#ROSBAG V2.0\n"), 3)
        except ValueError:
            continue
        chunk_infos = _parse_bag_records(content[13:], 6)
        if not _number(header["index_pos"]) or not 0 < len(chunk_infos) == _number(
            header["chunk_count"]
        ):
            continue

        connections = {
            _number(record["conn"]): record
            for record in _parse_bag_records(content[13:], 7)
        }
        counts = Counter()
        for chunk, info in zip(_parse_bag_records(content[13:], 5), chunk_infos):
            for seq, record in enumerate(_read_chunk_messages(chunk), counts.total()):
                connection = connections[_number(record["conn"])]
                topic = connection["topic"].decode()
                definition = _fields(connection["data"])["message_definition"].decode()
                fields = _decode_message(record["data"], definition)
                stamp = fields["header"]["stamp"]
                frame_id = fields["header"]["frame_id"]
                metadata = dict(seq=seq, topic=topic, stamp_ns=stamp, frame_id=frame_id)
                messages.append(source | metadata | {get_topic_kind(topic): fields})
            for conn_id, count in struct.iter_unpack("<II", info["data"]):
                counts[connections[conn_id]["topic"].decode()] += count
        entry["start_ns"] = min(
            _parse_time_ns(info["start_time"]) for info in chunk_infos
        )
        entry["end_ns"] = max(_parse_time_ns(info["end_time"]) for info in chunk_infos)
        entry["topics"] = [
            {"topic": topic, "messages": counts[topic]} for topic in sorted(counts)
        ]
    return catalog, messages


def _read_chunk_messages(chunk: dict) -> list[dict]:
    decompressors = {
        b"none": bytes,
        b"bz2": bz2.decompress,
        b"lz4": lambda data: pa.CompressedInputStream(
            pa.BufferReader(data), "lz4"
        ).read(),
    }
    try:
        return _parse_bag_records(decompressors[chunk["compression"]](chunk["data"]), 2)
    except (OSError, ValueError):
        return []


def read_shards(files: dict[str, bytes]) -> Iterator[dict]:
    """Yield every record in path order, with its parsed features and validation result."""
    for path, content in sorted(files.items()):
        split, separator, _ = path.rpartition("/")[2].partition("-")
        if not separator or split not in ("train", "validation"):
            continue
        offset = index = 0
        while remaining := content[offset:]:
            end = 12 + _number(remaining[:8])
            status = "ok"
            if len(remaining) >= 12 and remaining[8:12] != record_checksum(
                remaining[:8]
            ):
                status = "bad_length"
            elif len(remaining) < end + 4:
                status = "cut"
            elif remaining[end : end + 4] != record_checksum(remaining[12:end]):
                status = "bad_data"
            payload = remaining[12:end] if status == "ok" else None
            location = dict(
                shard_path=path, split=split, record_index=index, byte_offset=offset
            )
            yield location | {"status": status, "payload": payload} | _validate_payload(
                payload
            )
            if status in ("cut", "bad_length"):
                break
            offset, index = offset + end + 4, index + 1


def _validate_payload(payload: bytes | None) -> dict:
    null_fields = dict.fromkeys(
        ("features", "encoded", "timestamp", "steer_angle", "steer_timestamp")
    )
    if payload is None:
        return null_fields | {"verdict": "damaged"}
    try:
        parsed = features(payload)
    except ValueError:
        return null_fields | {"verdict": "unparsed", "error": "malformed"}
    defaults = {
        "image/encoded": ("bytes", [b""]),
        "image/timestamp": ("int64", [-1]),
        "steer/angle": ("float", [0.0, 0.0]),
        "steer/timestamp": ("int64", [-1, -1]),
    }
    resolved = defaults | {
        name: parsed[name]
        for name in defaults
        if parsed.get(name, ["none"])[0] != "none"
    }
    if any(
        (resolved[n][0], len(resolved[n][1])) != (kind, len(v))
        for n, (kind, v) in defaults.items()
    ):
        return null_fields | {
            "features": parsed,
            "verdict": "unparsed",
            "error": "wrong_feature",
        }
    (encoded,), (timestamp,), angles, stamps = (
        values for _, values in resolved.values()
    )
    is_valid_image = images.check_bytes(encoded)[2:] == (640, 480)
    values = dict(
        encoded=encoded, timestamp=timestamp, steer_angle=angles, steer_timestamp=stamps
    )
    return values | dict(
        features=parsed, error=None, verdict="passed" if is_valid_image else "bad_image"
    )


def _read_varint(stream: io.BytesIO) -> int:
    (byte,) = _take(stream, 1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)


def _parse_protobuf_fields(data: bytes) -> list[tuple[int, bytes]]:
    stream, fields = io.BytesIO(data), []
    while stream.tell() < len(data):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        start = stream.tell()
        if wire_type == 0:
            _read_varint(stream)
            fields.append((field_number, data[start : stream.tell()]))
        else:
            fields.append(
                (
                    field_number,
                    _take(stream, {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)),
                )
            )
    return fields


def features(payload: bytes) -> dict[str, tuple[str, list]]:
    """Parse a serialized example into a mapping of feature name to ``(kind, values)``."""
    parsed = {}
    for _, entry in _parse_protobuf_fields(
        dict(_parse_protobuf_fields(payload)).get(1, b"")
    ):
        entry_fields = dict(_parse_protobuf_fields(entry))
        field_number, content = (
            _parse_protobuf_fields(entry_fields.get(2, b"")) or [(0, b"")]
        )[-1]
        values = [value for _, value in _parse_protobuf_fields(content)]
        packed = b"".join(values)
        if field_number == 2:
            values = [value for (value,) in struct.iter_unpack("<f", packed)]
        elif field_number == 3:
            stream = io.BytesIO(packed)
            values = [
                (_read_varint(stream) + 2**63) % 2**64 - 2**63
                for byte in packed
                if byte < 128
            ]
        parsed[entry_fields[1].decode()] = (
            ("none", "bytes", "float", "int64")[field_number],
            values,
        )
    return parsed
