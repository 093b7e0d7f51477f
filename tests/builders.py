"""Builders for synthetic messages, images, bags and shards that avoid the library's writers."""

import bz2
import hashlib
import struct
import zlib
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa

from roadreel import schemas

SECOND = 1_000_000_000

# Large enough that casting to double would lose nanosecond precision.
EPOCH_NS = 1_479_424_215_880_976_321
RECORDED = datetime(2016, 11, 17, tzinfo=UTC)

LEFT = "/left_camera/image_color"
CENTER = "/center_camera/image_color"
RIGHT = "/right_camera/image_color"
STEERING = "/vehicle/steering_report"
GEAR = "/vehicle/gear_report"
NEW_GPS = "/fix"
OLD_GPS = "/vehicle/gps/fix"

# (x offset, y offset, x stride, y stride) for each pass of an interlaced PNG.
_ADAM7 = [
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
]


def raw_image(pixels: np.ndarray, encoding: str = "bgr8", padding: int = 0) -> dict:
    height, width = pixels.shape[:2]
    rows = np.pad(pixels.astype(np.uint8).reshape(height, -1), ((0, 0), (0, padding)))
    size = {"width": width, "height": height, "step": rows.shape[1]}
    return {**size, "encoding": encoding, "data": rows.tobytes()}


def compressed_image(
    data: bytes | None, label: str = "bgr8; jpeg compressed bgr8"
) -> dict:
    return {"format": label, "data": data}


def frame(stamp: int, topic: str = CENTER, camera: dict | None = None, **more) -> dict:
    camera = camera or raw_image(np.full((2, 4, 3), stamp % 251))
    frame_id = topic.split("/")[1]
    return {
        "topic": topic,
        "stamp_ns": stamp,
        "frame_id": frame_id,
        "camera": camera,
        **more,
    }


def steering(
    stamp: int, angle: float | None = 0.0, speed: float | None = 5.0, **more
) -> dict:
    payload = {
        "steering_wheel_angle": angle,
        "steering_wheel_torque": 0.5,
        "speed": speed,
    }
    return {"topic": STEERING, "stamp_ns": stamp, "steering": payload, **more}


def gear(stamp: int, state: int | None, **more) -> dict:
    payload = {"state": {"gear": state}, "cmd": {"gear": 0}}
    return {"topic": GEAR, "stamp_ns": stamp, "gear": payload, **more}


def gps(
    stamp: int, lat: float = 37.5, long: float = -122.25, topic: str = NEW_GPS, **more
) -> dict:
    position = {"latitude": lat, "longitude": long, "altitude": 10.0}
    payload = {"status": {"status": 0, "service": 1}, **position}
    return {"topic": topic, "stamp_ns": stamp, "gps": payload, **more}


def number_messages(messages: list[dict]) -> list[dict]:
    """Fill in default columns, assigning ``seq`` and ``received_at`` in list order."""
    return [
        {
            "dataset": "drive",
            "bag_path": f"{message.get('dataset', 'drive')}/a.bag",
            "seq": seq,
            "received_at": RECORDED + timedelta(milliseconds=seq),
            "frame_id": "",
            **message,
        }
        for seq, message in enumerate(messages)
    ]


def message_table(spark, messages: list[dict]):
    return spark.createDataFrame(number_messages(messages), schemas.MESSAGES)


def forward_drive(num_frames: int, start_ns: int = EPOCH_NS, **more) -> list[dict]:
    """Build a drive that warms up the motion filter, then adds frames round-robin by camera."""
    step_ns = SECOND // 10
    messages = [
        steering(start_ns + n * step_ns, angle=n / 8, **more)
        for n in range(12 + num_frames)
    ]
    messages += [
        gps(start_ns + n * 5 * step_ns, lat=37 + n / 64, **more) for n in range(4)
    ]
    messages += [
        frame(start_ns + (11 + n) * step_ns + 7, (LEFT, CENTER, RIGHT)[n % 3], **more)
        for n in range(num_frames)
    ]
    return sorted(messages, key=lambda message: message["stamp_ns"])


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def png(
    samples: np.ndarray, colour_type: int = 2, palette: bytes = b"", interlaced=False
) -> bytes:
    """Encode an unfiltered PNG. The array's dtype determines the bit depth (8 or 16)."""

    def encode_chunk(chunk_type: bytes, content: bytes) -> bytes:
        body = chunk_type + content
        return (
            struct.pack(">I", len(content)) + body + struct.pack(">I", zlib.crc32(body))
        )

    height, width = samples.shape[:2]
    header = struct.pack(
        ">IIBBBB", width, height, 8 * samples.itemsize, colour_type, 0, 0
    )
    passes = _ADAM7 if interlaced else [(0, 0, 1, 1)]
    scanlines = (
        row for x, y, dx, dy in passes for row in samples[y::dy, x::dx] if row.size
    )
    rows = b"".join(
        b"\0" + row.astype(f">u{samples.itemsize}").tobytes() for row in scanlines
    )
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_chunk(b"IHDR", header + bytes([interlaced])),
            encode_chunk(b"PLTE", palette) if palette else b"",
            encode_chunk(b"IDAT", zlib.compress(rows)),
            encode_chunk(b"IEND", b""),
        ]
    )


def plain_jpeg(
    width: int, height: int, components: int = 3, progressive=False
) -> bytes:
    """Build a mid-grey JPEG. Each Huffman table has one code, so every block is two zero bits."""

    def encode_segment(marker: int, content: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(content) + 2) + content

    component_ids = range(1, components + 1)
    layout = b"".join(bytes([component_id, 0x11, 0]) for component_id in component_ids)
    scan = b"".join(bytes([component_id, 0]) for component_id in component_ids)
    frame_marker, last_coefficient = (0xC2, 0) if progressive else (0xC0, 63)
    num_blocks = -(-width // 8) * -(-height // 8) * components
    return b"".join(
        [
            b"\xff\xd8",
            encode_segment(0xDB, bytes([0] + [1] * 64)),
            encode_segment(
                frame_marker,
                struct.pack(">BHHB", 8, height, width, components) + layout,
            ),
            encode_segment(0xC4, bytes([0x00, 1] + [0] * 16)),
            encode_segment(0xC4, bytes([0x10, 1] + [0] * 16)),
            encode_segment(
                0xDA, bytes([components]) + scan + bytes([0, last_coefficient, 0])
            ),
            bytes(-(-num_blocks // 4)),
            b"\xff\xd9",
        ]
    )


def length_prefixed(data: bytes) -> bytes:
    return struct.pack("<I", len(data)) + data


def _encode_time(stamp_ns: int) -> bytes:
    return struct.pack("<II", *divmod(stamp_ns, SECOND))


def _encode_header_fields(**fields: bytes | int) -> bytes:
    return b"".join(
        length_prefixed(
            name.encode() + b"=" + (struct.pack("<I", v) if isinstance(v, int) else v)
        )
        for name, v in fields.items()
    )


def _bag_record(op: int, data: bytes, **fields) -> bytes:
    return length_prefixed(
        _encode_header_fields(op=bytes([op]), **fields)
    ) + length_prefixed(data)


def definition(fields: str, **nested: str) -> str:
    """Build a ROS message definition that starts with the standard header."""
    sections = {"std_msgs/Header": "uint32 seq\ntime stamp\nstring frame_id"}
    sections |= {f"test_msgs/{name}": text for name, text in nested.items()}
    return f"Header header\n{fields}\n" + "".join(
        f"\n{'=' * 80}\nMSG: {name}\n{text}\n" for name, text in sections.items()
    )


def _definition_and_payload(message: dict) -> tuple[str, bytes]:
    if "definition" in message:
        return message["definition"], message["payload"]
    if values := message.get("steering"):
        fields = "\n".join(
            f"float32 {name}  # a comment = not a constant" for name in values
        )
        return definition(fields), struct.pack("<3f", *values.values())
    if values := message.get("gear"):
        msg_def = definition("Gear state\nGear cmd", Gear="uint8 PARK=1\nuint8 gear")
        return msg_def, bytes([values["state"]["gear"], values["cmd"]["gear"]])
    if values := message.get("gps"):
        fields = "Status status\nfloat64 latitude\nfloat64 longitude\nfloat64 altitude"
        status, *position = values.values()
        payload = struct.pack("<bH3d", *status.values(), *position)
        return definition(fields, Status="int8 status\nuint16 service"), payload
    image = message["camera"]
    if image.get("format"):
        payload = length_prefixed(image["format"].encode()) + length_prefixed(
            image["data"]
        )
        return definition("string format\nuint8[] data"), payload
    size = struct.pack("<II", image["height"], image["width"])
    step = struct.pack("<I", image["step"])
    fields = "uint32 height\nuint32 width\nstring encoding\nuint32 step\nuint8[] data"
    payload = (
        size
        + length_prefixed(image["encoding"].encode())
        + step
        + length_prefixed(image["data"])
    )
    return definition(fields), payload


def bag(
    *chunks: list[dict], compression: str = "none", spoiled: int | None = None
) -> bytes:
    """Build a bag with one chunk per message list, corrupting the chunk at index ``spoiled``."""
    connections = {}
    header_size = len(_bag_header(0, 0, 0))
    body, chunk_infos = b"", b""
    for chunk_index, messages in enumerate(chunks):
        content, counts = b"", Counter()
        for message in messages:
            msg_def, payload = _definition_and_payload(message)
            if (key := (message["topic"], msg_def)) not in connections:
                connections[key] = len(connections)
                content += _connection_record(*key, connections[key])
            conn_id = connections[key]
            stamp = _encode_time(message["stamp_ns"])
            header = (
                bytes(4) + stamp + length_prefixed(message.get("frame_id", "").encode())
            )
            content += _bag_record(2, header + payload, conn=conn_id, time=stamp)
            counts[conn_id] += 1
        chunk_data = {
            "none": content,
            "bz2": bz2.compress(content),
            "lz4": pa.compress(content, "lz4", asbytes=True),
        }[compression]
        stamps = [message["stamp_ns"] for message in messages]
        chunk_infos += _bag_record(
            6,
            b"".join(struct.pack("<II", *pair) for pair in counts.items()),
            ver=1,
            chunk_pos=struct.pack("<Q", header_size + len(body)),
            start_time=_encode_time(min(stamps)),
            end_time=_encode_time(max(stamps)),
            count=len(counts),
        )
        chunk_data = (
            bytes(byte ^ 0x5A for byte in chunk_data)
            if chunk_index == spoiled
            else chunk_data
        )
        body += _bag_record(
            5, chunk_data, compression=compression.encode(), size=len(content)
        )

    index = b"".join(
        _connection_record(*key, conn_id) for key, conn_id in connections.items()
    )
    return (
        _bag_header(header_size + len(body), len(connections), len(chunks))
        + body
        + index
        + chunk_infos
    )


def _connection_record(topic: str, msg_def: str, conn_id: int) -> bytes:
    md5sum = hashlib.md5(msg_def.encode()).hexdigest().encode()
    conn_header = _encode_header_fields(
        type=b"test_msgs/Message", md5sum=md5sum, message_definition=msg_def.encode()
    )
    return _bag_record(7, conn_header, conn=conn_id, topic=topic.encode())


def without_index(content: bytes) -> bytes:
    header = _bag_header(0, 0, 0)
    return header + content[len(header) :]


def _bag_header(index_position: int, connections: int, chunks: int) -> bytes:
    position = struct.pack("<Q", index_position)
    header = _bag_record(
        3, b" " * 8, index_pos=position, conn_count=connections, chunk_count=chunks
    )
    return b"#ROSBAG V2.0\n" + header


def _crc32c_of_byte(value: int) -> int:
    for _ in range(8):
        value = value >> 1 ^ 0x82F63B78 * (value & 1)
    return value


_CRC32C_TABLE = [_crc32c_of_byte(value) for value in range(256)]


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc = _CRC32C_TABLE[(crc ^ byte) & 0xFF] ^ crc >> 8
    return crc ^ 0xFFFFFFFF


def record_checksum(data: bytes) -> bytes:
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)


def record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + record_checksum(length) + payload + record_checksum(payload)


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset:][1:]


def _encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_length_delimited_field(field_number: int, content: bytes) -> bytes:
    return bytes([field_number << 3 | 2]) + _encode_varint(len(content)) + content


def example(*features: tuple[str, list | None], packed: bool = True) -> bytes:
    """Serialize an example, inferring each feature's kind from its values; None leaves it unset."""
    entries = b""
    for name, values in features:
        if values is None:
            feature = b""
        elif isinstance(values[0], bytes):
            feature = _encode_length_delimited_field(
                1,
                b"".join(_encode_length_delimited_field(1, value) for value in values),
            )
        else:
            is_float = isinstance(values[0], float)
            items = [
                struct.pack("<f", value) if is_float else _encode_varint(value)
                for value in values
            ]
            unpacked = b"".join(
                (b"\x0d" if is_float else b"\x08") + item for item in items
            )
            feature = _encode_length_delimited_field(
                2 if is_float else 3,
                (
                    _encode_length_delimited_field(1, b"".join(items))
                    if packed
                    else unpacked
                ),
            )
        entries += _encode_length_delimited_field(
            1,
            _encode_length_delimited_field(1, name.encode())
            + _encode_length_delimited_field(2, feature),
        )
    return _encode_length_delimited_field(1, entries)


def steering_example(
    stamp: int, image: bytes | None = None, packed: bool = True
) -> bytes:
    return example(
        ("image/encoded", [image or plain_jpeg(640, 480)]),
        ("image/timestamp", [stamp]),
        ("steer/angle", [stamp % 16 / 16, -0.25]),
        ("steer/timestamp", [stamp - 1, stamp + 1]),
        packed=packed,
    )
