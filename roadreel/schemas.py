"""Schemas of the tables passed between jobs. Schemas are never inferred from data."""

MESSAGES = """
    dataset STRING, bag_path STRING, seq BIGINT, topic STRING, stamp_ns BIGINT,
    received_at TIMESTAMP, frame_id STRING,
    camera STRUCT<format: STRING, width: INT, height: INT, encoding: STRING, step: INT,
                  data: BINARY>,
    steering STRUCT<steering_wheel_angle: DOUBLE, steering_wheel_torque: DOUBLE, speed: DOUBLE>,
    gps STRUCT<status: STRUCT<status: INT, service: INT>,
               latitude: DOUBLE, longitude: DOUBLE, altitude: DOUBLE>,
    imu STRUCT<linear_acceleration: STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE>>,
    gear STRUCT<state: STRUCT<gear: INT>, cmd: STRUCT<gear: INT>>,
    throttle STRUCT<pedal_input: DOUBLE>,
    brake STRUCT<pedal_input: DOUBLE>
"""

TOPIC_COUNTS = "ARRAY<STRUCT<topic: STRING, messages: BIGINT>>"

CATALOG = f"""
    bag_path STRING, dataset STRING, size_bytes BIGINT,
    start_ns BIGINT, end_ns BIGINT, duration_ns BIGINT, topics {TOPIC_COUNTS}
"""

# A catalog row plus the remaining metadata from the bag's index and chunk headers.
DESCRIPTIONS = """
    bag_path STRING, dataset STRING, format_version DOUBLE, size_bytes BIGINT,
    start_ns BIGINT, end_ns BIGINT, duration_ns BIGINT, messages BIGINT, indexed BOOLEAN,
    compression STRING, uncompressed_bytes BIGINT, compressed_bytes BIGINT,
    types ARRAY<STRUCT<type: STRING, md5: STRING>>,
    topics ARRAY<STRUCT<topic: STRING, type: STRING, md5: STRING, messages: BIGINT,
                        connections: INT>>
"""

SCANS = f"""
    bag_path STRING, dataset STRING, scanned_at TIMESTAMP, size_bytes BIGINT,
    start_s DOUBLE, end_s DOUBLE, duration_s DOUBLE, topics {TOPIC_COUNTS}
"""

RESCANS = f"scan_id BIGINT, removed BOOLEAN, {SCANS}"

BAG_FILES = "file_path STRING, modified_at TIMESTAMP, content BINARY"

RECORD_SHARDS = "shard_path STRING, modified_at TIMESTAMP, content BINARY"

# Struct types of the sensor samples attached to frames.
SAMPLES = {
    "steering": "STRUCT<stamp_ns: BIGINT, angle: DOUBLE, torque: DOUBLE, speed: DOUBLE>",
    "gps": """STRUCT<stamp_ns: BIGINT, status: INT, service: INT,
                     lat: DOUBLE, long: DOUBLE, alt: DOUBLE>""",
    "gear": "STRUCT<stamp_ns: BIGINT, gear_state: INT, gear_cmd: INT>",
}

NEIGHBOURS = ", ".join(
    f"{kind}_{side} {SAMPLES[kind]}"
    for kind in ("steering", "gps")
    for side in ("before", "after")
)

LABELS = (
    "angle DOUBLE, torque DOUBLE, speed DOUBLE, lat DOUBLE, long DOUBLE, alt DOUBLE"
)

INVALID_FRAMES = """
    bag_path STRING, seq BIGINT, dataset STRING, topic STRING, stamp_ns BIGINT, reason STRING
"""

MESSAGE_KEY = ("bag_path", "seq")

# Sort order for messages with equal timestamps.
TIE_BREAK_COLUMNS = ("topic", *MESSAGE_KEY)
