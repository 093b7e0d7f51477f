"""Split messages into camera frames and per-sensor samples."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from roadreel.functions.names import matches_topics, sensor_kind
from roadreel.schemas import TIE_BREAK_COLUMNS
from roadreel.topics import CAMERA_TOPICS, SENSOR_FIELDS, get_topics

# Columns that identify a message by its source and timestamp.
IDENTITY = ("dataset", "stamp_ns", *TIE_BREAK_COLUMNS)


def filter_topics(messages: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Filter messages to the given topics. An empty list keeps all messages."""
    return messages.where(matches_topics(topics))


def classify_topics(messages: DataFrame) -> DataFrame:
    """Add each message's sensor ``kind``."""
    return messages.withColumn("kind", sensor_kind())


def select_cameras(messages: DataFrame, center_only: bool) -> DataFrame:
    """Drop the left and right camera frames if ``center_only`` is set."""
    side_topics = CAMERA_TOPICS["left"] + CAMERA_TOPICS["right"]
    return messages.where(~matches_topics(side_topics)) if center_only else messages


def shift_clocks(
    messages: DataFrame, steering_ns: int = 0, gps_ns: int = 0
) -> DataFrame:
    """Add known clock offsets to sample timestamps. Gear reports use the steering clock."""
    if not steering_ns and not gps_ns:
        return messages
    offset = (
        when(matches_topics(get_topics("steering", "gear")), steering_ns)
        .when(matches_topics(get_topics("gps")), gps_ns)
        .otherwise(0)
    )
    return messages.withColumn("stamp_ns", col("stamp_ns") + offset)


def select_camera_frames(messages: DataFrame) -> DataFrame:
    """Return all camera messages with their ``frame_id`` and ``camera`` payload."""
    return filter_topics(messages, get_topics("camera")).select(
        *IDENTITY, "frame_id", "camera"
    )


def sensor_columns(kind: str) -> list[str]:
    """Return SQL expressions that flatten a sensor's payload."""
    return [
        f"{kind}.{field} AS {column}" for column, field in SENSOR_FIELDS[kind].items()
    ]


def sensor_table(messages: DataFrame, kind: str, keep: Iterable[str] = ()) -> DataFrame:
    """Flatten the ``steering``, ``gps``, ``imu``, ``gear``, ``throttle`` or ``brake`` samples."""
    samples = filter_topics(messages, get_topics(kind))
    return samples.selectExpr(*IDENTITY, *keep, *sensor_columns(kind))


def message_counts(messages: DataFrame) -> DataFrame:
    """Count each dataset's messages by kind, plus the total that a dump routes to tables."""
    routed_kinds = {"images": "camera", **{kind: kind for kind in SENSOR_FIELDS}}
    unrouted_kinds = {"wheel_speed": "wheel_speed", "other_topics": "other"}
    count_exprs = [
        expr(f"count_if(kind = '{kind}') AS {name}")
        for name, kind in (routed_kinds | unrouted_kinds).items()
    ]
    return (
        classify_topics(messages)
        .groupBy("dataset")
        .agg(*count_exprs)
        .selectExpr(
            "dataset",
            *routed_kinds,
            f"{' + '.join(routed_kinds)} AS routed",
            *unrouted_kinds,
        )
    )
