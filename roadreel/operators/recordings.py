"""Combine the files of each drive into one corrected set of messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from roadreel.functions.names import matches_topics, remap_values
from roadreel.operators.catalog import admitted_files, is_superseded_gps
from roadreel.operators.sensors import filter_topics, select_camera_frames
from roadreel.runtime import broadcast_if_small, checkpoint
from roadreel.topics import KNOWN_TOPICS, SWAPPED_FRAME_IDS, SWAPPED_TOPICS

# Per-file flags needed to correct an admitted file's messages.
FILE_FLAGS = ("swapped", "has_new_gps")

# Frame selection flags are collected in chunks of this size to bound array length for large files.
_MESSAGES_PER_CHUNK = 1 << 14


def recorded_topics(topics: Iterable[str]) -> set[str]:
    """Return ``topics`` plus the swapped counterparts needed to correct miswired cameras."""
    return {
        name for topic in topics for name in (topic, SWAPPED_TOPICS.get(topic, topic))
    }


def swap_cameras(messages: DataFrame, condition: str = "swapped") -> DataFrame:
    """Swap the left and center camera topics and frame IDs on rows matching ``condition``."""
    topic = when(expr(condition), remap_values("topic", SWAPPED_TOPICS))
    frame_id = when(
        expr(condition) & matches_topics(SWAPPED_TOPICS),
        remap_values("frame_id", SWAPPED_FRAME_IDS),
    )
    return messages.withColumns(
        {"topic": coalesce(topic, "topic"), "frame_id": coalesce(frame_id, "frame_id")}
    )


def correct_messages(flagged_messages: DataFrame) -> DataFrame:
    """Filter to known topics, apply the ``FILE_FLAGS`` corrections and drop the flag columns.

    Miswired cameras are corrected, and a file with both GPS topics keeps only the newer one.
    """
    known_messages = filter_topics(flagged_messages, KNOWN_TOPICS)
    return swap_cameras(known_messages.where(~is_superseded_gps())).drop(*FILE_FLAGS)


def combine_recordings(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the corrected messages of the admitted ``files``, whether split by time or topic."""
    flags = broadcast_if_small(admitted_files(files).select("bag_path", *FILE_FLAGS))
    return correct_messages(messages.join(flags, "bag_path")).select(messages.columns)


def pick_frames(messages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the frames flagged as ``wanted`` in ``verdicts``, matched on ``bag_path`` and ``seq``.

    Flags such as the motion gate's occur in runs, so only their transitions are joined to the
    image scan. This avoids shuffling images as long as the transitions are small enough to
    broadcast. A frame without a flag inherits the preceding frame's flag within its chunk.
    """
    chunk_id = expr(f"seq div {_MESSAGES_PER_CHUNK}")
    is_transition = "(each, n) -> each.wanted != nvl(get(listed, n - 1).wanted, false)"
    transitions = checkpoint(
        verdicts.groupBy(col("bag_path").alias("turns_path"), chunk_id.alias("stretch"))
        .agg(expr("sort_array(collect_list(struct(seq, wanted))) AS listed"))
        .selectExpr(
            "turns_path", "stretch", f"filter(listed, {is_transition}).seq AS turns"
        )
    )
    is_selected = expr(
        "bag_path = turns_path AND size(filter(turns, at -> at <= seq)) % 2 = 1"
    )
    is_same_chunk = chunk_id == col("stretch")
    return select_camera_frames(messages).join(
        broadcast_if_small(transitions), is_same_chunk & is_selected, "left_semi"
    )
