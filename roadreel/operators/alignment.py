"""Align rows by timestamp. Each join is implemented as a union, a sort and a window lookup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from roadreel.functions.names import matches_topics
from roadreel.functions.samples import padded_pair
from roadreel.operators.sensors import IDENTITY, filter_topics, sensor_columns
from roadreel.operators.timeline import (
    WindowMeasure,
    Timeline,
    count_before,
    following,
    previous,
)
from roadreel.schemas import TIE_BREAK_COLUMNS
from roadreel.topics import get_topics

# Frames sort before samples with the same timestamp, so a backward lookup from a frame finds
# samples strictly before it, and a forward lookup finds samples at or after it.
EVENT_ORDER = ("stamp_ns", "is_sample", *TIE_BREAK_COLUMNS)

# Fields used as frame labels, by sensor kind.
LABELS = {"steering": ("angle", "torque", "speed"), "gps": ("lat", "long", "alt")}

_PAIR_COLUMN_PREFIXES = {"steering": "steer", "gps": "gps"}
_DIRECTIONS = {"backward": previous, "forward": following}


def asof_join(
    df: DataFrame,
    samples: Mapping[str, DataFrame],
    direction: str = "backward",
    on: str = "stamp_ns",
    by: Sequence[str] = ("dataset",),
    ties: Sequence[str] = TIE_BREAK_COLUMNS,
    keep_ties: bool = True,
) -> DataFrame:
    """Join each row to the nearest sample of each named table, as a struct (null if unmatched).

    ``backward`` finds the latest sample strictly before the row, ``forward`` the earliest at or
    after it. The ``ties`` columns break ties between samples with equal timestamps. If they are
    not needed in the struct, disabling ``keep_ties`` makes the sorted rows much narrower.
    """
    if direction not in _DIRECTIONS:
        raise ValueError(
            f"direction must be 'backward' or 'forward', not {direction!r}"
        )
    excluded_cols = by if keep_ties else [*by, *ties]
    union_df = df.withColumn("_is_sample", lit(False))
    for name, sample_df in samples.items():
        struct_expr = f"struct(* EXCEPT ({', '.join(excluded_cols)})) AS {name}"
        struct_df = sample_df.selectExpr(
            *by, on, *ties, "true AS _is_sample", struct_expr
        )
        union_df = union_df.unionByName(struct_df, allowMissingColumns=True)
    timeline = Timeline.of(union_df, by, [on, "_is_sample", *ties])
    matched = timeline.scan(**{name: _DIRECTIONS[direction](name) for name in samples})
    return matched.rows.where("NOT _is_sample").select(*df.columns, *samples)


def sample_struct(kind: str) -> Column:
    """Build a struct of a message's timestamp and flattened values, or null for other kinds."""
    sample = expr(f"struct(stamp_ns, {', '.join(sensor_columns(kind))})")
    return when(matches_topics(get_topics(kind)), sample)


def drive_events(
    messages: DataFrame, kinds: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select frames and samples of the given sensor kinds as narrow rows, in a single pass.

    Each kind gets a struct column that is non-null only for that kind's samples. ``keep`` lists
    additional columns to pass through.
    """
    kinds = tuple(kinds)
    sample_cols = [sample_struct(kind).alias(kind) for kind in kinds]
    is_sample = matches_topics(get_topics(*kinds)).alias("is_sample")
    filtered_df = filter_topics(messages, get_topics("camera", *kinds))
    return filtered_df.select(*IDENTITY, is_sample, *keep, *sample_cols)


def event_timeline(events: DataFrame, is_stored: bool = False) -> Timeline:
    """Build a per-drive timeline from ``drive_events``. See ``Timeline.of`` for ``is_stored``."""
    return Timeline.of(events, ["dataset"], EVENT_ORDER, is_stored=is_stored)


def drive_timeline(
    messages: DataFrame, kinds: Iterable[str], keep: Sequence[str] = ()
) -> Timeline:
    """Build a per-drive timeline of frames and samples of the given sensor kinds."""
    return event_timeline(drive_events(messages, kinds, keep))


def select_frame_events(events: Timeline) -> DataFrame:
    """Return the frame rows of a drive timeline."""
    return events.where("NOT is_sample").table()


def neighbours(kinds: Iterable[str] = tuple(LABELS)) -> dict[str, WindowMeasure]:
    """Build ``<kind>_before`` and ``<kind>_after`` measures for the previous and next samples."""
    measures = {}
    for kind in kinds:
        measures[f"{kind}_before"] = previous(kind)
        measures[f"{kind}_after"] = following(kind)
    return measures


def bracket_frames(messages: DataFrame) -> DataFrame:
    """Return each frame with its previous and next steering and GPS samples."""
    return select_frame_events(drive_timeline(messages, LABELS).scan(**neighbours()))


def bracket_pairs(kind: str) -> dict[str, Column]:
    """Return a bracketed frame's sample timestamps and labels as ``[before, after]`` arrays."""
    fields = {"timestamp": "stamp_ns", **{field: field for field in LABELS[kind]}}
    return {
        f"{_PAIR_COLUMN_PREFIXES[kind]}_{name}": padded_pair(
            f"{kind}_before", f"{kind}_after", field
        )
        for name, field in fields.items()
    }


def order_by_event_time(messages: DataFrame) -> DataFrame:
    """Add each message's 1-based ``position`` within its drive, ordered by header timestamp."""
    timeline = Timeline.of(messages, ["dataset"], ["stamp_ns", *TIE_BREAK_COLUMNS])
    return (
        timeline.scan(position=count_before()).derive(position="position + 1").table()
    )
