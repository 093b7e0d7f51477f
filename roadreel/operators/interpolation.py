"""Linear interpolation of sensor values over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadreel.operators.alignment import (
    LABELS,
    drive_events,
    drive_timeline,
    event_timeline,
    select_frame_events,
)
from roadreel.operators.timeline import Timeline, following, previous
from roadreel.schemas import TIE_BREAK_COLUMNS

LABEL_COLUMNS = tuple(field for fields in LABELS.values() for field in fields)

# Non-label sensor fields that can be interpolated.
VEHICLE_STATE = {
    "imu": ("ax", "ay", "az"),
    "throttle": ("throttle_input",),
    "brake": ("brake_input",),
}


def _with_known_neighbours(
    timeline: Timeline, value_exprs: Mapping[str, str], time_col: str
) -> Timeline:
    """Add the previous and next (time, value) points for each expression, skipping null and NaN."""
    neighbours = {}
    for name, expr in value_exprs.items():
        point = f"IF(isnull({expr}) OR isnan({expr}), NULL, struct({time_col} AS t, {expr} AS v))"
        neighbours |= {
            f"_{name}_before": previous(point),
            f"_{name}_after": following(point),
        }
    return timeline.scan(**neighbours)


def _interpolation_sql(name: str, time_col: str) -> str:
    """Build interpolation SQL that is null before the first sample and holds the last one."""
    before = f"_{name}_before"
    after = f"_{name}_after"
    fraction = f"({time_col} - {before}.t) / ({after}.t - {before}.t)"
    return f"""CASE WHEN {after} IS NULL THEN {before}.v
                    WHEN {after}.t = {time_col} THEN {after}.v
                    ELSE {before}.v + ({after}.v - {before}.v) * ({fraction}) END"""


def fill_gaps(
    df: DataFrame,
    columns: Sequence[str],
    time_col: str = "stamp_ns",
    partition_cols: Sequence[str] = ("dataset",),
    at_most: int | None = None,
) -> DataFrame:
    """Interpolate null and NaN values in ``columns``, given one row per group and timestamp.

    See ``Timeline.of`` for ``at_most``.
    """
    timeline = Timeline.of(df, partition_cols, [time_col], at_most)
    with_neighbours = _with_known_neighbours(
        timeline, {name: name for name in columns}, time_col
    )
    fill_exprs = {
        name: f"coalesce(nanvl({name}, NULL), {_interpolation_sql(name, time_col)})"
        for name in columns
    }
    return with_neighbours.derive(**fill_exprs).rows.select(df.columns)


def with_interpolated_values(
    events: Timeline, fields: Mapping[str, Sequence[str]] = LABELS
) -> Timeline:
    """Add an interpolated column per sensor field, defaulting to 0.0 before its first value.

    Each sensor's samples are deduplicated by timestamp, keeping only the last in the timeline.
    """
    next_timestamps = {
        f"_next_{kind}": following(f"{kind}.stamp_ns") for kind in fields
    }
    is_duplicate = " OR ".join(f"{kind}.stamp_ns = _next_{kind}" for kind in fields)
    deduplicated = events.scan(**next_timestamps).where(f"({is_duplicate}) IS NOT TRUE")

    value_exprs = {
        field: f"{kind}.{field}" for kind in fields for field in fields[kind]
    }
    fill_exprs = {
        field: f"coalesce({_interpolation_sql(field, 'stamp_ns')}, 0D)"
        for field in value_exprs
    }
    interpolated = _with_known_neighbours(deduplicated, value_exprs, "stamp_ns").derive(
        **fill_exprs
    )
    return interpolated.with_rows(
        interpolated.rows.select(*events.rows.columns, *fill_exprs)
    )


def interpolate_frames(
    messages: DataFrame, keep: Sequence[str] = ("frame_id",), is_stored: bool = False
) -> DataFrame:
    """Interpolate steering angle, torque, speed and position at each frame's timestamp.

    See ``Timeline.of`` for ``is_stored``.
    """
    events = event_timeline(drive_events(messages, LABELS, keep), is_stored)
    return select_frame_events(with_interpolated_values(events))


def interpolate_vehicle_state(messages: DataFrame) -> DataFrame:
    """Interpolate acceleration and pedal inputs at each frame, and forward-fill the gear."""
    events = drive_timeline(messages, [*VEHICLE_STATE, "gear"]).scan(
        gear_before=previous("gear")
    )
    interpolated = with_interpolated_values(events, VEHICLE_STATE)
    return select_frame_events(interpolated.derive(gear_state="gear_before.gear_state"))


def merge_timelines(messages: DataFrame) -> DataFrame:
    """Merge camera, steering and GPS events into one row per drive and timestamp."""
    tie_break = f"struct({', '.join(TIE_BREAK_COLUMNS)})"
    count_exprs = {f"{kind}_samples": f"count({kind})" for kind in LABELS}
    last_sample_exprs = {
        kind: f"max_by({kind}, IF({kind} IS NULL, NULL, {tie_break}))"
        for kind in LABELS
    }
    agg_exprs = {
        "frames": "count_if(NOT is_sample)",
        **count_exprs,
        **last_sample_exprs,
    }
    label_cols = [f"{kind}.{field}" for kind in LABELS for field in LABELS[kind]]
    return (
        drive_events(messages, LABELS)
        .groupBy("dataset", "stamp_ns")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
        .select("dataset", "stamp_ns", "frames", *count_exprs, *label_cols)
    )


def fill_timeline(messages: DataFrame) -> DataFrame:
    """Return the merged timeline with missing steering and GPS values interpolated."""
    merged = merge_timelines(messages).select("dataset", "stamp_ns", *LABEL_COLUMNS)
    return fill_gaps(merged, LABEL_COLUMNS, at_most=messages.count())
