"""The motion gate, which keeps the frames captured while the vehicle drives forward.

A steering sample is invalid if the vehicle is too slow, or if it is not in a forward gear at the
next frame. A frame is kept once more than ``warmup`` consecutive valid samples precede it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from roadreel.functions.names import matches_topics
from roadreel.functions.samples import (
    MIN_SPEED,
    is_forward_gear,
    is_moving_forward,
    is_too_slow,
)
from roadreel.operators.alignment import drive_timeline, select_frame_events
from roadreel.operators.timeline import (
    WindowMeasure,
    Timeline,
    count_before,
    following,
    max_before,
    previous,
)
from roadreel.topics import CAMERA_TOPICS

GATE_KINDS = ("steering", "gear")


@dataclass(frozen=True)
class MotionGateConfig:
    """Thresholds for the motion gate."""

    min_speed: float = MIN_SPEED
    warmup: int = 10


DEFAULT_GATE_CONFIG = MotionGateConfig()


def _with_run_lengths(
    events: Timeline, min_speeds: Mapping[str, float], **extra_measures: WindowMeasure
) -> Timeline:
    """Add the count of consecutive valid samples before each frame, for each named minimum speed.

    The run length is the running sample count minus its value at the last reset. A slow sample
    resets the run, as does a frame in a non-forward gear with new samples since the previous frame.
    """
    with_counts = events.scan(
        _samples=count_before("steering IS NOT NULL"),
        _gear=previous("gear"),
        _has_new_samples=previous(
            "IF(steering IS NOT NULL OR NOT is_sample, is_sample, NULL)"
        ),
        **extra_measures,
    )
    is_gear_reset = expr("NOT is_sample AND _has_new_samples") & ~is_forward_gear(
        "_gear.gear_state"
    )
    resets = {
        f"_reset_{name}": when(is_gear_reset, col("_samples")).when(
            is_too_slow("steering.speed", min_speed), expr("_samples + 1")
        )
        for name, min_speed in min_speeds.items()
    }
    last_resets = {name: max_before(f"_reset_{name}") for name in min_speeds}
    run_lengths = {
        name: f"_samples - greatest({name}, _reset_{name}, 0)" for name in min_speeds
    }
    with_runs = with_counts.derive(**resets).scan(**last_resets).derive(**run_lengths)
    return with_runs.with_rows(
        with_runs.rows.select(*events.rows.columns, *extra_measures, *min_speeds)
    )


def with_gate(
    events: Timeline,
    gate: MotionGateConfig = DEFAULT_GATE_CONFIG,
    **extra_measures: WindowMeasure,
) -> Timeline:
    """Add each frame's ``run_length``, its ``kept`` flag and any extra window measures."""
    with_runs = _with_run_lengths(
        events, {"run_length": gate.min_speed}, **extra_measures
    )
    return with_runs.derive(kept=f"run_length > {gate.warmup}")


def apply_motion_gate(
    messages: DataFrame, gate: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Return every frame with its ``run_length`` and ``kept`` flag."""
    return select_frame_events(with_gate(drive_timeline(messages, GATE_KINDS), gate))


def _evaluate_samples(events: Timeline, gate: MotionGateConfig) -> Timeline:
    frame_expr = "IF(is_sample, NULL, struct(stamp_ns, topic, gear_before.gear_state))"
    is_moving = is_moving_forward("steering.speed", "frame.gear_state", gate.min_speed)
    prior_sample_count = count_before("steering IS NOT NULL")
    return (
        events.scan(gear_before=previous("gear"), earlier_samples=prior_sample_count)
        .scan(frame=following(frame_expr))
        .where("steering IS NOT NULL")
        .derive(
            speed="steering.speed",
            frame_ns="frame.stamp_ns",
            frame_topic="frame.topic",
            gear_state="frame.gear_state",
            moving_forward=when(expr("frame IS NOT NULL"), is_moving),
        )
    )


def assign_samples_to_frames(
    messages: DataFrame, gate: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Return each steering sample with its next frame, that frame's gear and ``moving_forward``."""
    return _evaluate_samples(drive_timeline(messages, GATE_KINDS), gate).table()


def gate_transitions(
    messages: DataFrame, gate: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Return the steering samples where the gate opens or closes. ``gear`` is 0 if unknown."""
    return find_timeline_transitions(drive_timeline(messages, GATE_KINDS), gate)


def find_timeline_transitions(
    events: Timeline, gate: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Compute ``gate_transitions`` from an existing drive timeline."""
    return (
        _evaluate_samples(events, gate)
        .where("frame IS NOT NULL")
        .scan(last_reset=max_before("IF(moving_forward, NULL, earlier_samples + 1)"))
        .derive(earlier_run="earlier_samples - coalesce(last_reset, 0)")
        .where(
            f"IF(moving_forward, earlier_run = {gate.warmup}, earlier_run > {gate.warmup})"
        )
        .derive(opened="moving_forward", gear="coalesce(gear_state, 0)")
        .table()
    )


def driving_segments(
    messages: DataFrame, gate: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Group consecutive kept frames into segments, numbered from 1 within each drive."""
    frames = (
        with_gate(drive_timeline(messages, GATE_KINDS), gate)
        .where("NOT is_sample")
        .scan(follows_kept=previous("kept"))
        .where("kept")
        .derive(starts="follows_kept IS NOT TRUE")
        .scan(earlier_starts=count_before("starts"))
        .derive(segment="earlier_starts + int(starts)")
    )
    return frames.rows.groupBy("dataset", "segment").agg(
        F.min("stamp_ns").alias("first_ns"),
        F.max("stamp_ns").alias("last_ns"),
        count("*").alias("frames"),
        count_if(matches_topics(CAMERA_TOPICS["center"])).alias("center_frames"),
    )


def gate_threshold_sweep(
    messages: DataFrame, min_speeds: Sequence[float], warmups: Sequence[int]
) -> DataFrame:
    """Count the frames kept per drive for each combination of thresholds, using a single sort."""
    min_speed_by_col = {f"run_{i}": min_speed for i, min_speed in enumerate(min_speeds)}
    count_exprs = [
        f"""struct(double({min_speed}) AS min_speed, {warmup} AS warmup, count(*) AS frames,
                   count_if({run_col} > {warmup}) AS kept_frames)"""
        for (run_col, min_speed), warmup in product(min_speed_by_col.items(), warmups)
    ]
    return (
        select_frame_events(
            _with_run_lengths(drive_timeline(messages, GATE_KINDS), min_speed_by_col)
        )
        .groupBy("dataset")
        .agg(expr(f"array({', '.join(count_exprs)}) AS yields"))
        .selectExpr("dataset", "inline(yields)")
    )
