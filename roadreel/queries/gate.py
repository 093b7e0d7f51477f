"""Queries for the motion gate, which selects frames captured while driving forward."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadreel.functions.names import image_filename
from roadreel.operators import gate
from roadreel.operators.alignment import LABELS, drive_timeline, select_frame_events
from roadreel.operators.interpolation import LABEL_COLUMNS, with_interpolated_values
from roadreel.operators.sensors import select_cameras
from roadreel.operators.training import EXPORT_KINDS
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql
from roadreel.queries.corpus import ROW_COLUMNS


def assign_samples_to_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Join each steering sample to the next frame and the gear used to detect forward motion."""
    samples = gate.assign_samples_to_frames(corpus.messages(spark, folder))
    return samples.select(
        *ROW_COLUMNS, "speed", "frame_ns", "frame_topic", "gear_state", "moving_forward"
    )


ASSIGN_SAMPLES_TO_FRAMES_SQL = f"""
WITH {sql.sensors()}, {sql.GATE_SAMPLES}
SELECT {sql.ROW}, speed, frame_ns, frame_topic, gear_state,
       CASE WHEN frame_ns IS NOT NULL THEN NOT coalesce(speed < 1 OR gear_state <= 2, false) END
           AS moving_forward
FROM judged f"""


def motion_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Flag frames that follow more than ten consecutive steering samples of forward motion."""
    return gate.apply_motion_gate(corpus.messages(spark, folder)).select(
        *ROW_COLUMNS, "run_length", "kept"
    )


MOTION_GATE_SQL = f"""
WITH {sql.sensors()}, {sql.GATED} SELECT {sql.ROW}, run_length, kept FROM gated f"""


def gate_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each motion gate state transition, with the speed and gear that triggered it."""
    transitions = gate.gate_transitions(corpus.messages(spark, folder))
    return transitions.select(*ROW_COLUMNS, "frame_ns", "opened", "speed", "gear")


GATE_TRANSITIONS_SQL = f"""
WITH {sql.sensors()}, {sql.GATED}
SELECT {sql.ROW}, frame_ns, run > 10 AS opened, speed, coalesce(gear_state, 0) AS gear
FROM runs f
QUALIFY opened != lag(opened, 1, false) OVER (
    PARTITION BY dataset ORDER BY stamp_ns, bag_path, seq)"""


def driving_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drive's contiguous segments of frames that pass the motion gate."""
    return gate.driving_segments(corpus.messages(spark, folder))


DRIVING_SEGMENTS_SQL = f"""
WITH {sql.sensors()}, {sql.GATED},
islands AS (
    SELECT *, sum((NOT kept)::INT) OVER (PARTITION BY dataset ORDER BY stamp_ns) AS island
    FROM gated)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY island) AS segment,
       min(stamp_ns) AS first_ns, max(stamp_ns) AS last_ns, count(*) AS frames,
       count(*) FILTER ({sql.CAMERA_SIDE} = 'center') AS center_frames
FROM islands WHERE kept GROUP BY dataset, island"""


def gate_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the frames kept per drive for a grid of minimum speeds and warm-up lengths."""
    sweep = gate.gate_threshold_sweep(
        corpus.messages(spark, folder), (1, 2, 5), (0, 10, 25)
    )
    return sweep.withColumn("min_speed", expr("int(min_speed)"))


GATE_THRESHOLD_SWEEP_SQL = f"WITH {sql.sensors()}, {sql.GATE_SAMPLES} " + " UNION ALL ".join(
    f"""FROM (
        WITH {sql.gate(min_speed)}
        SELECT dataset, {min_speed} AS min_speed, warmup, count(*) AS frames,
               count(*) FILTER (run_length > warmup) AS kept_frames
        FROM (SELECT dataset, run_length, unnest([0, 10, 25]) AS warmup FROM gated)
        GROUP BY dataset, warmup)""" for min_speed in (1, 2, 5)
)


def moving_frame_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate steering and position for the center frames that pass the motion gate."""
    messages = select_cameras(
        corpus.recordings(spark, folder).messages, center_only=True
    )
    frames = select_frame_events(
        with_interpolated_values(gate.with_gate(drive_timeline(messages, EXPORT_KINDS)))
    )
    filename = image_filename("jpg").alias("filename")
    return frames.where("kept").select(
        *ROW_COLUMNS, filename, "run_length", *LABEL_COLUMNS
    )


MOVING_FRAME_LABELS_SQL = f"""
WITH RECURSIVE {sql.FILES}, {sql.COMBINED},
centered AS (SELECT * FROM combined WHERE {sql.CAMERA_SIDE} NOT IN ('left', 'right')),
{sql.sensors("centered")}, {sql.GATED}, {sql.estimated("gated", LABELS)}
SELECT {sql.ROW}, 'center/' || stamp_ns || '.jpg' AS filename, run_length,
       angle, torque, speed, lat, long, alt
FROM estimated f WHERE kept"""
