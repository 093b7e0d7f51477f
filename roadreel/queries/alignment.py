"""Queries that align camera frames with sensor samples by timestamp."""

from pyspark.sql import DataFrame, SparkSession

from roadreel.functions.clock import MILLISECOND
from roadreel.functions.names import image_filename
from roadreel.functions.samples import count_present_samples
from roadreel.operators import alignment, interpolation
from roadreel.operators.alignment import LABELS
from roadreel.operators.interpolation import LABEL_COLUMNS, VEHICLE_STATE
from roadreel.operators.sensors import (
    IDENTITY,
    select_camera_frames,
    sensor_table,
    shift_clocks,
)
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql
from roadreel.queries.corpus import ROW_COLUMNS


def order_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each drive's messages by header timestamp, across all files and topics."""
    ordered = alignment.order_by_event_time(
        corpus.messages(spark, folder).select(*IDENTITY)
    )
    return ordered.select("bag_path", "seq", "dataset", "topic", "stamp_ns", "position")


ORDER_BY_EVENT_TIME_SQL = """
SELECT bag_path, seq, dataset, topic, stamp_ns,
       row_number() OVER (PARTITION BY dataset ORDER BY stamp_ns, topic, bag_path, seq) AS position
FROM messages"""


def gear_at_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest gear report at or before each frame, and the report's age."""
    messages = corpus.messages(spark, folder)
    samples = {"gear": sensor_table(messages, "gear")}
    return alignment.asof_join(
        select_camera_frames(messages).drop("camera"), samples
    ).selectExpr(
        *ROW_COLUMNS,
        "gear.stamp_ns AS gear_ns",
        "stamp_ns - gear.stamp_ns AS age_ns",
        "gear.gear_state",
        "gear.gear_cmd",
    )


GEAR_AT_FRAME_SQL = f"""
WITH {sql.sensors()}
SELECT {sql.ROW}, g.stamp_ns AS gear_ns, f.stamp_ns - g.stamp_ns AS age_ns, gear_state, gear_cmd
FROM frames f {sql.asof_join_before("gear", "g")}"""


def next_gps_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first GPS sample at or after each frame, and the time until that sample."""
    messages = corpus.messages(spark, folder)
    samples = {"gps": sensor_table(messages, "gps")}
    return alignment.asof_join(
        select_camera_frames(messages).drop("camera"), samples, "forward"
    ).selectExpr(
        *ROW_COLUMNS,
        "gps.stamp_ns AS gps_ns",
        "gps.topic AS gps_topic",
        "gps.stamp_ns - stamp_ns AS wait_ns",
        *[f"gps.{field}" for field in ("status", *LABELS["gps"])],
    )


NEXT_GPS_FIX_SQL = f"""
WITH {sql.sensors()}
SELECT {sql.ROW}, g.stamp_ns AS gps_ns, g.topic AS gps_topic, g.stamp_ns - f.stamp_ns AS wait_ns,
       status, lat, long, alt
FROM frames f {sql.asof_join_after("gps", "g")}"""


def bracket_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frame's previous and next steering and GPS samples, padded to pairs."""
    columns = {
        "steer_found": count_present_samples("steering_before", "steering_after"),
        **alignment.bracket_pairs("steering"),
        "gps_found": count_present_samples("gps_before", "gps_after"),
        **alignment.bracket_pairs("gps"),
    }
    frames = alignment.bracket_frames(corpus.messages(spark, folder))
    return frames.withColumns(columns).select(*ROW_COLUMNS, *columns)


BRACKET_FRAMES_SQL = f"""
WITH {sql.sensors()},
found AS (
    SELECT {sql.ROW}, [x FOR x IN [s0, s1] IF x.stamp_ns IS NOT NULL] AS s,
           [x FOR x IN [g0, g1] IF x.stamp_ns IS NOT NULL] AS g
    FROM frames f {sql.BRACKET_JOINS})
SELECT {sql.ROW}, len(s)::INT AS steer_found,
       IF(len(s) = 0, [0, 0], [s[1].stamp_ns, s[-1].stamp_ns]) AS steer_timestamp,
       IF(len(s) = 0, [0, 0], [s[1].angle, s[-1].angle]) AS steer_angle,
       IF(len(s) = 0, [0, 0], [s[1].torque, s[-1].torque]) AS steer_torque,
       IF(len(s) = 0, [0, 0], [s[1].speed, s[-1].speed]) AS steer_speed,
       len(g)::INT AS gps_found,
       IF(len(g) = 0, [0, 0], [g[1].stamp_ns, g[-1].stamp_ns]) AS gps_timestamp,
       IF(len(g) = 0, [0, 0], [g[1].lat, g[-1].lat]) AS gps_lat,
       IF(len(g) = 0, [0, 0], [g[1].long, g[-1].long]) AS gps_long,
       IF(len(g) = 0, [0, 0], [g[1].alt, g[-1].alt]) AS gps_alt
FROM found f"""


def bracket_shifted_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each frame's adjacent samples with clock offsets of +0.2 s (steering) and -0.5 s (GPS)."""
    shifted = shift_clocks(
        corpus.messages(spark, folder),
        steering_ns=200 * MILLISECOND,
        gps_ns=-500 * MILLISECOND,
    )
    sensor_kinds = [*LABELS, "gear"]
    events = alignment.drive_timeline(shifted, sensor_kinds).scan(
        **alignment.neighbours(sensor_kinds)
    )
    return alignment.select_frame_events(events).selectExpr(
        *ROW_COLUMNS,
        "steering_before.stamp_ns AS steer_prev_ns",
        "steering_after.stamp_ns AS steer_next_ns",
        "steering_before.angle AS angle_prev",
        "steering_after.angle AS angle_next",
        "gear_before.gear_state",
        "gps_before.stamp_ns AS gps_prev_ns",
        "gps_after.stamp_ns AS gps_next_ns",
    )


BRACKET_SHIFTED_CLOCKS_SQL = f"""
WITH shifted AS (
    SELECT * REPLACE (stamp_ns + CASE WHEN {sql.is_kind("steering", "gear")} THEN 200000000
                                      WHEN {sql.is_kind("gps")} THEN -500000000
                                      ELSE 0 END AS stamp_ns)
    FROM messages),
{sql.sensors("shifted")}
SELECT {sql.ROW}, s0.stamp_ns AS steer_prev_ns, s1.stamp_ns AS steer_next_ns,
       s0.angle AS angle_prev, s1.angle AS angle_next, gear_state,
       g0.stamp_ns AS gps_prev_ns, g1.stamp_ns AS gps_next_ns
FROM frames f {sql.BRACKET_JOINS} {sql.asof_join_before("gear", "r")}"""


def merge_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each drive's camera, steering and GPS timelines, leaving missing values null."""
    return interpolation.merge_timelines(corpus.messages(spark, folder))


_STAMPS_SQL = f"""stamps AS (
    SELECT dataset, stamp_ns, count(*) FILTER ({sql.is_kind("camera")}) AS frames,
           count(*) FILTER ({sql.is_kind("steering")}) AS steering_samples,
           count(*) FILTER ({sql.is_kind("gps")}) AS gps_samples
    FROM messages WHERE {sql.is_kind("camera", "steering", "gps")} GROUP BY ALL)"""

MERGE_TIMELINES_SQL = f"""
WITH {sql.sensors()}, {_STAMPS_SQL}
SELECT stamps.*, angle, torque, speed, lat, long, alt
FROM stamps LEFT JOIN last_steering USING (dataset, stamp_ns)
LEFT JOIN last_gps USING (dataset, stamp_ns)"""


def fill_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the gaps in each drive's merged timeline by linear interpolation over time."""
    return interpolation.fill_timeline(corpus.messages(spark, folder))


FILL_TIMELINE_SQL = f"""
WITH {sql.sensors()}, {_STAMPS_SQL}, {sql.estimated("stamps", LABELS, unknown="NULL")}
SELECT dataset, stamp_ns, angle, torque, speed, lat, long, alt FROM estimated"""


def interpolate_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate steering angle, torque, speed and position at each frame's timestamp."""
    frames = interpolation.interpolate_frames(corpus.messages(spark, folder))
    return frames.select(
        *ROW_COLUMNS,
        "frame_id",
        image_filename("jpg").alias("filename"),
        *LABEL_COLUMNS,
    )


INTERPOLATE_FRAMES_SQL = f"""
WITH {sql.sensors()}, {sql.estimated("frames", LABELS)}
SELECT {sql.ROW}, frame_id, {sql.CAMERA_SIDE} || '/' || stamp_ns || '.jpg' AS filename,
       angle, torque, speed, lat, long, alt
FROM estimated f"""


def interpolate_vehicle_state(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate acceleration and pedal inputs at each frame, and forward-fill the gear."""
    frames = interpolation.interpolate_vehicle_state(corpus.messages(spark, folder))
    return frames.select(
        *ROW_COLUMNS, "ax", "ay", "az", "throttle_input", "brake_input", "gear_state"
    )


INTERPOLATE_VEHICLE_STATE_SQL = f"""
WITH {sql.sensors()}, {sql.estimated("frames", VEHICLE_STATE)}
SELECT {sql.ROW}, ax, ay, az, throttle_input, brake_input, gear_state
FROM estimated f {sql.asof_join_before("gear", "g")}"""
