"""Queries that profile the recordings and their labels."""

from pyspark.sql import DataFrame, SparkSession

from roadreel.operators import baselines, quality, sensors, statistics
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql
from roadreel.topics import SENSOR_FIELDS


def message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each drive's messages by sensor kind, along with the total a dump would process."""
    return sensors.message_counts(corpus.messages(spark, folder))


MESSAGE_COUNTS_SQL = f"""
SELECT dataset, count(*) FILTER ({sql.is_kind("camera")}) AS images,
       {", ".join(f"count(*) FILTER ({sql.is_kind(kind)}) AS {kind}" for kind in SENSOR_FIELDS)},
       count(*) FILTER ({sql.is_kind("camera", *SENSOR_FIELDS)}) AS routed,
       count(*) FILTER ({sql.is_kind("wheel_speed")}) AS wheel_speed,
       count(*) - routed - wheel_speed AS other_topics
FROM messages GROUP BY dataset"""


def missing_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize padded or stale labels per drive for frames that pass the motion gate."""
    return quality.missing_neighbours(corpus.messages(spark, folder))


MISSING_NEIGHBOURS_SQL = f"""
WITH {sql.sensors()}, {sql.GATED}
SELECT f.dataset, count(*) AS kept_frames, count(*) - count(s1.stamp_ns) AS no_next_steering,
       count(*) - count(g0.stamp_ns) AS no_prev_gps, count(*) - count(g1.stamp_ns) AS no_next_gps,
       count(*) - count(coalesce(g0.stamp_ns, g1.stamp_ns)) AS no_gps,
       max(f.stamp_ns - s0.stamp_ns) AS max_steering_age_ns,
       max(f.stamp_ns - g0.stamp_ns) AS max_gps_age_ns
FROM gated f {sql.BRACKET_JOINS} WHERE kept GROUP BY f.dataset"""


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the export's steering labels with the dump's interpolated labels, per drive."""
    return quality.label_agreement(corpus.messages(spark, folder))


LABEL_AGREEMENT_SQL = f"""
WITH {sql.sensors()}, {sql.estimated("frames", {"steering": ["angle"]})},
differences AS (
    SELECT f.dataset,
           CASE WHEN isfinite(f.angle) AND isfinite(s.angle) THEN abs(f.angle - s.angle) END AS d
    FROM estimated f {sql.asof_join_before("steering", "s")})
SELECT dataset, count(*) AS frames, count(d) AS compared, avg(d) AS mean_difference,
       sqrt(avg(d * d)) AS rms_difference, max(d) AS max_difference
FROM differences GROUP BY dataset"""


def sampling_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Profile sampling intervals per drive and topic, and count the dropouts that interpolation fills."""
    return quality.sampling_intervals(corpus.messages(spark, folder))


SAMPLING_INTERVALS_SQL = """
WITH channels AS (
    SELECT dataset, topic, count(*) AS messages, count(*) FILTER (stamp_ns = 0) AS unset_stamps,
           coalesce(list_sort(list(DISTINCT stamp_ns) FILTER (stamp_ns != 0)), []) AS t
    FROM messages GROUP BY ALL),
gaps AS (SELECT *, list_sort([t[i + 1] - t[i] FOR i IN range(1, len(t))]) AS g FROM channels),
medians AS (SELECT *, g[(len(g) + 1) // 2] AS median_ns FROM gaps)
SELECT dataset, topic, messages, unset_stamps, len(g) AS intervals, median_ns, g[-1] AS max_ns,
       len([x FOR x IN g IF x > 5 * median_ns::HUGEINT]) AS dropouts
FROM medians"""


def disorder_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile late-arriving messages to check whether the reorder buffer is long enough."""
    return quality.disorder_profile(corpus.messages(spark, folder))


DISORDER_PROFILE_SQL = f"""
WITH delays AS (
    SELECT dataset, topic, greatest(0, max(stamp_ns) FILTER ({sql.is_kind("camera")}) OVER (
        PARTITION BY dataset ORDER BY received_at, bag_path, seq) - stamp_ns) AS delay
    FROM messages WHERE stamp_ns != 0)
SELECT dataset, topic, count(*) AS messages, count(*) FILTER (delay > 0) AS behind,
       count(*) FILTER (delay > 240000000000) AS beyond_buffer, max(delay) AS max_delay_ns
FROM delays GROUP BY ALL"""


def stamp_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate timestamps per sensor, which cause file name collisions or alignment ties."""
    return quality.find_stamp_collisions(corpus.messages(spark, folder))


STAMP_COLLISIONS_SQL = f"""
SELECT dataset,
       CASE {" ".join(f"WHEN {sql.is_kind(kind)} THEN '{kind}'" for kind in SENSOR_FIELDS)}
            ELSE {sql.CAMERA_SIDE} END AS source,
       stamp_ns, count(*) AS messages, count(DISTINCT bag_path) AS files,
       count(DISTINCT topic) AS topics,
       last(bag_path ORDER BY topic, bag_path, seq) AS last_path,
       last(seq ORDER BY topic, bag_path, seq) AS last_seq
FROM messages WHERE {sql.is_kind("camera", *SENSOR_FIELDS)} GROUP BY ALL HAVING count(*) > 1"""


def label_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of steering angle, torque and speed, per drive and overall."""
    return statistics.label_quantiles(
        corpus.messages(spark, folder), (1, 5, 25, 50, 75, 95, 99)
    )


def bracket_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the lag between frames and their adjacent samples."""
    return statistics.bracket_lag_quantiles(
        corpus.messages(spark, folder), (50, 90, 99)
    )


def steering_from_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict steering angles from center images with a baseline model to check label alignment."""
    predictions = baselines.fit_steering_baseline(
        corpus.messages(spark, folder)
    ).predictions
    return predictions.select(
        "bag_path", "seq", "dataset", "held_out", "label", "prediction"
    )


def acceleration_from_pedals(spark: SparkSession, folder: str) -> DataFrame:
    """Predict acceleration from pedals and speed with a baseline whose residuals reveal sensor faults."""
    predictions = baselines.fit_acceleration_baseline(
        corpus.messages(spark, folder)
    ).predictions
    feature_columns = ("throttle_input", "brake_input", "speed")
    return predictions.select(
        "bag_path",
        "seq",
        "dataset",
        "held_out",
        *feature_columns,
        "label",
        "prediction",
    )
