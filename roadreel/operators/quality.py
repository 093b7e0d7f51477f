"""Data quality reports on recording issues that alignment would otherwise hide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct, unix_micros

from roadreel.functions.clock import SECOND
from roadreel.functions.names import camera_side, matches_topics, sensor_kind
from roadreel.functions.numbers import finite_or_null
from roadreel.operators.alignment import drive_timeline, select_frame_events
from roadreel.operators.gate import DEFAULT_GATE_CONFIG, MotionGateConfig
from roadreel.operators.interpolation import with_interpolated_values
from roadreel.operators.sensors import IDENTITY, filter_topics
from roadreel.operators.timeline import (
    Timeline,
    group_max,
    group_sum,
    max_before,
    previous,
    sum_before,
)
from roadreel.operators.training import EXPORT_KINDS, label_frames
from roadreel.runtime import stage
from roadreel.schemas import MESSAGE_KEY
from roadreel.topics import SENSOR_FIELDS, get_topics

# How long a stream buffers a frame while waiting for out-of-order messages.
REORDER_BUFFER_NS = 240 * SECOND


def missing_neighbours(
    messages: DataFrame, gate_config: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Report padded label counts and maximum label age per drive, for frames passing the gate."""
    return count_padded_labels(
        label_frames(drive_timeline(messages, EXPORT_KINDS), gate_config)
    )


def count_padded_labels(labelled_frames: DataFrame) -> DataFrame:
    """Compute ``missing_neighbours`` for frames that already have samples and a ``kept`` flag."""
    return (
        labelled_frames.where("kept")
        .groupBy("dataset")
        .agg(
            expr("count(*) AS kept_frames"),
            expr("count_if(steering_after IS NULL) AS no_next_steering"),
            expr("count_if(gps_before IS NULL) AS no_prev_gps"),
            expr("count_if(gps_after IS NULL) AS no_next_gps"),
            expr("count_if(gps_before IS NULL AND gps_after IS NULL) AS no_gps"),
            expr("max(stamp_ns - steering_before.stamp_ns) AS max_steering_age_ns"),
            expr("max(stamp_ns - gps_before.stamp_ns) AS max_gps_age_ns"),
        )
    )


def label_agreement(messages: DataFrame) -> DataFrame:
    """Compare forward-filled and interpolated steering angles for each drive."""
    events = drive_timeline(messages, ["steering"]).scan(before=previous("steering"))
    difference = F.abs(finite_or_null("angle") - finite_or_null("before.angle"))
    return (
        select_frame_events(with_interpolated_values(events, {"steering": ["angle"]}))
        .withColumn("difference", difference)
        .groupBy("dataset")
        .agg(
            expr("count(*) AS frames"),
            expr("count(difference) AS compared"),
            expr("avg(difference) AS mean_difference"),
            expr("sqrt(avg(difference * difference)) AS rms_difference"),
            expr("max(difference) AS max_difference"),
        )
    )


def sampling_intervals(messages: DataFrame, dropout_factor: int = 5) -> DataFrame:
    """Compute the exact median sampling interval and the dropout count per drive and topic."""
    group_cols = ["dataset", "topic"]
    timestamps = messages.select(*group_cols, "stamp_ns", *MESSAGE_KEY)
    timeline = (
        Timeline.of(timestamps, group_cols, ["stamp_ns", *MESSAGE_KEY])
        .scan(earlier_ns=previous("nullif(stamp_ns, 0)"))
        .derive(gap_ns="nullif(nullif(stamp_ns, 0) - earlier_ns, 0)")
    )
    gap_counts = timeline.rows.groupBy(*group_cols, "gap_ns").agg(
        expr("count(*) AS messages"),
        expr("count_if(stamp_ns = 0) AS unset_stamps"),
        expr("count(gap_ns) AS intervals"),
    )
    is_median = "(all_intervals - 1) div 2 BETWEEN shorter AND shorter + intervals - 1"
    gap_distribution = (
        Timeline.of(gap_counts, group_cols, ["gap_ns"], timeline.at_most)
        .scan(shorter=sum_before("intervals"), all_intervals=group_sum("intervals"))
        .scan(median_ns=group_max(f"IF({is_median}, gap_ns, NULL)"))
    )
    is_dropout = f"gap_ns > try_multiply(median_ns, {dropout_factor})"
    return gap_distribution.rows.groupBy(*group_cols).agg(
        *[
            F.sum(name).alias(name)
            for name in ("messages", "unset_stamps", "intervals")
        ],
        expr("max(median_ns) AS median_ns"),
        expr("max(gap_ns) AS max_ns"),
        expr(f"sum(IF({is_dropout}, intervals, 0)) AS dropouts"),
    )


def disorder_profile(
    messages: DataFrame, buffer_ns: int = REORDER_BUFFER_NS
) -> DataFrame:
    """Report late messages per drive and topic, relative to the latest frame timestamp so far."""
    arrivals = messages.where("stamp_ns != 0").select(
        *IDENTITY,
        unix_micros("received_at").alias("arrival"),
        matches_topics(get_topics("camera")).alias("is_frame"),
    )
    delays = (
        Timeline.of(arrivals, ["dataset"], ["arrival", *MESSAGE_KEY])
        .scan(mark_ns=max_before("IF(is_frame, stamp_ns, NULL)"))
        .derive(delay_ns="greatest(mark_ns - stamp_ns, 0)")
    )
    return delays.rows.groupBy("dataset", "topic").agg(
        expr("count(*) AS messages"),
        expr("count_if(delay_ns > 0) AS behind"),
        expr(f"count_if(delay_ns > {buffer_ns}) AS beyond_buffer"),
        expr("max(delay_ns) AS max_delay_ns"),
    )


def find_stamp_collisions(messages: DataFrame) -> DataFrame:
    """Find duplicate timestamps per camera or sensor, and the message the tie-break selects."""
    key_cols = ["dataset", "source", "stamp_ns"]
    with_source = filter_topics(
        messages, get_topics("camera", *SENSOR_FIELDS)
    ).withColumn("source", coalesce(camera_side(), sensor_kind()))
    # Collisions are rare, so find them with a cheap count before running the expensive aggregates.
    duplicate_keys = stage(with_source.groupBy(*key_cols).count().where("count > 1"))
    # Group by a struct: grouping by the join keys would stop Spark splitting skewed partitions.
    collisions = with_source.join(duplicate_keys, key_cols, "left_semi").groupBy(
        struct(*key_cols).alias("key")
    )
    collision_stats = collisions.agg(
        expr("count(*) AS messages"),
        expr("count(DISTINCT bag_path) AS files"),
        # A source has at most two topics, so comparing min and max gives the distinct count.
        expr("IF(min(topic) = max(topic), 1L, 2L) AS topics"),
        expr("max(struct(topic, bag_path, seq)) AS winner"),
    )
    return collision_stats.selectExpr(
        "key.*",
        "* EXCEPT (key, winner)",
        "winner.bag_path AS last_path",
        "winner.seq AS last_seq",
    )
