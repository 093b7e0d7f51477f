"""Distance, coverage and route analysis based on each drive's GPS fixes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    lit,
)

from roadreel.functions.clock import MILLISECOND, SECOND, utc_day
from roadreel.functions.numbers import finite_or_null, great_circle_m
from roadreel.operators.alignment import asof_join, drive_timeline
from roadreel.operators.components import connected_components
from roadreel.operators.gate import (
    DEFAULT_GATE_CONFIG,
    GATE_KINDS,
    MotionGateConfig,
    with_gate,
)
from roadreel.operators.sensors import filter_topics, sensor_table
from roadreel.operators.timeline import Timeline, following, previous
from roadreel.runtime import checkpoint
from roadreel.topics import get_topics

# A receiver without a fix reports a negative status.
_VALID_FIX_PREDICATE = (
    "{0}status >= 0 AND {0}lat BETWEEN -90 AND 90 AND {0}long BETWEEN -180 AND 180"
)

# Longer gaps between fixes are excluded from the distance because the vehicle's path is unknown.
_MAX_STEP_NS = 10 * SECOND

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with about 1% error.
_SKETCH_BITS = 14


def gps_fixes(messages: DataFrame) -> DataFrame:
    """Return the GPS samples that have a valid position."""
    return sensor_table(messages, "gps", keep=["received_at"]).where(
        _VALID_FIX_PREDICATE.format("")
    )


def _with_cell(fixes: DataFrame, cells_per_degree: int) -> DataFrame:
    grid_row, grid_col = (
        f"floor({axis} * {cells_per_degree})" for axis in ("lat", "long")
    )
    return fixes.withColumn(
        "cell", expr(f"{grid_row} * {361 * cells_per_degree} + {grid_col}")
    )


def _with_steps(events: Timeline) -> Timeline:
    """Add ``fix`` (last valid one per timestamp) and the distance and time since the prior fix."""
    return (
        events.derive(fix=f"IF({_VALID_FIX_PREDICATE.format('gps.')}, gps, NULL)")
        .scan(next_fix_ns=following("fix.stamp_ns"))
        .derive(fix="IF(next_fix_ns = stamp_ns, NULL, fix)")
        .scan(last_fix=previous("fix"))
        .derive(
            step_m=great_circle_m("last_fix", "fix"),
            step_ns="fix.stamp_ns - last_fix.stamp_ns",
        )
    )


def drive_summary(
    messages: DataFrame, gate_config: MotionGateConfig = DEFAULT_GATE_CONFIG
) -> DataFrame:
    """Return frame and fix counts, speed statistics and distance travelled for each drive."""
    events = _with_steps(
        with_gate(drive_timeline(messages, [*GATE_KINDS, "gps"]), gate_config)
    )
    summaries = events.rows.groupBy("dataset").agg(
        expr("count_if(NOT is_sample) AS frames"),
        expr("count_if(NOT is_sample AND kept) AS kept_frames"),
        avg(finite_or_null("steering.speed")).alias("mean_speed"),
        F.max(finite_or_null("steering.speed")).alias("max_speed"),
        expr("count(fix) AS fixes"),
        expr(f"sum(step_m) FILTER (WHERE step_ns <= {_MAX_STEP_NS}) AS distance_m"),
    )
    return (
        messages.select("dataset")
        .distinct()
        .join(summaries, "dataset", "left")
        .fillna(0, ["frames", "kept_frames", "fixes", "distance_m"])
    )


def gps_coverage(messages: DataFrame, cells_per_degree: int = 10_000) -> DataFrame:
    """Estimate the distinct grid cells visited per UTC day and overall (period ``all``)."""
    daily_sketches = checkpoint(
        _with_cell(gps_fixes(messages), cells_per_degree)
        .groupBy(utc_day("received_at").alias("period"), "dataset")
        .agg(
            count("*").alias("fixes"),
            hll_sketch_agg("cell", _SKETCH_BITS).alias("cells"),
        )
    )
    agg_exprs = [
        expr("coalesce(sum(fixes), 0) AS fixes"),
        expr("count(DISTINCT dataset) AS datasets"),
        expr("coalesce(hll_sketch_estimate(hll_union_agg(cells)), 0) AS cells"),
    ]
    overall = daily_sketches.agg(*agg_exprs).withColumn("period", lit("all"))
    return daily_sketches.groupBy("period").agg(*agg_exprs).unionByName(overall)


def route_groups(messages: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Group drives into connected components based on shared grid cells.

    Each drive gets an edge only to the minimum ``dataset`` of each cell it visits, so a depot
    shared by all drives produces one edge per drive rather than one per pair.
    """
    fixes = _with_cell(gps_fixes(messages), cells_per_degree)
    drive_cells = checkpoint(fixes.select("dataset", "cell").distinct())
    min_drive_per_cell = drive_cells.groupBy("cell").agg(
        F.min("dataset").alias("first_visitor")
    )
    edges = drive_cells.join(min_drive_per_cell, "cell").select(
        "dataset", "first_visitor"
    )
    components = connected_components(edges).toDF("dataset", "route_group")
    group_sizes = components.groupBy("route_group").agg(
        expr("count(*) + 1 AS group_size")
    )
    return (
        drive_cells.groupBy("dataset")
        .agg(count("*").alias("cells"))
        .join(components, "dataset", "left")
        .withColumn("route_group", coalesce("route_group", "dataset"))
        .join(group_sizes, "route_group", "left")
        .selectExpr(
            "dataset", "cells", "route_group", "coalesce(group_size, 1) AS group_size"
        )
    )


def estimate_gps_clock_offset(
    messages: DataFrame, offsets_ms: Iterable[int] = range(-2000, 2001, 250)
) -> DataFrame:
    """Compare GPS-derived speed with reported speed for each drive and candidate clock offset.

    The offset with the lowest mean absolute error (``mean_error``) is flagged as ``best``. Add it
    to the drive's GPS timestamps to correct them.
    """
    steps = _with_steps(
        drive_timeline(filter_topics(messages, get_topics("gps")), ["gps"])
    )
    gps_speeds = steps.rows.where(
        f"step_ns BETWEEN {SECOND // 2} AND {2 * SECOND}"
    ).selectExpr(
        "dataset",
        "last_fix.stamp_ns + step_ns div 2 AS middle_ns",
        "step_m / (step_ns / 1e9) AS gps_speed",
    )
    candidates = (
        checkpoint(gps_speeds)
        .withColumn("offset_ms", explode(lit(list(offsets_ms))))
        .withColumn("stamp_ns", expr(f"middle_ns + bigint(offset_ms) * {MILLISECOND}"))
    )
    reported_speeds = sensor_table(messages, "steering").drop("angle", "torque")
    window_spec = (
        "PARTITION BY dataset ORDER BY round(mean_error, 9), abs(offset_ms), offset_ms"
    )
    return (
        asof_join(candidates, {"steering": reported_speeds}, keep_ties=False)
        .withColumn("error", F.abs(col("gps_speed") - finite_or_null("steering.speed")))
        .where(f"stamp_ns - steering.stamp_ns <= {SECOND} AND error IS NOT NULL")
        .groupBy("dataset", "offset_ms")
        .agg(count("*").alias("pairs"), avg("error").alias("mean_error"))
        .selectExpr("*", f"row_number() OVER ({window_spec}) = 1 AS best")
    )
