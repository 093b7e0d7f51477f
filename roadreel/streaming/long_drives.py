"""Split a long drive's step into slices that tasks can process in parallel, like short drives.

A slice is a contiguous range of events in arrival order. It starts from the watermark of the
preceding slices and receives any of their events that it releases or consumes, which is roughly
one buffer length of rows. Each slice counts its frame positions and run length from zero;
``merge_slices`` then adds the offsets from the preceding slices.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, least, lit, when

from roadreel.functions.samples import is_forward_gear
from roadreel.operators.alignment import LABELS
from roadreel.operators.timeline import Timeline, uncut_limit
from roadreel.runtime import stage, task_count
from roadreel.schemas import MESSAGE_KEY, SAMPLES, TIE_BREAK_COLUMNS
from roadreel.storage import Folder
from roadreel.streaming import short_drives
from roadreel.workers import ship_package

SLICE_KEY = ("dataset", "slice")

_SLICE_WINDOW = "PARTITION BY dataset ORDER BY slice"
_PRECEDING_SLICES_WINDOW = (
    f"{_SLICE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

# A slice uses a fraction of a task's capacity, leaving room for this multiple of its row count.
_SLICE_HEADROOM_FACTOR = 3


class Slices(NamedTuple):
    events: DataFrame
    """Each ``slice``'s own events, plus the pending events it needs from earlier slices."""
    starts: DataFrame
    """Each slice's initial ``mark_ns`` and ``last_arrival``, and its ``is_last`` flag."""
    untaken: DataFrame
    """Samples that no slice consumes."""
    crowded: DataFrame
    """Skewed drives, where one slice has more pending events than a task should hold."""


def cut(
    drives: DataFrame,
    events: DataFrame,
    buffer_ns: int,
    flush: bool,
    work: Folder | None,
) -> Slices:
    """Split materialized ``events`` into slices. Every event must have a timestamp."""
    timeline = Timeline.of(events, ["dataset"], ["seen_at", "arrival", *MESSAGE_KEY])
    slice_id = col(timeline.slice_key[-1]) if timeline.is_cut else lit(0)
    sliced_events = timeline.derive(slice=slice_id).table()
    starts = stage(_build_slice_start_states(drives, sliced_events), work)
    frames = _with_release_slices(
        sliced_events.where("NOT is_sample"), starts, buffer_ns
    )
    released = frames if flush else frames.where("is_due")
    samples = stage(
        _get_carryover_samples(sliced_events, released, starts, buffer_ns, flush), work
    )

    carryover = frames.drop("is_due").unionByName(samples).where("target > slice")
    carryover = carryover.unionByName(
        _get_earliest_pending_samples(samples, starts)
    ).drop("slice", "seen_at")
    carryover = stage(carryover.withColumnRenamed("target", "slice"), work)
    carryover_counts = _join_slice_values(carryover.groupBy(*SLICE_KEY).count(), starts)
    capacity_expr = f"greatest({_SLICE_HEADROOM_FACTOR} * most_rows, {uncut_limit(events.sparkSession)})"
    return Slices(
        sliced_events.unionByName(carryover, allowMissingColumns=True),
        starts.select(*SLICE_KEY, "mark_ns", "last_arrival", "is_last"),
        samples.where("target IS NULL"),
        carryover_counts.where(f"count > {capacity_expr}").select("dataset").distinct(),
    )


def _build_slice_start_states(drives: DataFrame, events: DataFrame) -> DataFrame:
    slice_stats = events.groupBy(*SLICE_KEY).agg(
        F.expr("max(IF(is_sample, NULL, stamp_ns)) AS top"),
        F.expr("count(*) AS own_rows"),
    )
    prior_state = drives.selectExpr(
        "dataset", "-1 AS slice", "mark_ns AS top", "last_arrival"
    )
    starts = slice_stats.unionByName(prior_state, allowMissingColumns=True).selectExpr(
        *SLICE_KEY,
        f"max(top) OVER ({_PRECEDING_SLICES_WINDOW}) AS mark_ns",
        f"max(top) OVER ({_SLICE_WINDOW}) AS final_mark",
        f"lead(slice) OVER ({_SLICE_WINDOW}) IS NULL AS is_last",
        "max(last_arrival) OVER (PARTITION BY dataset) AS last_arrival",
        "max(own_rows) OVER (PARTITION BY dataset) AS most_rows",
    )
    return starts.where("slice >= 0")


def _join_slice_values(rows: DataFrame, slice_values: DataFrame) -> DataFrame:
    slice_values = slice_values.withColumnsRenamed(
        {"dataset": "of_dataset", "slice": "of_slice"}
    )
    join_condition = F.expr("dataset <=> of_dataset AND slice = of_slice")
    return rows.join(broadcast(slice_values), join_condition).drop(
        "of_dataset", "of_slice"
    )


def _broadcast_target_slices(starts: DataFrame, *columns: str) -> DataFrame:
    return broadcast(
        starts.selectExpr("dataset AS of_dataset", "slice AS target", *columns)
    )


def _with_release_slices(
    frames: DataFrame, starts: DataFrame, buffer_ns: int
) -> DataFrame:
    """Add ``is_due`` and ``target``: the slice where a frame is due, or its drive's last slice."""

    def is_due_at(watermark_col: str) -> str:
        return f"({watermark_col} > try_add(stamp_ns, {buffer_ns})) IS TRUE"

    is_due_or_last = f"(is_last OR {is_due_at('final_mark')})"
    frames_with_state = _join_slice_values(frames, starts)
    local_frames = frames_with_state.where(is_due_or_last).withColumn(
        "target", col("slice")
    )
    deferred_frames = frames_with_state.where(f"NOT {is_due_or_last}").select(
        frames.columns
    )
    join_condition = F.expr(
        f"dataset <=> of_dataset AND {is_due_or_last} AND NOT ({is_due_at('mark_ns')})"
    )
    deferred_frames = deferred_frames.join(
        _broadcast_target_slices(starts, "mark_ns", "final_mark", "is_last"),
        join_condition,
    )
    columns = (*frames.columns, "target", f"{is_due_at('final_mark')} AS is_due")
    return local_frames.selectExpr(*columns).union(deferred_frames.selectExpr(*columns))


def _get_carryover_samples(
    events: DataFrame, frames: DataFrame, starts: DataFrame, buffer_ns: int, flush: bool
) -> DataFrame:
    """Return samples left pending by their own slice, with the ``target`` slice that consumes them.

    The target is the first later slice to release a frame with a greater timestamp, if any.
    """
    timestamp_exprs = "stamp_ns AS top", "IF(target > slice, stamp_ns, NULL) AS sent"
    releases = frames.selectExpr("dataset", "target AS slice", *timestamp_exprs)
    slices = releases.unionByName(starts, allowMissingColumns=True).groupBy(*SLICE_KEY)
    summaries = slices.agg(*map(F.max, ("top", "sent", "mark_ns", "is_last")))
    slice_maxima, start_states = defaultdict(list), {}
    for dataset, slice_id, max_timestamp, *start_state in summaries.collect():
        start_states[dataset, slice_id] = start_state
        if max_timestamp is not None:
            slice_maxima[dataset].append((slice_id, max_timestamp))

    def route_pending_samples(key: tuple, slice_events: pa.Table) -> pa.Table:
        dataset, slice_id = (part.as_py() for part in key)
        max_pending_ns, watermark, is_last = start_states[dataset, slice_id]
        pending = short_drives.get_pending_samples(
            slice_events, watermark, max_pending_ns, buffer_ns, flush and is_last
        )
        later_slices = sorted(
            entry for entry in slice_maxima[dataset] if entry[0] > slice_id
        )
        later_ids, later_maxima = np.array(later_slices, int).reshape(-1, 2).T
        target_idx = np.maximum.accumulate(later_maxima).searchsorted(
            pending["stamp_ns"].to_numpy(), "right"
        )
        target = pa.array(
            np.append(later_ids, 0)[target_idx],
            pa.int32(),
            mask=target_idx == len(later_ids),
        )
        return pending.append_column("target", target)

    ship_package(events.sparkSession)
    by_slice = events.repartition(task_count(events.sparkSession), *SLICE_KEY).groupBy(
        *SLICE_KEY
    )
    return by_slice.applyInArrow(
        route_pending_samples, f"{events.schema.toNullable().toDDL()}, target INT"
    )


def _get_earliest_pending_samples(samples: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the earliest sample of each kind that stays pending throughout each ``target`` slice.

    Of the samples pending throughout a slice, only the earliest can be a frame's next sample.
    """

    def get_earliest_per_kind(rows: DataFrame, *group_cols: str) -> DataFrame:
        kind_flags = [isnull(kind) for kind in SAMPLES]
        sample_cols = ", ".join(samples.columns)
        sort_cols = ", ".join(("stamp_ns", *TIE_BREAK_COLUMNS))
        earliest = F.expr(
            f"min_by(struct({sample_cols}), struct({sort_cols})) AS sample"
        )
        return (
            rows.groupBy("dataset", *group_cols, *kind_flags)
            .agg(earliest)
            .select("sample.*")
        )

    candidates = get_earliest_per_kind(samples, "slice", "target").withColumnRenamed(
        "target", "taken_in"
    )
    join_condition = (
        "dataset <=> of_dataset AND target > slice AND (target < taken_in) IS NOT FALSE"
    )
    return get_earliest_per_kind(
        candidates.join(_broadcast_target_slices(starts), F.expr(join_condition)),
        "target",
    )


def merge_slices(
    drives: DataFrame,
    frames: DataFrame,
    end_states: DataFrame,
    warmup: int,
    work: Folder | None,
) -> tuple[DataFrame, DataFrame]:
    """Merge per-slice frames and ``end_states`` into each drive's frames and updated state."""
    prior_state = drives.selectExpr("* EXCEPT (latest)", "-1 AS slice", "latest.*")
    prior_state = prior_state.withColumns(
        {name: col("run_length") for name in ("steered", "geared")}
    )
    preceding_exprs = {
        f"earlier_{kind}": f"lag({kind}) IGNORE NULLS OVER ({_SLICE_WINDOW})"
        for kind in SAMPLES
    }
    for counter in ("position", "steered"):
        preceding_exprs[f"earlier_{counter}"] = (
            f"nvl(sum({counter}) OVER ({_PRECEDING_SLICES_WINDOW}), 0)"
        )
    last_reset = f"nvl(max(reset) OVER ({_PRECEDING_SLICES_WINDOW}), 0)"
    end_states = stage(
        end_states.selectExpr("* EXCEPT (latest)", "latest.*")
        .unionByName(prior_state)
        .withColumns({name: F.expr(expr) for name, expr in preceding_exprs.items()})
        .withColumn("run", _run_length_within_slice())
        .withColumn(
            "reset", F.expr("IF(run < steered, earlier_steered + steered - run, 0)")
        )
        .withColumn("earlier_run", F.expr(f"earlier_steered - {last_reset}")),
        work,
    )

    merge_exprs = {
        f"{kind}_before": f"nvl({kind}_before, earlier_{kind})" for kind in LABELS
    }
    merge_exprs["position"] = "position + earlier_position"
    merge_exprs["run_length"] = "run + IF(run < steered, 0, earlier_run)"
    frames = (
        _join_slice_values(
            frames, end_states.select(*SLICE_KEY, *preceding_exprs, "earlier_run")
        )
        .withColumn("run", _run_length_within_slice())
        .withColumns({name: F.expr(expr) for name, expr in merge_exprs.items()})
        .withColumn("kept", col("run_length") > warmup)
    )

    sample_fields = ", ".join(
        f"max_by({kind}, IF({kind} IS NULL, NULL, slice)) AS {kind}" for kind in SAMPLES
    )
    latest_fields = f"sum(position) AS position, sum(steered) - max(reset) AS run_length, {sample_fields}"
    agg_exprs = {
        "mark_ns": "max(mark_ns)",
        "waiting_frames": "max_by(waiting_frames, slice)",
        "out_of_order": "sum(out_of_order)",
        "seen_at": "max(seen_at)",
        "last_arrival": "max(last_arrival)",
        "latest": f"IF(count(position) = 0, NULL, struct({latest_fields}))",
    }
    columns = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    return frames, end_states.groupBy("dataset").agg(*columns)


def _run_length_within_slice() -> Column:
    """Correct a slice's run length, which assumes a forward gear until its first gear sample."""
    was_forward = is_forward_gear("earlier_gear.gear_state")
    return when(was_forward, col("run_length")).otherwise(least("run_length", "geared"))
