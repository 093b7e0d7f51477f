"""Advance the reorder buffers, which release each drive's frames in event-time order.

Spark's watermark is global to the stream, so it would treat an entire older drive as late data
and drop it. Instead, each drive has its own watermark (``mark_ns``): the maximum frame timestamp
seen so far. A frame is released once it trails the watermark by more than the buffer length. A
frame already that far behind on arrival is released immediately and flagged ``late``. A released
frame consumes all pending samples with an earlier timestamp.

A short drive is shuffled once, and its consumed samples are then dropped; see ``short_drives``. A
long drive is split into slices that tasks process in the same way; see ``long_drives``.

Slicing does not work if too many pending rows become due at once, or if some have no timestamp.
Such drives fall back to a more expensive series of ``Timeline`` windows over the pending and new
rows: the watermark is a running maximum in arrival order, the release time is an as-of lookup
against the watermarks, and the motion gate is the one used by the batch jobs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from roadreel import schemas
from roadreel.functions.samples import is_forward_gear, is_too_slow
from roadreel.operators.alignment import LABELS
from roadreel.operators.gate import MotionGateConfig, with_gate
from roadreel.operators.timeline import (
    Timeline,
    count_before,
    following,
    max_before,
    previous,
    uncut_limit,
)
from roadreel.operators.training import EXPORT_KINDS
from roadreel.runtime import broadcast_if_small, stage, task_count
from roadreel.schemas import MESSAGE_KEY, TIE_BREAK_COLUMNS
from roadreel.storage import Folder
from roadreel.streaming import long_drives, short_drives
from roadreel.streaming.releases import find_first_above, find_first_covering_range
from roadreel.workers import arrow_schema, ship_package

_FRAME_FIELDS = """bag_path STRING, seq BIGINT, dataset STRING, topic STRING, stamp_ns BIGINT,
            frame_id STRING, source_file STRING"""
_SAMPLE_FIELDS = ", ".join(f"{kind} {schemas.SAMPLES[kind]}" for kind in EXPORT_KINDS)

# Schema of incoming and buffered frames and samples.
EVENTS = f"{_FRAME_FIELDS}, arrival BIGINT, is_sample BOOLEAN, {_SAMPLE_FIELDS}"
RELEASED = f"""{_FRAME_FIELDS}, position BIGINT, mark_ns BIGINT, late BOOLEAN,
               run_length BIGINT, kept BOOLEAN, {schemas.NEIGHBOURS}"""
_DRIVE_STATE_FIELDS = """dataset STRING, mark_ns BIGINT, waiting_frames BIGINT, out_of_order BIGINT,
            seen_at DOUBLE, last_arrival STRUCT<arrival BIGINT, bag_path STRING, seq BIGINT>"""
_LATEST_STATE_FIELDS = f"position BIGINT, run_length BIGINT, {_SAMPLE_FIELDS}"
# Per-drive state kept between steps. ``latest`` describes the last released frame.
DRIVES = f"{_DRIVE_STATE_FIELDS}, latest STRUCT<{_LATEST_STATE_FIELDS}>"

_STEP_OUTPUT_FIELDS = (
    f"{RELEASED}, arrival BIGINT, is_sample BOOLEAN, {_SAMPLE_FIELDS}, role STRING"
)
_DRIVE_STEP_SCHEMA = f"{_STEP_OUTPUT_FIELDS}, drive STRUCT<{DRIVES}>"
_CONSUMED_SAMPLE_FIELDS = "steered BIGINT, geared BIGINT"
_SLICE_STEP_SCHEMA = f"""{_STEP_OUTPUT_FIELDS}, slice INT, {_CONSUMED_SAMPLE_FIELDS},
                      drive STRUCT<{_DRIVE_STATE_FIELDS}, latest STRUCT<{_LATEST_STATE_FIELDS}, {_CONSUMED_SAMPLE_FIELDS}>>"""

_ARRIVAL_ORDER = ("arrival", *MESSAGE_KEY)
_ARRIVAL_KEY_EXPR = f"struct({', '.join(_ARRIVAL_ORDER)})"
_TIME_ORDER = ("stamp_ns", *TIE_BREAK_COLUMNS)
_NEXT_SAMPLE_COLUMNS = tuple(f"{kind}_next" for kind in LABELS)
_FRAME_ONLY_COLUMNS = ("frame_id", "source_file")
_NEVER = 2**63 - 1


class StepResult(NamedTuple):
    released: DataFrame
    waiting: DataFrame
    drives: DataFrame


class _StepOptions(NamedTuple):
    buffer_ns: int
    gate: MotionGateConfig
    flush: bool
    work: Folder | None


def count_events_per_drive(events: DataFrame) -> DataFrame:
    """Count each drive's ``events`` and how many of them have a timestamp (``stamped``)."""
    counts = count("*").alias("events"), count("stamp_ns").alias("stamped")
    return events.groupBy("dataset").agg(*counts)


def advance(
    drives: DataFrame,
    events: DataFrame,
    buffer_ns: int,
    gate: MotionGateConfig,
    flush: bool,
    work: Folder | None = None,
    sizes: DataFrame | None = None,
) -> StepResult:
    """Release the frames in ``events`` that are due, or all frames if ``flush`` is set.

    ``seen_at`` is set for new events and null for pending ones. ``drives`` must hold the previous
    step's state for these events' drives. Pass the output of ``count_events_per_drive`` as
    ``sizes`` to avoid an extra scan of the events; partial counts are summed per drive.
    """
    frame_only_cols = {
        name: F.expr(f"IF(is_sample, NULL, {name})") for name in _FRAME_ONLY_COLUMNS
    }
    tables = (drives, events.withColumns(frame_only_cols))
    options = _StepOptions(buffer_ns, gate, flush, work)

    counts = (count_events_per_drive(events) if sizes is None else sizes).groupBy(
        "dataset"
    )
    counts = counts.agg(*(F.sum(name).alias(name) for name in ("events", "stamped")))
    is_long = f"events > {uncut_limit(events.sparkSession)} OR stamped < events"
    long_drive_counts = stage(counts.where(is_long), work)
    if long_drive_counts.isEmpty():
        return _advance_short_drives(*tables, options)
    long_tables, short_tables = _split_by_drives(tables, long_drive_counts)
    drives_missing_timestamps = long_drive_counts.where("stamped < events").select(
        "dataset"
    )
    return _union_step_results(
        _advance_short_drives(*short_tables, options),
        _advance_long_drives(*long_tables, drives_missing_timestamps, options),
    )


def _split_by_drives(
    tables: Sequence[DataFrame], drives: DataFrame
) -> list[list[DataFrame]]:
    """Split the tables into rows that belong to ``drives`` and rows that do not."""
    join_args = broadcast_if_small(drives.selectExpr("dataset AS named")), F.expr(
        "dataset <=> named"
    )
    return [
        [table.join(*join_args, how) for table in tables] for how in ("semi", "anti")
    ]


def _union_step_results(one: StepResult, other: StepResult) -> StepResult:
    return StepResult(
        *(left.union(right.select(left.columns)) for left, right in zip(one, other))
    )


def _advance_short_drives(
    drives: DataFrame, events: DataFrame, options: _StepOptions
) -> StepResult:
    starts = drives.withColumn("stops", ~is_forward_gear("latest.gear.gear_state"))
    released, pending, drives = _advance_groups(starts, events, ["dataset"], options)
    return StepResult(
        released.select(arrow_schema(RELEASED).names),
        pending.select(arrow_schema(EVENTS).names),
        drives.select("drive.*"),
    )


def _advance_long_drives(
    drives: DataFrame,
    events: DataFrame,
    drives_missing_timestamps: DataFrame,
    options: _StepOptions,
) -> StepResult:
    buffer_ns, gate, flush, work = options
    tables = drives, stage(events, work)
    slices = long_drives.cut(
        *_split_by_drives(tables, drives_missing_timestamps)[1], buffer_ns, flush, work
    )
    slice_tables = drives, slices.starts, slices.events, slices.untaken
    fallback_drives = stage(slices.crowded.union(drives_missing_timestamps), work)
    if fallback_drives.isEmpty():
        return _advance_slices(*slice_tables, options)
    return _union_step_results(
        _advance_slices(*_split_by_drives(slice_tables, fallback_drives)[1], options),
        _advance_by_windows(
            *_split_by_drives(tables, fallback_drives)[0], buffer_ns, gate, flush, work
        ),
    )


def _advance_slices(
    drives: DataFrame,
    starts: DataFrame,
    events: DataFrame,
    unconsumed: DataFrame,
    options: _StepOptions,
) -> StepResult:
    frames, pending, end_states = _advance_groups(
        starts, events, long_drives.SLICE_KEY, options
    )
    end_states = end_states.select("drive.*", "slice")
    released, drives = long_drives.merge_slices(
        drives, frames, end_states, options.gate.warmup, options.work
    )
    pending = pending.select(arrow_schema(EVENTS).names)
    pending = pending.union(unconsumed.select(pending.columns))
    return StepResult(released.select(arrow_schema(RELEASED).names), pending, drives)


def _advance_groups(
    starts: DataFrame, events: DataFrame, by: Sequence[str], options: _StepOptions
) -> StepResult:
    """Advance each drive or slice within a single task. The results share one wide table."""
    buffer_ns = options.buffer_ns
    warmup = options.gate.warmup
    flush = options.flush
    schema_ddl = _SLICE_STEP_SCHEMA if "slice" in by else _DRIVE_STEP_SCHEMA
    schema = arrow_schema(schema_ddl)

    def process_group(
        key: tuple, group_events: pa.Table, start_state: pa.Table
    ) -> pa.Table:
        labels = dict(zip(by[1:], key[1:]))
        advance_group = short_drives.advance_slice if labels else short_drives.advance
        results = zip(
            StepResult._fields,
            advance_group(group_events, start_state, buffer_ns, warmup, flush),
        )
        parts = (
            _pad_to_schema(part, schema, role=role, **labels) for role, part in results
        )
        return pa.concat_tables(parts).combine_chunks()

    def repartition_by_key(rows: DataFrame) -> DataFrame:
        # Spark would size these partitions by shuffle bytes, which understate the compute cost.
        return rows.repartition(task_count(events.sparkSession), *by)

    is_slow = is_too_slow("steering.speed", options.gate.min_speed)
    flagged = repartition_by_key(events).withColumn(
        "stops", is_slow | ~is_forward_gear("gear.gear_state")
    )
    groups = flagged.groupBy(*by).cogroup(repartition_by_key(starts).groupBy(*by))
    ship_package(events.sparkSession)
    output = stage(groups.applyInArrow(process_group, schema_ddl), options.work)
    return StepResult(
        *(output.where(col("role") == role) for role in StepResult._fields)
    )


def _pad_to_schema(part: pa.Table | dict, schema: pa.Schema, **labels) -> pa.Table:
    """Conform events or a drive state to ``schema``, adding labels and null-filling the rest."""
    if isinstance(part, dict):
        part = pa.table({"drive": pa.array([part], schema.field("drive").type)})
    provided = dict(zip(part.column_names, part.columns))
    provided |= {name: pa.repeat(label, len(part)) for name, label in labels.items()}
    columns = [
        provided[f.name] if f.name in provided else pa.nulls(len(part), f.type)
        for f in schema
    ]
    return pa.Table.from_arrays(columns, schema=schema)


def _advance_by_windows(
    drives: DataFrame,
    events: DataFrame,
    buffer_ns: int,
    gate: MotionGateConfig,
    flush: bool,
    work: Folder | None,
) -> StepResult:
    # A drive's state row sorts first in every ordering, seeding the windows with the prior state.
    prior_state = drives.selectExpr(
        "dataset",
        "struct(* EXCEPT (dataset)) AS carried",
        "true AS is_sample",
        "latest.gear",
    )
    rows = stage(prior_state.unionByName(events, allowMissingColumns=True), work)
    releases = _build_release_timeline(rows, buffer_ns, flush)
    gated = _align_and_gate_frames(
        _assign_samples_to_frames(releases, work), releases.at_most, gate
    )
    gated = stage(_clear_consumed_sample_values(gated), work)
    return StepResult(
        gated.where("released"), gated.where("waits"), _summarize_drives(gated)
    )


def _build_release_timeline(rows: DataFrame, buffer_ns: int, flush: bool) -> Timeline:
    """Order frames by release and samples by arrival. ``place`` counts earlier releases."""
    arrivals = Timeline.of(rows, ["dataset"], ["seen_at", *_ARRIVAL_ORDER]).scan(
        turn=count_before(),
        mark=max_before("IF(is_sample, carried.mark_ns, stamp_ns)"),
        last_arrival=previous("carried.last_arrival"),
    )
    # A frame that advances the watermark gets a second row, representing the new watermark.
    event_flags = "IF(is_sample OR mark >= stamp_ns, array(true), array(true, false))"
    return (
        arrivals.derive(
            late=f"NOT is_sample AND (mark > stamp_ns + {buffer_ns}) IS TRUE",
            out_of_order=f"seen_at IS NOT NULL AND {_ARRIVAL_KEY_EXPR} <= last_arrival",
        )
        .derive(is_event=f"explode({event_flags})")
        .derive(level=f"IF(is_event, stamp_ns + {buffer_ns}, stamp_ns)")
        .reordered(["level", "is_event", "turn"])
        .scan(due=following("IF(is_event, NULL, struct(turn, stamp_ns))"))
        .where("is_event")
        .derive(
            released=f"NOT is_sample AND (late OR due IS NOT NULL OR {flush})",
            mark_ns="IF(late, mark, due.stamp_ns)",
            turn=f"IF(is_sample OR late, turn, nvl(due.turn, {_NEVER}))",
        )
        .reordered(["turn", *_TIME_ORDER])
        .scan(place=count_before("released"))
    )


def _assign_samples_to_frames(releases: Timeline, work: Folder | None) -> DataFrame:
    """Add ``taker``: the ``place`` of a sample's consuming frame, or a frame's own ``place``.

    Each frame also gets the first still-pending sample of each kind, as ``<kind>_next``.
    """
    slice_maxima = defaultdict(list)
    if releases.is_cut:
        slices = releases.cut_slices().agg(
            F.expr("max(IF(released, stamp_ns, NULL)) AS top")
        )
        for dataset, slice_id, max_timestamp in slices.where(
            "top IS NOT NULL"
        ).collect():
            slice_maxima[dataset].append((slice_id, max_timestamp))

    def match_group(key: tuple, rows: pa.Table) -> pa.Table:
        dataset, *slice_ids = (part.as_py() for part in key)
        return _match_within_slice(rows, sum(slice_ids), sorted(slice_maxima[dataset]))

    candidate_exprs = {
        name: f"IF({kind} IS NULL, NULL, struct({', '.join(_TIME_ORDER)}, {kind} AS sample))"
        for name, kind in zip(_NEXT_SAMPLE_COLUMNS, LABELS)
    }
    rows = releases.derive(**candidate_exprs).rows.drop(
        "turn", "mark", "last_arrival", "level", "due"
    )
    ship_package(rows.sparkSession)
    schema = (
        f"{rows.schema.toNullable().toDDL()}, taker BIGINT, level BIGINT, target INT"
    )
    assigned = rows.groupBy(*releases.slice_key).applyInArrow(match_group, schema)
    if not releases.is_cut:
        return assigned
    return _match_across_slices(stage(assigned, work), own_slice=releases.slice_key[-1])


def _match_within_slice(
    rows: pa.Table, own_slice: int, slice_maxima: list[tuple[int, int]]
) -> pa.Table:
    """Match one slice's samples to frames, given each slice's maximum released timestamp."""
    rows = rows.sort_by(
        [(column, "ascending") for column in _TIME_ORDER]
    ).combine_chunks()
    timestamps = rows["stamp_ns"].fill_null(0).to_numpy()
    positions = rows["place"].to_numpy()
    frame_idx = np.flatnonzero(rows["released"])
    frame_idx = frame_idx[positions[frame_idx].argsort()]
    consumers = np.full(len(rows), -1)
    targets = np.full(len(rows), -1)
    levels = timestamps.copy()
    consumers[frame_idx], levels[frame_idx] = positions[
        frame_idx
    ], np.maximum.accumulate(timestamps[frame_idx])
    targets[frame_idx] = own_slice if slice_maxima else -1
    later_ids, later_maxima = (
        np.array([entry for entry in slice_maxima if entry[0] > own_slice], int)
        .reshape(-1, 2)
        .T
    )

    columns = dict(zip(rows.column_names, rows.columns))
    for kind in EXPORT_KINDS:
        sample_idx = np.flatnonzero(
            np.logical_and(rows[kind].is_valid(), rows["topic"].is_valid())
        )
        pending_from = positions[sample_idx] - positions.min()
        pending_until = find_first_above(
            timestamps[frame_idx], pending_from, timestamps[sample_idx]
        )
        consumers[sample_idx] = np.append(positions[frame_idx], -1)[pending_until]
        if len(later_ids):
            unmatched_idx = sample_idx[pending_until == len(frame_idx)]
            target_idx = np.maximum.accumulate(later_maxima).searchsorted(
                timestamps[unmatched_idx], "right"
            )
            targets[unmatched_idx] = np.append(later_ids, later_ids[-1] + 1)[target_idx]
        if kind in LABELS:
            first_pending = find_first_covering_range(
                pending_from, pending_until, len(frame_idx)
            )
            source_idx = np.arange(len(rows))
            has_next = first_pending < len(sample_idx)
            source_idx[frame_idx[has_next]] = sample_idx[first_pending[has_next]]
            columns[f"{kind}_next"] = rows[f"{kind}_next"].take(source_idx)
    columns["taker"], columns["level"] = pa.array(consumers, mask=consumers < 0), levels
    return pa.table(
        columns | {"target": pa.array(targets, pa.int32(), mask=targets < 0)}
    )


def _match_across_slices(assigned: DataFrame, own_slice: str) -> DataFrame:
    """Route each sample left pending by its own slice to the ``target`` slice that consumes it.

    The sample is pending from the start of that slice, so it is consumed by the first frame whose
    running maximum (``level``) exceeds its timestamp. Intermediate slices need only the earliest
    sample that stays pending throughout them.
    """
    routed = assigned.where("target IS NOT NULL")
    earliest_aggs = [F.min(name).alias(name) for name in _NEXT_SAMPLE_COLUMNS]
    pass_through = (
        routed.where(f"target > {own_slice} + 1")
        .groupBy("dataset", own_slice, "target")
        .agg(*earliest_aggs)
        .withColumn("target", F.expr(f"explode(sequence({own_slice} + 1, target - 1))"))
        .groupBy("dataset", "target")
        .agg(*earliest_aggs)
        .selectExpr("*", f"{_NEVER} AS level", "true AS is_sample")
    )
    rows = routed.select(assigned.drop(own_slice).columns).unionByName(
        pass_through, True
    )
    next_samples = {
        f"_{name}": following(f"IF(is_sample, {name}, NULL)")
        for name in _NEXT_SAMPLE_COLUMNS
    }
    matched = (
        Timeline.of(
            rows,
            ["dataset", "target"],
            ["level", "is_sample", "taker", *TIE_BREAK_COLUMNS],
        )
        .scan(_taker=following("taker"), **next_samples)
        .derive(
            taker="nvl(taker, _taker)",
            **{name: f"least({name}, _{name})" for name in _NEXT_SAMPLE_COLUMNS},
        )
        .where("topic IS NOT NULL")
        .table()
        .drop("_taker", *next_samples)
    )
    return matched.union(assigned.where("target IS NULL").select(matched.columns))


def _align_and_gate_frames(
    assigned: DataFrame, at_most: int, gate: MotionGateConfig
) -> DataFrame:
    """Sort each sample before its consuming frame, then align and gate frames as in a batch job."""
    rows = assigned.withColumns(
        {
            "waits": F.expr("carried IS NULL AND taker IS NULL"),
            "taker": F.expr(f"IF(carried IS NULL, nvl(taker, {_NEVER}), -1)"),
        }
    )
    gated = with_gate(
        Timeline.of(rows, ["dataset"], ["taker", "released", *_TIME_ORDER], at_most),
        gate,
        latest=previous("carried.latest"),
        steering_samples=count_before("steering IS NOT NULL"),
        **{f"{kind}_before": previous(kind) for kind in EXPORT_KINDS},
    )
    has_no_reset = "run_length = steering_samples"
    return (
        gated.derive(
            position="nvl(latest.position, 0) + place + 1",
            run_length=f"run_length + IF({has_no_reset}, nvl(latest.run_length, 0), 0)",
            **{
                f"{kind}_before": f"nvl({kind}_before, latest.{kind})"
                for kind in LABELS
            },
            **{f"{kind}_after": f"{kind}_next.sample" for kind in LABELS},
        )
        .derive(kept=f"run_length > {gate.warmup}")
        .table()
        .drop("latest", *_NEXT_SAMPLE_COLUMNS)
    )


def _clear_consumed_sample_values(gated: DataFrame) -> DataFrame:
    """Null out unused values. Most rows are consumed samples, needed only for the drive state."""
    neighbour_cols = [f"{kind}_before" for kind in EXPORT_KINDS] + [
        f"{kind}_after" for kind in LABELS
    ]
    keep_conditions = dict.fromkeys(
        ["position", "run_length", *neighbour_cols], "released"
    )
    keep_conditions |= dict.fromkeys(EXPORT_KINDS, "waits")
    masked_cols = {
        name: F.expr(f"IF({flag}, {name}, NULL)")
        for name, flag in keep_conditions.items()
    }
    return gated.withColumns(masked_cols).drop(
        "place", "taker", "level", "target", "steering_samples"
    )


def _summarize_drives(gated: DataFrame) -> DataFrame:
    sample_fields = ", ".join(f"{kind}_before AS {kind}" for kind in EXPORT_KINDS)
    agg_exprs = {
        "mark_ns": "max(IF(is_sample, carried.mark_ns, stamp_ns))",
        "waiting_frames": "count_if(waits AND NOT is_sample)",
        "out_of_order": "count_if(out_of_order) + nvl(max(carried.out_of_order), 0)",
        "seen_at": "max(nvl(seen_at, carried.seen_at))",
        "last_arrival": f"max(nvl(carried.last_arrival, {_ARRIVAL_KEY_EXPR}))",
        "latest": f"max(IF(released, struct(position, run_length, {sample_fields}), carried.latest))",
    }
    columns = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    return gated.groupBy("dataset").agg(*columns)
