"""Advance the reorder buffer for a drive whose pending and new rows fit in a single task.

A step needs the rows in four different orders. Only row indices are sorted into each; values are
gathered once, for the released frames and the rows that remain pending.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadreel.operators.alignment import LABELS
from roadreel.schemas import MESSAGE_KEY, SAMPLES, TIE_BREAK_COLUMNS
from roadreel.streaming.releases import find_first_above, find_first_covering_range

_ARRIVAL_ORDER = ("arrival", *MESSAGE_KEY)
_NO_WATERMARK = np.iinfo(np.int64).min


def advance(
    events: pa.Table, drive: pa.Table, buffer_ns: int, warmup: int, flush: bool
) -> tuple[pa.Table, pa.Table, dict]:
    """Return the released frames, the events still pending, and the drive's updated state.

    ``drive`` holds the previous step's state, if any. In both tables, ``stops`` flags a speed or
    gear that resets the gate. Frames also get ``steered``, the number of steering samples consumed
    so far in this step, and ``geared``, the number consumed since the step's first gear sample.
    """
    state = next(iter(drive.to_pylist()), {})
    was_in_wrong_gear = state.pop("stops", False)
    if not len(events):
        return events, events, state
    latest = state.get("latest") or {"position": 0, "run_length": 0}
    events = events.combine_chunks()
    events = events.take(_sort_indices(events, "stamp_ns", *TIE_BREAK_COLUMNS))
    timestamps = events["stamp_ns"].to_numpy()
    resets_gate = events["stops"].to_numpy()

    frame_idx, positions, extra_cols = _compute_releases(
        events, state.get("mark_ns"), buffer_ns, flush
    )
    is_pending = np.ones(len(events), bool)
    consume_order = {}
    counts = {}
    last_samples = {}
    is_pending[frame_idx] = False
    for kind in SAMPLES:
        sample_idx = np.flatnonzero(events[kind].is_valid())
        consumers = find_first_above(
            timestamps[frame_idx], positions[sample_idx], timestamps[sample_idx]
        )
        is_pending[sample_idx] = consumers == len(frame_idx)
        consume_order[kind] = sample_idx[consumers.argsort(kind="stable")]
        counts[kind] = np.bincount(consumers, minlength=len(frame_idx)).cumsum()[
            : len(frame_idx)
        ]
        prior_sample = pa.array([latest.get(kind)], events[kind].type)
        values = pa.concat_arrays([*events[kind].chunks, prior_sample])
        last_samples[kind] = values.take(
            np.append(len(events), consume_order[kind])[counts[kind]]
        )
        if kind in LABELS:
            next_idx = np.append(sample_idx, -1)[
                find_first_covering_range(
                    positions[sample_idx], consumers, len(frame_idx)
                )
            ]
            next_samples = values.take(pa.array(next_idx, mask=next_idx < 0))
            extra_cols |= {
                f"{kind}_before": last_samples[kind],
                f"{kind}_after": next_samples,
            }

    wrong_gear = np.append(was_in_wrong_gear, resets_gate[consume_order["gear"]])[
        counts["gear"]
    ]
    run_lengths = _runs(
        resets_gate[consume_order["steering"]],
        counts["steering"],
        wrong_gear,
        latest["run_length"],
    )
    counters = {
        "position": latest["position"] + 1 + np.arange(len(frame_idx)),
        "run_length": run_lengths,
    }
    counts_before_gear = np.maximum.accumulate(
        counts["steering"] * (counts["gear"] == 0)
    )
    counters |= {
        "steered": counts["steering"],
        "geared": counts["steering"] - counts_before_gear,
    }
    if len(frame_idx):
        state["latest"] = pa.table(counters | last_samples)[-1:].to_pylist()[0]
    frames = events.drop_columns([*SAMPLES, "arrival", "is_sample"]).take(frame_idx)
    released = dict(
        zip(frames.column_names, frames.columns),
        **extra_cols,
        **counters,
        kept=run_lengths > warmup,
    )
    state |= _summarize_drive(events, is_pending, state) | {
        "dataset": events["dataset"][0].as_py()
    }
    return pa.table(released), events.filter(is_pending), state


def advance_slice(
    events: pa.Table, start: pa.Table, buffer_ns: int, warmup: int, flush: bool
) -> tuple[pa.Table, pa.Table, dict]:
    """Run ``advance`` on a long drive's slice. Only the last one flushes or returns pending frames.

    All other events that a slice leaves pending have already been forwarded.
    """
    is_last = start["is_last"][0].as_py()
    released, pending, end_state = advance(
        events, start, buffer_ns, warmup, flush and is_last
    )
    return (
        released,
        pending.filter(pc.and_not(is_last, pending["is_sample"])),
        end_state,
    )


def get_pending_samples(
    events: pa.Table,
    watermark: int | None,
    max_pending_ns: int | None,
    buffer_ns: int,
    flush: bool,
) -> pa.Table:
    """Return the samples in ``events`` that are still pending after the step.

    Of the carried-over frames that the step releases, the last consumes every sample the others
    would, so its timestamp, ``max_pending_ns``, is enough to represent them all.
    """
    rows = events.select(["stamp_ns", "is_sample", "seen_at", *_ARRIVAL_ORDER])
    if max_pending_ns is not None:
        placeholder_frame = pa.table(
            {"stamp_ns": [max_pending_ns], "is_sample": [False]}
        )
        rows = pa.concat_tables([rows, placeholder_frame], promote_options="default")
    frame_idx, positions, _ = _compute_releases(
        rows.combine_chunks(), watermark, buffer_ns, flush
    )
    timestamps = rows["stamp_ns"].to_numpy()
    suffix_max = np.maximum.accumulate(
        np.append(timestamps[frame_idx], _NO_WATERMARK)[::-1]
    )[::-1]
    is_pending = rows["is_sample"].to_numpy() & (suffix_max[positions] <= timestamps)
    return events.filter(is_pending[: len(events)])


def _compute_releases(
    events: pa.Table, watermark: int | None, buffer_ns: int, flush: bool
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return frame indices in release order, prior release counts per event, and frame metadata."""
    timestamps = events["stamp_ns"].to_numpy()
    is_frame = ~events["is_sample"].to_numpy()
    arrival_order = _sort_indices(events, "seen_at", *_ARRIVAL_ORDER)
    arrival_ranks = arrival_order.argsort()
    # Compute the watermark before each arrival and after the last one.
    candidates = np.where(is_frame, timestamps, _NO_WATERMARK)[arrival_order]
    watermarks = np.maximum.accumulate(
        np.append(_NO_WATERMARK if watermark is None else watermark, candidates)
    )

    frame_idx = np.flatnonzero(is_frame)
    thresholds = (
        np.minimum(timestamps[frame_idx], np.iinfo(np.int64).max - buffer_ns)
        + buffer_ns
    )
    due_ranks = watermarks.searchsorted(thresholds, "right") - 1
    is_late = due_ranks < arrival_ranks[frame_idx]
    due_ranks = np.maximum(due_ranks, arrival_ranks[frame_idx])
    order = due_ranks.argsort(kind="stable")[
        : None if flush else np.count_nonzero(due_ranks < len(events))
    ]
    due_ranks = due_ranks[order]
    watermark_ns = pa.array(
        watermarks.take(due_ranks + 1, mode="clip"), mask=due_ranks == len(events)
    )
    return (
        frame_idx[order],
        due_ranks.searchsorted(arrival_ranks),
        {"mark_ns": watermark_ns, "late": is_late[order]},
    )


def _runs(
    is_slow: np.ndarray,
    counts: np.ndarray,
    wrong_gear: np.ndarray,
    prior_run_length: int,
) -> np.ndarray:
    """Return each frame's run length: the number of steering samples since the last gate reset."""
    speed_resets = np.maximum.accumulate(
        np.append(0, is_slow) * np.arange(len(is_slow) + 1)
    )[counts]
    gear_resets = np.maximum.accumulate(
        counts * (wrong_gear & (np.diff(counts, prepend=0) > 0))
    )
    resets = np.maximum(speed_resets, gear_resets)
    return np.where(resets > 0, counts - resets, counts + prior_run_length)


def _summarize_drive(events: pa.Table, is_pending: np.ndarray, state: dict) -> dict:
    def get_running_max(name: str, values: pa.ChunkedArray):
        return max({state.get(name), pc.max(values).as_py()} - {None}, default=None)

    is_frame = ~events["is_sample"].to_numpy()
    arrivals = events.select(_ARRIVAL_ORDER)
    if last_arrival := state.get("last_arrival"):
        arrivals = pa.concat_tables(
            [arrivals, pa.Table.from_pylist([last_arrival], arrivals.schema)]
        )
    order = _sort_indices(arrivals, *_ARRIVAL_ORDER)
    preceding_seen_at = events["seen_at"].take(
        order[: order.argmax() if last_arrival else 0]
    )
    return {
        "mark_ns": get_running_max("mark_ns", events["stamp_ns"].filter(is_frame)),
        "waiting_frames": np.count_nonzero(is_pending & is_frame),
        "out_of_order": state.get("out_of_order", 0)
        + len(preceding_seen_at)
        - preceding_seen_at.null_count,
        "seen_at": get_running_max("seen_at", events["seen_at"]),
        "last_arrival": arrivals.take(order[-1:]).to_pylist()[0],
    }


def _sort_indices(rows: pa.Table, *columns: str) -> np.ndarray:
    """Return the row indices in Spark's sort order (ascending, nulls first). The sort is stable."""
    keys = [(column, "ascending") for column in columns]
    return (
        pc.sort_indices(rows, keys, null_placement="at_start").to_numpy().view(np.int64)
    )
