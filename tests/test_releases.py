"""Tests for the reorder buffer's window logic against a message-by-message reference replay."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadreel import schemas
from roadreel.operators.alignment import drive_events
from roadreel.operators.gate import DEFAULT_GATE_CONFIG
from roadreel.operators.training import EXPORT_KINDS
from roadreel.runtime import empty_dataframe
from roadreel.storage import Folder
from roadreel.streaming import reorder
from roadreel.workers import arrow_schema
from tests import builders as build
from tests.brute_force import drives
from tests.compare import assert_same_rows, collect_rows

SAMPLES = {"steering": "angle", "gps": "lat"}


def make_out_of_order_drive(name: str, length: int, rng: random.Random) -> list[dict]:
    """Build a drive with duplicate, late and far-future timestamps, and a gap in camera frames."""
    messages = []
    for index in range(length):
        offset_ns = rng.choice([0, 0, 0, 1, -2, -5, -9, -rng.randrange(99)])
        stamp_ns = build.EPOCH_NS + index // 3 + offset_ns
        skewed_ns = stamp_ns + rng.choice([0] * 20 + [rng.randrange(length)])
        choices = [
            build.steering(skewed_ns, float(index), rng.choice([5.0] * 9 + [0.5])),
            build.steering(stamp_ns, float(index)),
            build.gear(skewed_ns, rng.choice([4] * 5 + [2])),
            build.gps(
                skewed_ns,
                float(index),
                topic=rng.choice([build.OLD_GPS, build.NEW_GPS]),
            ),
        ]
        if not 0.4 < index / length < 0.55:
            choices += [
                build.frame(stamp_ns, build.LEFT),
                build.frame(stamp_ns, build.CENTER),
            ]
        messages.append(rng.choice(choices) | {"dataset": name})
    return build.number_messages(messages)


def make_events_df(spark, messages: list[dict]):
    messages_df = spark.createDataFrame(
        pa.Table.from_pylist(messages, arrow_schema(schemas.MESSAGES))
    )
    ingested_df = messages_df.selectExpr(
        "*", "'' AS source_file", "seq AS arrival", "1D AS seen_at"
    )
    return drive_events(
        ingested_df, EXPORT_KINDS, ["frame_id", "source_file", "arrival", "seen_at"]
    )


def compared(frame: dict) -> dict:
    columns = ("dataset", "seq", "position", "mark_ns", "late", "run_length")
    return {name: frame[name] for name in columns} | {
        f"{kind}_{side}": (sample := frame[f"{kind}_{side}"])
        and (sample[field] if field in sample else drives.value(sample, field))
        for kind, field in SAMPLES.items()
        for side in ("before", "after")
    }


@pytest.mark.parametrize(("buffer_ns", "is_cut"), [(0, False), (6, False), (4, True)])
def test_out_of_order_events_match_replay_across_batches_and_slices(
    spark, request, buffer_ns, is_cut
):
    if is_cut:
        request.getfixturevalue("cut_groups")
    rng = random.Random(buffer_ns)
    lengths = [1500, 700, 40, 1] if is_cut else [rng.randint(1, 80) for _ in range(250)]
    input_drives = [
        make_out_of_order_drive(str(n), length, rng) for n, length in enumerate(lengths)
    ]
    cutoffs = [
        rng.randint(len(drive) // 3, len(drive) * 2 // 3 + 1) for drive in input_drives
    ]
    first_batch = [
        message
        for drive, cutoff in zip(input_drives, cutoffs)
        for message in drive[:cutoff]
    ]
    second_batch = [
        message
        for drive, cutoff in zip(input_drives, cutoffs)
        for message in drive[cutoff:]
    ]

    empty_state = empty_dataframe(spark, reorder.DRIVES)
    first_step = reorder.advance(
        empty_state,
        make_events_df(spark, first_batch),
        buffer_ns,
        DEFAULT_GATE_CONFIG,
        flush=False,
    )
    buffered_df = first_step.waiting.select(
        empty_dataframe(spark, reorder.EVENTS).columns
    )
    events = buffered_df.unionByName(
        make_events_df(spark, second_batch), allowMissingColumns=True
    )
    second_step = reorder.advance(
        first_step.drives, events, buffer_ns, DEFAULT_GATE_CONFIG, flush=True
    )

    emitted = collect_rows(first_step.released) + collect_rows(second_step.released)
    expected = drives.align(first_batch + second_batch, buffer_ns)
    assert_same_rows(map(compared, emitted), map(compared, expected))


def test_long_drive_without_frames_is_sliced_to_avoid_skew(spark, cut_groups):
    events = make_events_df(
        spark, build.number_messages([build.steering(n) for n in range(4000)])
    )
    empty_state = empty_dataframe(spark, f"carried STRUCT<{reorder.DRIVES}>")
    timeline = reorder._build_release_timeline(
        events.unionByName(empty_state, True), 0, flush=False
    )
    slice_sizes = [
        row["count"]
        for row in timeline.rows.groupBy(timeline.slice_key).count().collect()
    ]
    assert sum(slice_sizes) == 4000 and max(slice_sizes) < 4000 / 8


def drives_given_to_windows(monkeypatch) -> list[str]:
    def advance_spy(drive_state, events, *args):
        drive_names.extend(
            name for (name,) in events.select("dataset").distinct().collect()
        )
        return original_advance(drive_state, events, *args)

    drive_names = []
    original_advance = reorder._advance_by_windows
    monkeypatch.setattr(reorder, "_advance_by_windows", advance_spy)
    return drive_names


def test_gear_run_length_and_buffered_rows_propagate_across_slices(
    spark, request, monkeypatch
):
    rng = random.Random(3)
    # Gear reports and GPS fixes are sparse enough that most slices contain none.
    rare_events = {
        90: build.gear(90, 2),
        330: build.gear(330, 4),
        20: build.gps(700, 1.0),
    }
    rare_events |= {
        30: build.gps(10**6, 2.0),
        950: build.gear(950, 2),
        1100: build.gear(1100, 4),
    }
    sparse_drive = [
        rare_events.get(n) or (build.steering(n, float(n)) if n % 4 else build.frame(n))
        for n in range(1200)
        if n % 4 or not 400 < n < 520
    ]
    input_drives = [
        build.number_messages(sparse_drive),
        make_out_of_order_drive("disordered", 1200, rng),
    ]
    first_batch = make_events_df(
        spark, [message for drive in input_drives for message in drive[:200]]
    )
    second_batch = make_events_df(
        spark, [message for drive in input_drives for message in drive[200:]]
    )
    first_step = reorder.advance(
        empty_dataframe(spark, reorder.DRIVES),
        first_batch,
        9,
        DEFAULT_GATE_CONFIG,
        flush=False,
    )
    events = first_step.waiting.unionByName(second_batch, allowMissingColumns=True)
    unsliced = reorder.advance(
        first_step.drives, events, 9, DEFAULT_GATE_CONFIG, flush=False
    )

    request.getfixturevalue("cut_groups")
    fallback_drives = drives_given_to_windows(monkeypatch)
    sliced = reorder.advance(
        first_step.drives, events, 9, DEFAULT_GATE_CONFIG, flush=False
    )

    assert fallback_drives == []
    for actual_df, expected_df in zip(sliced, unsliced):
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_drive_buffered_until_flush_falls_back_to_window_functions(
    spark, cut_groups, monkeypatch
):
    buffered_drive = [
        build.frame(n % 3) if n % 2 else build.steering(n % 3, float(n))
        for n in range(600)
    ]
    messages = build.number_messages(
        [message | {"dataset": "piled"} for message in buffered_drive]
    )
    messages += make_out_of_order_drive("flowing", 600, random.Random(5))
    empty_state = empty_dataframe(spark, reorder.DRIVES)
    fallback_drives = drives_given_to_windows(monkeypatch)

    step = reorder.advance(
        empty_state, make_events_df(spark, messages), 4, DEFAULT_GATE_CONFIG, flush=True
    )

    assert fallback_drives == ["piled"]
    expected = drives.align(messages, 4)
    assert_same_rows(
        map(compared, collect_rows(step.released)), map(compared, expected)
    )


def test_samples_consumed_by_frame_are_not_persisted(spark, tmp_path):
    samples = [build.steering(n) for n in range(1000)]
    events = make_events_df(spark, build.number_messages([*samples, build.frame(990)]))
    empty_state = empty_dataframe(spark, reorder.DRIVES)
    work_dir = Folder.at(spark, tmp_path)

    step = reorder.advance(
        empty_state, events, 0, DEFAULT_GATE_CONFIG, flush=True, work=work_dir
    )

    assert [df.count() for df in step] == [1, 10, 1]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 12
    )


def test_state_and_output_are_independent_of_long_drive_threshold(spark, monkeypatch):
    rng = random.Random(7)
    messages = [
        m
        for n in range(60)
        for m in make_out_of_order_drive(str(n), rng.randint(1, 90), rng)
    ]
    rng.shuffle(messages)
    first_batch = make_events_df(spark, messages[::2])
    second_batch = make_events_df(spark, messages[1::2])
    first_step = reorder.advance(
        empty_dataframe(spark, reorder.DRIVES),
        first_batch,
        4,
        DEFAULT_GATE_CONFIG,
        flush=False,
    )
    events = first_step.waiting.unionByName(second_batch, allowMissingColumns=True)
    baseline_step = reorder.advance(
        first_step.drives, events, 4, DEFAULT_GATE_CONFIG, flush=False
    )

    monkeypatch.setattr(reorder, "uncut_limit", lambda spark: 10)
    low_threshold_step = reorder.advance(
        first_step.drives, events, 4, DEFAULT_GATE_CONFIG, flush=False
    )

    for actual_df, expected_df in zip(low_threshold_step, baseline_step):
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())
