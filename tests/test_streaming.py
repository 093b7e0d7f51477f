"""Tests that streaming jobs produce the same tables regardless of input batching or restarts."""

import random
import time
from dataclasses import replace
from pathlib import Path

import pytest

from roadreel import schemas
from roadreel.operators.alignment import drive_events
from roadreel.operators.catalog import catalog_from_scans
from roadreel.operators.training import EXPORT_KINDS
from roadreel.plans.export import ExportOptions
from roadreel.sources.files import as_inline_files
from roadreel.sources.tables import read_table
from roadreel.streaming import reorder
from roadreel.streaming.files import CatalogStream, IngestStream, VerifyStream
from roadreel.streaming.frames import (
    AlignStream,
    BufferOptions,
    ExportStream,
    ReorderStream,
)
from roadreel.streaming.interpolation import InterpolateStream
from roadreel.streaming.progress import ProgressStream
from tests import builders as build
from tests import odd_corpus
from tests.brute_force import drives, table
from tests.brute_force.files import read_bags, read_shards
from tests.builders import SECOND
from tests.compare import assert_same_rows, physical_plan, select_columns, collect_rows
from tests.delivery import InboxRunner, cut
from tests.test_plans import with_read_counter

KEY = ("bag_path", "seq")
LABELS = ("angle", "torque", "speed", "lat", "long", "alt")
NEIGHBOURS = ("steering_before", "steering_after", "gps_before", "gps_after")


@pytest.fixture
def arrivals(awkward_corpus) -> list[dict]:
    return sorted(table(awkward_corpus, "messages"), key=drives.ARRIVAL_ORDER)


def test_frame_is_emitted_once_its_lag_exceeds_buffer(spark, tmp_path):
    runner = InboxRunner(spark, tmp_path)
    job = runner.buffered(ReorderStream)
    frames = build.number_messages(
        [build.frame(second * SECOND) for second in (1, 241, 242, 0, 1)]
    )

    def run_and_collect() -> list[tuple]:
        runner.run(job)
        return (
            job.frames().orderBy("position").select("seq", "mark_ns", "late").collect()
        )

    runner.send(frames[:2])
    assert run_and_collect() == []
    runner.send(frames[2:4])
    assert run_and_collect() == [(0, 242 * SECOND, False), (3, 242 * SECOND, True)]
    job.finish()
    assert run_and_collect()[2:] == [(1, None, False), (2, None, False)]

    runner.send(frames[4:])
    assert run_and_collect()[4:] == [(4, 242 * SECOND, True)]
    assert job.frames().where("seq = 4").first().position == 5


def test_pending_input_is_processed_together_and_out_of_order_input_is_counted(
    spark, tmp_path
):
    runner = InboxRunner(spark, tmp_path)
    runner.inbox = replace(runner.inbox, bytes_per_increment=1)
    job = runner.buffered(ReorderStream)
    first_frame, *frames = build.number_messages(
        [build.frame(300 * n * SECOND) for n in range(4)]
    )
    for frame in reversed(frames):
        runner.send([frame])
    runner.run(job)
    assert sorted(job.frames().select("seq", "late").collect()) == [
        (1, False),
        (2, False),
    ]

    runner.send([first_frame])
    runner.run(job)
    assert job.drives().select("waiting_frames", "out_of_order").collect() == [(1, 1)]


def test_drive_is_flushed_after_idle_timeout(spark, tmp_path):
    runner = InboxRunner(spark, tmp_path)
    drive = build.number_messages(build.forward_drive(5))
    job = runner.buffered(AlignStream, BufferOptions(idle_seconds=1))
    runner.send(drive)

    query = job.start()
    deadline = time.monotonic() + 120
    while job.frames().isEmpty() and time.monotonic() < deadline:
        query.awaitTermination(0.5)
    query.stop()

    assert_same_rows(
        job.frames(),
        select_columns(drives.align(drive), *KEY, "position", "mark_ns", "kept"),
    )


@pytest.mark.parametrize(("buffer_ns", "parts"), [(240 * SECOND, 4), (SECOND // 2, 2)])
def test_frames_are_aligned_with_samples_already_received(
    spark, tmp_path, arrivals, buffer_ns, parts
):
    runner = InboxRunner(spark, tmp_path)
    for batch in cut(arrivals, parts):
        runner.send(batch)
        runner.run(runner.buffered(AlignStream, BufferOptions(buffer_ns)))
    runner.forget_that_the_last_increment_finished()
    runner.run(job := runner.buffered(AlignStream, BufferOptions(buffer_ns)))
    job.finish()

    columns = (*KEY, "position", "mark_ns", "late", "kept")
    sensor_fields = {"steering": ("stamp_ns", "angle"), "gps": ("stamp_ns", "lat")}
    fields = [
        (name, field)
        for name in NEIGHBOURS
        for field in sensor_fields[name.split("_")[0]]
    ]
    expected = [
        select_columns([frame], *columns)[0]
        | {f"{n}_{f}": drives.value(frame[n], f) for n, f in fields}
        for frame in drives.align(arrivals, buffer_ns)
    ]
    aligned_df = job.frames().selectExpr(
        *columns, *[f"{n}.{f} AS {n}_{f}" for n, f in fields]
    )
    assert_same_rows(aligned_df, expected)


def test_examples_are_exported_exactly_once(spark, tmp_path, arrivals):
    runner = InboxRunner(spark, tmp_path)
    job = runner.buffered(ExportStream, options=ExportOptions(shard_size=20))
    first_batch, second_batch = cut(arrivals, 2)

    runner.send(first_batch)
    job.start(availableNow=True).awaitTermination()
    assert not job.examples().isEmpty()
    runner.forget_that_the_last_increment_finished()
    runner.send(second_batch)
    job.start(availableNow=True).awaitTermination()
    job.finish()

    kept_frames = [
        frame for frame in drives.align(arrivals, 240 * SECOND) if frame["kept"]
    ]
    assert_same_rows(
        job.examples(), map(drives.example_of, filter(drives.is_written, kept_frames))
    )
    invalid_frames = [frame for frame in kept_frames if not drives.is_written(frame)]
    assert_same_rows(job.quarantine(), select_columns(invalid_frames, *KEY))


def test_catch_up_flushes_in_one_step_and_names_flushed_shards_separately(
    spark, tmp_path, monkeypatch
):
    def spy_advance(stored_drives, events, buffer_ns, gate, flush, *args):
        flush_flags.append(flush)
        return original_advance(stored_drives, events, buffer_ns, gate, flush, *args)

    runner = InboxRunner(spark, tmp_path)
    original_advance = reorder.advance
    flush_flags = []
    monkeypatch.setattr(reorder, "advance", spy_advance)
    drive = build.number_messages(build.forward_drive(60))
    for batch in (drive[: len(drive) // 2], drive[len(drive) // 2 :]):
        runner.send(batch)
        job = runner.buffered(ExportStream, BufferOptions(SECOND // 2))
        assert job.catch_up().waiting == 0

    assert job.catch_up() == (0, 0, 0) and flush_flags == [True, True]
    shards_df = (
        job.frames().where("shard IS NOT NULL").selectExpr("shard", "mark_ns IS NULL")
    )
    assert sorted(shards_df.distinct().collect()) == [
        ("train-00000000-00000-of-00000", False),
        ("train-00000001-00000-of-00000", False),
        ("train-end00000002-00000-of-00000", True),
        ("train-end00000006-00000-of-00000", True),
    ]


def test_crash_recovery_publishes_stored_data_before_flushing(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise OSError("a crash made up for the test")

    runner = InboxRunner(spark, tmp_path)
    drive = build.number_messages(build.forward_drive(90))
    job = runner.buffered(ExportStream, BufferOptions(SECOND // 2))
    batch_size = len(drive) // 3
    crash_points = {
        "frames.write_shards": drive[:batch_size],
        "reorder.advance": drive[batch_size : 2 * batch_size],
    }
    for target, batch in crash_points.items():
        assert job.frames().isEmpty()
        runner.send(batch)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="a crash made up"
        ):
            patch.setattr(f"roadreel.streaming.{target}", simulate_crash)
            job.catch_up(flush=False)
    runner.send(drive[2 * batch_size :])
    job.catch_up()

    aligned = drives.align(drive, SECOND // 2)
    assert_same_rows(
        job.frames(), select_columns(aligned, *KEY, "position", "mark_ns", "kept")
    )
    assert_same_rows(
        job.examples(), map(drives.example_of, filter(drives.is_written, aligned))
    )


def test_micro_batch_drive_list_is_evaluated_once(spark, tmp_path, monkeypatch):
    def spy_advance(stored_drives, events, *args):
        plans.extend(map(physical_plan, (stored_drives, events)))
        return original_advance(stored_drives, events, *args)

    job = InboxRunner(spark, tmp_path).buffered(AlignStream)
    original_advance = reorder.advance
    plans = []
    messages_df = build.message_table(spark, build.forward_drive(3))
    batch_df = messages_df.selectExpr("*", "'' AS source_file", "seq AS arrival")
    events_df = drive_events(
        batch_df, EXPORT_KINDS, ["frame_id", "source_file", "arrival"]
    )
    job._store(events_df, "first")

    datasets_df, rows_read = with_read_counter(
        spark, events_df.select("dataset").distinct()
    )
    monkeypatch.setattr(reorder, "advance", spy_advance)
    job._advance(datasets_df, None, "end")
    assert rows_read.value == 1 and not job.frames().isEmpty()
    assert ["MapInArrow" in plan for plan in plans] == [False, False]


def test_interpolated_table_is_correct_after_each_micro_batch(
    spark, tmp_path, arrivals
):
    runner = InboxRunner(spark, tmp_path)
    sent_messages = []
    job = InterpolateStream(spark, runner.output, bucket_ns=2 * SECOND)
    late_messages = arrivals[::40]
    on_time_messages = [m for n, m in enumerate(arrivals) if n % 40]
    for batch in [*cut(on_time_messages, 2), *cut(late_messages, 2)]:
        runner.send(batch)
        runner.run(job)
        sent_messages += batch
        assert_same_rows(
            job.frames(),
            select_columns(drives.interpolate(sent_messages), *KEY, *LABELS),
        )


def test_late_sample_rewrites_only_nearby_buckets(spark, tmp_path):
    runner = InboxRunner(spark, tmp_path)
    job = InterpolateStream(spark, runner.output, bucket_ns=SECOND)
    *drive, late_sample = build.number_messages(
        [*build.forward_drive(600), build.steering(0, angle=9.0)]
    )
    for batch in (
        drive,
        [late_sample | {"stamp_ns": build.EPOCH_NS + 30 * SECOND + 1}],
    ):
        runner.send([message for message in batch if message["topic"] != build.NEW_GPS])
        runner.run(job)

    rewritten_df = spark.read.parquet(str(max(Path(runner.output, "events").iterdir())))
    assert rewritten_df.select("bucket").distinct().count() == 3


def test_progress_accumulates_across_micro_batches(
    spark, tmp_path, awkward_corpus, arrivals
):
    runner = InboxRunner(spark, tmp_path)
    job = ProgressStream(spark, runner.output)
    job.announce(catalog_from_scans(read_table(spark, awkward_corpus, "bag_infos")))
    for batch in cut(arrivals, 2):
        runner.send(batch)
        runner.run(job)
        runner.forget_that_the_last_increment_finished()

    progress = {row["dataset"]: row for row in collect_rows(job.progress())}
    for drive in drives.group_by_drive(arrivals):
        timestamps = [
            frame["stamp_ns"] for frame in drives.filter_by_kind(drive, "camera")
        ]
        row = progress[drive[0]["dataset"]]
        assert (row["messages"], row["images"]) == (len(drive), len(timestamps))
        assert row["newest_frame_ns"] == max(timestamps, default=None)
    assert progress["frames only"]["complete"] and not progress["strays"]["complete"]
    assert (progress["strays"]["images"], progress["strays"]["expected_images"]) == (
        0,
        240,
    )


def test_statuses_are_correct_after_each_micro_batch(spark, tmp_path, awkward_corpus):
    scans = random.Random(0).sample(
        rows := table(awkward_corpus, "bag_infos"), len(rows)
    )
    runner = InboxRunner(spark, tmp_path, "bag_infos", schemas.SCANS)
    sent_scans = []
    for batch in cut(scans, 3):
        runner.send(batch)
        runner.run(job := CatalogStream(spark, runner.output))
        sent_scans += batch
        expected = select_columns(
            drives.admit(drives.build_catalog(sent_scans)),
            "bag_path",
            "status",
            "swapped",
        )
        assert_same_rows(job.statuses(), expected)


def test_bags_are_ingested_on_arrival_in_watched_directory(spark, tmp_path):
    content = odd_corpus.bag_tree()["root.bag"]
    tree = odd_corpus.bag_tree() | {"_x/a.bag": content, ".a.bag": content}
    job = IngestStream(spark, str(tmp_path / "store"))
    written_files = {}
    for batch in cut(list(tree.items()), 2):
        root = build.write_tree(
            tmp_path / "the tree", dict(batch) | {"b.part.bag": content}
        )
        job.watch(
            root, 8, unfinished="*.part.bag", availableNow=True
        ).awaitTermination()
        written_files |= dict(batch)
        expected = select_columns(
            read_bags(written_files)[1], *KEY, "dataset", "topic", "stamp_ns"
        )
        assert_same_rows(job.store.messages(), expected)
    assert job.store.quarantine().count() == 6


def test_watch_verifies_empty_shards_and_reverifies_modified_shards(spark, tmp_path):
    job = VerifyStream(spark, str(tmp_path / "out"))
    record = build.record(build.steering_example(1))

    def write_and_verify(files: dict[str, bytes]) -> list[tuple]:
        job.watch(
            build.write_tree(tmp_path / "in", files), availableNow=True
        ).awaitTermination()
        return sorted(
            job.verdicts().select("shard_path", "records", "passed").collect()
        )

    assert write_and_verify({"_x/train-0": record[:-1], "train-1": b""}) == [
        ("_x/train-0", 1, 0),
        ("train-1", 0, 0),
    ]
    assert write_and_verify({"_x/train-0": record}) == [
        ("_x/train-0", 1, 1),
        ("train-1", 0, 0),
    ]
    assert job.quarantine().isEmpty()


def test_every_incoming_shard_is_verified(spark, tmp_path, awkward_corpus):
    runner = InboxRunner(spark, tmp_path, "record_shards", schemas.RECORD_SHARDS)
    job = VerifyStream(spark, runner.output)
    for batch in cut(table(awkward_corpus, "record_shards"), 2):
        runner.send(batch)
        files_df = as_inline_files(runner.inbox.stream(), "shard_path")
        job.start(files_df, availableNow=True).awaitTermination()

    records = list(read_shards(odd_corpus.shard_tree()))
    verdict_by_column = dict(
        damaged="damaged", unparsed="unparsed", bad_images="bad_image", passed="passed"
    )
    expected = [
        {"shard_path": path, "records": len(verdicts)}
        | {
            column: verdicts.count(verdict)
            for column, verdict in verdict_by_column.items()
        }
        for path in {
            "B/train-00000-of-00002",
            *(record["shard_path"] for record in records),
        }
        for verdicts in [
            [record["verdict"] for record in records if record["shard_path"] == path]
        ]
    ]
    assert_same_rows(job.verdicts(), expected)
    assert job.quarantine().count() == sum(
        record["verdict"] != "passed" for record in records
    )
