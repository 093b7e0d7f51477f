"""Tests for the export job and its steps, verified against the output shards."""

import json
import logging
import math
from collections import Counter
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest

from roadreel import schemas
from roadreel.operators import training
from roadreel.operators.gate import MotionGateConfig
from roadreel.operators.sensors import select_camera_frames
from roadreel.operators.training import Sampling
from roadreel.plans import export
from roadreel.plans.export import Export, ExportOptions
from roadreel.plans.inputs import Recordings
from roadreel.plans.verify import verify_training_set
from roadreel.queries import jobs
from roadreel.queries import training as queries
from roadreel.sources.tables import read_table
from tests import builders as build
from tests import odd_corpus
from tests.brute_force import drives, images, table
from tests.brute_force.files import read_bags, read_shards
from tests.compare import (
    assert_same_rows,
    read_files_recursively,
    select_columns,
    collect_rows,
)

SMALL_SHARDS = ExportOptions(shard_size=5)


def read_stored_examples(output_dir) -> list[dict]:
    """Read the examples from an export's shards using the reference reader."""
    examples = []
    for record in read_shards(read_files_recursively(output_dir / "records")):
        assert record["status"] == "ok" and len(record["features"]) == 17
        example = {
            "shard": record["shard_path"],
            "record_index": record["record_index"],
        }
        for name, (kind, values) in record["features"].items():
            value = values if len(values) == 2 else values[0]
            is_text = kind == "bytes" and name != "image/encoded"
            column = name.removeprefix("image/").replace("/", "_")
            example[column] = value.decode() if is_text else value
        examples.append(example)
    return examples


def short_drive(spark, num_frames: int = 17) -> Recordings:
    catalog = spark.createDataFrame(
        [("drive/a.bag", "drive", 1, 1, 2, 1, [])], schemas.CATALOG
    )
    return Recordings.from_tables(
        catalog, build.message_table(spark, build.forward_drive(num_frames))
    )


def test_exports_bag_directory_to_shards(spark, tmp_path, caplog):
    bags_dir = build.write_tree(tmp_path / "in", odd_corpus.bag_tree())
    expected = drives.export(
        drives.combine(*read_bags(odd_corpus.bag_tree())), shard_size=5
    )

    with caplog.at_level(logging.WARNING):
        result = export.export_training_set(
            spark, bags_dir, str(tmp_path / "out"), SMALL_SHARDS
        )

    stored = read_stored_examples(tmp_path / "out")
    assert_same_rows(stored, expected)
    assert_same_rows(result.examples(), stored)
    assert {
        images.check_bytes(example["encoded"]).source_format for example in stored
    } == {"jpg"}
    assert build.plain_jpeg(16, 8) in [example["encoded"] for example in stored]

    assert [row.reason for row in result.quarantine().collect()] == ["undecodable"]
    assert ("written", "train", len(expected)) in result.counts().collect()
    assert result.label_statistics().where("n > 0").count() == 3
    assert "1 orphan files" in caplog.text and "catalog disagrees" in caplog.text


def test_center_only_uses_left_topics_for_miswired_drive(spark, tmp_path):
    content = build.bag(build.forward_drive(9))
    tree = {"miswired/2016-10-25-a.bag": content, "sound/a.bag": content}
    bags_dir = build.write_tree(tmp_path / "in", tree)
    options = ExportOptions(center_only=True)

    export.export_training_set(spark, bags_dir, str(tmp_path / "out"), options)

    messages = drives.combine(*read_bags(tree))
    center_only = [
        msg for msg in messages if drives.get_camera_side(msg) not in ("left", "right")
    ]
    assert len(drives.export(center_only)) == 6
    assert_same_rows(read_stored_examples(tmp_path / "out"), drives.export(center_only))


def test_interrupted_export_resumes_without_rewriting_shards(spark, tmp_path):
    recordings = short_drive(spark)
    partial_export = Export(spark, str(tmp_path))
    export.plan_export(partial_export, recordings, SMALL_SHARDS)
    export.write_missing_shards(partial_export, recordings, SMALL_SHARDS, at_most=1)
    (first_shard,) = (tmp_path / "records").iterdir()
    first_shard_mtime = first_shard.stat().st_mtime_ns
    assert not partial_export.is_complete
    assert json.loads((tmp_path / "export.json").read_text()) == {"complete": False}
    with pytest.raises(RuntimeError, match="shards are missing"):
        export.finish_export(partial_export)
    with pytest.raises(ValueError, match="other options"):
        export.export_recordings(recordings, str(tmp_path), resume=True)

    resumed = export.export_recordings(
        recordings, str(tmp_path), SMALL_SHARDS, resume=True
    )

    assert resumed.is_complete and first_shard.stat().st_mtime_ns == first_shard_mtime
    expected = drives.export(
        build.number_messages(build.forward_drive(17)), shard_size=5
    )
    assert_same_rows(read_stored_examples(tmp_path), expected)

    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    export.export_recordings(recordings, str(tmp_path), SMALL_SHARDS, resume=True)
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes


def test_rerun_overwrites_previous_export_or_fails_without_changes(spark, tmp_path):
    export.export_recordings(short_drive(spark), str(tmp_path), SMALL_SHARDS)
    png_options = replace(SMALL_SHARDS, image_format="png", dataset_id=7)
    export.export_recordings(short_drive(spark), str(tmp_path), png_options)
    assert {(e["format"], e["dataset_id"]) for e in read_stored_examples(tmp_path)} == {
        ("png", 7)
    }

    files_before = read_files_recursively(tmp_path, without="")
    with pytest.raises(FileExistsError, match="leave 3 files"):
        export.export_recordings(short_drive(spark, 6), str(tmp_path), SMALL_SHARDS)
    assert read_files_recursively(tmp_path, without="") == files_before


def test_smaller_export_with_same_shard_names_leaves_no_stale_records(spark, tmp_path):
    build.write_tree(tmp_path, {"records/notes.txt": b"mine"})
    for num_frames in (17, 6):
        export.export_recordings(short_drive(spark, num_frames), str(tmp_path))
    assert (
        verify_training_set(spark, str(tmp_path), image_size=(4, 2)).records_read == 6
    )
    splits = json.loads((tmp_path / "export.json").read_text())["splits"]
    assert splits == {"train": {"examples": 6, "shards": "records/train-*-of-00000"}}
    assert (tmp_path / "records/notes.txt").read_bytes() == b"mine"


def test_resume_reads_only_chunks_for_missing_shards(spark, tmp_path):
    drive = build.forward_drive(10)
    output_dir = tmp_path / "out"
    sixth_frame_index = [
        index for index, message in enumerate(drive) if "camera" in message
    ][5]
    chunks = drive[:sixth_frame_index], drive[sixth_frame_index:]
    bags_dir = build.write_tree(tmp_path / "in", {"a.bag": build.bag(*chunks)})
    with Recordings.from_bags(spark, bags_dir) as recordings:
        assert "camera" not in recordings.messages.columns
        export.plan_export(
            partial_export := Export(spark, str(output_dir)), recordings, SMALL_SHARDS
        )
        export.write_missing_shards(partial_export, recordings, SMALL_SHARDS, at_most=1)

    # Deliberately corrupt the first chunk, which has already been exported.
    build.write_tree(tmp_path / "in", {"a.bag": build.bag(*chunks, spoiled=0)})
    export.export_training_set(
        spark, bags_dir, str(output_dir), SMALL_SHARDS, resume=True
    )
    assert len(read_stored_examples(output_dir)) == 10
    missing_dir = str(tmp_path / "no bags")
    assert export.export_training_set(
        spark, missing_dir, str(output_dir), SMALL_SHARDS, True
    ).is_complete


def test_clock_offsets_apply_to_motion_gate_labels_and_reports(spark, tmp_path):
    speeds = {100: 5.0, 200: 5.0, 300: 5.0, 400: 0.5}
    messages = [
        build.steering(stamp_ns, speed=speed) for stamp_ns, speed in speeds.items()
    ]
    messages += [build.gps(370), *map(build.frame, (205, 305, 405, 505))]
    bags_dir = build.write_tree(tmp_path / "in", {"a.bag": build.bag(messages)})
    options = ExportOptions(
        gate=MotionGateConfig(warmup=1), steering_offset_ns=10, gps_offset_ns=-60
    )

    result = export.export_training_set(spark, bags_dir, str(tmp_path / "out"), options)

    get_timestamps = itemgetter("timestamp", "steer_timestamp", "gps_timestamp")
    assert list(map(get_timestamps, read_stored_examples(tmp_path / "out"))) == [
        (305, [210, 310], [310, 310]),
        (405, [310, 410], [310, 310]),
    ]
    transitions = result.gate_transitions().select(
        "stamp_ns", "frame_ns", "opened", "speed", "gear"
    )
    assert sorted(transitions.collect()) == [
        (210, 305, True, 5.0, 0),
        (410, 505, False, 0.5, 0),
    ]
    assert result.missing_neighbours().collect() == [(".", 2, 0, 1, 1, 0, 95, 95)]


def test_export_without_frames_writes_no_shards(spark, tmp_path):
    result = export.export_recordings(short_drive(spark, 0), str(tmp_path))
    assert result.is_complete and result.examples().isEmpty()
    assert list(read_files_recursively(tmp_path)) == ["export.json"]


def test_validation_set_motion_gate_uses_only_center_frames(spark, corpus):
    messages = drives.combined_corpus(corpus)
    center_only = [
        msg for msg in messages if drives.get_camera_side(msg) not in ("left", "right")
    ]
    expected = drives.export(center_only, "validation", "png")
    assert_same_rows(jobs.export_validation_set(spark, corpus), expected)


def test_resumed_export_matches_uninterrupted_export(spark, corpus):
    examples = drives.export(drives.combined_corpus(corpus))
    expected = [
        {"shard": shard, "records": len(records)}
        | {"first_ns": records[0]["timestamp"], "last_ns": records[-1]["timestamp"]}
        | {
            "center_records": sum(
                record["frame_id"] == "center_camera" for record in records
            )
        }
        for shard, (*records,) in groupby(examples, itemgetter("shard"))
    ]
    assert_same_rows(jobs.export_resume(spark, corpus), expected)


def compute_expected_outcomes(
    corpus: str, draw_rows: list[dict], train_below: float, keep: float
) -> list[dict]:
    draws_by_frame = {(row["bag_path"], row["seq"]): row["draw"] for row in draw_rows}
    frames = []
    for frame in drives.align(drives.combined_corpus(corpus)):
        draw = draws_by_frame[frame["bag_path"], frame["seq"]]
        side = drives.get_camera_side(frame)
        is_valid = not images.check(frame["camera"]).error
        drop_conditions = {
            "gated": not frame["kept"],
            "unsampled": draw >= keep,
            "side_validation": draw >= train_below and side != "center",
            "invalid": not is_valid,
        }
        outcome = next(filter(drop_conditions.get, drop_conditions), "written")
        split = (
            None
            if outcome != "written"
            else "train" if draw < train_below else "validation"
        )
        fields = {
            "side": side,
            "valid": is_valid,
            "outcome": outcome,
            "split": split,
            "shard": None,
        }
        frames.append(frame | fields)
    return frames


def test_dry_run_counts_frames_by_outcome(spark, corpus):
    frames = compute_expected_outcomes(
        corpus, collect_rows(queries.assign_split(spark, corpus)), 0.9, keep=1
    )
    counts = Counter((frame["outcome"], frame["split"]) for frame in frames)
    assert {
        row[:2]: row.frames for row in queries.export_counts(spark, corpus).collect()
    } == counts


def test_every_frame_has_one_outcome(spark, corpus):
    rows = collect_rows(jobs.export_train_validation(spark, corpus))
    frames = compute_expected_outcomes(corpus, rows, train_below=0.4, keep=0.5)

    expected = [frame for frame in frames if not frame["split"]]
    for split in ("train", "validation"):
        expected += drives.assign_shards(
            [frame for frame in frames if frame["split"] == split], split
        )
    columns = ("bag_path", "seq", "side", "kept", "valid", "outcome", "split", "shard")
    assert_same_rows(rows, select_columns(expected, *columns))


def test_build_examples_matches_reference(spark, corpus):
    exported = filter(drives.is_written, drives.align(table(corpus, "messages")))
    expected = [
        select_columns([f], "bag_path", "seq")[0] | drives.example_of(f)
        for f in exported
    ]
    assert_same_rows(queries.build_examples(spark, corpus), expected)


def test_label_statistics_ignore_padding(spark, corpus):
    exported = list(
        filter(drives.is_written, drives.align(drives.combined_corpus(corpus)))
    )
    expected = []
    for measure, kind in (("angle", "steering"), ("lat", "gps"), ("long", "gps")):
        samples = [
            sample for frame in exported for sample in drives.neighbours(frame, kind)
        ]
        values = np.array([drives.value(sample, measure) for sample in samples], float)
        values = values[np.isfinite(values)]
        aggregations = {
            "mean": np.mean,
            "std": np.std,
            "minimum": np.min,
            "maximum": np.max,
        }
        expected.append(
            {
                "measure": measure,
                "n": len(values),
                "skipped": len(samples) - len(values),
            }
            | {
                name: float(aggregate(values))
                for name, aggregate in aggregations.items()
            }
        )
    assert_same_rows(queries.export_label_stats(spark, corpus), expected)


def test_report_reconciles_catalog_and_export_counts(spark, corpus):
    counts = {}
    for file in drives.admit(drives.build_catalog(table(corpus, "bag_infos"))):
        if file["status"] == "admitted":
            drive_counts = counts.setdefault(file["dataset"], Counter())
            for entry in drives.listed_topics(file):
                kind = drives.get_topic_kind(entry["topic"])
                message_count = entry["messages"] or 0
                drive_counts["expected_images"] += message_count * (kind == "camera")
                drive_counts["expected_messages"] += message_count * (
                    kind in ("camera", *training.EXPORT_KINDS)
                )
    messages = drives.combined_corpus(corpus)
    for kind in ("camera", *training.EXPORT_KINDS):
        for message in drives.filter_by_kind(messages, kind):
            counts[message["dataset"]]["read_messages"] += 1
    for frame in drives.align(messages):
        drop_reason = "invalid" if frame["kept"] else "discarded"
        counts[frame["dataset"]][
            "written" if drives.is_written(frame) else drop_reason
        ] += 1
    counts[""] = sum(counts.values(), Counter())

    outcomes = ("written", "discarded", "invalid")
    columns = ("expected_images", "expected_messages", "read_messages", *outcomes)
    expected = [
        {name: totals[name] for name in columns}
        | {"is_total": dataset == "", "dataset": dataset}
        | {"messages_match": totals["read_messages"] == totals["expected_messages"]}
        | {
            "images_match": sum(totals[outcome] for outcome in outcomes)
            == totals["expected_images"]
        }
        for dataset, totals in counts.items()
    ]
    assert_same_rows(jobs.export_report(spark, corpus), expected)


def test_random_draws_are_uniform_and_determine_split(spark, medium_corpus):
    rows = collect_rows(queries.assign_split(spark, medium_corpus))
    for group in [rows, *drives.group_by_drive(rows)]:
        draws = np.sort([row["draw"] for row in group])
        assert np.abs(
            draws - np.arange(len(draws)) / len(draws)
        ).max() <= 3 / math.sqrt(len(draws))
    for row in rows:
        holdout_split = "validation" if row["side"] == "center" else None
        assert row["split"] == ("train" if row["draw"] < 0.9 else holdout_split)


def test_sampling_is_deterministic_for_given_seed(spark, medium_corpus):
    def collect_keys(df) -> set:
        return set(df.select("bag_path", "seq").collect())

    frames = select_camera_frames(read_table(spark, medium_corpus, "messages"))
    sampled_keys = collect_keys(queries.sample_frames(spark, medium_corpus))
    total = frames.count()
    assert abs(len(sampled_keys) - total / 4) <= 3 * math.sqrt(total)
    assert (
        collect_keys(training.sample_frames(frames.repartition(5), 0.25))
        == sampled_keys
    )
    assert collect_keys(training.sample_frames(frames, 0.25, seed=1)) != sampled_keys
    assert [
        training.sample_frames(frames, fraction).count() for fraction in (0, 1, 1.5)
    ] == [total] * 3


@pytest.mark.parametrize("wrong", [{"keep": -0.1}, {"split": "test"}, {"split": 1.5}])
def test_rejects_invalid_sampling_options(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Sampling(**wrong)
