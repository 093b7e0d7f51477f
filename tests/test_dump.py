"""Test the dump job by checking its output files."""

import csv
import io
from collections import Counter

import pytest
import yaml

from roadreel.plans import dump
from roadreel.queries import jobs
from tests import builders as build
from tests import odd_corpus
from tests.brute_force import drives, images, table
from tests.brute_force.files import read_bags
from tests.compare import assert_same_rows, read_files_recursively, select_columns

CAMERA_COLUMNS = ("dataset", "timestamp", "width", "height", "frame_id", "filename")
LABELS = ("angle", "torque", "speed", "lat", "long", "alt")
DRIVE = "day 1/Straße=夜%20"
MESSAGES = drives.combine(*read_bags(odd_corpus.bag_tree()))


@pytest.fixture(scope="module")
def bags(tmp_path_factory) -> str:
    return build.write_tree(tmp_path_factory.mktemp("bags"), odd_corpus.bag_tree())


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("dump")


@pytest.fixture(scope="module")
def written(spark, bags, output) -> dump.Dump:
    return dump.dump_datasets(spark, bags, str(output))


def test_tables_contain_corrected_messages(written):
    frames = drives.dumped_frames(MESSAGES)
    assert_same_rows(written.read(dump.CAMERA), select_columns(frames, *CAMERA_COLUMNS))
    assert_same_rows(
        written.read(dump.INTERPOLATED),
        select_columns(frames, "index", *CAMERA_COLUMNS, *LABELS),
    )
    assert_same_rows(written.read(*dump.SENSOR_TABLES), drives.dumped_samples(MESSAGES))


def test_each_drive_has_all_tables_with_headers(written, output):
    files = read_files_recursively(output / DRIVE)
    csv_paths = {path for path in files if path.endswith(".csv")}
    table_names = (
        "camera",
        "steering",
        "gps",
        "imu",
        "gear",
        "throttle",
        "brake",
        "interpolated",
    )
    assert csv_paths == {f"{name}/part-00000.csv" for name in table_names}
    assert files["imu/part-00000.csv"] == b"timestamp,ax,ay,az\n"
    header = next(
        csv.reader(io.StringIO(files["interpolated/part-00000.csv"].decode()))
    )
    assert header == ["index", *CAMERA_COLUMNS[1:], *LABELS]


def test_each_camera_row_has_an_image_file(written, output):
    frames = drives.dumped_frames(MESSAGES)
    last_frame_by_path = {
        output / frame["dataset"] / frame["filename"]: frame for frame in frames
    }
    assert set(last_frame_by_path) == set(output.rglob("*.jpg"))
    for path, frame in last_frame_by_path.items():
        assert images.check_bytes(path.read_bytes())[1:] == (
            "jpg",
            frame["width"],
            frame["height"],
        )
        if images.check(frame["camera"]).source_format == "jpg":
            assert path.read_bytes() == frame["camera"]["data"]


def test_each_accepted_bag_has_an_info_file(written, output):
    info_files = {
        path: text
        for path, text in read_files_recursively(output).items()
        if path.endswith(".yaml")
    }
    stems = ["root", "_swapped/.hidden", f"{DRIVE}/a", f"{DRIVE}/b.1", f"{DRIVE}/c"]
    assert set(info_files) == {f"{stem}.yaml" for stem in stems}
    info = yaml.safe_load(info_files[f"{DRIVE}/c.yaml"])
    content = odd_corpus.bag_tree()[f"{DRIVE}/c.bag"]
    message_type = {
        "type": "test_msgs/Message",
        "md5": content.split(b"md5sum=")[1][:32].decode(),
    }
    chunk_bytes = int.from_bytes(content.split(b"size=")[1][:4], "little")
    assert info == {
        **{
            "path": f"{DRIVE}/c.bag",
            "version": 2.0,
            "size": len(content),
            "indexed": True,
        },
        **{
            "start": build.EPOCH_NS + 9,
            "end": build.EPOCH_NS + 9,
            "duration": 0,
            "messages": 1,
        },
        **{
            "compression": "none",
            "uncompressed": chunk_bytes,
            "compressed": chunk_bytes,
        },
        "types": [message_type],
        "topics": [
            {"topic": build.OLD_GPS, **message_type, "messages": 1, "connections": 1}
        ],
    }


def test_reports_list_skipped_input_quarantined_frames_and_counts(written):
    skipped_counts = Counter(row.status for row in written.skipped_input().collect())
    assert skipped_counts == {"untimed": 5, "orphan": 1, "damaged": 1}
    assert written.quarantine().select("dataset", "reason").collect() == [
        (DRIVE, "undecodable")
    ]
    expected_counts = [
        {"dataset": drive[0]["dataset"], "messages": len(drive)}
        | {"images": len(drives.filter_by_kind(drive, "camera"))}
        for drive in drives.group_by_drive(MESSAGES)
    ]
    assert_same_rows(written.counts(), expected_counts)


def test_dump_is_idempotent(spark, written, bags, output):
    files_before = read_files_recursively(output)
    rerun = dump.dump_datasets(spark, bags, str(output))
    assert read_files_recursively(output) == files_before
    assert rerun.read(dump.CAMERA).count() == len(drives.dumped_frames(MESSAGES))


def test_late_camera_swap_is_rejected_for_existing_output_and_recorded_in_new_output(
    spark, tmp_path
):
    content = build.bag([build.frame(7, build.LEFT)])
    bags = build.write_tree(tmp_path / "in", {"d/a.bag": content})
    dump.dump_datasets(spark, bags, str(tmp_path / "used"))
    files_before = read_files_recursively(tmp_path / "used", without="")

    build.write_tree(tmp_path / "in", {"d/2016-10-25-b.bag": content})
    with pytest.raises(FileExistsError, match="1 files .* such as d/left/7.jpg"):
        dump.dump_datasets(spark, bags, str(tmp_path / "used"))
    assert read_files_recursively(tmp_path / "used", without="") == files_before

    dump.dump_datasets(spark, bags, str(tmp_path / "new"))
    files = read_files_recursively(tmp_path / "new/d")
    assert "center/7.jpg" in files and "remap" not in yaml.safe_load(files["a.yaml"])
    assert yaml.safe_load(files["2016-10-25-b.yaml"])["remap"] == {
        "/left_camera/image_color": "/center_camera/image_color",
        "/left_camera/image_color/compressed": "/center_camera/image_color/compressed",
        "/center_camera/image_color": "/left_camera/image_color",
        "/center_camera/image_color/compressed": "/left_camera/image_color/compressed",
        "left_camera": "center_camera",
        "center_camera": "left_camera",
    }


def test_messages_only_skips_image_dependent_outputs(spark, bags, tmp_path):
    sensor_dump = dump.dump_datasets(spark, bags, str(tmp_path), messages_only=True)
    assert_same_rows(
        sensor_dump.read(*dump.SENSOR_TABLES), drives.dumped_samples(MESSAGES)
    )
    excluded_suffixes = (".jpg", "camera/part-00000.csv", "interpolated/part-00000.csv")
    assert not [
        path
        for path in read_files_recursively(tmp_path)
        if path.endswith(excluded_suffixes)
    ]


def test_deduplicates_frames_by_filename_keeping_last(spark, corpus):
    frames = drives.dumped_frames(drives.combined_corpus(corpus), "png")
    frame_counts = Counter((frame["dataset"], frame["filename"]) for frame in frames)
    last_frame_by_key = {
        (frame["dataset"], frame["filename"]): frame for frame in frames
    }
    expected = [
        select_columns([frame], "dataset", "filename", "width", "height")[0]
        | {
            "frames": frame_counts[key],
            "passed_through": images.check(frame["camera"])[1] == "png",
        }
        for key, frame in last_frame_by_key.items()
    ]
    assert_same_rows(jobs.dump_drives_png(spark, corpus), expected)


def test_camera_table_preserves_special_characters(spark, corpus):
    expected = select_columns(
        drives.dumped_frames(table(corpus, "messages")), *CAMERA_COLUMNS
    )
    assert_same_rows(jobs.camera_table(spark, corpus), expected)
