"""Edge-case tests with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadreel import schemas
from roadreel.functions.clock import MINUTE, format_nanos, to_nanos, utc_day
from roadreel.functions.names import name_matches, parent_folder
from roadreel.operators.admission import admit_files, dataset_ranges
from roadreel.operators.alignment import asof_join, bracket_frames, bracket_pairs
from roadreel.operators.catalog import expected_counts
from roadreel.operators.gate import apply_motion_gate
from roadreel.operators.interpolation import interpolate_frames
from roadreel.operators.recordings import combine_recordings
from roadreel.operators.shards import assign_shards
from tests.builders import (
    CENTER,
    EPOCH_NS,
    LEFT,
    NEW_GPS,
    OLD_GPS,
    RIGHT,
    frame,
    gear,
    message_table,
    steering,
)


def collect_in_time_order(frames_df, *columns) -> list[tuple]:
    return [
        tuple(row)
        for row in frames_df.orderBy("stamp_ns", "seq").select(*columns).collect()
    ]


def make_catalog_df(spark, files: dict[str, tuple]):
    rows = [
        (f"drive/{name}", "drive", 1, start, end, None, topics)
        for name, (start, end, *topics) in files.items()
    ]
    return spark.createDataFrame(rows, schemas.CATALOG)


@pytest.mark.parametrize("epoch", [0, EPOCH_NS])
def test_brackets_and_interpolation(spark, epoch):
    samples = [
        steering(epoch + t, angle) for t, angle in [(100, 1.0), (200, 3.0), (400, -1.0)]
    ]
    frames = [frame(epoch + t) for t in (50, 100, 150, 200, 350, 500)]
    messages_df = message_table(spark, samples + frames)

    bracketed_df = bracket_frames(messages_df).withColumns(
        bracket_pairs("steering") | bracket_pairs("gps")
    )
    expected_pairs = [[1, 1], [1, 1], [1, 3], [1, 3], [3, -1], [-1, -1]]
    assert collect_in_time_order(bracketed_df, "steer_angle", "gps_lat") == [
        (pair, [0, 0]) for pair in expected_pairs
    ]
    expected_angles = [0.0, 1.0, 2.0, 3.0, 0.0, -1.0]
    assert collect_in_time_order(interpolate_frames(messages_df), "angle", "lat") == [
        (a, 0.0) for a in expected_angles
    ]


def test_equal_timestamps_do_not_duplicate_rows(spark):
    frames = [frame(10, topic) for topic in (LEFT, CENTER, RIGHT)]
    messages_df = message_table(spark, [steering(10, 1.0), steering(10, 2.0), *frames])
    assert (
        collect_in_time_order(interpolate_frames(messages_df), "angle") == [(2.0,)] * 3
    )


def test_motion_gate_evaluates_samples_using_gear_at_frame_time(spark):
    samples = [steering(t, speed=0.5 if t == 130 else 1.0) for t in range(10, 261, 10)]
    gears = [gear(242, 2), gear(252, 4), gear(262, 2)]
    run_lengths = {
        105: 10,
        110: 10,
        115: 11,
        135: 0,
        235: 10,
        241: 11,
        245: 11,
        255: 12,
        265: 0,
    }
    gated_df = apply_motion_gate(
        message_table(spark, samples + gears + [frame(t) for t in run_lengths])
    )
    assert collect_in_time_order(gated_df, "run_length", "kept") == [
        (n, n > 10) for n in run_lengths.values()
    ]


def test_asof_join_supports_arbitrary_schemas(spark):
    trips_df = spark.createDataFrame(
        [("a", 5), ("a", 10), ("b", 10)], "car STRING, t INT"
    )
    stops_df = spark.createDataFrame(
        [("a", 5, 1), ("a", 5, 2), ("a", 20, 3)], "car STRING, t INT, n INT"
    )

    def collect_matches(direction: str) -> list:
        joined_df = asof_join(
            trips_df, {"stop": stops_df}, direction, on="t", by=["car"], ties=["n"]
        )
        return [n for (n,) in joined_df.orderBy("car", "t").select("stop.n").collect()]

    assert collect_matches("backward") == [None, 2, None]
    assert collect_matches("forward") == [1, 3, None]


def test_orphan_file_is_not_reevaluated(spark):
    minute_ranges = {"a": (100, 105), "b": (125, 130), "c": (115, 120), "d": (200, 205)}
    files = {
        name: (start * MINUTE, end * MINUTE)
        for name, (start, end) in minute_ranges.items()
    }
    status_df = admit_files(make_catalog_df(spark, files | {"0": (None, 900 * MINUTE)}))

    statuses = [row.status for row in status_df.orderBy("bag_path").collect()]
    assert statuses == ["untimed", "admitted", "orphan", "admitted", "orphan"]
    assert dataset_ranges(status_df).first()[-2:] == (100 * MINUTE, 120 * MINUTE)


def test_newer_gps_topic_takes_precedence_per_file(spark):
    files = {"x.bag": (1, 2, (NEW_GPS, 3), (OLD_GPS, 5)), "y.bag": (1, 2, (OLD_GPS, 4))}
    counts_df = expected_counts(
        admit_files(make_catalog_df(spark, files)), {"fixes": (NEW_GPS, OLD_GPS)}
    )
    assert counts_df.first().fixes == 7


def test_one_miswired_file_swaps_cameras_for_entire_drive(spark):
    files_df = admit_files(
        make_catalog_df(spark, {"2016-10-25-x.bag": (None, None), "a.bag": (1, 2)})
    )
    frames = [frame(1, LEFT), frame(2, CENTER, frame_id="odd"), frame(3, RIGHT)]
    combined_df = combine_recordings(message_table(spark, frames), files_df)
    expected = [(CENTER, "center_camera"), (LEFT, "odd"), (RIGHT, "right_camera")]
    assert collect_in_time_order(combined_df, "topic", "frame_id") == expected


@pytest.mark.parametrize(
    ("frames", "shards"),
    [
        (5, {"train-00000-of-00000": 5}),
        (13_001, {"train-00000-of-00001": 6501, "train-00001-of-00001": 6500}),
    ],
)
def test_shards_are_balanced_and_suffixed_with_last_shard_index(spark, frames, shards):
    identity_exprs = (
        "'d' AS dataset",
        "-id AS stamp_ns",
        "'t' AS topic",
        "'b' AS bag_path",
        "id AS seq",
    )
    sharded_df = assign_shards(
        spark.range(frames).selectExpr("'train' AS split", *identity_exprs)
    )
    sizes_df = sharded_df.groupBy("shard", "shard_records").agg(
        count("*"), F.max("record_index") + 1
    )
    assert sorted(map(tuple, sizes_df.collect())) == [
        (name, n, n, n) for name, n in shards.items()
    ]


def test_timestamp_formatting_truncates_and_ignores_session_time_zone(spark):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    df = pacific_session.sql("SELECT 1457836200 AS s, 999999999 AS ns").withColumn(
        "t", to_nanos("s", "ns")
    )
    formatted = df.select(
        format_nanos("t"), format_nanos("t", " ", 9), utc_day("timestamp(s)")
    ).first()
    assert formatted == (
        "2016-03-13T02:30:00.999999",
        "2016-03-13 02:30:00.999999999",
        "2016-03-13",
    )


def test_path_functions_extract_parent_and_match_base_name_only(spark):
    paths_df = spark.createDataFrame(
        [("a_1.bag",), ("ax1.bag",), ("a_2/b/x.bag",)], "path STRING"
    )
    rows = paths_df.select(
        parent_folder("path"), name_matches("path", "a_?*.bag")
    ).collect()
    assert rows == [(".", True), (".", False), ("a_2/b", False)]
