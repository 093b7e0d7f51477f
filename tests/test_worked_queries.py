"""Edge-case tests for the report queries, using small inputs and hand-computed results."""

import math
from datetime import timedelta

import pytest

from roadreel.queries import (
    alignment,
    catalog,
    gate,
    geography,
    images,
    quality,
    sensors,
)
from tests import builders as build
from tests import odd_corpus
from tests.builders import (
    CENTER,
    LEFT,
    NEW_GPS,
    OLD_GPS,
    RECORDED,
    SECOND,
    STEERING,
    frame,
    gear,
    gps,
    steering,
)
from tests.compare import assert_same_rows


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query assertion helper."""

    def write_tables(messages=(), **tables):
        folder = odd_corpus.write(
            tmp_path, {"messages": build.number_messages(messages), **tables}
        )

        def expect(query, columns: str, *expected_rows: tuple) -> None:
            assert_same_rows(
                query(spark, folder),
                [dict(zip(columns.split(), r)) for r in expected_rows],
            )

        return expect

    return write_tables


def scan(
    name: str,
    start: float | None = 0,
    end: float | None = 1,
    *topic_counts,
    **overrides,
) -> dict:
    topics = [{"topic": topic, "messages": count} for topic, count in topic_counts]
    times = {"scanned_at": RECORDED, "start_s": start, "end_s": end}
    return {
        "bag_path": f"drive/{name}",
        "dataset": "drive",
        "topics": topics,
        **times,
        **overrides,
    }


def sample(kind: str, stamp_ns: int, **payload) -> dict:
    topic = "/vehicle/imu/data_raw" if kind == "imu" else f"/vehicle/{kind}_report"
    return {"topic": topic, "stamp_ns": stamp_ns, kind: payload}


def test_motion_gate_reports(given):
    # The gate opens at sample 11, closes at 20 and reopens at 31. Sample 40 fails on its frame's gear.
    speeds = dict.fromkeys([*range(1, 11), *range(21, 32), 40], 5.0) | {
        11: 1.0,
        20: 0.999,
        70: 0.0,
    }
    messages = [
        steering(stamp_ns, stamp_ns / 2, speed) for stamp_ns, speed in speeds.items()
    ]
    messages += [frame(11), frame(12), frame(12, LEFT), frame(21), frame(35), frame(50)]
    expect = given(
        [*messages, gear(33, 3), gear(45, 2), gps(12)], bag_infos=[scan("a.bag")]
    )

    expect(
        gate.gate_transitions,
        "stamp_ns frame_ns opened speed gear",
        (11, 12, True, 1.0, 0),
        (20, 21, False, 0.999, 0),
        (31, 35, True, 5.0, 3),
        (40, 50, False, 5.0, 2),
    )
    expect(
        lambda *args: gate.assign_samples_to_frames(*args).where(
            "stamp_ns IN (11, 40, 70)"
        ),
        "stamp_ns frame_ns frame_topic gear_state moving_forward",
        (11, 12, CENTER, None, True),
        (40, 50, CENTER, 2, False),
        (70, None, None, None, None),
    )
    segments = (1, 12, 12, 2, 1), (2, 35, 35, 1, 1)
    expect(
        gate.driving_segments,
        "segment first_ns last_ns frames center_frames",
        *segments,
    )
    expect(
        gate.gate_threshold_sweep,
        "min_speed warmup kept_frames",
        *[(1, 0, 4), (1, 10, 3), (1, 25, 0)],
        *[(2, 0, 2), (2, 10, 1), (2, 25, 0)],
        *[(5, 0, 2), (5, 10, 1), (5, 25, 0)],
    )
    labels = ("center/12.jpg", 11, 6.0, 37.5), ("center/35.jpg", 11, 17.5, 37.5)
    expect(gate.moving_frame_labels, "filename run_length angle lat", *labels)
    expect(
        quality.missing_neighbours,
        "kept_frames no_next_steering no_prev_gps no_next_gps max_steering_age_ns max_gps_age_ns",
        (3, 0, 2, 1, 4, 23),
    )


def test_timelines_with_ties_and_gaps(given):
    samples = [
        steering(10, 9.0),
        steering(10, 1.0),
        steering(30, None),
        steering(50, 5.0),
    ]
    expect = given(
        [frame(5), *samples, frame(20, LEFT), frame(20), gps(60, 2.0), frame(50)]
    )

    expect(
        alignment.merge_timelines,
        "stamp_ns frames steering_samples gps_samples angle",
        *[(5, 1, 0, 0, None), (10, 0, 2, 0, 1.0), (20, 2, 0, 0, None)],
        *[(30, 0, 1, 0, None), (50, 1, 1, 0, 5.0), (60, 0, 0, 1, None)],
    )
    expect(
        alignment.fill_timeline,
        "stamp_ns angle lat",
        *[(5, None, None), (10, 1.0, None), (20, 2.0, None)],
        *[(30, 3.0, None), (50, 5.0, None), (60, 5.0, 2.0)],
    )
    expected_order = [0, 1, 2, 6, 5, 3, 8, 4, 7]
    expect(alignment.order_by_event_time, "position seq", *enumerate(expected_order, 1))
    expect(
        quality.label_agreement,
        "frames compared mean_difference rms_difference max_difference",
        (4, 2, 1.0, 1.0, 1.0),
    )
    expect(
        quality.stamp_collisions,
        "source stamp_ns messages last_seq",
        ("steering", 10, 2, 2),
    )


def test_shifted_clocks_and_vehicle_state(given):
    step_ns = SECOND // 10
    messages = [
        frame(3 * step_ns),
        steering(0, 1.0),
        steering(step_ns, 2.0),
        gps(4 * step_ns),
    ]
    messages += [gear(0, 4), gear(2 * step_ns, 5), gear(3 * step_ns, 2)]
    messages += [sample("throttle", n * step_ns, pedal_input=n / 4) for n in (0, 4)]
    messages += [sample("brake", 4 * step_ns, pedal_input=1.0)]
    messages += [sample("imu", 0, linear_acceleration={"x": 1.0, "y": 2.0, "z": None})]
    expect = given(messages, bag_infos=[scan("a.bag")])

    expect(
        alignment.bracket_shifted_clocks,
        "steer_prev_ns steer_next_ns angle_prev angle_next gear_state gps_prev_ns gps_next_ns",
        (2 * step_ns, 3 * step_ns, 1.0, 2.0, 4, -step_ns, None),
    )
    state_columns = "ax ay az throttle_input brake_input gear_state"
    expect(
        alignment.interpolate_vehicle_state,
        state_columns,
        (1.0, 2.0, 0.0, 0.75, 0.0, 5),
    )
    expect(
        sensors.steering_table, "angle torque speed", (1.0, 0.5, 5.0), (2.0, 0.5, 5.0)
    )
    expect(
        sensors.gps_table, "status service lat long alt", (0, 1, 37.5, -122.25, 10.0)
    )
    expect(sensors.imu_table, "ax ay az", (1.0, 2.0, None))
    expect(sensors.gear_table, "gear_state gear_cmd", (4, 0), (5, 0), (2, 0))
    expect(
        sensors.throttle_table, "stamp_ns throttle_input", (0, 0.0), (4 * step_ns, 1.0)
    )
    expect(sensors.brake_table, "brake_input", (1.0,))


def test_sampling_intervals_and_out_of_order_messages(given):
    timestamps = [0, 10, 11, 11, 13, 15, 25, 36, 37]
    expect = given([frame(240 * SECOND + 11), *map(steering, timestamps)])
    expect(
        quality.sampling_intervals,
        "topic messages unset_stamps intervals median_ns max_ns dropouts",
        (STEERING, 9, 1, 6, 2, 11, 1),
        (CENTER, 1, 0, 0, None, None, 0),
    )
    expect(
        quality.disorder_profile,
        "topic messages behind beyond_buffer max_delay_ns",
        (STEERING, 8, 8, 1, 240 * SECOND + 1),
        (CENTER, 1, 0, 0, 0),
    )


def test_drive_summary_and_image_formats(given):
    # Synthetic image bytes: a bare JPEG signature, a truncated signature and a null.
    cameras = [
        build.compressed_image(data) for data in (b"\xff\xd8\xff", b"\xff\xd8", None)
    ]
    gps_fixes = [
        gps(0, 0.0),
        gps(10 * SECOND, 1.0),
        gps(20 * SECOND + 1, 2.0),
        gps(5, 91.0),
    ]
    speed_samples = [steering(1, speed=speed) for speed in (1.0, 4.0, math.inf)]
    frames = [frame(2, camera=camera) for camera in cameras]
    expect = given(gps_fixes + speed_samples + frames, bag_infos=[scan("a.bag")])
    expect(
        geography.drive_summary,
        "frames kept_frames mean_speed max_speed fixes distance_m",
        (3, 0, 2.5, 4.0, 3, 6_371_000 * math.pi / 180),
    )
    formats = ("jpg", 1, 3), ("unknown", 2, 2)
    expect(images.detect_image_formats, "detected frames size_bytes", *formats)


def test_catalog_reports(given):
    scans = [
        scan("a.bag", 10, 20, (NEW_GPS, 1), (OLD_GPS, 2), (STEERING, None)),
        scan("b.bag", 1300, 1220, (OLD_GPS, 0)),
        scan("c.bag", 5, 620, (OLD_GPS, 1), (OLD_GPS, 2), (STEERING, 0)),
        scan("d.bag", 1901, 1902),
        scan("e.bag", None, None, topics=None),
    ]
    unmatched_messages = [steering(1, bag_path=f"drive/{name}.bag") for name in "ef"]
    expect = given(
        [gps(1), gps(1, topic=OLD_GPS), steering(1), *unmatched_messages],
        bag_infos=scans * 2,
    )

    expect(
        catalog.topic_index,
        "topic position bag_path messages",
        *[(NEW_GPS, 1, "drive/a.bag", 1), (OLD_GPS, 1, "drive/c.bag", 3)],
        *[(STEERING, 1, "drive/c.bag", 0), (STEERING, 2, "drive/a.bag", 0)],
    )
    expect(
        catalog.reconcile_counts,
        "bag_path topic expected actual reason",
        ("drive/a.bag", OLD_GPS, 2, 1, "missing"),
        ("drive/a.bag", STEERING, 0, 1, "extra"),
        ("drive/c.bag", OLD_GPS, 3, 0, "undecoded"),
        ("drive/e.bag", STEERING, 0, 1, "unindexed"),
        ("drive/f.bag", STEERING, 0, 1, "uncatalogued"),
    )
    expect(
        catalog.regroup_orphan_files,
        "bag_path status recording recording_files last_ns",
        ("drive/a.bag", "admitted", 1, 3, 1300 * SECOND),
        ("drive/b.bag", "orphan", 1, 3, 1300 * SECOND),
        ("drive/c.bag", "admitted", 1, 3, 1300 * SECOND),
        ("drive/d.bag", "orphan", 2, 1, 1902 * SECOND),
    )


def test_dataset_discovery_and_catalog_upsert(given):
    def make_rescan(name: str, scan_id: int, days: int, removed: bool = False) -> dict:
        return scan(
            name,
            scan_id=scan_id,
            removed=removed,
            scanned_at=RECORDED + timedelta(days),
        )

    sizes = {
        "b.bag": 2,
        "._a.bag": 0,
        "c.BAG": 9,
        "2016-10-25/a.bag": 1,
        "x/y/2016-10-25.bag": 3,
    }
    expect = given(
        bag_files=[
            {"file_path": path, "content": bytes(size)} for path, size in sizes.items()
        ],
        bag_infos=[
            scan(name, 0, 1, (STEERING, 7)) for name in ("older", "tied", "gone")
        ],
        bag_rescans=[
            *(
                make_rescan("older", 1, -1),
                make_rescan("tied", 3, 0),
                make_rescan("tied", 2, 0, removed=True),
            ),
            *(
                make_rescan("gone", 4, 2, removed=True),
                make_rescan("gone", 5, 1),
                make_rescan("new", 6, 0, True),
            ),
        ],
    )
    expect(
        catalog.discover_datasets,
        "dataset files size_bytes first_file swapped",
        (".", 2, 2, "._a.bag", False),
        ("2016-10-25", 1, 1, "a.bag", False),
        ("x/y", 1, 3, "2016-10-25.bag", True),
    )
    merged = ("drive/older", None, 7), ("drive/tied", 3, 0)
    expect(catalog.upsert_catalog, "bag_path scan_id messages", *merged)
