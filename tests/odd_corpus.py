"""Generate a small synthetic corpus of edge cases: ties, gaps, nulls and corrupted bytes."""

import math
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests import builders as build
from tests.builders import (
    CENTER,
    EPOCH_NS,
    LEFT,
    NEW_GPS,
    OLD_GPS,
    RECORDED,
    RIGHT,
    SECOND,
)

DATASETS = (
    "long/drive",
    "Long/drive",
    "long/drive/retake",
    "rain=80%, Straße 夜 #1",
    "_x",
    ".",
)

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")


def _struct(**fields) -> pa.StructType:
    return pa.struct(fields)


_SCAN = {
    **dict(bag_path=_TEXT, dataset=_TEXT, scanned_at=_TIME, size_bytes=_LONG),
    **dict(start_s=_DOUBLE, end_s=_DOUBLE, duration_s=_DOUBLE),
    "topics": pa.list_(_struct(topic=_TEXT, messages=_LONG)),
}
SCHEMAS = {
    "messages": {
        **dict(dataset=_TEXT, bag_path=_TEXT, seq=_LONG, topic=_TEXT, stamp_ns=_LONG),
        **dict(received_at=_TIME, frame_id=_TEXT),
        "camera": _struct(
            format=_TEXT,
            width=_INT,
            height=_INT,
            encoding=_TEXT,
            step=_INT,
            data=pa.binary(),
        ),
        "steering": _struct(
            steering_wheel_angle=_DOUBLE, steering_wheel_torque=_DOUBLE, speed=_DOUBLE
        ),
        "gps": _struct(
            status=_struct(status=_INT, service=_INT),
            **dict(latitude=_DOUBLE, longitude=_DOUBLE, altitude=_DOUBLE),
        ),
        "imu": _struct(linear_acceleration=_struct(x=_DOUBLE, y=_DOUBLE, z=_DOUBLE)),
        "gear": _struct(state=_struct(gear=_INT), cmd=_struct(gear=_INT)),
        "throttle": _struct(pedal_input=_DOUBLE),
        "brake": _struct(pedal_input=_DOUBLE),
    },
    "bag_infos": _SCAN,
    "bag_rescans": {"scan_id": _LONG, "removed": pa.bool_(), **_SCAN},
    "bag_files": dict(file_path=_TEXT, modified_at=_TIME, content=pa.binary()),
    "record_shards": dict(shard_path=_TEXT, modified_at=_TIME, content=pa.binary()),
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for table_name in SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    message_rows = messages(rng)
    scans = _make_scans(rng, message_rows)
    return {
        "messages": message_rows,
        "bag_infos": scans,
        "bag_rescans": _make_rescans(rng, scans),
        "bag_files": _make_file_rows("file_path", bag_tree()),
        "record_shards": _make_file_rows("shard_path", shard_tree()),
    }


def cameras() -> list[dict | None]:
    """Return camera payloads in every supported format, followed by invalid payloads."""
    noise = np.random.default_rng(0).integers(0, 256, (5, 7, 4), np.uint8)
    colour, grey = noise[..., :3], noise[..., 0]
    valid_png = build.png(colour)
    valid_jpeg = build.plain_jpeg(40, 24)
    compressed = [
        valid_png,
        valid_jpeg,
        valid_jpeg + b"trailing bytes",
        build.png(noise, colour_type=6),
        build.png(colour.astype(np.uint16) * 256 + 255),
        build.png(grey % 4, colour_type=3, palette=bytes(range(20, 32))),
        build.png(grey, colour_type=0),
        build.png(noise[..., :2], colour_type=4),
        build.plain_jpeg(8, 8, components=1),
        valid_png[:-5],
        valid_jpeg[:-2],
        valid_jpeg[:30],
        b"garbage",
        b"",
        None,
    ]
    bgr = build.raw_image(colour)
    return [
        build.raw_image(colour, "bgr8", padding=3),
        build.raw_image(colour, "rgb8"),
        build.raw_image(noise, "bgra8"),
        build.raw_image(noise, "rgba8", padding=1),
        build.raw_image(grey, "mono8"),
        build.raw_image(grey, "bayer_grbg8", padding=2),
        build.raw_image(grey[:1, :1], "bayer_grbg8"),
        bgr | {"format": "jpeg", "data": bgr["data"] + b"surplus"},
        *map(build.compressed_image, compressed),
        build.compressed_image(valid_jpeg, label="COMPRESSED"),
        bgr | {"encoding": "BGR8"},
        bgr | {"step": 20},
        bgr | {"width": 0},
        bgr | {"height": None},
        bgr | {"height": 2**31 - 1, "width": 2**30, "step": 2**31 - 1},
        bgr | {"data": bgr["data"][:-1]},
        None,
    ]


def messages(rng: random.Random) -> list[dict]:
    images = cameras()

    def sample_value(low: float, high: float) -> float | None:
        is_invalid = rng.random() < 0.12
        return (
            rng.choice([None, None, math.nan, math.inf])
            if is_invalid
            else rng.uniform(low, high)
        )

    def make_message(stamp_ns: int, lat_index: int) -> dict:
        kind = rng.choices(
            ["camera", "steering", "gps", "gear", "imu", "pedal", "other"],
            [8, 14, 4, 1, 2, 2, 1],
        )[0]
        if kind == "camera":
            topic = rng.choice([LEFT, CENTER, RIGHT]) + rng.choice(["", "/compressed"])
            frame_id = rng.choice(
                [topic.split("/")[1]] * 5 + [None, "", ' a, "b"\n\\é ']
            )
            return build.frame(stamp_ns, topic, frame_id=frame_id) | {
                "camera": rng.choice(images)
            }
        if kind == "steering":
            speed = rng.choices([sample_value(4.5, 9), 1.0, 0.999], [60, 1, 1])[0]
            return build.steering(stamp_ns, sample_value(-1, 1), speed)
        if kind == "gps":
            lat = sample_value(lat_index / 500, (lat_index + 1.4) / 500)
            topic = rng.choice([NEW_GPS, OLD_GPS])
            sample = build.gps(stamp_ns, lat, sample_value(-0.001, 0.001), topic)
            sample["gps"]["status"] = rng.choice(
                [{"status": 0}] * 9 + [{"status": -1}, None]
            )
            return sample
        if kind == "gear":
            return build.gear(stamp_ns, rng.choice([4] * 9 + [3, 2, 0, None]))
        if kind == "imu":
            payload = {
                "linear_acceleration": {axis: sample_value(-2, 2) for axis in "xyz"}
            }
            return {
                "topic": "/vehicle/imu/data_raw",
                "stamp_ns": stamp_ns,
                "imu": payload,
            }
        if kind == "pedal":
            pedal = rng.choice(["throttle", "brake"])
            payload = {"pedal_input": sample_value(0, 1)}
            return {
                "topic": f"/vehicle/{pedal}_report",
                "stamp_ns": stamp_ns,
                pedal: payload,
            }
        topic = rng.choice(
            ["/vehicle/wheel_speed_report", "/FIX", "/fix ", "/left_camera/info"]
        )
        return {"topic": topic, "stamp_ns": stamp_ns}

    rows = []
    for dataset_index, (dataset, count) in enumerate(
        zip(DATASETS, (900, 250, 250, 150, 6, 60))
    ):
        clock_ns = EPOCH_NS
        bag_names = [
            "run_10",
            "run_2",
            "Run_3",
            "leg.004",
            "2016-10-25-a" if dataset_index == 1 else "z",
        ]
        for message_index in range(count):
            clock_ns += rng.choices([0, 1, SECOND // 4, 120 * SECOND], [30, 2, 40, 1])[
                0
            ]
            lags_ns = [0, SECOND, 240 * SECOND, 300 * SECOND, clock_ns]
            lag_ns = rng.choices(lags_ns, [90, 5, 2, 2, 1])[0]
            row = make_message(
                clock_ns - lag_ns, dataset_index + dataset_index // 3 * 5
            )
            if rng.random() < 0.02:
                row = {"topic": row["topic"], "stamp_ns": row["stamp_ns"]}
            received_at = RECORDED + timedelta(microseconds=message_index // 3)
            path = f"{dataset}/{rng.choice(bag_names)}.bag"
            rows.append(
                row | {"dataset": dataset, "bag_path": path, "received_at": received_at}
            )
    rows += [
        build.frame(EPOCH_NS, dataset="frames only"),
        build.gps(EPOCH_NS, dataset="gps only"),
    ]
    rows.append(
        {
            "topic": "/vehicle/wheel_speed_report",
            "stamp_ns": 0,
            "dataset": "wheels only",
        }
    )
    rows = build.number_messages(rows)
    rng.shuffle(rows)
    return rows


def _make_scans(rng: random.Random, message_rows: list[dict]) -> list[dict]:
    counts = {(row["dataset"], row["bag_path"]): Counter() for row in message_rows}
    for row in message_rows:
        counts[row["dataset"], row["bag_path"]][row["topic"]] += 1
    del counts["long/drive/retake", "long/drive/retake/z.bag"]
    counts |= {
        ("strays", f"strays/{bag_index}.bag"): Counter({CENTER: 2})
        for bag_index in range(120)
    }
    counts["2016-10-25 untimed", "2016-10-25 untimed/a.bag"] = Counter()

    scans = []
    for (dataset, path), topic_counts in sorted(counts.items()):
        start = EPOCH_NS // SECOND + rng.random()
        end = start + 30
        topics = [
            {"topic": topic, "messages": count} for topic, count in topic_counts.items()
        ]
        if dataset == "strays":
            start = EPOCH_NS // SECOND + 300.0 * rng.randint(-40, 40)
            end = rng.choice(
                [start, start + 300, start - 300] * 3 + [None, math.nan, -1.0, 5e9]
            )
        elif "untimed" in dataset:
            start = end = topics = None
        elif path.endswith("leg.004.bag"):
            extra_topics = [
                None,
                {"topic": None, "messages": 3},
                {"topic": "/x"},
                topics[0],
            ]
            topics = rng.choice(
                [None, [], topics + extra_topics, topics + extra_topics]
            )
        scans.append(
            {
                **dict(bag_path=path, dataset=dataset, size_bytes=rng.randint(1, 999)),
                "scanned_at": RECORDED + timedelta(days=rng.choice([0, 13.99, 14])),
                **dict(
                    start_s=start, end_s=end, duration_s=rng.choice([30.000001, None])
                ),
                "topics": topics,
            }
        )
    return scans + scans[::5]


def _make_rescans(rng: random.Random, scans: list[dict]) -> list[dict]:
    rescans = []
    for scan_id in rng.sample(range(1000), 80):
        scan = rng.choice(scans[:25] + [scans[0] | {"bag_path": "new.bag"}])
        scanned_at = scan["scanned_at"] + timedelta(days=rng.choice([-1, 0, 0, 1]))
        updates = dict(
            scan_id=scan_id, scanned_at=scanned_at, size_bytes=scan_id, removed=False
        )
        if rng.random() < 0.3:
            updates |= dict(
                removed=True, size_bytes=None, start_s=None, end_s=None, topics=None
            )
        rescans.append(scan | updates)
    return rescans + rescans[::7]


def bag_tree() -> dict[str, bytes]:
    drive = build.forward_drive(12)
    valid_bag = build.bag(drive[:10], drive[10:])
    extra_frames = [
        build.frame(
            EPOCH_NS + 2 * SECOND, f"{CENTER}/compressed", build.compressed_image(data)
        )
        for data in (
            build.plain_jpeg(16, 8),
            b"garbage",
            build.png(np.ones((3, 2, 3), np.uint8)),
        )
    ]
    extra_frames[0]["frame_id"] = ' a, "b" é '
    gps_samples = [
        build.gps(EPOCH_NS + 5, 1.0, topic=topic) for topic in (OLD_GPS, NEW_GPS)
    ]
    extra_samples = [build.steering(EPOCH_NS + 3, math.nan), build.gear(EPOCH_NS, 4)]
    return {
        "root.bag": valid_bag,
        "day 1/Straße=夜%20/a.bag": build.bag(drive, extra_frames, compression="lz4"),
        "day 1/Straße=夜%20/b.1.bag": build.bag(gps_samples + extra_samples),
        "day 1/Straße=夜%20/c.bag": build.bag(
            [build.gps(EPOCH_NS + 9, 2.0, topic=OLD_GPS)]
        ),
        "day 1/Straße=夜%20/stray.bag": build.bag(
            build.forward_drive(3, EPOCH_NS + 900 * SECOND)
        ),
        "_swapped/.hidden.bag": build.bag(
            drive[:20], drive[20:24], drive[24:], compression="bz2", spoiled=1
        ),
        "_swapped/2016-10-25-empty.bag": b"",
        "broken/cut.bag": valid_bag[:-5],
        "broken/unindexed.bag": build.without_index(valid_bag),
        "broken/idle.bag": build.bag(),
        "broken/._resource.bag": b"\0\5\26\7",
        "other/copy.BAG": valid_bag,
        "other/open.bag.active": valid_bag,
    }


def shard_tree() -> dict[str, bytes]:
    def make_valid_records(offset_ns: int, count: int) -> bytes:
        timestamps = range(EPOCH_NS + offset_ns, EPOCH_NS + offset_ns + count)
        return b"".join(
            build.record(build.steering_example(ts, packed=ts % 2 == 0))
            for ts in timestamps
        )

    images = [
        build.plain_jpeg(16, 8),
        build.plain_jpeg(640, 480, components=1),
        build.plain_jpeg(640, 480)[:-9],
        build.png(np.zeros((480, 640, 3), np.uint8)),
    ]
    edge_case_payloads = [
        b"",
        build.steering_example(5)[:40],
        build.example(("steer/angle", [1.0])),
        build.example(("image/timestamp", [1.0])),
        build.example(
            ("image/timestamp", [1.0]), ("image/timestamp", [-7]), ("steer/angle", None)
        ),
        build.example(("Steer/angle", [1]), ("steer/angle", [math.nan, math.inf])),
        *[build.steering_example(6, image) for image in images],
    ]
    record = make_valid_records(900, 1)
    return {
        "a/train-00000-of-00002": make_valid_records(0, 13),
        "a/train-00001-of-00002": b"".join(map(build.record, edge_case_payloads))
        + make_valid_records(20, 4),
        "a/train-00002-of-00002": record
        + build.flip_bit(record, 40)
        + record
        + build.flip_bit(record, 2)
        + record,
        "a/validation-00000-of-00000": make_valid_records(40, 11),
        "B/train-00000-of-00002": b"",
        "B/train-00003-of-00002": make_valid_records(60, 3) + record[:-1],
        "B/train-extra": record + record[:5],
        "B/train_log.txt": b"text",
        "B/Train-00000-of-00000": record,
        "validation-00001-of-00001": record,
    }


def _make_file_rows(path_column: str, files: dict[str, bytes]) -> list[dict]:
    return [
        {
            path_column: path,
            "modified_at": RECORDED + timedelta(days=i * 37 % 90),
            "content": data,
        }
        for i, (path, data) in enumerate(files.items())
    ]
