"""List-based reference implementations of bag admission, alignment, motion filtering and export."""

import math
from collections import defaultdict
from operator import itemgetter

import numpy as np

from tests.brute_force import images, table
from tests.builders import NEW_GPS, OLD_GPS, SECOND

TIME_ORDER = itemgetter("stamp_ns", "topic", "bag_path", "seq")
ARRIVAL_ORDER = itemgetter("received_at", "bag_path", "seq")

FIELDS = {
    "angle": "steering.steering_wheel_angle",
    "torque": "steering.steering_wheel_torque",
    "speed": "steering.speed",
    "status": "gps.status.status",
    "service": "gps.status.service",
    "lat": "gps.latitude",
    "long": "gps.longitude",
    "alt": "gps.altitude",
    **{f"a{axis}": f"imu.linear_acceleration.{axis}" for axis in "xyz"},
    "gear_state": "gear.state.gear",
    "gear_cmd": "gear.cmd.gear",
    "throttle_input": "throttle.pedal_input",
    "brake_input": "brake.pedal_input",
}
LABELS = {"steering": ("angle", "torque", "speed"), "gps": ("lat", "long", "alt")}

_KINDS = {
    **{
        f"/{side}_camera/image_color{suffix}": "camera"
        for side in ("left", "center", "right")
        for suffix in ("", "/compressed")
    },
    **{
        f"/vehicle/{kind}_report": kind
        for kind in ("steering", "gear", "throttle", "brake", "wheel_speed")
    },
    **{NEW_GPS: "gps", OLD_GPS: "gps", "/vehicle/imu/data_raw": "imu"},
}


def get_topic_kind(topic: str) -> str:
    return _KINDS.get(topic, "other")


def get_camera_side(message: dict) -> str:
    return message["topic"][1:].split("_")[0]


def filter_by_kind(messages: list[dict], kind: str) -> list[dict]:
    return sorted(
        (msg for msg in messages if get_topic_kind(msg["topic"]) == kind),
        key=TIME_ORDER,
    )


def value(message: dict | None, column: str):
    for name in FIELDS.get(column, column).split("."):
        message = (message or {}).get(name)
    return message


def group_by_drive(rows: list[dict]) -> list[list[dict]]:
    drives = defaultdict(list)
    for row in rows:
        drives[row["dataset"]].append(row)
    return [drives[name] for name in sorted(drives)]


def build_catalog(scans: list[dict]) -> list[dict]:
    def to_ns(seconds):
        return (
            int(seconds * 1e9)
            if seconds is not None and 0 <= seconds <= 2**32
            else None
        )

    unique_scans = {scan["bag_path"]: scan for scan in scans}.values()
    return [
        s | {"start_ns": to_ns(s["start_s"]), "end_ns": to_ns(s["end_s"])}
        for s in unique_scans
    ]


def admit(catalog: list[dict], max_gap_ns: int = 600 * SECOND) -> list[dict]:
    classified = []
    for files in group_by_drive(catalog):
        names = [file["bag_path"].split("/")[-1] for file in files]
        cameras_swapped = any(name.startswith("2016-10-25") for name in names)
        starts, ends = [], []
        for file in sorted(files, key=itemgetter("bag_path")):
            start = file["start_ns"]
            end = file["end_ns"]
            status = "orphan"
            if None in (start, end):
                status = "untimed"
            elif not starts or (
                start - max_gap_ns <= max(ends) and min(starts) <= end + max_gap_ns
            ):
                status = "admitted"
                starts = [*starts, start]
                ends = [*ends, end]
            classified.append(file | {"status": status, "swapped": cameras_swapped})
    return classified


def listed_topics(file: dict) -> list[dict]:
    """Return a file's topic entries, excluding the old GPS topic if the new one is present."""
    entries = [entry for entry in file["topics"] or [] if entry]
    has_new_gps = any(entry["topic"] == NEW_GPS for entry in entries)
    return [
        entry for entry in entries if not (has_new_gps and entry["topic"] == OLD_GPS)
    ]


def combine(catalog: list[dict], messages: list[dict]) -> list[dict]:
    admitted = {
        file["bag_path"]: file
        for file in admit(catalog)
        if file["status"] == "admitted"
    }
    camera_swaps = {"left_camera": "center_camera", "center_camera": "left_camera"}
    combined = []
    for message in messages:
        file, topic = admitted.get(message["bag_path"]), message["topic"]
        if not file or get_topic_kind(topic) == "other":
            continue
        if topic == OLD_GPS and any(
            entry["topic"] == NEW_GPS for entry in listed_topics(file)
        ):
            continue
        if file["swapped"] and (camera := topic.split("/")[1]) in camera_swaps:
            frame_id = camera_swaps.get(message["frame_id"], message["frame_id"])
            message = message | dict(
                topic=topic.replace(camera, camera_swaps[camera]), frame_id=frame_id
            )
        combined.append(message)
    return combined


def combined_corpus(folder: str) -> list[dict]:
    return combine(build_catalog(table(folder, "bag_infos")), table(folder, "messages"))


def align(messages: list[dict], buffer_ns: float = math.inf) -> list[dict]:
    """Return frames with their samples in emit order. An infinite buffer gives the batch result."""
    return [
        frame
        for drive in group_by_drive(messages)
        for frame in _align_drive(drive, buffer_ns)
    ]


def _align_drive(messages: list[dict], buffer_ns: float) -> list[dict]:
    buffered = defaultdict(list)
    consumed = defaultdict(lambda: [None])
    forward_flags = [False]
    emitted = []
    max_stamp_ns = -1

    def consume(kind: str, cutoff_ns: float) -> list[dict]:
        ordered = sorted(buffered[kind], key=TIME_ORDER)
        ready = [msg for msg in ordered if msg["stamp_ns"] < cutoff_ns]
        buffered[kind] = ordered[len(ready) :]
        consumed[kind] += ready
        return ready

    def emit_frame(frame: dict, **columns) -> None:
        consume("gear", frame["stamp_ns"])
        consume("gps", frame["stamp_ns"])
        gear = value(consumed["gear"][-1], "gear_state")
        for sample in consume("steering", frame["stamp_ns"]):
            speed = value(sample, "speed")
            forward_flags.append(
                not (speed is not None and speed < 1 or gear is not None and gear <= 2)
            )
        for kind in LABELS:
            columns[f"{kind}_before"] = consumed[kind][-1]
            columns[f"{kind}_after"] = next(iter(buffered[kind]), None)
        run_length = forward_flags[::-1].index(False)
        columns |= {"run_length": run_length, "kept": run_length > 10}
        emitted.append(frame | columns | {"position": len(emitted) + 1})

    # An optional ``run`` key assigns a message to a run. Each run ends by flushing all frames.
    for run in sorted({message.get("run", "") for message in messages}):
        run_messages = [
            message for message in messages if message.get("run", "") == run
        ]
        for message in (
            run_messages
            if buffer_ns == math.inf
            else sorted(run_messages, key=ARRIVAL_ORDER)
        ):
            buffered[get_topic_kind(message["topic"])].append(message)
            if get_topic_kind(message["topic"]) == "camera":
                max_stamp_ns = max(max_stamp_ns, message["stamp_ns"])
                for frame in consume("camera", max_stamp_ns - buffer_ns):
                    emit_frame(frame, mark_ns=max_stamp_ns, late=frame is message)
        for frame in consume("camera", math.inf):
            emit_frame(frame, mark_ns=None, late=False)
    return emitted


def interpolate(messages: list[dict]) -> list[dict]:
    frames = []
    for drive in group_by_drive(messages):
        series = {}
        for kind, labels in LABELS.items():
            last_by_stamp = {
                sample["stamp_ns"]: sample for sample in filter_by_kind(drive, kind)
            }
            for label in labels:
                points = [
                    (stamp, value(sample, label))
                    for stamp, sample in last_by_stamp.items()
                ]
                series[label] = [
                    (t, v) for t, v in points if v is not None and not math.isnan(v)
                ]
        for frame in filter_by_kind(drive, "camera"):
            labels = {
                name: _interpolate_at(points, frame["stamp_ns"])
                for name, points in series.items()
            }
            frames.append(frame | labels)
    return frames


def _interpolate_at(points: list[tuple[int, float]], stamp_ns: int) -> float:
    preceding = [point for point in points if point[0] <= stamp_ns]
    if not preceding:
        return 0.0
    t0, v0 = preceding[-1]
    if t0 == stamp_ns or len(preceding) == len(points):
        return v0
    t1, v1 = points[len(preceding)]
    return v0 + (v1 - v0) * ((stamp_ns - t0) / (t1 - t0))


def dumped_frames(messages: list[dict], image_format: str = "jpg") -> list[dict]:
    """Return the valid frames in time order, with the columns of the interpolated table."""
    return [
        frame
        | {
            "index": str(np.datetime64(frame["stamp_ns"], "ns")).replace("T", " "),
            **dict(timestamp=frame["stamp_ns"], width=check.width, height=check.height),
            "frame_id": frame["frame_id"] or "",
            "filename": f"{get_camera_side(frame)}/{frame['stamp_ns']}.{image_format}",
        }
        for frame in interpolate(messages)
        if not (check := images.check(frame["camera"])).error
    ]


def dumped_samples(messages: list[dict]) -> list[dict]:
    """Return the rows of all sensor tables, with NaN replaced by null."""

    def nan_to_null(number):
        return None if number is None or math.isnan(number) else number

    return [
        {"dataset": message["dataset"], "table": kind, "timestamp": message["stamp_ns"]}
        | {column: nan_to_null(value(message, column)) for column in FIELDS}
        for message in messages
        if (kind := get_topic_kind(message["topic"]))
        not in ("camera", "wheel_speed", "other")
    ]


def is_written(frame: dict) -> bool:
    return frame["kept"] and not images.check(frame["camera"]).error


def neighbours(frame: dict, kind: str) -> list[dict]:
    return [
        sample for sample in (frame[f"{kind}_before"], frame[f"{kind}_after"]) if sample
    ]


def example_of(frame: dict, image_format: str = "jpg") -> dict:
    """Return the example features of an aligned frame, excluding the image."""
    _, _, width, height = images.check(frame["camera"])
    example = {
        **dict(timestamp=frame["stamp_ns"], frame_id=frame["frame_id"] or ""),
        **dict(height=height, width=width, channels=3, colorspace="RGB"),
        **dict(format=image_format, dataset_id=0),
    }
    for kind, prefix in (("steering", "steer"), ("gps", "gps")):
        samples = neighbours(frame, kind)
        pair = samples[:1] + samples[-1:]
        example[f"{prefix}_timestamp"] = [sample["stamp_ns"] for sample in pair] or [
            0,
            0,
        ]
        for label in LABELS[kind]:
            values = np.array(
                [value(sample, label) for sample in pair] or [0, 0], np.float32
            )
            example[f"{prefix}_{label}"] = values.tolist()
    return example


def assign_shards(frames: list[dict], split: str, shard_size: int = 6000) -> list[dict]:
    ordered = sorted(frames, key=lambda frame: (frame["dataset"], TIME_ORDER(frame)))
    num_shards = max(1, len(ordered) // shard_size)
    shard_ids = [
        position * num_shards // len(ordered) for position in range(len(ordered))
    ]
    return [
        frame
        | {
            "shard": f"{split}-{shard_id:05d}-of-{num_shards - 1:05d}",
            "record_index": position - shard_ids.index(shard_id),
        }
        for position, (frame, shard_id) in enumerate(zip(ordered, shard_ids))
    ]


def export(
    messages: list[dict],
    split: str = "train",
    image_format: str = "jpg",
    shard_size: int = 6000,
) -> list[dict]:
    """Return the examples an unsampled export writes, ordered by shard and record index."""
    frames = assign_shards(list(filter(is_written, align(messages))), split, shard_size)
    return [
        {"shard": frame["shard"], "record_index": frame["record_index"]}
        | example_of(frame, image_format)
        for frame in frames
    ]
