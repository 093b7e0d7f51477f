"""Test reading catalogs and messages from bag files."""

import random
import struct

import pytest

from roadreel.queries import catalog as queries
from roadreel.sources import bags
from roadreel.sources.files import as_inline_files, list_files
from tests import builders as build
from tests.brute_force import drives, read_file_tree
from tests.brute_force.files import read_bags
from tests.builders import EPOCH_NS, GEAR, STEERING
from tests.compare import assert_same_rows, collect_rows


def make_files_df(spark, files: dict[str, bytes]):
    return as_inline_files(
        spark.createDataFrame(files.items(), "file_path STRING, content BINARY")
    )


def flatten_messages(messages: list[dict], columns) -> list[dict]:
    key_columns = ("bag_path", "seq", "dataset", "topic", "stamp_ns")
    return [
        {name: drives.value(message, name) for name in (*key_columns, *columns)}
        for message in messages
    ]


def test_reads_catalog_from_bag_index(spark, corpus):
    expected = [
        {
            name: entry[name]
            for name in ("bag_path", "dataset", "size_bytes", "start_ns", "end_ns")
        }
        | {
            "timed": entry["topics"] is not None,
            "duration_ns": entry["topics"] and entry["end_ns"] - entry["start_ns"],
            "topics": entry["topics"]
            and [topic_info["topic"] for topic_info in entry["topics"]],
            "counts": entry["topics"]
            and [topic_info["messages"] for topic_info in entry["topics"]],
        }
        for entry in read_bags(read_file_tree(corpus, "bag_files"))[0]
    ]
    assert_same_rows(queries.read_catalog(spark, corpus), expected)


def test_all_fields_of_all_messages_are_decoded(spark, corpus):
    camera_columns = [
        f"camera.{name}"
        for name in ("format", "width", "height", "encoding", "step", "data")
    ]
    columns = ("frame_id", *drives.FIELDS, *camera_columns)
    decoded = collect_rows(
        bags.read_messages(
            bags.filter_bags(make_files_df(spark, read_file_tree(corpus, "bag_files")))
        )
    )
    assert_same_rows(
        flatten_messages(decoded, columns),
        flatten_messages(read_bags(read_file_tree(corpus, "bag_files"))[1], columns),
    )


def test_topic_filter_preserves_sequence_numbers(spark, corpus):
    _, messages = read_bags(read_file_tree(corpus, "bag_files"))
    filtered_messages = [
        message for message in messages if message["topic"] in (STEERING, GEAR)
    ]
    expected = flatten_messages(
        filtered_messages, ("angle", "torque", "speed", "gear_state", "gear_cmd")
    )
    assert_same_rows(queries.read_topics(spark, corpus), expected)


@pytest.mark.parametrize("compression", ["none", "bz2", "lz4"])
def test_large_bag_is_split_across_partitions_and_only_corrupt_chunk_is_skipped(
    spark, tmp_path, compression
):
    chunks = [
        [build.steering(EPOCH_NS + 10 * c + n) for n in range(10)] for c in range(30)
    ]
    content = build.bag(*chunks, compression=compression, spoiled=7)
    files_df = list_files(spark, build.write_tree(tmp_path, {"d/a.bag": content}))

    decoded_df = bags.decode_bags(files_df, span_bytes=500).selectExpr(
        "*", "spark_partition_id() task"
    )

    messages = bags.readable_messages(decoded_df).orderBy("seq").collect()
    expected = [(seq, EPOCH_NS + seq) for seq in range(300) if seq // 10 != 7]
    assert [(row.seq, row.stamp_ns) for row in messages] == expected
    assert len({row.task for row in messages}) > 1
    assert [row.first_seq for row in bags.unreadable_parts(decoded_df).collect()] == [
        70
    ]


def test_fields_are_resolved_by_name_across_schemas(spark):
    def make_report(fields: str, payload: bytes, **nested_types) -> dict:
        raw_message = {
            "definition": build.definition(fields, **nested_types),
            "payload": payload,
        }
        return {"topic": STEERING, "stamp_ns": EPOCH_NS, **raw_message}

    notes = (
        struct.pack("<I", 2)
        + build.length_prefixed(b"a")
        + b"\1"
        + build.length_prefixed(b"bcd")
        + b"\2"
    )
    reports = [
        make_report(
            "Note[] notes\nfloat64 speed\nbool[2] faults\nint8 steering_wheel_angle",
            notes + struct.pack("<d2?b", 2.5, True, False, -3),
            Note="string text\nuint8 level",
        ),
        make_report(
            "string speed\nfloat32 steering_wheel_angle",
            build.length_prefixed(b"fast") + bytes(4),
        ),
        make_report("float32 speed", b"\0"),
        make_report("Undefined speed", b""),
        build.steering(EPOCH_NS, angle=0.25, speed=7.0),
    ]
    decoded_df = bags.decode_bags(
        make_files_df(spark, {"a.bag": build.bag(reports)})
    ).orderBy("seq")
    actual_df = decoded_df.selectExpr(
        "steering.speed", "steering.steering_wheel_angle", "problem IS NULL"
    )
    error_row = (None, None, False)
    assert actual_df.collect() == [
        (2.5, -3.0, True),
        (None, 0.0, True),
        error_row,
        error_row,
        (7.0, 0.25, True),
    ]


def test_int32_overflow_is_reported(spark):
    definition = build.definition("Gear state", Gear="int64 gear")
    reports = [
        {
            "topic": GEAR,
            "stamp_ns": 1,
            "definition": definition,
            "payload": struct.pack("<q", value),
        }
        for value in (2**31 - 1, 2**31)
    ]
    decoded_df = bags.decode_bags(make_files_df(spark, {"a.bag": build.bag(reports)}))
    gears_df = bags.readable_messages(decoded_df).select("seq", "gear.state.gear")
    assert dict(gears_df.collect()) == {0: 2**31 - 1, 1: None}
    errors_df = bags.unreadable_parts(decoded_df).select("first_seq", "reason")
    assert errors_df.collect() == [(1, "integer does not fit 32 bits")]


def test_corrupt_bags_do_not_fail_the_job(spark):
    # Fuzz the reader with randomly corrupted copies of a synthetic bag.
    rng, files = random.Random(0), {}
    for bag_index in range(900):
        content = bytearray(
            build.bag(
                build.forward_drive(2),
                compression=("none", "bz2", "lz4")[bag_index % 3],
            )
        )
        for _ in range(3):
            content[rng.randrange(len(content))] = rng.choice(
                [0, 255, rng.randrange(256)]
            )
        files[f"{bag_index}.bag"] = bytes(content)

    assert bags.read_catalog(make_files_df(spark, files)).count() == len(files)
    assert bags.decode_bags(make_files_df(spark, files)).select(
        "bag_path"
    ).distinct().count() == len(files)
