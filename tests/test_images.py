"""Tests for image validation, decoding and encoding against reference decoders."""

import struct

import numpy as np
import pytest

from roadreel.operators import images
from roadreel.operators.readback import check_records
from roadreel.operators.sensors import select_camera_frames
from roadreel.queries import images as queries
from roadreel.sources.files import as_inline_files
from roadreel.sources.records import filter_shards
from tests import builders as build
from tests.brute_force import drives, table
from tests.brute_force import images as textbook
from tests.compare import assert_same_rows, physical_plan, collect_rows

LUMA_WEIGHTS = np.array([0.114, 0.587, 0.299])


def valid_frames(corpus: str, formats=("raw", "jpg", "png")) -> dict[tuple, dict]:
    return {
        (frame["bag_path"], frame["seq"]): frame["camera"]
        for frame in drives.filter_by_kind(table(corpus, "messages"), "camera")
        if textbook.check(frame["camera"]).source_format in formats
    }


def pair_with_payloads(
    result_df, payloads: dict[tuple, dict]
) -> list[tuple[dict, dict]]:
    """Pair each result row with its camera payload, asserting a one-to-one match."""
    rows = collect_rows(result_df)
    assert sorted((row["bag_path"], row["seq"]) for row in rows) == sorted(payloads)
    return [(row, payloads[row["bag_path"], row["seq"]]) for row in rows]


def assert_pixels_match(pixels: np.ndarray, payload: dict) -> None:
    mean_abs_error = np.abs(pixels.astype(int) - textbook.pixels(payload)).mean()
    assert mean_abs_error <= (
        2 if textbook.check(payload).source_format == "jpg" else 0
    )


def make_frames_df(spark, *payloads: dict):
    return select_camera_frames(
        build.message_table(
            spark, [build.frame(1, camera=payload) for payload in payloads]
        )
    )


def test_validation_returns_dimensions_or_error_for_every_frame(spark, corpus):
    expected = [
        {"bag_path": frame["bag_path"], "seq": frame["seq"]}
        | {"error": check.error, "width": check.width, "height": check.height}
        for frame in drives.filter_by_kind(table(corpus, "messages"), "camera")
        for check in [textbook.check(frame["camera"])]
    ]
    assert_same_rows(queries.validate_images(spark, corpus), expected)


@pytest.mark.parametrize(
    ("query", "formats"),
    [(queries.decode_images, ("jpg", "png")), (queries.normalize_raw_images, ("raw",))],
)
def test_pixels_are_row_major_bgr(spark, corpus, query, formats):
    for row, payload in pair_with_payloads(
        query(spark, corpus), valid_frames(corpus, formats)
    ):
        shape = row["height"], row["width"], 3
        assert_pixels_match(
            np.frombuffer(row["pixels"], np.uint8).reshape(shape), payload
        )


def test_png_transcoding_is_lossless(spark, corpus):
    for row, payload in pair_with_payloads(
        queries.transcode_to_png(spark, corpus), valid_frames(corpus)
    ):
        assert row["passed_through"] == (row["encoded"] == payload["data"])
        assert row["passed_through"] == (textbook.check(payload).source_format == "png")
        assert textbook.check_bytes(row["encoded"]) == (
            None,
            "png",
            row["width"],
            row["height"],
        )
        assert_pixels_match(textbook.decode(row["encoded"]), payload)


def test_jpeg_transcoding_is_within_tolerance_and_passes_through_jpegs(spark, corpus):
    for row, payload in pair_with_payloads(
        queries.transcode_to_jpg(spark, corpus), valid_frames(corpus)
    ):
        assert row["passed_through"] == (row["encoded"] == payload["data"])
        assert row["passed_through"] == (textbook.check(payload).source_format == "jpg")
        assert textbook.check_bytes(row["encoded"]) == (
            None,
            "jpg",
            row["width"],
            row["height"],
        )
        error = textbook.decode(row["encoded"]).astype(int) - textbook.pixels(payload)
        assert np.abs(error @ LUMA_WEIGHTS).mean() <= 3
        assert np.abs(error).mean() <= 6


def test_channel_statistics_per_image(spark, corpus):
    for row, payload in pair_with_payloads(
        queries.image_channel_stats(spark, corpus), valid_frames(corpus)
    ):
        pixels = textbook.pixels(payload).reshape(-1, 3)
        tolerance = 2 if row["lossy"] else 1e-6
        assert row["pixel_count"] == len(pixels)
        assert [row[f"mean_{c}"] for c in "bgr"] == pytest.approx(
            pixels.mean(0), abs=tolerance
        )
        assert [row[f"var_{c}"] ** 0.5 for c in "bgr"] == pytest.approx(
            pixels.std(0), abs=tolerance
        )


def test_channel_statistics_weight_exported_images_equally(spark, corpus):
    exported = filter(drives.is_written, drives.align(table(corpus, "messages")))
    pixels = [textbook.pixels(frame["camera"]).reshape(-1, 3) for frame in exported]
    means = np.mean([image.mean(0) for image in pixels], axis=0)
    stddevs = np.mean([image.var(0) for image in pixels], axis=0) ** 0.5

    rows = queries.corpus_channel_stats(spark, corpus).orderBy("channel").collect()
    assert [row[:2] for row in rows] == [
        (name, len(pixels)) for name in ("blue", "green", "red")
    ]
    assert [row.mean for row in rows] == pytest.approx(means, rel=0.01)
    assert [row.std for row in rows] == pytest.approx(stddevs, rel=0.01)


def test_channel_statistics_are_null_for_empty_corpus(spark, empty_corpus):
    rows = queries.corpus_channel_stats(spark, empty_corpus).collect()
    assert rows == [(name, 0, None, None) for name in ("red", "green", "blue")]


def test_rejects_corrupt_images_without_affecting_later_images(spark):
    # Synthetic images, deliberately corrupted for this test.
    jpeg = build.plain_jpeg(64, 64)
    png = build.png(np.arange(192, dtype=np.uint8).reshape(8, 8, 3))
    thumbnail = b"\xff\xe1" + struct.pack(">H", len(jpeg) + 2) + jpeg
    corrupt_images = [
        jpeg[:2] + thumbnail + jpeg[2:-2],
        jpeg[:-30] + jpeg[-2:],
        jpeg[:2] + jpeg[jpeg.index(b"\xff\xc0") :],
        jpeg.replace(struct.pack(">HH", 64, 64), struct.pack(">HH", 65000, 65000)),
        png[:45] + bytes(20) + png[65:],
        b"\xff\xd8\xff\xd9",
    ]
    payloads = [
        build.compressed_image(data)
        for corrupt in corrupt_images
        for data in (jpeg, corrupt, png)
    ]
    validated_df = images.validate_images(make_frames_df(spark, *payloads).coalesce(1))
    errors = [row.error for row in validated_df.select("error").collect()]
    assert errors == [None, "undecodable", None] * len(corrupt_images)


def test_validation_decoding_and_readback_accept_same_images(spark):
    # An Adobe APP14 segment with transform 0 marks the components as untransformed RGB or CMYK.
    adobe_header = b"\xff\xd8\xff\xee\x00\x0eAdobe\x00\x64" + bytes(5)
    edge_cases = [
        adobe_header + build.plain_jpeg(16, 8)[2:],
        adobe_header + build.plain_jpeg(16, 8, components=4)[2:],
        build.plain_jpeg(16, 8, progressive=True),
        build.png(np.full((8, 16, 3), 128, np.uint8), interlaced=True),
    ]
    frames = make_frames_df(spark, *map(build.compressed_image, edge_cases))
    shard = b"".join(
        build.record(build.steering_example(1, image)) for image in edge_cases
    )
    files = spark.createDataFrame(
        [("train-0", shard)], "file_path STRING, content BINARY"
    )

    validated_df = images.validate_images(frames).select("error", "width", "height")
    assert validated_df.collect() == [(None, 16, 8)] * 4
    pixel_values = [
        set(row["pixels"])
        for row in collect_rows(images.decode_images(frames).orderBy("seq"))
    ]
    assert pixel_values == [{128}, {64}, {128}, {128}]
    readback_df = check_records(filter_shards(as_inline_files(files)), (16, 8)).select(
        "verdict"
    )
    assert readback_df.collect() == [("passed",)] * 4


def test_large_images_are_decodable(spark):
    huge_png, large_png = (
        build.png(np.zeros((n, n), np.uint8), 3, bytes(3)) for n in (12_000, 4_200)
    )
    validated_df = images.validate_images(
        make_frames_df(spark, build.compressed_image(huge_png))
    )
    assert validated_df.select("error", "width").collect() == [(None, 12_000)]
    decoded_df = images.decode_images(
        make_frames_df(spark, build.compressed_image(large_png))
    )
    assert decoded_df.selectExpr("length(pixels)").collect() == [(3 * 4_200**2,)]


def test_rejects_unsupported_output_format(spark):
    with pytest.raises(ValueError, match="image format"):
        images.transcode_images(make_frames_df(spark), "gif")


@pytest.mark.parametrize(
    "query",
    [queries.validate_images, queries.transcode_to_png, queries.corpus_channel_stats],
)
def test_each_image_is_decoded_once(spark, small_corpus, query):
    assert physical_plan(query(spark, small_corpus)).count("roadreel_decode_image") == 1
