"""Queries that validate, decode, transcode and profile camera images."""

from pyspark.sql import DataFrame, SparkSession

from roadreel.operators import images
from roadreel.operators.sensors import select_camera_frames
from roadreel.operators.statistics import corpus_channel_statistics
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql

_FRAME_COLUMNS = ("bag_path", "seq", "dataset")


def validate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each frame decodes to a three-channel image, and report the error if not."""
    validation_results = images.validate_images(corpus.frames_to_decode(spark, folder))
    return validation_results.select(*_FRAME_COLUMNS, "error", "width", "height")


def detect_image_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Count each drive's compressed frames by declared and detected format."""
    return images.summarize_image_formats(
        select_camera_frames(corpus.messages(spark, folder))
    )


DETECT_IMAGE_FORMATS_SQL = f"""
SELECT dataset, camera.format AS label,
       CASE WHEN starts_with(hex(camera.data), 'FFD8FF') THEN 'jpg'
            WHEN starts_with(hex(camera.data), '89504E470D0A1A0A') THEN 'png'
            ELSE 'unknown' END AS detected,
       count(*) AS frames, coalesce(sum(octet_length(camera.data)), 0)::BIGINT AS size_bytes
FROM messages WHERE {sql.is_kind("camera")} AND contains(camera.format, 'compressed')
GROUP BY ALL"""


def decode_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decode compressed frames to 8-bit BGR pixels."""
    decoded = images.decode_images(corpus.frames_to_decode(spark, folder))
    return decoded.select(*_FRAME_COLUMNS, "source_format", "width", "height", "pixels")


def normalize_raw_images(spark: SparkSession, folder: str) -> DataFrame:
    """Convert uncompressed frames from their source layout to 8-bit BGR pixels."""
    normalized = images.normalize_raw_images(
        select_camera_frames(corpus.messages(spark, folder))
    )
    return normalized.select(
        *_FRAME_COLUMNS, "camera.encoding", "width", "height", "pixels"
    )


def transcode_to_png(spark: SparkSession, folder: str) -> DataFrame:
    """Transcode valid frames to PNG, passing existing PNGs through unchanged."""
    return _transcode_valid_frames(spark, folder, "png")


def transcode_to_jpg(spark: SparkSession, folder: str) -> DataFrame:
    """Transcode valid frames to JPEG, passing existing JPEGs through unchanged."""
    return _transcode_valid_frames(spark, folder, "jpg")


def image_channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-channel mean and variance of each valid frame."""
    valid_frames = images.filter_valid_images(corpus.frames_to_decode(spark, folder))
    return images.with_channel_moments(valid_frames).selectExpr(
        *_FRAME_COLUMNS,
        "bigint(width) * height AS pixel_count",
        "source_format = 'jpg' AS lossy",
        "moments.*",
    )


def corpus_channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-channel mean and standard deviation to normalize frames that pass the motion gate."""
    return corpus_channel_statistics(corpus.messages(spark, folder))


def _transcode_valid_frames(
    spark: SparkSession, folder: str, image_format: str
) -> DataFrame:
    valid_frames = images.filter_valid_images(corpus.frames_to_decode(spark, folder))
    return images.transcode_images(valid_frames, image_format).select(
        *_FRAME_COLUMNS, "source_format", "width", "height", "passed_through", "encoded"
    )
