"""Validate, decode and transcode camera frames within the scan stage, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from roadreel.functions import jvm
from roadreel.functions.images import (
    detect_format,
    is_compressed,
    raw_frame_error,
    require_format,
    source_format,
)

_VALIDATION_COLUMNS = {"source_format", "error", "width", "height"}

_WIDTH = "coalesce(decoded.width, camera.width)"
_HEIGHT = "coalesce(decoded.height, camera.height)"
_PIXELS = """CASE WHEN error IS NOT NULL THEN NULL
    WHEN source_format != 'raw' THEN decoded.pixels
    ELSE roadreel_unpack_pixels(
        camera.data, camera.encoding, camera.width, camera.height, camera.step) END"""


def _inspect_frames(
    frames: DataFrame, pixels: bool = True, trusted_format: str = "raw"
) -> DataFrame:
    """Add ``source_format``, the ``decoded`` image of a compressed frame, and ``error``.

    Decoding is skipped for frames in ``trusted_format`` and for frames already inspected.
    """
    if "decoded" in frames.columns:
        return frames
    jvm.register_functions(frames.sparkSession)
    decode_expr = f"""CASE WHEN source_format NOT IN ('raw', '{trusted_format}')
                       THEN roadreel_decode_image(camera.data, source_format, {pixels}) END"""
    error_expr = (
        when(F.expr("coalesce(length(camera.data), 0) = 0"), "no_data")
        .when(F.expr("source_format = 'raw'"), raw_frame_error())
        .otherwise(col("decoded.error"))
    )
    return (
        frames.withColumn("source_format", source_format())
        .withColumn("decoded", F.expr(decode_expr))
        .withColumn("error", error_expr)
    )


def _with_size(inspected_frames: DataFrame) -> DataFrame:
    size_exprs = {"width": _WIDTH, "height": _HEIGHT}
    return inspected_frames.withColumns(
        {
            name: F.expr(f"IF(error IS NULL, {expr}, NULL)")
            for name, expr in size_exprs.items()
        }
    )


def validate_images(frames: DataFrame) -> DataFrame:
    """Add ``width`` and ``height`` for valid colour images, or an ``error`` code otherwise.

    The codes are ``no_data``, ``undecodable``, ``not_colour``, ``bad_encoding`` and ``bad_size``.
    Frames that already have the validation columns are not decoded again.
    """
    if _VALIDATION_COLUMNS.issubset(frames.columns):
        return frames
    return _with_size(_inspect_frames(frames, pixels=False)).drop("decoded")


def filter_valid_images(frames: DataFrame) -> DataFrame:
    """Return the frames that pass ``validate_images``, with their dimensions and decoded data."""
    # Filter with explode: predicate pushdown on a plain filter would decode every image twice.
    explode_if_valid = "explode(IF(error IS NULL, array(true), NULL)) AS _valid"
    return (
        _with_size(_inspect_frames(frames))
        .selectExpr("*", explode_if_valid)
        .drop("_valid")
    )


def with_pixels(frames: DataFrame) -> DataFrame:
    """Add ``pixels`` in row-major BGR order, starting at the top left."""
    return _inspect_frames(frames).withColumn("pixels", F.expr(_PIXELS))


def decode_images(frames: DataFrame) -> DataFrame:
    """Return the valid compressed frames with their decoded ``pixels``."""
    return with_pixels(filter_valid_images(frames.where(is_compressed())))


def normalize_raw_images(frames: DataFrame) -> DataFrame:
    """Return the valid uncompressed frames with their unpacked ``pixels``."""
    return with_pixels(filter_valid_images(frames.where(~is_compressed())))


def transcode_images(frames: DataFrame, image_format: str) -> DataFrame:
    """Add the image in the given format as ``encoded``, or null if it cannot be converted.

    Images already in that format are left unchanged and flagged as ``passed_through``, which
    avoids the quality loss of re-encoding a JPEG.
    """
    require_format(image_format)
    encode_expr = (
        f"roadreel_encode_image({_PIXELS}, {_WIDTH}, {_HEIGHT}, '{image_format}')"
    )
    return (
        _inspect_frames(frames, trusted_format=image_format)
        .withColumn("passed_through", F.expr(f"source_format = '{image_format}'"))
        .withColumn(
            "encoded", F.expr(f"IF(passed_through, camera.data, {encode_expr})")
        )
    )


def with_channel_moments(frames: DataFrame) -> DataFrame:
    """Add ``moments``: the per-channel mean and variance, or null for an invalid frame."""
    return _inspect_frames(frames).withColumn(
        "moments", F.expr(f"roadreel_channel_moments({_PIXELS})")
    )


def summarize_image_formats(frames: DataFrame) -> DataFrame:
    """Count compressed frames and bytes by drive, declared ``label`` and ``detected`` format."""
    return (
        frames.where(is_compressed())
        .groupBy(
            "dataset",
            col("camera.format").alias("label"),
            detect_format("camera.data").alias("detected"),
        )
        .agg(
            count("*").alias("frames"),
            F.expr("coalesce(sum(length(camera.data)), 0) AS size_bytes"),
        )
    )
