"""Image format detection and validation without decoding."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

IMAGE_FORMATS = ("jpg", "png")

# Magic bytes of each format, in hexadecimal.
_SIGNATURES = {"jpg": "FFD8FF", "png": "89504E470D0A1A0A"}

# Bytes per pixel of the supported raw encodings.
_BYTES_PER_PIXEL = {
    "bgr8": 3,
    "rgb8": 3,
    "bgra8": 4,
    "rgba8": 4,
    "mono8": 1,
    "bayer_grbg8": 1,
}


def require_format(image_format: str) -> None:
    if image_format not in IMAGE_FORMATS:
        raise ValueError(
            f"the image format must be one of {IMAGE_FORMATS}, not {image_format!r}"
        )


def detect_format(data: str) -> Column:
    """Detect ``jpg``, ``png`` or ``unknown`` from magic bytes; declared formats are unreliable."""
    cases = " ".join(
        f"WHEN startswith({data}, X'{signature}') THEN '{name}'"
        for name, signature in _SIGNATURES.items()
    )
    return expr(f"CASE {cases} ELSE 'unknown' END")


def is_compressed(camera: str = "camera") -> Column:
    return expr(f"contains({camera}.format, 'compressed') IS TRUE")


def source_format(camera: str = "camera") -> Column:
    """Return ``raw`` for an uncompressed frame, otherwise the detected format."""
    return when(is_compressed(camera), detect_format(f"{camera}.data")).otherwise("raw")


def raw_frame_error(camera: str = "camera") -> Column:
    """Validate a raw frame's encoding and size, returning an error code or null if valid."""
    cases = " ".join(
        f"WHEN '{name}' THEN {size}L" for name, size in _BYTES_PER_PIXEL.items()
    )
    bytes_per_pixel = f"CASE {camera}.encoding {cases} END"
    has_valid_size = f"""{camera}.width > 0 AND {camera}.height > 0
        AND {camera}.step >= {camera}.width * {bytes_per_pixel}
        AND length({camera}.data) >= bigint({camera}.step) * {camera}.height"""
    return expr(f"""CASE WHEN {bytes_per_pixel} IS NULL THEN 'bad_encoding'
                           WHEN ({has_valid_size}) IS NOT TRUE THEN 'bad_size' END""")
