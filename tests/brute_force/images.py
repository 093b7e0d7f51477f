"""Unoptimized reference decoders for PNG, baseline JPEG and raw pixel formats."""

import itertools
import re
import struct
import zlib
from functools import cache
from typing import NamedTuple

import numpy as np

_RAW_CHANNELS = {
    "bgr8": 3,
    "rgb8": 3,
    "bgra8": 4,
    "rgba8": 4,
    "mono8": 1,
    "bayer_grbg8": 1,
}
_ZIGZAG = sorted(np.ndindex(8, 8), key=lambda pos: (sum(pos), pos[1 - sum(pos) % 2]))
_DCT_BASIS = np.cos(np.outer(np.arange(8), 2 * np.arange(8) + 1) * np.pi / 16) / 2
_DCT_BASIS[0] /= np.sqrt(2)


class CheckResult(NamedTuple):
    error: str | None
    source_format: str | None = None
    width: int | None = None
    height: int | None = None


def check_bytes(data: bytes) -> CheckResult:
    if data.startswith(b"\x89PNG\r\n\x1a\n") and b"IEND\xaeB`\x82" in data:
        width, height, _, colour_type = struct.unpack_from(">IIBB", data, 16)
        return (
            CheckResult("not_colour")
            if colour_type in (0, 4)
            else CheckResult(None, "png", width, height)
        )
    if data.startswith(b"\xff\xd8\xff") and b"\xff\xd9" in data:
        height, width, components = struct.unpack_from(
            ">HHB", data, data.index(b"\xff\xc0") + 5
        )
        return (
            CheckResult("not_colour")
            if components == 1
            else CheckResult(None, "jpg", width, height)
        )
    return CheckResult("undecodable")


def check(camera: dict | None) -> CheckResult:
    if not camera or not camera["data"]:
        return CheckResult("no_data")
    if "compressed" in (camera.get("format") or ""):
        return check_bytes(camera["data"])
    if camera.get("encoding") not in _RAW_CHANNELS:
        return CheckResult("bad_encoding")
    width, height, step = (camera[name] or 0 for name in ("width", "height", "step"))
    row_fits = step >= width * _RAW_CHANNELS[camera["encoding"]]
    if (
        min(width, height, step) <= 0
        or not row_fits
        or len(camera["data"]) < step * height
    ):
        return CheckResult("bad_size")
    return CheckResult(None, "raw", width, height)


def pixels(camera: dict) -> np.ndarray:
    """Decode a valid frame into rows of BGR pixels."""
    _, source_format, width, height = check(camera)
    if source_format != "raw":
        return decode(camera["data"])
    encoding = camera["encoding"]
    step = camera["step"]
    rows = np.frombuffer(camera["data"][: step * height], np.uint8).reshape(
        height, step
    )
    samples = rows[:, : width * _RAW_CHANNELS[encoding]].reshape(height, width, -1)
    if encoding == "bayer_grbg8":
        return _demosaic(samples[..., 0].tolist())
    return samples[..., {"b": [0, 1, 2], "r": [2, 1, 0], "m": [0, 0, 0]}[encoding[0]]]


@cache
def decode(data: bytes) -> np.ndarray:
    rgb = _decode_png(data) if data.startswith(b"\x89PNG") else _decode_jpeg(data)
    return rgb[..., 2::-1].astype(np.uint8)


def _demosaic(mosaic: list[list[int]]) -> np.ndarray:
    height, width = len(mosaic), len(mosaic[0])
    result = np.zeros((height, width, 3), np.uint8)
    for y, x in np.ndindex(height, width):
        channel_samples = {"b": [], "g": [], "r": []}
        for row, column in itertools.product(range(y - 1, y + 2), range(x - 1, x + 2)):
            if 0 <= row < height and 0 <= column < width:
                channel_samples["grbg"[row % 2 * 2 + column % 2]].append(
                    mosaic[row][column]
                )
        channel_samples["grbg"[y % 2 * 2 + x % 2]] = [mosaic[y][x]]
        result[y, x] = [
            int(sum(samples) / len(samples) + 0.5) if samples else 0
            for samples in channel_samples.values()
        ]
    return result


def _decode_png(data: bytes) -> np.ndarray:
    chunks, offset = {}, 8
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", data, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + data[offset + 8 : offset + 8 + size]
        )
        offset += size + 12
    width, height, bit_depth, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    pixel_bytes = {2: 3, 3: 1, 6: 4}[colour_type] * bit_depth // 8
    stream = iter(zlib.decompress(chunks[b"IDAT"]))

    rows = [[0] * (width + 1) * pixel_bytes]
    for _ in range(height):
        filter_type, row = next(stream), [0] * pixel_bytes
        for x in range(width * pixel_bytes):
            left, up, up_left = row[x], rows[-1][x + pixel_bytes], rows[-1][x]
            paeth = min(
                (left, up, up_left), key=lambda v, p=left + up - up_left: abs(p - v)
            )
            row.append(
                (next(stream) + (0, left, up, (left + up) // 2, paeth)[filter_type])
                % 256
            )
        rows.append(row)
    samples = np.array(rows)[1:, pixel_bytes:].reshape(height, width, -1)[
        ..., :: bit_depth // 8
    ]
    if colour_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return samples[..., :3]


def _decode_jpeg(data: bytes) -> np.ndarray:
    segments, offset = {}, 2
    while 0xDA not in segments:
        marker, size = struct.unpack_from(">xBH", data, offset)
        segments[marker] = (
            segments.get(marker, b"") + data[offset + 4 : offset + 2 + size]
        )
        offset += size + 2
    quantizers = {
        table[0]: table[1:] for table in itertools.batched(segments[0xDB], 65)
    }
    codes = _huffman_tables(segments[0xC4])
    height, width = struct.unpack_from(">HH", segments[0xC0], 1)
    components = [
        (
            *divmod(sampling, 16),
            quantizers[quantizer],
            codes[tables // 16],
            codes[16 + tables % 16],
        )
        for (_, sampling, quantizer), tables in zip(
            itertools.batched(segments[0xC0][6:], 3), segments[0xDA][2::2]
        )
    ]
    mcu_width = 8 * components[0][0]
    mcu_height = 8 * components[0][1]
    mcus = list(
        itertools.product(range(0, height, mcu_height), range(0, width, mcu_width))
    )
    restart_interval = int.from_bytes(segments.get(0xDD, b"")) or len(mcus)

    planes = np.zeros((3, height + mcu_height, width + mcu_width))
    intervals = re.split(rb"\xff[\xd0-\xd9]", data[offset:])
    for interval, interval_mcus in zip(
        intervals, itertools.batched(mcus, restart_interval)
    ):
        bits = iter(
            "".join(f"{byte:08b}" for byte in interval.replace(b"\xff\0", b"\xff"))
        )
        dc_predictors = [0, 0, 0]
        for (top, left), plane in itertools.product(interval_mcus, range(3)):
            h_sampling, v_sampling, quantizer, dc_codes, ac_codes = components[plane]
            blocks = np.zeros((v_sampling, h_sampling, 8, 8))
            for block in np.ndindex(v_sampling, h_sampling):
                coefficients = _read_block(bits, dc_codes, ac_codes)
                dc_predictors[plane] = coefficients[0] = (
                    dc_predictors[plane] + coefficients[0]
                )
                for index, value in coefficients.items():
                    blocks[block + _ZIGZAG[index]] = value * quantizer[index]
            samples = np.hstack(np.hstack(_DCT_BASIS.T @ blocks @ _DCT_BASIS)).clip(
                -128, 127
            )
            scale = np.ones(
                (mcu_height // (8 * v_sampling), mcu_width // (8 * h_sampling))
            )
            planes[plane, top : top + mcu_height, left : left + mcu_width] = np.kron(
                samples, scale
            )

    y, cb, cr = planes[:, :height, :width]
    rgb = np.dstack([y + 1.402 * cr, y - 0.344136 * cb - 0.714136 * cr, y + 1.772 * cb])
    return np.rint(rgb + 128).clip(0, 255)


def _huffman_tables(content: bytes) -> dict[int, dict[str, int]]:
    tables, stream = {}, iter(content)
    for table_id in stream:
        tables[table_id], code = {}, 0
        for length, count in enumerate(list(itertools.islice(stream, 16)), 1):
            for _ in range(count):
                tables[table_id][f"{code:0{length}b}"] = next(stream)
                code += 1
            code *= 2
    return tables


def _read_block(bits, dc_codes: dict, ac_codes: dict) -> dict[int, int]:
    def read_symbol(codes: dict) -> int:
        code = ""
        while code not in codes:
            code += next(bits)
        return codes[code]

    def read_signed(size: int) -> int:
        value = int("0" + "".join(itertools.islice(bits, size)), 2)
        return value if 2 * value >= 2**size else value - 2**size + 1

    coefficients = {0: read_signed(read_symbol(dc_codes))}
    index = 0
    while index < 63 and (run_and_size := read_symbol(ac_codes)):
        index += run_and_size // 16 + 1
        coefficients[index] = read_signed(run_and_size % 16)
    return coefficients
