"""Deserialize selected fields from message bodies using the definition embedded in each bag.

Layouts vary across vehicles and firmware versions, so fields are resolved by name. A requested
field is null if it is missing or has an incompatible type. Decoding is vectorized across messages
with the same layout, one field at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from roadreel.functions.clock import SECOND

# NumPy dtype for each numeric field type.
_NUMERIC_DTYPES = {
    "bool": "u1",
    "byte": "i1",
    "char": "u1",
    "int8": "i1",
    "uint8": "u1",
    "int16": "<i2",
    "uint16": "<u2",
    "int32": "<i4",
    "uint32": "<u4",
    "int64": "<i8",
    "uint64": "<u8",
    "float32": "<f4",
    "float64": "<f8",
}
_TIME_DTYPES = {"time": "<u4", "duration": "<i4"}

# Padding required after a buffer's last message body, so reading past its end stays in bounds.
PADDING = bytes(8)

_SECTION_PATTERN = re.compile(r"^=+\s*MSG:\s*(\S+)\s*$", re.MULTILINE)
_FIELD_PATTERN = re.compile(
    r"^[ \t]*([\w/]+)(\[\d*])?[ \t]+(\w+)\s*?(?:#.*)?$", re.MULTILINE
)


class MessageBuffer:
    """A buffer of consecutive message bodies, with a read offset for each."""

    def __init__(self, buffer: bytes, starts: np.ndarray, ends: np.ndarray):
        self._buffer = buffer
        self._at = starts
        self._ends = ends
        self.sizes = ends - starts
        self.reading = np.ones(len(starts), bool)
        self.fits = np.ones(len(starts), bool)
        """Per message, whether all reads stayed in bounds. If not, its values are invalid."""
        self.overflows = np.zeros(len(starts), bool)
        """Per message, whether a requested integer overflowed int32 and was set to null."""

    def step(self, sizes: int | np.ndarray) -> np.ndarray:
        """Advance the read offsets by ``sizes`` bytes and return the previous offsets."""
        starts = self._at
        sizes = np.where(self.reading, sizes, 0)
        self.fits &= sizes <= self._ends - starts
        self._at = starts + sizes * self.fits
        return starts

    def numbers(self, dtype: str) -> np.ndarray:
        strided_view = np.ndarray(len(self._buffer) - 7, dtype, self._buffer, strides=1)
        return strided_view[self.step(strided_view.itemsize)]

    def counts(self, fixed_length: int | None) -> np.ndarray:
        """Return array lengths, reading the length prefix unless ``fixed_length`` is given."""
        if fixed_length is None:
            return self.numbers("<u4").astype(np.int64)
        return np.full(len(self.sizes), min(fixed_length, 1 << 32))

    def byte_strings(self, sizes: np.ndarray) -> pa.Array:
        offsets = np.column_stack([self.step(sizes), self._at]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._buffer)]
        values_with_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return values_with_gaps.take(np.arange(0, len(offsets), 2)).cast(pa.binary())


# Reads one field from every message and returns it as a column if the field was requested.
Reader = Callable[[MessageBuffer], pa.Array | None]


def message_reader(message_type: str, definition: str, wanted: pa.StructType) -> Reader:
    """Build a reader for the fields in ``wanted``.

    If the definition is invalid, the reader marks every message as invalid.
    """

    def reject_all(bodies: MessageBuffer) -> pa.Array:
        bodies.fits[:] = False
        return pa.nulls(len(bodies.fits), wanted)

    try:
        return _compile_reader(message_type, definition, wanted)
    except (ValueError, RecursionError):
        return reject_all


def _compile_reader(
    message_type: str, definition: str, wanted: pa.StructType
) -> Reader:
    root_section, *nested_sections = _SECTION_PATTERN.split(definition)
    sections = {
        **dict(zip(nested_sections[::2], nested_sections[1::2])),
        message_type: root_section,
    }

    def resolve_type(type_name: str, parent_type: str) -> str:
        package = parent_type.rpartition("/")[0]
        suffix_matches = (
            full_name for full_name in sections if full_name.endswith(f"/{type_name}")
        )
        for candidate in (type_name, f"{package}/{type_name}", *suffix_matches):
            if candidate in sections:
                return candidate
        raise ValueError(f"type {type_name} is not defined")

    def compile_type(
        type_name: str, parent_type: str, target_type: pa.DataType
    ) -> Reader:
        if type_name in _NUMERIC_DTYPES:
            return _number(_NUMERIC_DTYPES[type_name], target_type)
        if type_name in _TIME_DTYPES:
            return _make_time_reader(
                _TIME_DTYPES[type_name], keep=target_type == pa.int64()
            )
        if type_name == "string":
            return (
                _read_string
                if target_type == pa.string()
                else _make_array_reader(1, None, keep=False)
            )
        return compile_struct(resolve_type(type_name, parent_type), target_type)

    def compile_struct(type_name: str, target_type: pa.DataType) -> Reader:
        target_types = (
            {field.name: field.type for field in target_type}
            if pa.types.is_struct(target_type)
            else {}
        )
        field_readers = []
        for field_type, array_suffix, field_name in _FIELD_PATTERN.findall(
            sections[type_name]
        ):
            requested_type = target_types.get(field_name, pa.null())
            fixed_length = int(array_suffix[1:-1]) if len(array_suffix) > 2 else None
            if not array_suffix:
                reader = compile_type(field_type, type_name, requested_type)
            elif field_type in _NUMERIC_DTYPES:
                reader = _make_array_reader(
                    np.dtype(_NUMERIC_DTYPES[field_type]).itemsize,
                    fixed_length,
                    requested_type == pa.binary(),
                )
            else:
                reader = _make_list_skipper(
                    compile_type(field_type, type_name, pa.null()), fixed_length
                )
            field_readers.append((field_name, reader))
        return _make_struct_reader(field_readers, target_types)

    return compile_struct(message_type, wanted)


def _read_string(bodies: MessageBuffer) -> pa.Array:
    values = bodies.byte_strings(bodies.counts(None))
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()]
        )


def _number(dtype: str, target_type: pa.DataType) -> Reader:
    def read_float(bodies):
        with np.errstate(invalid="ignore"):
            return pa.array(bodies.numbers(dtype).astype(np.float64))

    def read_int(bodies):
        values = bodies.numbers(dtype)
        overflow_mask = (values < -(2**31)) | (values >= 2**31)
        bodies.overflows |= overflow_mask
        return pa.array(values.astype(np.int32), mask=overflow_mask)

    if target_type == pa.float64():
        return read_float
    should_read_int = target_type == pa.int32() and np.dtype(dtype).kind != "f"
    return (
        read_int
        if should_read_int
        else _make_array_reader(np.dtype(dtype).itemsize, 1, keep=False)
    )


def _make_time_reader(dtype: str, keep: bool) -> Reader:
    def read_time(bodies):
        nanos = bodies.numbers(dtype).astype(np.int64) * SECOND + bodies.numbers(dtype)
        return pa.array(nanos) if keep else None

    return read_time


def _make_array_reader(item_bytes: int, fixed_length: int | None, keep: bool) -> Reader:
    """Build a reader for arrays of fixed-size items. ``fixed_length=None`` means length-prefixed."""

    def read_array(bodies):
        sizes = item_bytes * bodies.counts(fixed_length)
        if keep:
            return bodies.byte_strings(sizes)
        bodies.step(sizes)
        return None

    return read_array


def _make_list_skipper(read_item: Reader, fixed_length: int | None) -> Reader:
    def skip_list(bodies):
        outer_mask = bodies.reading
        remaining_items = bodies.counts(fixed_length) * outer_mask
        bodies.fits &= remaining_items <= bodies.sizes
        while (active_mask := bodies.fits & (remaining_items > 0)).any():
            bodies.reading = active_mask
            read_item(bodies)
            remaining_items -= 1
        bodies.reading = outer_mask

    return skip_list


def _make_struct_reader(
    field_readers: list[tuple[str, Reader]], target_types: dict[str, pa.DataType]
) -> Reader:
    def read_struct(bodies):
        values = {name: read_field(bodies) for name, read_field in field_readers}
        columns = [
            (
                pa.nulls(len(bodies.sizes), data_type)
                if values.get(name) is None
                else values[name]
            )
            for name, data_type in target_types.items()
        ]
        return (
            pa.StructArray.from_arrays(columns, list(target_types))
            if target_types
            else None
        )

    return read_struct
