"""Helpers for applying vectorized functions to DataFrame columns in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, make_valid_utf8
from pyspark.sql.types import StructType

from roadreel.workers import (
    arrow_schema,
    limit_arrow_batch_size,
    map_batches,
    ship_package,
)

BATCH_BYTES = 1 << 20


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(col(column)), lit(""))


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add or overwrite the columns in ``output_ddl`` by applying ``batch_fn`` to ``input_col``.

    ``batch_fn`` receives about ``batch_size`` bytes or list items per call and returns one array
    per output column. The other columns of ``df`` never leave the JVM.
    """
    ship_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def compute_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in balanced_slices(get_offsets(array), batch_size):
                yield to_record_batch(
                    batch_fn(array[row_slice]), schema
                ).to_struct_array()

    result_col = arrow_udf(compute_batches, StructType.fromDDL(output_ddl))(input_col)
    # Wrap the UDF in a generator so a downstream filter cannot make Spark evaluate it twice.
    return df.drop(*schema.names).select("*", inline(F.array(result_col)))


def map_text_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    output_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition in batches of about ``batch_bytes`` of ``text``.

    The function may produce any number of output rows.
    """
    schema = arrow_schema(output_ddl)

    def transform(batches):
        bounded_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in balanced_slices(get_offsets(batch["text"]), batch_bytes)
        )
        return (
            to_record_batch(result, schema) for result in partition_fn(bounded_batches)
        )

    return map_batches(df, transform, output_ddl)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([to_record_batch(columns, schema)])


def balanced_slices(offsets: np.ndarray, target_size: int) -> list[slice]:
    """Split items into slices of similar total size, each at most ``target_size`` plus one item."""
    num_slices = max(1, -(-int(offsets[-1]) // target_size))
    starts = find_run_starts(offsets[:-1] * num_slices // (offsets[-1] + 1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(offsets) - 1])]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string, binary or list value, then the total length."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_byte_view(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of each ``data[offsets[i]:offsets[i + 1]]``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each position in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
