"""Utilities for running this package's Python functions on Spark executors."""

from __future__ import annotations

import hashlib
import importlib
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadreel.runtime import shared_folder

# Keep batches small: rows use far more memory as Python objects than in Arrow.
BATCH_ROWS = 1000
_MAX_SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES = 8 << 20
_PRIMITIVE_TYPES = (
    pa.int32(),
    pa.int64(),
    pa.float32(),
    pa.float64(),
    pa.string(),
    pa.binary(),
)

# By default Spark sends batches of up to 64 MB, and the JVM and Python each buffer two of them.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 << 20

_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def import_optional_dependency(module_name: str, package_name: str) -> ModuleType:
    """Import a dependency that only some jobs need."""
    try:
        return importlib.import_module(module_name)
    except ImportError as exc:
        raise ImportError(f"this job needs the {package_name} package") from exc


def read_package_files(suffix: str) -> dict[str, bytes]:
    """Read this package's source files with the given suffix, keyed by archive path."""

    def walk(node: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
        if node.is_dir():
            for child in node.iterdir():
                yield from walk(child, f"{path}/{child.name}")
        elif path.endswith(suffix):
            yield path, node.read_bytes()

    return dict(sorted(walk(resources.files(__package__), __package__)))


def get_or_create_archive(
    spark: SparkSession, files: Mapping[str, bytes], extension: str
) -> str:
    """Return the URI of a ZIP archive of the files, creating it once per content hash."""
    content_hash = hashlib.sha256(repr(sorted(files.items())).encode()).hexdigest()[:16]
    folder = shared_folder(spark)
    name = f"roadreel-{content_hash}.{extension}"
    if not folder.exists(name):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, content in files.items():
                archive.writestr(zipfile.ZipInfo(path), content)
        folder.write(name, buffer.getvalue())
    return (folder / name).uri


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they do not need it installed."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_to:
            spark.sparkContext.addPyFile(
                get_or_create_archive(spark, read_package_files(".py"), "zip")
            )
            _shipped_to.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size between the JVM and Python, unless it is already configured."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def values_of(column: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, using a much faster NumPy path when it is lossless."""
    if column.null_count == len(column):
        return [None] * len(column)
    if column.null_count == 0:
        if column.type in _PRIMITIVE_TYPES:
            return column.to_numpy(zero_copy_only=False).tolist()
        if pa.types.is_list(column.type):
            items = values_of(column.flatten())
            offsets = column.offsets.to_numpy()
            return [
                items[start:end]
                for start, end in pairwise((offsets - offsets[0]).tolist())
            ]
    return column.to_pylist()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to convert to Python objects."""
    for batch in batches:
        slice_rows = max(
            1, min(BATCH_ROWS, len(batch) * _MAX_SLICE_BYTES // (batch.nbytes + 1))
        )
        for offset in range(0, len(batch), slice_rows):
            yield batch.slice(offset, slice_rows)


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package and capping the Arrow batch size."""
    ship_package(rows.sparkSession)
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(transform, schema)


def flat_map(
    rows: DataFrame,
    expand_row: Callable[[dict], Iterable[dict]],
    schema: str,
    weigh: Callable[[dict], int] = lambda row: 0,
) -> DataFrame:
    """Map each row to zero or more rows of ``schema``; missing keys become null.

    Output batches are bounded in size regardless of how many rows one input row yields.
    ``weigh`` returns the size in bytes of an output row that holds an image or a record.
    """
    output_schema = arrow_schema(schema)
    dropped_columns = set(rows.columns).difference(output_schema.names)

    def transform(batches):
        buffer, buffer_bytes = [], 0
        for batch in slice_batches(batches):
            for row in batch.to_pylist():
                for result in expand_row(row):
                    # Drop input-only columns so buffered rows do not keep file contents in memory.
                    if not dropped_columns.isdisjoint(result):
                        result = {
                            name: result[name]
                            for name in result.keys() - dropped_columns
                        }
                    buffer.append(result)
                    buffer_bytes += weigh(result)
                    if len(buffer) >= BATCH_ROWS or buffer_bytes >= _MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, output_schema)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, output_schema)

    return map_batches(rows, transform, schema)


def convert_columns(
    rows: DataFrame,
    input_columns: Iterable[str],
    convert: Callable[..., dict],
    output_ddl: str,
    num_threads: int = 1,
) -> DataFrame:
    """Replace ``input_columns`` with the ``output_ddl`` columns computed by ``convert``.

    All other columns pass through as Arrow data. Raising ``num_threads`` (per task) helps when
    ``convert`` is I/O-bound.
    """
    input_columns = list(input_columns)
    passthrough_schema = rows.drop(*input_columns).schema
    passthrough_names = passthrough_schema.fieldNames()
    converted_schema = arrow_schema(output_ddl)

    def transform(batches):
        with ThreadPoolExecutor(num_threads) as pool:
            map_fn = pool.map if num_threads > 1 else map
            for batch in slice_batches(batches):
                results = map_fn(
                    convert, *(values_of(batch[name]) for name in input_columns)
                )
                converted = pa.RecordBatch.from_pylist(list(results), converted_schema)
                columns = batch.select(passthrough_names).columns + converted.columns
                yield pa.RecordBatch.from_arrays(
                    columns, passthrough_names + converted_schema.names
                )

    return map_batches(
        rows,
        transform,
        ", ".join(filter(None, [passthrough_schema.toDDL(), output_ddl])),
    )
