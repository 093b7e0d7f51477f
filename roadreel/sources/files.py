"""Represent directory trees as file tables.

A file table has ``file_path`` (relative to the tree's root) and ``size_bytes``. File contents
either remain in storage under ``root`` or are inlined in a ``content`` column. Readers accept both.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadreel.runtime import stage, task_count
from roadreel.storage import Folder
from roadreel.workers import (
    BATCH_ROWS,
    arrow_schema,
    convert_columns,
    flat_map,
    map_batches,
    values_of,
)

_FILE_SIZE_SCHEMA = "file_path STRING, size_bytes BIGINT"
_CONCATENATED_FILES_SCHEMA = f"{_FILE_SIZE_SCHEMA}, pieces BIGINT"
LISTING_SCHEMA = f"{_FILE_SIZE_SCHEMA}, modified_ns BIGINT, root STRING"

# Maximum directories a task lists per starting directory before deferring the rest to other tasks.
_FOLDERS_PER_TURN = 512


def list_files(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    scratch_folder: Folder | None = None,
) -> DataFrame:
    """Eagerly list all files under ``root`` whose base name matches ``pattern``.

    Spark's file sources skip empty files and names starting with ``.`` or ``_``, and its binary
    source rejects files over 2 GB. All three cases occur in recordings. Listing runs entirely in
    tasks, so wide or deep subtrees are distributed like any other.
    """
    folder = Folder.at(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"there is no folder {folder.uri}")
    walk = partial(_walk, folder, pattern, _FOLDERS_PER_TURN)
    listing = None
    pending_folders = spark.range(0, 1, 1, 1).selectExpr("'' AS file_path")
    while True:
        entries = stage(flat_map(pending_folders, walk, LISTING_SCHEMA), scratch_folder)
        files = entries.where("root IS NOT NULL")
        folders = entries.where("root IS NULL")
        listing = files if listing is None else listing.union(files)
        if folders.isEmpty():
            return listing
        pending_folders = repartition_files(folders.select("file_path"))


def _walk(folder: Folder, pattern: str, at_most: int, start: dict) -> Iterator[dict]:
    """List up to ``at_most`` directories breadth-first. Yield unvisited ones as path-only rows."""
    queue = deque([start["file_path"]])
    for _ in range(at_most):
        for path, info in folder.entries(queue.popleft()):
            if info.type == fs.FileType.Directory:
                queue.append(path)
            elif info.is_file and fnmatchcase(info.base_name, pattern):
                yield _listing_row(folder, path, info)
        if not queue:
            return
    yield from ({"file_path": path} for path in queue)


def stat_files(paths: DataFrame, folder: Folder) -> DataFrame:
    """Add listing metadata for each ``file_path``. Size and mtime are null for missing files.

    Unlike ``list_files``, this distributes a single directory with millions of files across tasks.
    """

    def stat_file(path: str) -> dict:
        return _listing_row(folder, path, folder.info(path))

    return convert_columns(
        repartition_files(paths),
        ["file_path"],
        stat_file,
        LISTING_SCHEMA,
        folder.threads,
    )


def _listing_row(folder: Folder, path: str, info: fs.FileInfo) -> dict:
    return {
        "file_path": path,
        "size_bytes": info.size,
        "modified_ns": info.mtime_ns,
        "root": folder.uri,
    }


def as_inline_files(table: DataFrame, path: str = "file_path") -> DataFrame:
    """Convert a DataFrame with whole files in its ``content`` column to a file table."""
    return table.selectExpr(
        f"{path} AS file_path",
        "bigint(length(content)) AS size_bytes",
        "bigint(NULL) AS modified_ns",
        "content",
    )


def filter_new_or_changed(files: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return files with no exact match in ``known_files`` (columns in order: path, size, mtime)."""
    join_condition = "file_path = known_path AND size_bytes <=> known_size AND modified_ns <=> known_ns"
    return files.join(
        known_files.toDF("known_path", "known_size", "known_ns"),
        expr(join_condition),
        "left_anti",
    )


def has_inline_content(files: DataFrame) -> bool:
    return "content" in files.columns


def repartition_files(files: DataFrame, read_whole: bool = False) -> DataFrame:
    """Repartition files evenly across read tasks, unless their content is inline.

    If ``read_whole`` is set and sizes are known, the partition count scales with the total size.
    """
    if has_inline_content(files):
        return files
    size_bytes = (
        total_bytes(files) if read_whole and "size_bytes" in files.columns else 0
    )
    return files.repartition(task_count(files.sparkSession, size_bytes))


def total_bytes(files: DataFrame) -> int:
    return files.selectExpr("nvl(sum(size_bytes), 0)").first()[0]


def open_file(file: dict) -> pa.NativeFile:
    """Open the file described by a file table row, from within a task."""
    if "content" in file:
        return pa.BufferReader(file["content"])
    return Folder(file["root"]).open(file["file_path"])


def check_no_stale_files(
    earlier: DataFrame, planned: DataFrame, folder: Folder
) -> None:
    """Raise if the folder has files from an ``earlier`` run that ``planned`` would not overwrite.

    Jobs never delete files, so stale files would remain and be mistaken for new output.
    """
    unplanned_files = earlier.select("file_path").join(
        planned, "file_path", "left_anti"
    )
    stale_files = stat_files(unplanned_files, folder).where("size_bytes IS NOT NULL")
    stale_count, example_path = stale_files.selectExpr(
        "count(*)", "min(file_path)"
    ).first()
    if stale_count:
        raise FileExistsError(
            f"this run would leave {stale_count} files of an earlier one in {folder.uri}, such as "
            f"{example_path}; remove them or choose another folder"
        )


def write_files(files: DataFrame, folder: Folder) -> DataFrame:
    """Write each row's ``content`` to its ``file_path`` when the result is evaluated.

    Returns the remaining columns plus ``size_bytes``. Existing files are overwritten.
    """

    def write_file(path: str, content: bytes) -> dict:
        folder.write(path, content)
        return {"file_path": path, "size_bytes": len(content)}

    return convert_columns(
        files, ["file_path", "content"], write_file, _FILE_SIZE_SCHEMA, folder.threads
    )


def write_concatenated_files(pieces: DataFrame, folder: Folder) -> DataFrame:
    """Stream the concatenated ``content`` chunks to each ``file_path`` when the result is evaluated.

    Each file's rows must be contiguous and ordered. An optional ``pieces`` column gives the
    expected row count; on a mismatch, the job fails and the file is not published. Returns one
    row per file.
    """
    result_schema = arrow_schema(_CONCATENATED_FILES_SCHEMA)

    def write_partition(batches):
        parts = (part for batch in batches for part in _concatenate_batch_parts(batch))
        written_files = []
        for (path, expected_count), group in groupby(parts, itemgetter(0, 1)):
            with folder.publishing(path) as sink:
                write_stats = [
                    (count, sink.write(content.as_buffer()))
                    for _, _, count, content in group
                ]
                count, size = map(sum, zip(*write_stats))
                if expected_count not in (None, count):
                    raise ValueError(
                        f"{path} should have {expected_count} pieces but got {count}"
                    )
            written_files.append(
                {"file_path": path, "pieces": count, "size_bytes": size}
            )
            if len(written_files) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(written_files, result_schema)
                written_files = []
        yield pa.RecordBatch.from_pylist(written_files, result_schema)

    count_expr = "pieces" if "pieces" in pieces.columns else "bigint(NULL) AS pieces"
    return map_batches(
        pieces.selectExpr("file_path", count_expr, "content"),
        write_partition,
        _CONCATENATED_FILES_SCHEMA,
    )


def _concatenate_batch_parts(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, int | None, int, pa.BinaryScalar]]:
    """Return (path, expected chunk count, chunks in this batch, concatenated bytes) per file."""
    path_runs = pc.run_end_encode(batch["file_path"])
    offsets = np.concatenate([[0], path_runs.run_ends], dtype=np.int32)
    contents = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["content"]), b"")
    expected_counts = batch["pieces"].take(offsets[:-1])
    return zip(
        values_of(path_runs.values),
        values_of(expected_counts),
        np.diff(offsets).tolist(),
        contents,
    )
