"""Determine which files in a drive's directory belong to that drive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadreel.functions.clock import MINUTE
from roadreel.functions.names import name_matches
from roadreel.operators.timeline import (
    Timeline,
    count_before,
    following,
    group_max,
    max_before,
    min_before,
    previous,
)
from roadreel.runtime import checkpoint
from roadreel.topics import MISWIRED_FILES
from roadreel.workers import map_batches, values_of

# Files further apart in time than this are not from the same drive.
MAX_GAP_NS = 10 * MINUTE

_INITIAL_RANGE_COLUMNS = ("_opening_start", "_opening_end")


def admit_files(
    catalog: DataFrame, gap_ns: int = MAX_GAP_NS, miswired_pattern: str = MISWIRED_FILES
) -> DataFrame:
    """Return one row per file, with its ``status`` and whether its drive's cameras are ``swapped``.

    Each drive's files are processed in path order. Files missing a start or end time are
    ``untimed``. The first timed file is ``admitted``, as is each later one within ``gap_ns`` of the
    time range admitted so far. The rest come from other recordings and are marked ``orphan``.
    Catalog rows are deduplicated by path, preferring rows with both timestamps.
    """
    flagged_df = catalog.withColumn(
        "_untimed", expr("start_ns IS NULL OR end_ns IS NULL")
    )
    files = (
        Timeline.of(flagged_df, ["dataset"], ["bag_path", "_untimed"])
        .derive(swapped=name_matches("bag_path", miswired_pattern))
        .scan(swapped=group_max("swapped"), _previous_path=previous("bag_path"))
        .where("_previous_path IS DISTINCT FROM bag_path")
    )
    with_null_ranges = files.derive(
        **dict.fromkeys(_INITIAL_RANGE_COLUMNS, "bigint(NULL)")
    )
    classified = _assign_status(with_null_ranges, gap_ns)
    if files.is_cut:
        classified = _iterate_to_convergence(files, classified, gap_ns)
    return classified.rows.select(*catalog.columns, "status", "swapped")


def _iterate_to_convergence(
    files: Timeline, classified: Timeline, gap_ns: int
) -> Timeline:
    """Reclassify the slices of very long drives until their initial time ranges converge.

    Each slice starts from the range admitted by earlier slices in the previous iteration. Every
    iteration corrects at least one more slice, and all are correct once the ranges stop changing.
    """
    if_admitted = "IF(status = 'admitted', {}, NULL)".format
    initial_ranges = None
    while True:
        updated_ranges = classified.across_slices(
            _opening_start=min_before(if_admitted("start_ns")),
            _opening_end=max_before(if_admitted("end_ns")),
        )
        if (
            initial_ranges is not None
            and updated_ranges.subtract(initial_ranges).isEmpty()
        ):
            return classified
        initial_ranges = updated_ranges
        classified = _assign_status(files.with_slice_values(initial_ranges), gap_ns)


def _assign_status(files: Timeline, gap_ns: int) -> Timeline:
    """Add ``status``. Relies on an earlier scan having placed each slice in a single partition."""
    sorted_df = files.rows.sortWithinPartitions(*files.slice_key, "bag_path")
    classify = partial(
        _assign_status_in_order, slice_key=files.slice_key, gap_ns=gap_ns
    )
    return files.with_rows(
        map_batches(sorted_df, classify, f"{sorted_df.schema.toDDL()}, status STRING")
    )


def _assign_status_in_order(
    batches: Iterator[pa.RecordBatch], slice_key: Sequence[str], gap_ns: int
) -> Iterator[pa.RecordBatch]:
    # Each status depends on the range admitted so far, which a window function cannot express.
    current_slice = min_ns = max_ns = None
    for batch in batches:
        statuses = []
        columns = batch.select(
            ["start_ns", "end_ns", *_INITIAL_RANGE_COLUMNS, *slice_key]
        ).columns
        for start, end, initial_start, initial_end, *row_slice in zip(
            *map(values_of, columns)
        ):
            if row_slice != current_slice:
                current_slice = row_slice
                min_ns = initial_start
                max_ns = initial_end
            if start is None or end is None:
                statuses.append("untimed")
            elif min_ns is not None and max(start - max_ns, min_ns - end) > gap_ns:
                statuses.append("orphan")
            else:
                statuses.append("admitted")
                min_ns, max_ns = (
                    (start, end)
                    if min_ns is None
                    else (min(min_ns, start), max(max_ns, end))
                )
        yield batch.append_column("status", pa.array(statuses, pa.string()))


def dataset_ranges(files: DataFrame) -> DataFrame:
    """Return each drive's file counts by status and the time range of its admitted files."""
    return files.groupBy("dataset").agg(
        expr("count_if(status = 'admitted') AS admitted"),
        expr("count_if(status = 'orphan') AS orphans"),
        expr("count_if(status = 'untimed') AS untimed"),
        expr("min(start_ns) FILTER (WHERE status = 'admitted') AS start_ns"),
        expr("max(end_ns) FILTER (WHERE status = 'admitted') AS end_ns"),
    )


def regroup_files(files: DataFrame, gap_ns: int = MAX_GAP_NS) -> DataFrame:
    """Sessionize each directory's timed files into recordings, based only on time gaps.

    Adds the ``recording`` number, its file count, and its first and last timestamps.
    """
    intervals = files.where("status != 'untimed'").selectExpr(
        "bag_path",
        "dataset",
        "status",
        "least(start_ns, end_ns) AS from_ns",
        "greatest(start_ns, end_ns) AS to_ns",
    )
    first_file = "IF(opens, struct(place, from_ns), NULL)"
    last_file = "IF(closes, struct(place, greatest(reach_ns, to_ns) AS to_ns), NULL)"
    sessionized = (
        Timeline.of(checkpoint(intervals), ["dataset"], ["from_ns", "bag_path"])
        .scan(
            place=count_before(),
            reach_ns=max_before("to_ns"),
            next_ns=following("from_ns"),
        )
        .derive(
            opens=f"(from_ns - reach_ns <= {gap_ns}) IS NOT TRUE",
            closes=f"(next_ns - greatest(reach_ns, to_ns) <= {gap_ns}) IS NOT TRUE",
        )
        .scan(
            earlier=count_before("opens"),
            head=previous(first_file),
            tail=following(last_file),
        )
        .derive(
            head=f"coalesce({first_file}, head)", tail=f"coalesce({last_file}, tail)"
        )
    )
    return sessionized.rows.selectExpr(
        "bag_path",
        "dataset",
        "status",
        "earlier + int(opens) AS recording",
        "tail.place - head.place + 1 AS recording_files",
        "head.from_ns AS first_ns",
        "tail.to_ns AS last_ns",
    )
