"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in one task, and one drive can hold a third of a corpus. A
``Timeline`` therefore counts its groups first. A group with too many rows for one task is range
partitioned into slices at sampled sort keys, and the window runs per slice. Values from other
slices come from a second, small window over one summary row per slice. Boundaries use the full
sort key, so even rows with equal timestamps can be split. Results never depend on the boundaries.

The input is read twice regardless of the number of windows: once to count the groups, and once
to compute the windows or, if a group is sliced, to stage a table that separates the sliced groups.

For example, to add the last known speed and the row index within each drive::

    timeline = Timeline.of(rows, by=["dataset"], order=["stamp_ns", "seq"])
    timeline.scan(last_speed=previous("speed"), row_index=count_before()).table()
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, get, lit, when
from pyspark.sql.types import ArrayType, StructType

from roadreel.runtime import stage, task_count

# Session config key: groups of up to this many rows are never sliced.
MAX_UNSLICED_ROWS_SETTING = "spark.roadreel.uncutRows"
_DEFAULT_MAX_UNSLICED_ROWS = 200_000

# These cap the sample (about 500,000 keys) and the slice boundaries (about 16,000) for any input.
_MAX_PARALLELISM = 4096
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32

# Minimum number of tasks per window, and the target range of rows per task.
_MIN_TASKS = 8
_MIN_TASK_ROWS = 20_000
_MAX_TASK_ROWS = 2_000_000

_SLICE = "_slice"
_IS_BOUNDARY = "_is_cut"
_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """SQL templates for a window function that can be computed per slice and then merged."""

    value: str
    window: str
    """Window expression applied within each slice, then across a group's slice summaries."""
    summary: str
    """Aggregate expression that reduces a slice to one value."""
    merge: str
    """Expression that combines the within-slice and cross-slice results."""


def previous(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        value,
        window="lag({value}) IGNORE NULLS OVER ({spec})",
        summary="max_by({value}, IF({value} IS NULL, NULL, {key}))",
        merge="coalesce({inside}, {outside})",
    )


def following(value: str) -> WindowMeasure:
    """Return a measure for the first non-null value in the following rows."""
    return WindowMeasure(
        value,
        window="lead({value}) IGNORE NULLS OVER ({spec})",
        summary="min_by({value}, IF({value} IS NULL, NULL, {key}))",
        merge="coalesce({inside}, {outside})",
    )


def sum_before(value: str) -> WindowMeasure:
    """Return a measure for the sum over the preceding rows."""
    return WindowMeasure(
        value,
        window=f"coalesce(sum({{value}}) OVER ({{spec}} {_PRECEDING_ROWS}), 0)",
        summary="sum({value})",
        merge="{inside} + coalesce({outside}, 0)",
    )


def count_before(condition: str = "true") -> WindowMeasure:
    """Return a measure that counts the preceding rows matching the condition."""
    return sum_before(f"IF({condition}, 1L, 0L)")


def _aggregate(function: str, value: str, frame: str, merge: str) -> WindowMeasure:
    summary = f"{function}({{value}})"
    return WindowMeasure(value, f"{summary} OVER ({{spec}} {frame})", summary, merge)


def max_before(value: str) -> WindowMeasure:
    """Return a measure for the maximum over the preceding rows."""
    return _aggregate("max", value, _PRECEDING_ROWS, "greatest({inside}, {outside})")


def min_before(value: str) -> WindowMeasure:
    """Return a measure for the minimum over the preceding rows."""
    return _aggregate("min", value, _PRECEDING_ROWS, "least({inside}, {outside})")


def group_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum over the whole group."""
    return _aggregate("max", value, _ALL_ROWS, "coalesce({outside}, {inside})")


def group_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return _aggregate("sum", value, _ALL_ROWS, "coalesce({outside}, {inside})")


def group_count(condition: str = "true") -> WindowMeasure:
    """Return a measure that counts all rows in the group matching the condition."""
    return group_sum(f"IF({condition}, 1L, 0L)")


@dataclass(frozen=True, eq=False)
class Timeline:
    """A DataFrame grouped by the ``by`` columns and sorted by the ``order`` columns.

    Rows that contribute a value to a measure must have distinct ``order`` keys.
    """

    rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    at_most: int
    """Upper bound on the row count."""
    is_cut: bool = False
    is_dealt_out: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
        is_stored: bool = False,
        in_place: bool = False,
    ) -> Timeline:
        """Build a timeline from ``rows``, slicing any skewed groups. This triggers Spark jobs.

        If ``rows`` is expensive to compute, pass an upper bound on the row count as ``at_most``
        so that it is computed only once. Conversely, set ``is_stored`` if it is cheaper to reread
        than to copy, so that only the sliced groups are staged. ``in_place`` skips staging those
        too, which suits a stored table that contains little else.
        """
        spark = rows.sparkSession
        max_unsliced_rows = uncut_limit(spark)
        if at_most is not None:
            if at_most <= max_unsliced_rows:
                return cls(rows, tuple(by), tuple(order), at_most)
            rows = stage(rows)

        large = f"collect_list(IF(count > {max_unsliced_rows}, struct(count, {_hash_expr(by)}), NULL))"
        by_size = f"slice(sort_array({large}, false), 1, {_MAX_PARALLELISM})"
        total, largest = (
            rows.groupBy(*by).count().selectExpr("nvl(sum(count), 0)", by_size).first()
        )
        rows_per_core = min(
            total // spark.sparkContext.defaultParallelism, _MAX_TASK_ROWS
        )
        threshold = max(rows_per_core, max_unsliced_rows, total // _MAX_PARALLELISM)
        timeline = cls(rows, tuple(by), tuple(order), total)
        skewed = [group_hash for size, group_hash in largest if size > threshold]
        return (
            timeline._cut(skewed, threshold, is_stored, in_place)
            if skewed
            else timeline
        )

    @property
    def slice_key(self) -> list[str]:
        """The partition columns that identify a slice: consecutive rows that fit in one task."""
        return [*self.by, _SLICE] if self.is_cut else list(self.by)

    def with_rows(self, rows: DataFrame) -> Timeline:
        """Return a copy backed by ``rows``, which must preserve the key columns and add no rows."""
        return replace(self, rows=rows)

    def reordered(self, order: Sequence[str]) -> Timeline:
        """Change the sort order within each group. An unsliced timeline keeps its partitioning."""
        if self.is_cut:
            return Timeline.of(self.table(), self.by, order, self.at_most)
        return replace(self, order=tuple(order))

    def where(self, condition: str | Column) -> Timeline:
        return self.with_rows(self.rows.where(condition))

    def derive(self, **columns: str | Column) -> Timeline:
        """Add columns computed from row-level expressions."""
        exprs = {
            name: expr(value) if isinstance(value, str) else value
            for name, value in columns.items()
        }
        return self.with_rows(self.rows.withColumns(exprs))

    def scan(self, **measures: WindowMeasure) -> Timeline:
        """Add a column per measure. Successive scans share one shuffle and one sort."""
        # Spark only pushes a filter below a window if it is on the partition keys. Without the flag
        # among them, ``cut_slices`` would re-sort all unsliced groups on every subsequent scan.
        spec = _window_spec(
            [*self.slice_key, _IS_BOUNDARY] if self.is_cut else self.by, self.order
        )
        columns = {
            name: measure.window.format(value=f"({measure.value})", spec=spec)
            for name, measure in measures.items()
        }
        scanned = self._dealt_out().derive(**columns)
        if not self.is_cut:
            return scanned

        cross_slice = self.across_slices(
            **{f"_outside_{name}": m for name, m in measures.items()}
        )
        merge_exprs = {
            name: expr(measure.merge.format(inside=name, outside=f"_outside_{name}"))
            for name, measure in measures.items()
        }
        joined = scanned.with_slice_values(cross_slice).rows
        return scanned.with_rows(
            joined.withColumns(merge_exprs).select(scanned.rows.columns)
        )

    def across_slices(self, **measures: WindowMeasure) -> DataFrame:
        """Evaluate the measures over slice summaries, with one row per slice of each sliced group.

        There are at most two slices per boundary, so the result is always safe to broadcast.
        """
        key = f"struct({', '.join(self.order)})"
        spec = _window_spec(self.by, [_SLICE])
        summaries = [
            expr(
                measure.summary.format(value=f"({measure.value})", key=key)
                + f" AS {name}"
            )
            for name, measure in measures.items()
        ]
        windows = [
            measure.window.format(value=name, spec=spec) + f" AS {name}"
            for name, measure in measures.items()
        ]
        return stage(
            self.cut_slices().agg(*summaries).selectExpr(*self.slice_key, *windows)
        )

    def cut_slices(self) -> GroupedData:
        """Return the rows of the sliced groups, grouped by slice key."""
        return self.rows.where(f"{_IS_BOUNDARY} = 1").groupBy(*self.slice_key)

    def with_slice_values(self, values: DataFrame) -> Timeline:
        """Broadcast join the ``across_slices`` result on slice key. Unsliced groups get nulls."""
        aliases = {name: f"_of_{name}" for name in self.slice_key}
        same_slice = expr(
            " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
        )
        joined = self.rows.join(
            broadcast(values.withColumnsRenamed(aliases)), same_slice, "left"
        )
        return self.with_rows(joined.drop(*aliases.values()))

    def table(self) -> DataFrame:
        """Return the resulting DataFrame without the internal slicing columns."""
        return self.rows.drop(_SLICE, _IS_BOUNDARY) if self.is_cut else self.rows

    def _cut(
        self, group_hashes: Sequence[int], share: int, is_stored: bool, in_place: bool
    ) -> Timeline:
        """Split the given groups, each with more than ``share`` rows, into numbered slices."""
        in_list = ", ".join(f"{value}L" for value in group_hashes)
        rows = self.rows.withColumn(
            _IS_BOUNDARY, expr(f"int({_hash_expr(self.by)} IN ({in_list}))")
        )
        if is_stored and not in_place:
            sliced, unsliced = (
                rows.where(f"{_IS_BOUNDARY} = {flag}").drop(_IS_BOUNDARY)
                for flag in (1, 0)
            )
            rows = stage(sliced).withColumn(_IS_BOUNDARY, lit(1))
            rows = rows.union(unsliced.withColumn(_IS_BOUNDARY, lit(0)))
        # Staging binary image data would cost more than rereading the narrow columns.
        elif not in_place and ":binary" not in rows.schema.simpleString():
            rows = stage(rows, by=[_IS_BOUNDARY])

        keys = rows.where(f"{_IS_BOUNDARY} = 1").select(*self.by, *self.order)
        key = f"struct({', '.join(keys.columns)})"
        bounds = _sample_slice_boundaries(
            keys, _window_spec(self.by, self.order), share
        )
        sorted_bounds_expr = (
            f"transform(sort_array(collect_list({key})), cut -> to_json(cut))"
        )
        if not (sorted_bounds := bounds.selectExpr(sorted_bounds_expr).first()[0]):
            return self
        keyed = rows.withColumn("_key", expr(f"IF({_IS_BOUNDARY} = 1, {key}, NULL)"))
        numbered = _with_slice_numbers(keyed, sorted_bounds, keys.schema).drop("_key")
        return replace(self, rows=numbered, is_cut=True)

    def _dealt_out(self) -> Timeline:
        """Repartition by slice key, deriving the partition count from the row count.

        Spark sizes partitions by bytes, which underestimates the cost of windows over narrow rows.
        """
        if self.is_dealt_out:
            return self
        parallelism = min(
            task_count(self.rows.sparkSession), self.at_most // _MIN_TASK_ROWS
        )
        tasks = max(parallelism, self.at_most // _MAX_TASK_ROWS, _MIN_TASKS)
        return replace(
            self, rows=self.rows.repartition(tasks, *self.slice_key), is_dealt_out=True
        )


def uncut_limit(spark: SparkSession) -> int:
    """Return the configured row count up to which a group is never sliced."""
    return int(
        spark.conf.get(MAX_UNSLICED_ROWS_SETTING, str(_DEFAULT_MAX_UNSLICED_ROWS))
    )


def _hash_expr(by: Sequence[str]) -> str:
    return f"xxhash64({', '.join(by)})"


def _window_spec(by: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)}"


def _sample_slice_boundaries(keys: DataFrame, spec: str, share: int) -> DataFrame:
    """Select evenly spaced keys per group from a sample whose size is bounded for any input."""
    fraction = min(1.0, _SAMPLES_PER_SLICE * _SLICES_PER_TASK / share)
    stride = max(1, round(share * fraction / _SLICES_PER_TASK))
    return (
        keys.sample(fraction=fraction, seed=0)
        .selectExpr("*", f"row_number() OVER ({spec}) AS _place")
        .where(f"_place % {stride} = 0")
        .select(keys.columns)
    )


def _with_slice_numbers(
    rows: DataFrame, sorted_bounds: list[str], key: StructType
) -> DataFrame:
    """Add the slice number: the count of JSON-encoded boundaries at or before each ``_key``.

    Uses a binary search with one projection per bit, which stays within Spark codegen.
    """
    index = lit(0)
    for bit in reversed(range(len(sorted_bounds).bit_length())):
        pivots = ", ".join(sorted_bounds[(1 << bit) - 1 :: 2 << bit])
        pivot = get(from_json(lit(f"[{pivots}]"), ArrayType(key)), index)
        in_upper_half = when(pivot <= col("_key"), 1).otherwise(0)
        rows = rows.withColumn(_SLICE, 2 * index + in_upper_half)
        index = col(_SLICE)
    return rows
