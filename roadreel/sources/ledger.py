"""Parquet tables with atomic commits, backed by a transaction log.

A commit writes each table's rows to a new directory (a layer), then writes one small log entry
referencing those layers. Readers resolve tables through the log, so an interrupted job leaves the
previous state readable, and commit labels tell a restarted job which steps have completed.
Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Container, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from roadreel.runtime import PARQUET_OPTIONS, empty_dataframe
from roadreel.storage import Folder

_LOG_DIR = "log"
_COMMIT_COLUMN = "commit_number"

# Compact a keyed table on its next commit once it has this many layers.
_COMPACT_AT = 32

# Above this many layers, pruning those without the requested groups is worth the extra lookup.
_PRUNE_THRESHOLD = 4


@dataclass(frozen=True, kw_only=True)
class Table:
    """A table that each commit appends rows to."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True, kw_only=True)
class SnapshotTable(Table):
    """A table that each commit fully replaces."""


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table whose rows are upserted by key."""

    key: tuple[str, ...]


@dataclass(frozen=True, kw_only=True)
class GroupedTable(Table):
    """A table whose rows are replaced per group. Committing a group's key to ``index`` replaces
    all rows in that group, or clears the group if the commit has no rows for it."""

    index: KeyedTable


class Ledger:
    """A set of tables sharing one directory and transaction log."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder
        self._entries: list[dict] = []

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [entry["label"] for entry in self._log()]

    def notes(self, label: str) -> dict | None:
        """Return the metadata of the latest commit with this label, or None if there is none."""
        matching_entries = (
            entry for entry in reversed(self._log()) if entry["label"] == label
        )
        return next((entry["notes"] for entry in matching_entries), None)

    def commit(self, label: str, changes: Mapping[Table, DataFrame], **notes) -> None:
        """Atomically commit changes to multiple tables, writing them concurrently."""
        commit_number = len(log := self._log())
        layer = f"layer={commit_number:08d}-{uuid.uuid4().hex[:12]}"
        outputs, replaced_tables = {}, []
        for table, rows in changes.items():
            schema = StructType.fromDDL(table.schema)
            rows = (
                rows.select(schema.fieldNames())
                .to(schema)
                .withColumn(_COMMIT_COLUMN, lit(commit_number))
            )
            should_compact = (
                isinstance(table, KeyedTable)
                and len(self._layers(table)) >= _COMPACT_AT
            )
            outputs[table] = (
                _get_latest_per_key(self._stored(table).union(rows), table)
                if should_compact
                else rows
            )
            if should_compact or isinstance(table, SnapshotTable):
                replaced_tables.append(table.name)

        def write_table(table: Table) -> None:
            writer = outputs[table].write.options(**PARQUET_OPTIONS)
            writer.partitionBy(*table.partition_by).parquet(
                (self.folder / table.name / layer).uri
            )

        with ThreadPoolExecutor() as pool:
            # Each thread needs its own copy of the caller's job properties.
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), t)
                for t in outputs
            ]
        for future in futures:
            future.result()

        table_names = [table.name for table in changes]
        entry = {
            "label": label,
            "layer": layer,
            "tables": table_names,
            "whole": replaced_tables,
            "notes": notes,
        }
        if self.folder.exists(_log_entry_path(commit_number)):
            raise RuntimeError(f"another job committed to {self.folder.uri} meanwhile")
        checkpoint_entries = log[commit_number & (commit_number + 1) :]
        self.folder.write(
            _log_entry_path(commit_number),
            json.dumps([*checkpoint_entries, entry]).encode(),
        )

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered by a semi join with ``only``.

        For keyed and grouped tables, the columns of ``only`` must be a subset of the key.
        """
        return self._current(table, only).drop(_COMMIT_COLUMN)

    def added_by(self, table: Table, commits: Container[int]) -> DataFrame:
        """Return the rows the given commits wrote to a table. Commit numbers index ``labels``."""
        return self._stored(table, commits).drop(_COMMIT_COLUMN)

    def _current(self, table: Table, only: DataFrame | None) -> DataFrame:
        if isinstance(table, GroupedTable):
            groups = self._current(table.index, only).select(
                *table.index.key, _COMMIT_COLUMN
            )
            commits = self._layers(table).keys()
            if len(commits) > _PRUNE_THRESHOLD:
                commits = {
                    commit_number
                    for (commit_number,) in groups.select(_COMMIT_COLUMN)
                    .distinct()
                    .collect()
                }
            rows = self._stored(table, commits)
            return rows.join(groups, groups.columns, "left_semi").select(rows.columns)
        rows = self._stored(table)
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi").select(rows.columns)
        needs_deduplication = (
            isinstance(table, KeyedTable) and len(self._layers(table)) > 1
        )
        return _get_latest_per_key(rows, table) if needs_deduplication else rows

    def _stored(self, table: Table, commits: Container[int] | None = None) -> DataFrame:
        schema = f"{table.schema}, {_COMMIT_COLUMN} INT"
        root = self.folder / table.name
        paths = [
            (root / layer).literal_uri
            for commit_number, layer in self._layers(table).items()
            if commits is None or commit_number in commits
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", root.uri)
        return reader.parquet(*paths).select(StructType.fromDDL(schema).fieldNames())

    def _layers(self, table: Table) -> dict[int, str]:
        """Return the table's active layer directories, keyed by commit number."""
        layers = {}
        for commit_number, entry in enumerate(self._log()):
            if table.name in entry["whole"]:
                layers.clear()
            if table.name in entry["tables"]:
                layers[commit_number] = entry["layer"]
        return layers

    def _log(self) -> list[dict]:
        """Return all log entries. Every second file checkpoints the last two entries, every fourth
        the last four, and so on, so loading n commits reads O(log n) files.
        """
        # Copy the cached list, since multiple threads may read the log concurrently.
        entries = list(self._entries)
        while self.folder.exists(_log_entry_path(loaded_count := len(entries))):
            stride = 1
            while loaded_count % (2 * stride) == 0 and self.folder.exists(
                _log_entry_path(loaded_count + 2 * stride - 1)
            ):
                stride *= 2
            entries += json.loads(
                self.folder.read(_log_entry_path(loaded_count + stride - 1))
            )[-stride:]
        self._entries = entries
        return entries


def _log_entry_path(commit_number: int) -> str:
    return f"{_LOG_DIR}/{commit_number:08d}.json"


def _get_latest_per_key(rows: DataFrame, table: KeyedTable) -> DataFrame:
    latest_row = expr(
        f"max_by(struct({', '.join(rows.columns)}), {_COMMIT_COLUMN}) AS newest"
    )
    return rows.groupBy(*table.key).agg(latest_row).select("newest.*")
