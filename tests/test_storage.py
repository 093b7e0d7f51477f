"""Tests for folders, file listing, file writers, CSV tables and the ledger."""

import csv
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import lit

from roadreel import storage
from roadreel.runtime import scratch, shared_folder, stage
from roadreel.sources import ledger as ledgers
from roadreel.sources.csv_tables import (
    CsvTable,
    csv_line,
    read_csv_tables,
    write_csv_tables,
)
from roadreel.sources.files import list_files, write_files, write_concatenated_files
from roadreel.sources.ledger import (
    GroupedTable,
    KeyedTable,
    Ledger,
    SnapshotTable,
    Table,
)
from roadreel.storage import Folder
from tests.builders import write_tree
from tests.compare import read_files_recursively

APPEND_TABLE = Table(name="added", schema="k STRING, v INT")
SNAPSHOT_TABLE = SnapshotTable(name="latest", schema="k STRING, v INT")
KEYED_TABLE = KeyedTable(name="keyed", schema="k STRING, v INT", key=("k",))
GROUPED_TABLE = GroupedTable(
    name="grouped", schema="k STRING, v INT", partition_by=("k",), index=KEYED_TABLE
)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "k STRING, v INT")


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_failed_write_keeps_existing_file_and_leaves_no_temp_file(spark, tmp_path):
    folder = Folder.at(spark, tmp_path)
    folder.write("a/b.gz", b"old")
    with pytest.raises(KeyError), folder.publishing("a/b.gz") as sink:
        sink.write(b"half")
        raise KeyError
    assert read_files_recursively(tmp_path) == {"a/b.gz": b"old"}


def test_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="leads out"):
        Folder.at(spark, tmp_path / "out").write("a/../../b", b"")


def test_remote_storage_writes_are_direct_and_concurrent(spark, tmp_path, monkeypatch):
    folder = Folder.at(spark, tmp_path)
    monkeypatch.setattr(Folder, "threads", 4)
    files_df = spark.range(50).selectExpr(
        "id",
        "concat(id % 3, '/', id) AS file_path",
        "binary(repeat('x', int(id))) AS content",
    )
    assert collect_sorted(write_files(files_df, folder)) == [
        (n, f"{n % 3}/{n}", n) for n in range(50)
    ]

    monkeypatch.setattr(storage, "_OBJECT_STORES", ("local",))
    monkeypatch.delattr(Folder, "publishing")
    folder.write("direct.gz", b"whole")
    expected = {f"{n % 3}/{n}": b"x" * n for n in range(50)}
    assert read_files_recursively(tmp_path) == expected | {"direct.gz": b"whole"}


def test_scratch_folder_is_under_shared_folder_and_cleaned_up(spark):
    with scratch(spark) as folder:
        assert stage(spark.range(3), folder).count() == 3
        assert folder.uri.startswith(shared_folder(spark).uri)
    assert not folder.exists()


def test_list_files_finds_hidden_and_empty_files_in_wide_tree(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("roadreel.sources.files._FOLDERS_PER_TURN", 5)
    files = {f"car {n % 9}/_drive%{n}/.deep/ü{n}.bag": bytes(n % 3) for n in range(150)}
    files |= {"top.bag": b"x", "folder.bag/inner.bag": b""}
    root = write_tree(tmp_path / "in [1]", files | {"car 1/notes.BAG": b""})
    listing_df = list_files(spark, root, "*.bag").select("file_path", "size_bytes")
    assert collect_sorted(listing_df) == sorted(
        (path, len(data)) for path, data in files.items()
    )


def test_list_files_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "typo"))


def test_concatenated_write_is_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost after writing")

    chunks_df = spark.range(0, 8, numPartitions=2).selectExpr(
        "string(id div 4) AS file_path", "binary(string(id)) AS content"
    )
    written_df = write_concatenated_files(chunks_df, Folder.at(spark, tmp_path))
    assert written_df.mapInArrow(fail_first_attempt, written_df.schema).count() == 2
    assert read_files_recursively(tmp_path) == {"0": b"0123", "1": b"4567"}


def test_file_with_missing_chunks_is_not_published(spark, tmp_path):
    chunks_df = spark.sql("SELECT 'f' AS file_path, 2L AS pieces, X'00' AS content")
    with pytest.raises(PythonException, match="should have 2 pieces"):
        write_concatenated_files(chunks_df, Folder.at(spark, tmp_path)).count()
    assert read_files_recursively(tmp_path) == {}


def test_large_csv_table_is_split_in_time_order(spark, tmp_path, cut_groups):
    table = CsvTable("notes", "stamp_ns BIGINT, text STRING, value DOUBLE")
    texts = ["", " padded ", 'a, "b"', "line\nbreak", "back\\slash", "#ü夜", "NaN"]
    rows = [("a/b", n, "t", "f", n, texts[n % 7], n / 3 or None) for n in range(25)]
    schema = (
        "dataset STRING, stamp_ns BIGINT, topic STRING, bag_path STRING, seq BIGINT"
    )
    lines_df = spark.createDataFrame(
        rows, f"{schema}, text STRING, value DOUBLE"
    ).withColumns({"table": lit("notes"), "line": csv_line(table.columns)})
    datasets_df = spark.createDataFrame([("a/b",), ("idle",)], "dataset STRING")
    folder = Folder.at(spark, tmp_path)

    files_df = stage(
        write_csv_tables(lines_df, [table], datasets_df, folder, 25, rows_per_file=10)
    )

    actual_df = read_csv_tables(files_df, [table], folder).drop("table")
    assert collect_sorted(actual_df) == [(*row[:2], *row[5:]) for row in rows]
    assert (
        read_files_recursively(tmp_path)["idle/notes/part-00000.csv"]
        == b"stamp_ns,text,value\n"
    )
    with Path(tmp_path, "a/b/notes/part-00001.csv").open(
        encoding="utf-8", newline=""
    ) as part:
        assert [row["text"] for row in csv.DictReader(part)] == [
            row[5] for row in rows[10:20]
        ]


def test_commit_applies_write_semantics_of_each_table_type(spark, tmp_path):
    folder = Folder.at(spark, tmp_path / "tables [1]")
    assert Ledger(spark, folder).read(GROUPED_TABLE).isEmpty()

    first_df = pairs(spark, ("a", 1), ("b", 1), ("c", 1))
    second_df = pairs(spark, ("a", 2), ("b", 2))
    tables = (APPEND_TABLE, SNAPSHOT_TABLE, KEYED_TABLE, GROUPED_TABLE)
    Ledger(spark, folder).commit("one", dict.fromkeys(tables, first_df), why="test")
    group_df = pairs(spark, ("a", 2), ("a", 3))
    Ledger(spark, folder).commit(
        "two", dict.fromkeys(tables, second_df) | {GROUPED_TABLE: group_df}
    )

    ledger = Ledger(spark, folder)
    assert (ledger.labels(), ledger.notes("one")) == (["one", "two"], {"why": "test"})
    assert collect_sorted(ledger.read(APPEND_TABLE)) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 2),
        ("c", 1),
    ]
    assert collect_sorted(ledger.read(SNAPSHOT_TABLE)) == [("a", 2), ("b", 2)]
    assert collect_sorted(ledger.read(KEYED_TABLE)) == [("a", 2), ("b", 2), ("c", 1)]
    assert collect_sorted(ledger.read(GROUPED_TABLE)) == [("a", 2), ("a", 3), ("c", 1)]
    assert collect_sorted(
        ledger.read(GROUPED_TABLE, only=spark.sql("SELECT 'c' AS k"))
    ) == [("c", 1)]


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    ledger = Ledger(spark, Folder.at(spark, tmp_path))
    ledger.commit("one", {KEYED_TABLE: pairs(spark, ("a", 1))})
    failing_df = pairs(spark, ("a", 2)).selectExpr(
        "k", "int(raise_error('stopped')) AS v"
    )
    with pytest.raises(SparkRuntimeException):
        ledger.commit(
            "two", {KEYED_TABLE: pairs(spark, ("a", 2)), APPEND_TABLE: failing_df}
        )
    assert (ledger.labels(), collect_sorted(ledger.read(KEYED_TABLE))) == (
        ["one"],
        [("a", 1)],
    )


def test_long_commit_history_is_compacted_and_pruned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledgers, "_COMPACT_AT", 3)
    ledger = Ledger(spark, Folder.at(spark, tmp_path))
    for version, key in enumerate("abbbbbb"):
        update_df = spark.sql(f"SELECT '{key}' AS k, {version} AS v")
        ledger.commit(str(version), {KEYED_TABLE: update_df, GROUPED_TABLE: update_df})

    assert (
        collect_sorted(ledger.read(GROUPED_TABLE))
        == collect_sorted(ledger.read(KEYED_TABLE))
        == [("a", 0), ("b", 6)]
    )
    assert len(ledger.read(KEYED_TABLE).inputFiles()) <= 3
    assert (
        sum("/grouped/" in path for path in ledger.read(GROUPED_TABLE).inputFiles())
        == 2
    )


def test_reading_long_commit_log_opens_few_files(spark, tmp_path, monkeypatch):
    folder = Folder.at(spark, tmp_path)
    labels = [str(version) for version in range(1000)]
    writer = Ledger(spark, folder)
    reader = Ledger(spark, folder)
    for count, label in enumerate(labels, 1):
        writer.commit(label, {})
        if count % 37 == 0:
            assert reader.labels() == labels[:count]

    opened_paths, original_read = [], Folder.read
    monkeypatch.setattr(
        Folder,
        "read",
        lambda self, path: opened_paths.append(path) or original_read(self, path),
    )
    assert Ledger(spark, folder).labels() == labels
    assert len(opened_paths) == len(labels).bit_count()
