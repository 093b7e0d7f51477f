"""Test the CLI end to end, from bag files to a verified training set."""

import pytest

from roadreel.cli import main
from roadreel.plans.catalog_store import CatalogStore
from roadreel.plans.incremental import IncrementalDump
from roadreel.queries.catalog import UPSERT_CATALOG_SQL
from roadreel.queries.quality import MESSAGE_COUNTS_SQL
from roadreel.streaming.frames import AlignStream, ExportStream, ReorderStream
from roadreel.streaming.interpolation import InterpolateStream
from roadreel.streaming.progress import ProgressStream
from tests import builders as build
from tests.brute_force import drives, table
from tests.brute_force.files import read_bags
from tests.compare import (
    assert_same_rows,
    read_files_recursively,
    select_columns,
    sql_rows,
)
from tests.delivery import InboxRunner


@pytest.fixture
def bags(spark, tmp_path) -> str:
    return build.write_tree(
        tmp_path / "in", {"drive/a.bag": build.bag(build.forward_drive(12))}
    )


def test_verify_accepts_valid_export_and_rejects_corrupt_shard(bags, tmp_path, capsys):
    output = tmp_path / "out"
    assert (
        main(["export", bags, str(output), "--split", "1.0", "--image-format", "png"])
        == 0
    )
    assert "|written|validation|     4|" in capsys.readouterr().out

    verify_args = ["verify", str(output), "--split", "validation", "--size", "4", "2"]
    assert main(verify_args) == 0
    shard = output / "records/validation-00000-of-00000"
    shard.write_bytes(build.flip_bit(shard.read_bytes(), 50))
    assert main(verify_args) == 1


def test_dump_prints_counts_per_drive(bags, tmp_path, capsys):
    assert main(["dump", bags, str(tmp_path / "out"), "--messages-only"]) == 0
    assert "|drive  |0     |28      |" in capsys.readouterr().out


def test_export_from_stream_ingested_store_matches_export_from_bags(bags, tmp_path):
    store, bag_export, store_export = (
        tmp_path / name for name in ("store", "direct", "indirect")
    )
    options = ["--shard-size", "4", "--warmup", "13", "--gps-offset-ms", "-100"]
    with pytest.raises(FileNotFoundError, match="no message store"):
        main(["export", str(store), str(store_export), "--from-store"])

    assert main(["stream", "ingest", bags, str(store), "--once"]) == 0
    assert (
        main(["export", str(store), str(store_export), "--from-store", *options]) == 0
    )
    assert main(["export", bags, str(bag_export), *options]) == 0

    assert len(read_files_recursively(bag_export / "records")) == 2
    assert read_files_recursively(store_export) == read_files_recursively(bag_export)


def test_runs_query_by_name(spark, awkward_corpus, tmp_path):
    assert (
        main(
            [
                "query",
                "message_counts",
                awkward_corpus,
                "--output",
                f"{tmp_path}/counts",
            ]
        )
        == 0
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert_same_rows(counts_df, sql_rows(MESSAGE_COUNTS_SQL, awkward_corpus))


@pytest.mark.parametrize("command", [[], ["stream"], ["stream", "export"], ["query"]])
def test_help_does_not_require_spark_session(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: roadreel" in capsys.readouterr().out


def test_refresh_reprocesses_only_drives_with_new_or_repaired_files(spark, tmp_path):
    valid_bag = build.bag(build.forward_drive(6))
    late_bag = build.bag([build.steering(build.EPOCH_NS + 1_200_000_005, angle=9.0)])
    files = {
        "grown/a.bag": valid_bag,
        "mended/a.bag": valid_bag[:-9],
        "same/a.bag": valid_bag,
    }
    store = str(tmp_path / "store")
    output = str(tmp_path / "labels")

    for upload in (dict(files), {"grown/b.bag": late_bag, "mended/a.bag": valid_bag}):
        files |= upload
        assert main(["ingest", build.write_tree(tmp_path / "in", upload), store]) == 0
        assert main(["refresh", store, output]) == 0
    assert main(["refresh", store, output]) == 0

    expected = [
        select_columns([frame], "bag_path", "seq", "angle", "lat")[0]
        | {"last_load": "refresh 1" if frame["dataset"] == "same" else "refresh 2"}
        for frame in drives.interpolate(drives.combine(*read_bags(files)))
    ]
    assert_same_rows(IncrementalDump(spark, output).frames(), expected)


def test_merge_scans_upserts_initial_scans_and_rescans_into_catalog(
    spark, awkward_corpus, tmp_path
):
    for table_name in ("bag_infos", "bag_rescans"):
        assert (
            main(
                ["merge-scans", f"{awkward_corpus}/{table_name}.parquet", str(tmp_path)]
            )
            == 0
        )
    expected = select_columns(
        sql_rows(UPSERT_CATALOG_SQL, awkward_corpus), "bag_path", "scan_id"
    )
    assert_same_rows(CatalogStore(spark, str(tmp_path)).scans(), expected)


@pytest.mark.parametrize(
    "stream", ["reorder", "align", "export", "interpolate", "progress"]
)
def test_streams_process_available_messages(spark, tmp_path, stream):
    runner = InboxRunner(spark, tmp_path)
    runner.send(build.number_messages(build.forward_drive(5)))
    termination_flag = "--once" if stream in ("interpolate", "progress") else "--flush"

    assert (
        main(["stream", stream, str(runner.folder), runner.output, termination_flag])
        == 0
    )

    output_readers = {
        "reorder": runner.buffered(ReorderStream).frames,
        "align": runner.buffered(AlignStream).frames,
        "export": runner.buffered(ExportStream).examples,
        "interpolate": InterpolateStream(spark, runner.output).frames,
    }
    if stream == "progress":
        progress_df = ProgressStream(spark, runner.output).progress()
        assert progress_df.select("messages", "images").collect() == [(26, 5)]
    else:
        assert output_readers[stream]().count() == 5


def test_stream_logs_buffered_frame_count_and_flush_emits_all_frames(
    spark, medium_corpus, tmp_path, caplog
):
    runner = InboxRunner(spark, tmp_path)
    messages = table(medium_corpus, "messages")
    for batch_index in range(3):
        runner.send(messages[batch_index::3])
    expected = drives.align(messages, 240 * build.SECOND)
    command = ["stream", "reorder", str(runner.folder), runner.output]

    assert main([*command, "--once"]) == 0
    assert (
        f"{sum(frame['mark_ns'] is None for frame in expected)} frames are still waiting"
        in caplog.text
    )
    assert main([*command, "--flush"]) == 0

    emitted_df = runner.buffered(ReorderStream).frames()
    assert_same_rows(emitted_df, select_columns(expected, *emitted_df.columns))
