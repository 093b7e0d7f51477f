"""Tests for the message store, catalog and incremental dump under reruns and interrupted runs."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from roadreel import schemas
from roadreel.operators import timeline
from roadreel.plans.catalog_store import CatalogStore
from roadreel.plans.incremental import IncrementalDump
from roadreel.plans.ingest import ingest_recordings
from roadreel.plans.inputs import Recordings
from roadreel.queries.catalog import UPSERT_CATALOG_SQL
from roadreel.runtime import stage
from roadreel.sources.tables import read_table
from tests import builders as build
from tests import odd_corpus
from tests.brute_force import drives
from tests.brute_force.files import read_bags
from tests.builders import SECOND
from tests.compare import assert_same_rows, select_columns, sql_rows

IDENTITY_COLUMNS = ("bag_path", "seq", "dataset", "topic", "stamp_ns", "frame_id")


def test_reingestion_adds_only_new_and_repaired_files(spark, tmp_path):
    tree = odd_corpus.bag_tree()
    output = str(tmp_path / "store")
    store = ingest_recordings(spark, build.write_tree(tmp_path / "in", tree), output)
    assert_same_rows(
        store.messages(), select_columns(read_bags(tree)[1], *IDENTITY_COLUMNS)
    )
    assert {(row.bag_path, row.reason) for row in store.quarantine().collect()} == {
        ("_swapped/.hidden.bag", "chunk cannot be decompressed"),
        ("_swapped/2016-10-25-empty.bag", "not a version 2.0 bag"),
        ("broken/._resource.bag", "not a version 2.0 bag"),
        ("broken/cut.bag", "cut short"),
        ("broken/idle.bag", "no messages"),
        ("broken/unindexed.bag", "no index"),
    }

    tree |= {"broken/cut.bag": tree["root.bag"], "new/a.bag": tree["root.bag"]}
    store = ingest_recordings(spark, build.write_tree(tmp_path / "in", tree), output)

    assert_same_rows(
        store.messages(), select_columns(read_bags(tree)[1], *IDENTITY_COLUMNS)
    )
    combined_df = Recordings.from_tables(store.catalog(), store.messages()).messages
    assert_same_rows(
        combined_df, select_columns(drives.combine(*read_bags(tree)), *IDENTITY_COLUMNS)
    )
    assert list(tmp_path.glob("store/messages/*/drive=new-*/kind=camera"))


def test_modified_bag_replaces_its_previous_messages(spark, tmp_path):
    drive = build.forward_drive(10)
    same_size_drive = [
        message | {"stamp_ns": message["stamp_ns"] + 1} for message in drive
    ]
    for content in (
        build.bag(drive)[:-5],
        *map(build.bag, (drive[:10], drive, same_size_drive)),
    ):
        tree = {"d/a.bag": content}
        store = ingest_recordings(
            spark, build.write_tree(tmp_path / "in", tree), f"{tmp_path}/out"
        )
        assert_same_rows(
            store.messages(), select_columns(read_bags(tree)[1], *IDENTITY_COLUMNS)
        )
    assert store.quarantine().isEmpty()


def test_catalog_merge_is_order_independent_and_idempotent(
    spark, awkward_corpus, tmp_path
):
    rescans_df = read_table(spark, awkward_corpus, "bag_rescans")
    deletes_df = rescans_df.where("removed")
    updates_df = rescans_df.where("NOT removed")
    for batch_df in (
        deletes_df,
        updates_df,
        read_table(spark, awkward_corpus, "bag_infos"),
        updates_df,
    ):
        CatalogStore(spark, str(tmp_path)).merge(batch_df)

    expected = select_columns(
        sql_rows(UPSERT_CATALOG_SQL, awkward_corpus), "bag_path", "scan_id"
    )
    assert_same_rows(CatalogStore(spark, str(tmp_path)).scans(), expected)


def test_load_overwrites_only_affected_drives_exactly_once(spark, tmp_path):
    def make_catalog_df(start_s: int, *paths: str):
        rows = [
            (path, path[0], 1, start_s * SECOND, start_s * SECOND, 0, [])
            for path in paths
        ]
        return spark.createDataFrame(rows, schemas.CATALOG)

    def collect_stored_frames() -> list[tuple]:
        return sorted(
            map(tuple, dump.frames().select("bag_path", "last_load").collect())
        )

    frames = [build.frame(1, dataset=name, bag_path=f"{name}/2.bag") for name in "xy"]
    messages_df = build.message_table(spark, frames)
    dump = IncrementalDump(spark, str(tmp_path))
    dump.load("first", make_catalog_df(5000, "x/2.bag", "y/2.bag"), messages_df)

    failing_df = messages_df.withColumn(
        "stamp_ns", raise_error("stopped").cast("bigint")
    )
    with pytest.raises(SparkRuntimeException):
        dump.load("second", make_catalog_df(5000, "x/3.bag"), failing_df)
    assert collect_stored_frames() == [("x/2.bag", "first"), ("y/2.bag", "first")]

    # The new file sorts first by name and is far from the old one in time, which orphans the old one.
    dump.load("second", make_catalog_df(1, "x/1.bag"), messages_df)
    dump.load("first", make_catalog_df(5000, "x/2.bag", "y/2.bag"), failing_df)
    assert collect_stored_frames() == [("y/2.bag", "first")]


def test_load_stages_only_long_drives(spark, tmp_path, cut_groups, monkeypatch):
    def spy_stage(df, *args, **kwargs):
        staged_df = stage(df, *args, **kwargs)
        staged_datasets.update(
            row.dataset for row in staged_df.select("dataset").collect()
        )
        return staged_df

    staged_datasets = set()
    drive_lengths = {"long": 60, "short": 1}
    catalog_rows = [
        (f"{name}/1.bag", name, 1, SECOND, SECOND, 0, []) for name in drive_lengths
    ]
    messages = build.number_messages(
        [
            message | {"dataset": name, "bag_path": f"{name}/1.bag"}
            for name, length in drive_lengths.items()
            for message in build.forward_drive(length)
        ]
    )
    monkeypatch.setattr(timeline, "stage", spy_stage)
    dump = IncrementalDump(spark, str(tmp_path))
    messages_df = build.message_table(spark, messages)
    dump.load(
        "first", spark.createDataFrame(catalog_rows, schemas.CATALOG), messages_df
    )

    assert staged_datasets == {"long"}
    assert_same_rows(
        dump.frames(),
        select_columns(
            drives.interpolate(messages), *IDENTITY_COLUMNS[:3], "angle", "lat"
        ),
    )
