"""Tests for the plan properties jobs need to scale: scan pruning, few shuffles, broadcast limits."""

import re

import pytest
from pyspark.sql.functions import lit

from roadreel.operators.gate import driving_segments
from roadreel.operators.interpolation import interpolate_frames
from roadreel.operators.sensors import select_camera_frames
from roadreel.operators.shards import (
    assign_shards,
    attach_shard_images,
    route_images_to_shards,
)
from roadreel.operators.training import Sampling, assign_split, select_sampled_images
from roadreel.plans import dump, export
from roadreel.plans.incremental import IncrementalDump
from roadreel.queries import alignment, catalog, corpus, gate, images, training
from roadreel.runtime import BROADCAST_BYTES_SETTING
from roadreel.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    read_files_recursively,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def no_auto_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def whole_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def forbid_broadcasts(spark):
    yield lambda: spark.conf.set(BROADCAST_BYTES_SETTING, "0")
    spark.conf.unset(BROADCAST_BYTES_SETTING)


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"- (\*\(\d+\) )?{name} ", plan))


@pytest.mark.parametrize(
    "query", [alignment.interpolate_frames, alignment.bracket_frames, gate.motion_gate]
)
def test_alignment_sorts_once_and_prunes_image_data(
    spark, small_corpus, whole_plans, query
):
    plan = physical_plan(query(spark, small_corpus))

    assert [
        count_plan_nodes(plan, name) for name in ("FileScan", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert "PushedFilters: [In(topic" in plan
    assert "data:binary" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("query", [images.transcode_to_png, images.image_channel_stats])
def test_each_image_is_decoded_once(spark, small_corpus, query):
    assert physical_plan(query(spark, small_corpus)).count("roadreel_decode_image") == 1


def shuffled_columns(df) -> str:
    plan = physical_plan(df, "formatted")
    return " ".join(re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE))


def test_processes_only_images_passing_motion_gate_and_sampling(
    spark, small_corpus, no_auto_broadcast
):
    recordings = corpus.recordings(spark, small_corpus)
    sampling = Sampling(keep=0.5)
    frames = export.classify_frames(recordings, export.ExportOptions(sampling=sampling))
    expected_df = frames.where("outcome IN ('written', 'invalid')").select(
        "bag_path", "seq"
    )

    sampled_df = select_sampled_images(frames, "kept", recordings.images, sampling)

    assert_same_rows(sampled_df, collect_rows(expected_df))
    assert_same_rows(
        frames.where("nvl(error, string(width)) IS NOT NULL"), collect_rows(expected_df)
    )
    assert expected_df.count() < frames.count() / 2 and not shuffled_columns(sampled_df)


@pytest.mark.parametrize(
    "query", [training.build_examples, images.corpus_channel_stats]
)
def test_images_are_decoded_after_motion_gate_filter(
    spark, small_corpus, no_auto_broadcast, query
):
    result_df = query(spark, small_corpus)
    plan_parts = physical_plan(result_df).split("LeftSemi")
    assert [part.count("roadreel_decode_image") for part in plan_parts] == [1, 0]
    assert "camera" not in shuffled_columns(result_df)


def with_read_counter(spark, df):
    """Return an instrumented DataFrame and an accumulator counting rows read across all jobs."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("operator", [interpolate_frames, driving_segments])
def test_messages_are_scanned_only_twice_when_drive_is_sliced(
    spark, small_corpus, cut_groups, operator
):
    single_drive_df = corpus.messages(spark, small_corpus).withColumn(
        "dataset", lit("long")
    )
    messages, rows_read = with_read_counter(spark, single_drive_df)
    assert operator(messages).collect()
    assert rows_read.value == 2 * single_drive_df.count()


def test_backfill_scans_input_once_and_prunes_partitions_per_load(
    spark, medium_corpus, tmp_path
):
    class IncrementalDumpSpy(IncrementalDump):
        def load(self, name, new_files, messages):
            assert "PartitionFilters: [lot#" in physical_plan(messages).replace(
                "(lot#", "lot#"
            )
            unmatched_counts.append(
                messages.join(new_files, "dataset", "left_anti").count()
            )

    unmatched_counts, (messages, rows_read) = [], with_read_counter(
        spark, corpus.messages(spark, medium_corpus)
    )
    bag_infos = read_table(spark, medium_corpus, "bag_infos")
    IncrementalDumpSpy(spark, str(tmp_path)).load_by_month(bag_infos, messages)
    assert len(unmatched_counts) > 1 and not any(unmatched_counts)
    assert rows_read.value == corpus.messages(spark, medium_corpus).count()


def test_routing_images_to_shards_uses_one_shuffle_and_one_sort(spark, small_corpus):
    frames = assign_split(
        select_camera_frames(corpus.messages(spark, small_corpus)), Sampling()
    )
    shard_assignments = assign_shards(frames.drop("camera"), shard_size=50)
    routed_df = route_images_to_shards(frames, shard_assignments, "jpg")

    plan = physical_plan(
        attach_shard_images(shard_assignments.checkpoint(), routed_df, shard_count=5)
    )

    assert [
        count_plan_nodes(plan, name) for name in ("Exchange", "Sort", "Window")
    ] == [1, 1, 0]


def test_output_is_unchanged_when_tables_exceed_broadcast_limit(
    spark, awkward_corpus, tmp_path, forbid_broadcasts
):
    def run_jobs(name: str) -> dict[str, bytes]:
        recordings = corpus.recordings(spark, awkward_corpus)
        options = export.ExportOptions(shard_size=7)
        dump.dump_recordings(recordings, str(tmp_path / name / "dump"))
        export.export_recordings(recordings, str(tmp_path / name / "export"), options)
        return read_files_recursively(tmp_path / name)

    assert "BroadcastHashJoin" in physical_plan(
        catalog.combine_recordings(spark, awkward_corpus)
    )
    broadcast_output = run_jobs("broadcast")

    forbid_broadcasts()
    assert "Broadcast" not in physical_plan(
        catalog.combine_recordings(spark, awkward_corpus)
    )
    assert run_jobs("shuffled") == broadcast_output
