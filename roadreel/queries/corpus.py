"""Shared query inputs loaded from a corpus folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadreel.operators.catalog import catalog_from_scans
from roadreel.operators.sensors import select_camera_frames
from roadreel.plans.inputs import Recordings
from roadreel.runtime import repartition_if_small
from roadreel.sources.bags import filter_bags
from roadreel.sources.files import as_inline_files
from roadreel.sources.records import SPLITS, filter_shards
from roadreel.sources.tables import read_table

# The leading columns of a result that has one row per message.
ROW_COLUMNS = ("bag_path", "seq", "dataset", "stamp_ns")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "messages")


def frames_to_decode(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(select_camera_frames(messages(spark, folder)))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_from_scans(read_table(spark, folder, "bag_infos"))


def recordings(spark: SparkSession, folder: str, to_decode: bool = False) -> Recordings:
    raw_messages = messages(spark, folder)
    return Recordings.from_tables(
        catalog(spark, folder),
        repartition_if_small(raw_messages) if to_decode else raw_messages,
    )


def bags(spark: SparkSession, folder: str) -> DataFrame:
    return filter_bags(as_inline_files(read_table(spark, folder, "bag_files")))


def shards(
    spark: SparkSession, folder: str, splits: Iterable[str] = SPLITS
) -> DataFrame:
    return filter_shards(
        as_inline_files(read_table(spark, folder, "record_shards"), "shard_path"),
        splits,
    )


def shards_to_parse(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(shards(spark, folder))
