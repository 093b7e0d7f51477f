"""Queries for the individual steps that turn frames into a training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, when

from roadreel.functions.names import camera_side
from roadreel.operators import shards, training
from roadreel.operators.sensors import select_camera_frames
from roadreel.operators.statistics import label_statistics
from roadreel.plans.export import ExportOptions, classify_frames
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql
from roadreel.queries.corpus import ROW_COLUMNS


def sample_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 25% random sample of the frames."""
    sample = training.sample_frames(
        select_camera_frames(corpus.messages(spark, folder)), keep=0.25, seed=0
    )
    return sample.select("bag_path", "seq", "dataset", "topic", "stamp_ns")


def assign_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split frames 90/10 into train and validation. Validation uses only the center camera."""
    frames = select_camera_frames(corpus.messages(spark, folder))
    with_split = training.assign_split(frames, training.Sampling(split=0.1))
    return with_split.select(*ROW_COLUMNS, "side", "draw", "split")


def build_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build a table of the 17 training features for every valid frame that passes the gate."""
    return training.example_table(corpus.messages(spark, folder), "jpg")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign shards for a train split of all frames and a validation split of center frames."""
    splits = when(camera_side() == "center", lit(["train", "validation"])).otherwise(
        lit(["train"])
    )
    frames = select_camera_frames(corpus.messages(spark, folder)).withColumn(
        "split", explode(splits)
    )
    sharded = shards.assign_shards(frames)
    return sharded.select(
        "split", "bag_path", "seq", "position", "shard", "record_index"
    )


ASSIGN_SHARDS_SQL = f"""
WITH {sql.sensors()},
splits AS (
    SELECT 'train' AS split, * FROM frames
    UNION ALL SELECT 'validation', * FROM frames WHERE {sql.CAMERA_SIDE} = 'center'),
numbered AS (
    SELECT *, count(*) OVER (PARTITION BY split) AS n, row_number() OVER (
        PARTITION BY split ORDER BY dataset, stamp_ns, topic, bag_path, seq) - 1 AS position
    FROM splits),
named AS (
    SELECT *, greatest(n // 6000, 1) AS s,
           printf('%s-%05d-of-%05d', split, position * s // n, s - 1) AS shard
    FROM numbered)
SELECT split, bag_path, seq, position, shard,
       row_number() OVER (PARTITION BY shard ORDER BY position) - 1 AS record_index
FROM named"""


def export_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count frames by outcome and split for a dry-run export with a 10% validation split."""
    options = ExportOptions(sampling=training.Sampling(split=0.1))
    return training.outcome_counts(
        classify_frames(corpus.recordings(spark, folder), options)
    )


def export_label_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, standard deviation and range of angles and positions in a default export."""
    frames = classify_frames(corpus.recordings(spark, folder))
    return label_statistics(frames.where("outcome = 'written'"))
