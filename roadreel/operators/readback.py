"""Validate a stored training set by reading it back the way a training job would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    left,
    lit,
    right,
    sort_array,
    struct,
    substr,
)

from roadreel.functions import jvm
from roadreel.functions.images import detect_format
from roadreel.functions.names import base_name, parent_folder
from roadreel.operators.timeline import Timeline, count_before, group_count
from roadreel.runtime import checkpoint
from roadreel.sources.examples import describe_examples, parse_examples
from roadreel.sources.records import read_records

BATCH_SIZE = 10

# Image width and height expected by the training job.
IMAGE_SIZE = (640, 480)

RECORD_KEY = ("shard_path", "record_index")

_INITIAL_SHARD_COUNT = 64


def read_examples(shards: DataFrame) -> DataFrame:
    """Return the uncorrupted records with their steering features or a parse ``error``."""
    return parse_examples(shards).where("status = 'ok'").drop("status")


def check_records(
    shards: DataFrame, image_size: tuple[int, int] = IMAGE_SIZE
) -> DataFrame:
    """Verify, parse and decode every record.

    ``verdict`` is ``damaged``, ``unparsed``, ``bad_image`` or ``passed``. For failed records,
    ``reason`` gives the specific error.
    """
    jvm.register_functions(shards.sparkSession)
    width, height = image_size
    decode_expr = expr("roadreel_decode_image(encoded, source_format, false)")
    image_error = f"""coalesce(image.error,
        IF(image.width = {width} AND image.height = {height}, NULL, 'wrong_size'))"""
    verdict_expr = f"""CASE WHEN status != 'ok' THEN 'damaged'
                       WHEN error IS NOT NULL THEN 'unparsed'
                       WHEN {image_error} IS NOT NULL THEN 'bad_image' ELSE 'passed' END"""
    return (
        parse_examples(shards)
        .withColumn("source_format", detect_format("encoded"))
        .withColumn("image", decode_expr)
        .selectExpr(
            "split",
            *RECORD_KEY,
            f"{verdict_expr} AS verdict",
            f"coalesce(nullif(status, 'ok'), error, {image_error}) AS reason",
            "timestamp",
            "steer_angle",
            "steer_timestamp",
        )
    )


def count_verdicts_by_shard(shards: DataFrame, checked_records: DataFrame) -> DataFrame:
    """Count records by ``verdict`` for each shard file, including empty shards."""
    all_shards = shards.selectExpr("file_path AS shard_path", "string(NULL) AS verdict")
    return (
        all_shards.union(checked_records.select("shard_path", "verdict"))
        .groupBy("shard_path")
        .agg(
            expr("count(verdict) AS records"),
            expr("count_if(verdict = 'damaged') AS damaged"),
            expr("count_if(verdict = 'unparsed') AS unparsed"),
            expr("count_if(verdict = 'bad_image') AS bad_images"),
            expr("count_if(verdict = 'passed') AS passed"),
        )
    )


def with_batches(examples: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add each example's ``position`` in its split and its ``batch``, dropping partial batches."""
    return (
        Timeline.of(examples, ["split"], RECORD_KEY)
        .scan(position=count_before(), _examples=group_count())
        .derive(batch=f"position div {batch_size}")
        .where(f"batch < _examples div {batch_size}")
        .table()
        .drop("_examples")
    )


def batch_examples(shards: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return one row per full batch, with the labels of its parsed ``examples`` in order."""
    labels = checkpoint(
        read_examples(shards).where("error IS NULL").drop("error", "encoded")
    )
    example_struct = struct("position", *labels.drop("split").columns)
    return (
        with_batches(labels, batch_size)
        .groupBy("split", "batch")
        .agg(sort_array(collect_list(example_struct)).alias("examples"))
    )


def limit_examples(shards: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` parseable examples, each with its ``position`` in its split.

    Reads progressively more shards in path order until the limit is reached or none remain.
    """
    shard_limit = _INITIAL_SHARD_COUNT
    while True:
        paths = shards.select("file_path").orderBy("file_path").limit(shard_limit)
        shard_count, last_path = paths.selectExpr("count(*)", "max(file_path)").first()
        examples = read_examples(shards.where(col("file_path") <= last_path))
        first_examples = checkpoint(
            examples.where("error IS NULL").orderBy(*RECORD_KEY).limit(limit)
        )
        if shard_count < shard_limit or first_examples.count() == limit:
            timeline = Timeline.of(first_examples, ["split"], RECORD_KEY, at_most=limit)
            return timeline.scan(position=count_before()).table()
        shard_limit *= 8


def audit_shard_sets(shards: DataFrame) -> DataFrame:
    """Check per folder and split that all shards implied by the file names exist and are intact."""
    shard_suffix = substr(base_name("file_path"), expr("length(split) + 2"))
    numbered_shards = shards.where(shard_suffix.rlike(r"^[0-9]{5}-of-[0-9]{5}\z"))
    files = numbered_shards.select(
        parent_folder("file_path").alias("folder"),
        "split",
        left(shard_suffix, lit(5)).cast("int").alias("number"),
        right(shard_suffix, lit(5)).cast("int").alias("announced"),
        "size_bytes",
    )
    last_indexes = files.groupBy("folder", "split").agg(
        F.max("announced").alias("last_index")
    )
    file_counts = (
        files.join(last_indexes, ["folder", "split"])
        .groupBy("folder", "split", "last_index")
        .agg(
            expr("count(*) AS files"),
            expr("count(DISTINCT IF(number <= last_index, number, NULL)) AS present"),
            expr("count_if(number > last_index) AS surplus"),
            expr("count_if(size_bytes = 0) AS empty_files"),
        )
    )
    record_counts = (
        read_records(numbered_shards)
        .groupBy(parent_folder("shard_path").alias("folder"), "split")
        .agg(expr("count_if(status = 'ok') AS records"), expr("count(*) AS begun"))
    )
    return (
        file_counts.join(record_counts, ["folder", "split"], "left")
        .fillna(0)
        .selectExpr(
            "folder",
            "split",
            "files",
            "last_index",
            "last_index + 1 - present AS missing",
            "surplus",
            "empty_files",
            "records",
            "begun - records AS damaged",
        )
        .withColumn(
            "complete",
            expr("files = last_index + 1 AND missing + empty_files + damaged = 0"),
        )
    )


def feature_profile(shards: DataFrame) -> DataFrame:
    """Count examples by split, feature name, type and length."""
    # Append a null feature to each example so the same aggregation also yields the split totals.
    counts = checkpoint(
        describe_examples(shards)
        .selectExpr("split", "inline(array_append(features, NULL))")
        .groupBy("split", "feature", "kind", "value_count")
        .agg(count("*").alias("records"))
    )
    split_totals = counts.where("feature IS NULL").selectExpr(
        "split", "records AS split_records"
    )
    return counts.where("feature IS NOT NULL").join(split_totals, "split")
