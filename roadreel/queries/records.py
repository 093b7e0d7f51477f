"""Queries that read and audit previously exported shards."""

from pyspark.sql import DataFrame, SparkSession

from roadreel.operators import readback
from roadreel.operators.readback import RECORD_KEY
from roadreel.queries import corpus
from roadreel.sources import records


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records from all shards, verifying both checksums of each record."""
    return records.read_records(corpus.shards(spark, folder)).selectExpr(
        *RECORD_KEY,
        "split",
        "status",
        "byte_offset",
        "bigint(length(payload)) AS size_bytes",
        "payload",
    )


def parse_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Parse image, time and steering features from valid records, using defaults if missing."""
    return readback.read_examples(corpus.shards_to_parse(spark, folder)).drop("split")


def batch_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Group each split's examples into consecutive batches of ten."""
    return readback.batch_examples(corpus.shards_to_parse(spark, folder)).selectExpr(
        "split",
        "batch",
        "examples[0].shard_path AS first_shard",
        "examples[0].record_index AS first_index",
        "examples.timestamp AS timestamps",
        "transform(examples.steer_angle, pair -> pair[0]) AS prev_angles",
        "transform(examples.steer_angle, pair -> pair[1]) AS next_angles",
    )


def limit_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 200 training examples, for a preview or a short run."""
    examples = readback.limit_examples(corpus.shards(spark, folder, ["train"]), 200)
    return examples.select("position", *RECORD_KEY, "timestamp", "steer_angle")


def audit_shard_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Check each exported split for missing shards and corrupt records."""
    return readback.audit_shard_sets(corpus.shards(spark, folder))


def shard_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the features present in stored examples, including their types and lengths."""
    return readback.feature_profile(corpus.shards_to_parse(spark, folder))
