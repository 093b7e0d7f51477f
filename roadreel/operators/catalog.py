"""Metadata queries on the file catalog that do not require reading messages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when, zeroifnull

from roadreel.functions.clock import to_nanos
from roadreel.functions.names import (
    base_name,
    name_matches,
    matches_topics,
    parent_folder,
    remap_values,
)
from roadreel.operators.timeline import Timeline, count_before
from roadreel.runtime import checkpoint
from roadreel.topics import MISWIRED_FILES, NEW_GPS_TOPIC, OLD_GPS_TOPIC, SWAPPED_TOPICS


def discover_datasets(
    bags: DataFrame, miswired_pattern: str = MISWIRED_FILES
) -> DataFrame:
    """Return one row per drive by grouping files by their parent directory."""
    return bags.groupBy(parent_folder("file_path").alias("dataset")).agg(
        count("*").alias("files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.min(base_name("file_path")).alias("first_file"),
        bool_or(name_matches("file_path", miswired_pattern)).alias("swapped"),
    )


def catalog_from_scans(scans: DataFrame) -> DataFrame:
    """Build catalog rows from scan results, converting times from seconds to nanoseconds."""
    time_fields = ("start", "end", "duration")
    converted = scans.withColumns(
        {f"{field}_ns": to_nanos(f"{field}_s") for field in time_fields}
    )
    return converted.drop(*[f"{field}_s" for field in time_fields])


def admitted_files(files: DataFrame) -> DataFrame:
    """Filter classified ``files`` to admitted ones and flag those that list the newer GPS topic."""
    has_new_gps = expr(f"array_contains(topics.topic, '{NEW_GPS_TOPIC}') IS TRUE")
    return files.where("status = 'admitted'").withColumn("has_new_gps", has_new_gps)


def is_superseded_gps() -> Column:
    """Check whether a row is on the older GPS topic in an admitted file that also has the newer."""
    return expr(f"has_new_gps AND topic <=> '{OLD_GPS_TOPIC}'")


def build_topic_index(files: DataFrame) -> DataFrame:
    """Index the admitted files by drive and topic, numbering them in read order."""
    entries = (
        admitted_files(files)
        .selectExpr("dataset", "bag_path", "start_ns", "has_new_gps", "inline(topics)")
        .where(col("topic").isNotNull() & ~is_superseded_gps())
        .groupBy("dataset", "topic", "bag_path", "start_ns")
        .agg(expr("coalesce(sum(messages), 0) AS messages"))
    )
    timeline = Timeline.of(
        checkpoint(entries), ["dataset", "topic"], ["start_ns", "bag_path"]
    )
    return (
        timeline.scan(position=count_before()).derive(position="position + 1").table()
    )


def expected_counts(
    files: DataFrame, topic_sets: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return the expected message count per drive for each named set of topics.

    Counts are computed after remapping swapped cameras and excluding the superseded GPS topic.
    """
    counts = [
        F.sum(
            when(
                matches_topics(topics) & ~is_superseded_gps(), zeroifnull("messages")
            ).otherwise(0)
        ).alias(name)
        for name, topics in topic_sets.items()
    ]
    topic = when(col("swapped"), remap_values("topic", SWAPPED_TOPICS)).otherwise(
        col("topic")
    )
    return (
        admitted_files(files)
        .selectExpr("dataset", "swapped", "has_new_gps", "inline_outer(topics)")
        .withColumn("topic", topic)
        .groupBy("dataset")
        .agg(*counts)
    )


def reconcile_counts(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the (file, topic) pairs whose decoded message count differs from the catalog."""
    expected_df = catalog.dropDuplicates(["bag_path"]).selectExpr(
        "bag_path", "topics IS NOT NULL AS indexed", "inline_outer(topics)"
    )
    actual_df = messages.selectExpr("bag_path", "topic", "1L AS decoded")
    file_window = "OVER (PARTITION BY bag_path)"
    reason = f"""CASE
        WHEN max(indexed) {file_window} IS NULL THEN 'uncatalogued'
        WHEN NOT max(indexed) {file_window} THEN 'unindexed'
        WHEN max(actual) {file_window} = 0 THEN 'undecoded'
        WHEN actual < expected THEN 'missing'
        ELSE 'extra' END"""
    return (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy("bag_path", "topic")
        .agg(
            expr("coalesce(sum(messages), 0) AS expected"),
            count("decoded").alias("actual"),
            F.max("indexed").alias("indexed"),
        )
        .selectExpr("bag_path", "topic", "expected", "actual", f"{reason} AS reason")
        .where("topic IS NOT NULL AND expected != actual")
    )
