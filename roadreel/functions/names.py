"""Column functions that derive metadata from topic names and file paths."""

import re
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from roadreel.topics import KIND_BY_TOPIC, SIDE_BY_TOPIC


def _to_sql_literals(values: Iterable[str]) -> str:
    return ", ".join("'" + re.sub(r"(['\\])", r"\\\1", value) + "'" for value in values)


def _map_lookup(
    column: str, mapping: Mapping[str, str], otherwise: str = "NULL"
) -> Column:
    # A CASE would repeat the column's expression in every branch once Spark inlines it.
    entries = _to_sql_literals(chain.from_iterable(mapping.items()))
    return expr(f"coalesce(try_element_at(map({entries}), {column}), {otherwise})")


def matches_topics(topics: Iterable[str], topic: str = "topic") -> Column:
    """Check whether the topic is in ``topics``. An empty list matches all topics."""
    topic_literals = _to_sql_literals(topics)
    return expr(f"{topic} IN ({topic_literals})" if topic_literals else "true")


def sensor_kind(topic: str = "topic") -> Column:
    """Map a topic to its sensor type (e.g. ``camera``, ``gps``), or ``other`` if unknown."""
    return _map_lookup(topic, KIND_BY_TOPIC, otherwise="'other'")


def camera_side(topic: str = "topic") -> Column:
    """Map a topic to ``left``, ``center`` or ``right``, or null for non-camera topics."""
    return _map_lookup(topic, SIDE_BY_TOPIC)


def remap_values(column: str, mapping: Mapping[str, str]) -> Column:
    """Replace values using ``mapping``, leaving unmapped values unchanged."""
    return _map_lookup(column, mapping, otherwise=column)


def image_filename(
    image_format: str, topic: str = "topic", stamp: str = "stamp_ns"
) -> Column:
    """Build a frame's image path, ``<side>/<stamp>.<format>``, relative to its drive directory."""
    return concat(
        camera_side(topic), expr(f"concat('/', {stamp})"), lit(f".{image_format}")
    )


def base_name(path: str) -> Column:
    return expr(f"substring_index({path}, '/', -1)")


def parent_folder(path: str) -> Column:
    """Return the parent directory, or ``.`` if the path contains no slash."""
    parent = (
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )
    return expr(f"IF(contains({path}, '/'), {parent}, '.')")


def name_matches(path: str, pattern: str) -> Column:
    """Check whether the base name matches a glob pattern with ``*`` and ``?`` wildcards."""
    escaped_pattern = re.sub(r"([%_\\])", r"\\\1", pattern)
    return base_name(path).like(escaped_pattern.replace("*", "%").replace("?", "_"))


def drive_partition_key(dataset: str = "dataset") -> Column:
    """Build a filesystem-safe partition value from a dataset name.

    Raw dataset names may exceed the path segment length limit, differ only by case, or contain
    characters that the filesystem encoding does not support.
    """
    slug = f"right(regexp_replace({dataset}, '[^A-Za-z0-9]+', '_'), 48)"
    return expr(f"concat({slug}, '-', left(md5({dataset}), 12))")
