"""Geospatial queries over the drives' GPS tracks."""

from pyspark.sql import DataFrame, SparkSession

from roadreel.operators import geography
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql

_STEPS_SQL = f"""
fixes AS (
    SELECT * FROM gps_samples WHERE {sql.IS_VALID_FIX}
    QUALIFY row_number() OVER (
        PARTITION BY dataset, stamp_ns ORDER BY topic DESC, bag_path DESC, seq DESC) = 1),
steps AS (
    SELECT dataset, lag(stamp_ns) OVER w AS from_ns, stamp_ns - lag(stamp_ns) OVER w AS span_ns,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(lat - lag(lat) OVER w) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER w))
                 * sin(radians(long - lag(long) OVER w) / 2) ^ 2))) AS metres
    FROM fixes WINDOW w AS (PARTITION BY dataset ORDER BY stamp_ns))"""


def drive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each drive's usable frames, speed and distance from its corrected messages."""
    return geography.drive_summary(corpus.recordings(spark, folder).messages)


DRIVE_SUMMARY_SQL = f"""
WITH RECURSIVE {sql.FILES}, {sql.COMBINED}, {sql.sensors("combined")}, {sql.GATED}, {_STEPS_SQL},
views AS (SELECT dataset, count(*) AS n, count(*) FILTER (kept) AS kept FROM gated GROUP BY 1),
speeds AS (
    SELECT dataset, avg(speed) AS mean_speed, max(speed) AS max_speed
    FROM steering_samples WHERE isfinite(speed) GROUP BY 1),
tracks AS (
    SELECT dataset, count(*) AS n, sum(metres) FILTER (span_ns <= 10000000000) AS metres
    FROM steps GROUP BY 1)
SELECT dataset, coalesce(views.n, 0) AS frames, coalesce(kept, 0) AS kept_frames, mean_speed,
       max_speed, coalesce(tracks.n, 0) AS fixes, coalesce(metres, 0) AS distance_m
FROM (SELECT DISTINCT dataset FROM combined)
LEFT JOIN views USING (dataset) LEFT JOIN speeds USING (dataset) LEFT JOIN tracks USING (dataset)"""


def gps_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct area covered by the recordings, per day and overall."""
    return geography.gps_coverage(corpus.messages(spark, folder))


def route_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group drives into connected components, linking drives whose tracks share a grid cell."""
    return geography.route_groups(corpus.messages(spark, folder))


ROUTE_GROUPS_SQL = f"""
WITH RECURSIVE {sql.sensors()},
visits AS (
    SELECT DISTINCT dataset, floor(lat * 1000) AS y, floor(long * 1000) AS x
    FROM gps_samples WHERE {sql.IS_VALID_FIX}),
links AS (SELECT DISTINCT a.dataset AS a, b.dataset AS b FROM visits a JOIN visits b USING (y, x)),
reached(a, b) AS (FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
grouped AS (
    SELECT a AS dataset, min(b) AS route_group, count(*) AS group_size FROM reached GROUP BY a)
SELECT dataset, count(*) AS cells, route_group, group_size
FROM visits JOIN grouped USING (dataset) GROUP BY ALL"""


def estimate_gps_clock_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Score each drive's candidate GPS clock offsets by comparing GPS and reported speeds."""
    return geography.estimate_gps_clock_offset(corpus.messages(spark, folder))


ESTIMATE_GPS_CLOCK_OFFSET_SQL = f"""
WITH {sql.sensors()}, {_STEPS_SQL},
legs AS (
    SELECT *, unnest(range(-2000, 2001, 250)) AS offset_ms
    FROM steps WHERE span_ns BETWEEN 500000000 AND 2000000000),
shifted AS (SELECT *, from_ns + span_ns // 2 + offset_ms * 1000000 AS stamp_ns FROM legs),
scores AS (
    SELECT f.dataset, offset_ms::INT AS offset_ms, count(*) AS pairs,
           avg(abs(metres / (span_ns / 1e9) - speed)) AS mean_error
    FROM shifted f {sql.asof_join_before("steering", "s")}
    WHERE f.stamp_ns - s.stamp_ns <= 1000000000 AND isfinite(speed) GROUP BY ALL)
SELECT *, row_number() OVER (
    PARTITION BY dataset ORDER BY round(mean_error, 9), abs(offset_ms), offset_ms) = 1 AS best
FROM scores"""
