"""Queries that catalog bag files and assign them to drives."""

from pyspark.sql import DataFrame, SparkSession

from roadreel.functions.clock import format_nanos
from roadreel.operators import admission, catalog
from roadreel.operators.sensors import sensor_columns
from roadreel.operators.totals import sum_with_total
from roadreel.operators.training import EXPORT_KINDS
from roadreel.plans.catalog_store import CatalogStore
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql
from roadreel.runtime import checkpoint, new_scratch_uri, repartition_if_small
from roadreel.sources import bags
from roadreel.sources.info_files import read_info_files, write_info_files
from roadreel.sources.tables import read_table
from roadreel.storage import Folder
from roadreel.topics import CAMERA_TOPICS, KNOWN_TOPICS, get_topics

_CATALOG_MESSAGE_COUNT_EXPR = (
    "nvl(aggregate(topics.messages, 0L, (total, n) -> total + nvl(n, 0)), 0)"
)


def discover_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """List the drives in the input tree, one per folder that directly contains bag files."""
    return catalog.discover_datasets(corpus.bags(spark, folder))


DISCOVER_DATASETS_SQL = f"""
SELECT IF(contains(file_path, '/'), regexp_replace(file_path, '/[^/]*$', ''), '.') AS dataset,
       count(*) AS files, sum(octet_length(content))::BIGINT AS size_bytes,
       min(split_part(file_path, '/', -1)) AS first_file,
       bool_or({sql.has_swapped_cameras("file_path")}) AS swapped
FROM bag_files WHERE ends_with(file_path, '.bag') GROUP BY 1"""


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read each bag's time range and per-topic message counts from its index."""
    return bags.read_catalog(corpus.bags(spark, folder)).selectExpr(
        "bag_path",
        "dataset",
        "size_bytes",
        "problem IS NULL AS timed",
        "start_ns",
        "end_ns",
        "duration_ns",
        "topics.topic AS topics",
        "topics.messages AS counts",
    )


def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Read steering and gear reports from the bags without decoding other topics."""
    messages = bags.read_messages(
        repartition_if_small(corpus.bags(spark, folder)), get_topics("steering", "gear")
    )
    value_columns = sensor_columns("steering") + sensor_columns("gear")
    return messages.selectExpr(
        "bag_path", "seq", "dataset", "topic", "stamp_ns", *value_columns
    )


def admit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each file as admitted to its drive, an orphan, or untimed (no time range)."""
    return _file_times_with_status(spark, folder).drop("swapped")


ADMIT_FILES_SQL = f"""
WITH RECURSIVE {sql.FILES} SELECT bag_path, dataset, start_ns, end_ns, status FROM files"""


def dataset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drive's time range and its admitted, orphan and untimed file counts."""
    ranges = admission.dataset_ranges(_file_times_with_status(spark, folder))
    return ranges.withColumns(
        {"start_text": format_nanos("start_ns"), "end_text": format_nanos("end_ns")}
    )


DATASET_RANGES_SQL = f"""
WITH RECURSIVE {sql.FILES},
ranges AS (
    SELECT dataset, count(*) FILTER (status = 'admitted') AS admitted,
           count(*) FILTER (status = 'orphan') AS orphans,
           count(*) FILTER (status = 'untimed') AS untimed,
           min(start_ns) FILTER (status = 'admitted') AS start_ns,
           max(end_ns) FILTER (status = 'admitted') AS end_ns
    FROM files GROUP BY dataset)
SELECT *, strftime(make_timestamp(start_ns // 1000), '%Y-%m-%dT%H:%M:%S.%f') AS start_text,
       strftime(make_timestamp(end_ns // 1000), '%Y-%m-%dT%H:%M:%S.%f') AS end_text
FROM ranges"""


def topic_index(spark: SparkSession, folder: str) -> DataFrame:
    """List the admitted files for each drive and topic, in read order."""
    index = catalog.build_topic_index(
        admission.admit_files(corpus.catalog(spark, folder))
    )
    return index.select(
        "dataset", "topic", "position", "bag_path", "start_ns", "messages"
    )


TOPIC_INDEX_SQL = f"""
WITH RECURSIVE {sql.FILES},
entries AS (SELECT *, unnest(topics, recursive := true) FROM files WHERE status = 'admitted')
SELECT dataset, topic,
       row_number() OVER (PARTITION BY dataset, topic ORDER BY start_ns, bag_path) AS position,
       bag_path, start_ns, coalesce(sum(messages), 0)::BIGINT AS messages
FROM entries WHERE topic IS NOT NULL AND NOT (has_new_gps AND topic = '/vehicle/gps/fix')
GROUP BY dataset, topic, bag_path, start_ns"""


def expected_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count expected dump and export messages per drive and in total, using only the catalog."""
    topic_sets = {
        "images": get_topics("camera"),
        "center_images": CAMERA_TOPICS["center"],
        "export_messages": get_topics("camera", *EXPORT_KINDS),
        "dump_messages": KNOWN_TOPICS,
    }
    files = admission.admit_files(corpus.catalog(spark, folder))
    return sum_with_total(catalog.expected_counts(files, topic_sets), list(topic_sets))


EXPECTED_COUNTS_SQL = f"""
WITH RECURSIVE {sql.FILES},
entries AS (
    SELECT *, unnest(list_append(topics, NULL), recursive := true)
    FROM files WHERE status = 'admitted'),
counted AS (
    SELECT dataset, topic, IF(swapped, 'left', 'center') AS center,
           IF(has_new_gps AND topic = '/vehicle/gps/fix', 0, messages) AS n
    FROM entries)
SELECT grouping(dataset) = 1 AS is_total, coalesce(dataset, '') AS dataset,
       coalesce(sum(n) FILTER ({sql.is_kind("camera")}), 0)::BIGINT AS images,
       coalesce(sum(n) FILTER ({sql.is_kind("camera")} AND {sql.CAMERA_SIDE} = center), 0)::BIGINT
           AS center_images,
       coalesce(sum(n) FILTER ({sql.is_kind("camera", "steering", "gps", "gear")}), 0)::BIGINT
           AS export_messages,
       coalesce(sum(n) FILTER (topic IN {list(KNOWN_TOPICS)}), 0)::BIGINT AS dump_messages
FROM counted GROUP BY ROLLUP (counted.dataset)"""


def write_catalog_yaml(spark: SparkSession, folder: str) -> DataFrame:
    """Write a YAML info file per admitted bag and read the metadata back."""
    output_folder = Folder(new_scratch_uri(spark, "info-files"))
    files = admission.admit_files(corpus.catalog(spark, folder))
    info_files = checkpoint(
        write_info_files(files.where("status = 'admitted'"), output_folder)
    )
    return read_info_files(info_files, output_folder).selectExpr(
        "bag_path",
        "file_path AS yaml_path",
        "start_ns",
        "end_ns",
        "duration_ns",
        "coalesce(array_size(topics), 0) AS topic_count",
        f"{_CATALOG_MESSAGE_COUNT_EXPR} AS messages",
        "remap IS NOT NULL AS has_remap",
    )


WRITE_CATALOG_YAML_SQL = rf"""
WITH RECURSIVE {sql.FILES}
SELECT bag_path,
       dataset || '/' || regexp_replace(split_part(bag_path, '/', -1), '\.[^.]*$', '') || '.yaml'
           AS yaml_path,
       start_ns, end_ns, {sql.seconds_to_nanos("duration_s")} AS duration_ns,
       coalesce(len(topics), 0)::INT AS topic_count,
       coalesce(list_sum([t.messages FOR t IN topics]), 0)::BIGINT AS messages,
       {sql.has_swapped_cameras("bag_path")} AS has_remap
FROM files WHERE status = 'admitted'"""


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files and topics whose decoded message counts differ from the catalog."""
    return catalog.reconcile_counts(
        corpus.catalog(spark, folder), corpus.messages(spark, folder)
    )


RECONCILE_COUNTS_SQL = """
WITH scans AS (SELECT DISTINCT ON (bag_path) * FROM bag_infos),
listed AS (
    SELECT bag_path, topic, sum(messages)::BIGINT AS n
    FROM (SELECT bag_path, unnest(topics, recursive := true) FROM scans)
    WHERE topic IS NOT NULL GROUP BY ALL),
decoded AS (SELECT bag_path, topic, count(*) AS n FROM messages GROUP BY ALL),
compared AS (
    SELECT bag_path, topic, coalesce(l.n, 0) AS expected, coalesce(d.n, 0) AS actual
    FROM listed l FULL JOIN decoded d USING (bag_path, topic))
SELECT *, CASE
    WHEN bag_path NOT IN (SELECT bag_path FROM scans) THEN 'uncatalogued'
    WHEN bag_path IN (SELECT bag_path FROM scans WHERE topics IS NULL) THEN 'unindexed'
    WHEN bag_path NOT IN (SELECT bag_path FROM decoded) THEN 'undecoded'
    WHEN actual < expected THEN 'missing' ELSE 'extra' END AS reason
FROM compared WHERE expected != actual"""


def combine_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages of admitted files, with swapped cameras corrected and one GPS topic per file."""
    messages = corpus.recordings(spark, folder).messages
    return messages.select(
        "bag_path", "seq", "dataset", "topic", "stamp_ns", "frame_id"
    )


COMBINE_RECORDINGS_SQL = f"""
WITH RECURSIVE {sql.FILES}, {sql.COMBINED}
SELECT bag_path, seq, dataset, topic, stamp_ns, frame_id FROM combined"""


def regroup_orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each folder's files into recordings by time gap, regardless of file name."""
    return admission.regroup_files(_file_times_with_status(spark, folder))


REGROUP_ORPHAN_FILES_SQL = f"""
WITH RECURSIVE {sql.FILES},
spans AS (
    SELECT bag_path, dataset, status, least(start_ns, end_ns) AS a, greatest(start_ns, end_ns) AS b
    FROM files WHERE status != 'untimed'),
openings AS (
    SELECT dataset, a, row_number() OVER (PARTITION BY dataset ORDER BY a) AS recording
    FROM (SELECT DISTINCT s.dataset, s.a FROM spans s ANTI JOIN spans e
          ON e.dataset = s.dataset AND e.a < s.a AND s.a - e.b <= 600000000000))
SELECT bag_path, s.dataset, status, recording, count(*) OVER w AS recording_files,
       min(s.a) OVER w AS first_ns, max(s.b) OVER w AS last_ns
FROM spans s ASOF JOIN openings o ON s.dataset = o.dataset AND s.a >= o.a
WINDOW w AS (PARTITION BY s.dataset, recording)"""


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the initial scans, upsert the rescans in two batches, and return the catalog."""
    store = CatalogStore(spark, new_scratch_uri(spark, "catalog"))
    store.merge(read_table(spark, folder, "bag_infos"))
    rescans = read_table(spark, folder, "bag_rescans")
    (cutoff_scan_id,) = rescans.selectExpr("coalesce(bigint(avg(scan_id)), 0)").first()
    store.merge(rescans.where(f"scan_id <= {cutoff_scan_id}"))
    store.merge(rescans.where(f"scan_id > {cutoff_scan_id}"))
    columns = (
        "bag_path",
        "dataset",
        "scanned_at",
        "size_bytes",
        "start_s",
        "end_s",
        "scan_id",
    )
    return store.scans().selectExpr(
        *columns, f"{_CATALOG_MESSAGE_COUNT_EXPR} AS messages"
    )


UPSERT_CATALOG_SQL = """
WITH winners AS (
    SELECT * FROM (FROM bag_infos UNION ALL BY NAME FROM bag_rescans)
    QUALIFY row_number() OVER (
        PARTITION BY bag_path ORDER BY scanned_at DESC, scan_id DESC NULLS LAST) = 1)
SELECT bag_path, dataset, make_timestamp(epoch_us(scanned_at)) AS scanned_at, size_bytes,
       start_s, end_s, scan_id,
       coalesce(list_sum([t.messages FOR t IN topics]), 0)::BIGINT AS messages
FROM winners WHERE removed IS NOT TRUE"""


def _file_times_with_status(spark: SparkSession, folder: str) -> DataFrame:
    time_ranges = corpus.catalog(spark, folder).select(
        "bag_path", "dataset", "start_ns", "end_ns"
    )
    return admission.admit_files(time_ranges)
