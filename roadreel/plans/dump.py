"""Dump recordings to image files and CSV tables for use without Spark.

Each drive's folder is mirrored in the output::

    <dataset>/<bag>.yaml                     metadata for each admitted bag
    <dataset>/<side>/<stamp>.<format>        one image per camera and timestamp
    <dataset>/<sensor>/part-NNNNN.csv        camera, steering, gps, imu, gear, throttle, brake
    <dataset>/interpolated/part-NNNNN.csv    steering and position at every frame
    _reports/                                counts, skipped input, invalid frames, written files
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, create_map, explode, expr, lit, when

from roadreel import schemas
from roadreel.functions.clock import format_nanos
from roadreel.functions.images import require_format
from roadreel.functions.names import image_filename, matches_topics, sensor_kind
from roadreel.operators.alignment import LABELS
from roadreel.operators.images import transcode_images, validate_images
from roadreel.operators.interpolation import interpolate_frames
from roadreel.operators.sensors import IDENTITY, filter_topics, message_counts
from roadreel.plans.inputs import SKIPPED_INPUT, Recordings, warn_on_skipped_input
from roadreel.runtime import checkpoint, scratch, stage
from roadreel.schemas import INVALID_FRAMES, MESSAGE_KEY, TIE_BREAK_COLUMNS
from roadreel.sources.csv_tables import (
    CSV_FILES_SCHEMA,
    CsvTable,
    csv_line,
    planned_csv_files,
    read_csv_tables,
    write_csv_tables,
)
from roadreel.sources.files import check_no_stale_files, write_files
from roadreel.sources.info_files import info_file_path, write_info_files
from roadreel.sources.ledger import Ledger, SnapshotTable
from roadreel.storage import Folder
from roadreel.topics import SENSOR_FIELDS, get_topics

logger = logging.getLogger(__name__)

# Output CSV tables and their schemas.
CAMERA = CsvTable(
    "camera",
    "timestamp BIGINT, width INT, height INT, frame_id STRING, filename STRING",
)
SENSOR_TABLES = (
    CsvTable("steering", "timestamp BIGINT, angle DOUBLE, torque DOUBLE, speed DOUBLE"),
    CsvTable(
        "gps",
        "timestamp BIGINT, status INT, service INT, lat DOUBLE, long DOUBLE, alt DOUBLE",
    ),
    CsvTable("imu", "timestamp BIGINT, ax DOUBLE, ay DOUBLE, az DOUBLE"),
    CsvTable("gear", "timestamp BIGINT, gear_state INT, gear_cmd INT"),
    CsvTable("throttle", "timestamp BIGINT, throttle_input DOUBLE"),
    CsvTable("brake", "timestamp BIGINT, brake_input DOUBLE"),
)
INTERPOLATED = CsvTable(
    "interpolated", f"index STRING, {CAMERA.schema}, {schemas.LABELS}"
)

_IMAGE_PATH_EXPR = "concat(dataset, '/', filename) AS file_path"

_TABLE_FILES = SnapshotTable(name="table_files", schema=CSV_FILES_SCHEMA)
_INFO_FILES = SnapshotTable(name="info_files", schema="file_path STRING")
_IMAGE_FILES = SnapshotTable(
    name="image_files",
    schema="""dataset STRING, filename STRING, frames BIGINT, width INT, height INT,
              passed_through BOOLEAN, size_bytes BIGINT""",
)
_QUARANTINE = SnapshotTable(name="quarantine", schema=INVALID_FRAMES)
_COUNTS = SnapshotTable(
    name="counts", schema="dataset STRING, images BIGINT, messages BIGINT"
)


class Dump:
    """Reader for the latest committed dump in a folder."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = Folder.at(spark, output_dir)
        self.ledger = Ledger(spark, self.folder / "_reports")

    def read(self, *tables: CsvTable) -> DataFrame:
        """Read the given CSV tables across all drives, with ``dataset`` and ``table`` columns."""
        return read_csv_tables(self.ledger.read(_TABLE_FILES), tables, self.folder)

    def image_files(self) -> DataFrame:
        """Return the written image files and the number of ``frames`` that map to each."""
        return self.ledger.read(_IMAGE_FILES)

    def files(self) -> DataFrame:
        """Return the ``file_path`` of every image, info file and CSV part file."""
        paths = [
            self.ledger.read(table).select("file_path")
            for table in (_INFO_FILES, _TABLE_FILES)
        ]
        return (
            self.image_files()
            .selectExpr(_IMAGE_PATH_EXPR)
            .union(paths[0])
            .union(paths[1])
        )

    def quarantine(self) -> DataFrame:
        """Return the frames that failed image validation, with the reason."""
        return self.ledger.read(_QUARANTINE)

    def skipped_input(self) -> DataFrame:
        return self.ledger.read(SKIPPED_INPUT)

    def counts(self) -> DataFrame:
        """Return the number of images and messages processed per drive."""
        return self.ledger.read(_COUNTS)


def dumped_topics(messages_only: bool) -> tuple[str, ...]:
    """Return the topics that a dump reads."""
    sensors = [table.name for table in SENSOR_TABLES]
    return get_topics(*sensors) if messages_only else get_topics("camera", *sensors)


def dump_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    image_format: str = "jpg",
    messages_only: bool = False,
) -> Dump:
    """Dump a directory tree of bag files.

    ``messages_only`` skips the images, the camera table and the interpolated table.
    """
    require_format(image_format)
    topics = dumped_topics(messages_only)
    check_images = not messages_only
    with Recordings.from_bags(spark, input_dir, topics, check_images) as recordings:
        return dump_recordings(recordings, output_dir, image_format, messages_only)


def dump_recordings(
    recordings: Recordings,
    output_dir: str,
    image_format: str = "jpg",
    messages_only: bool = False,
) -> Dump:
    """Dump recordings to ``output_dir``. Reruns are idempotent.

    If a previous dump in the folder has files that this run would not overwrite, the run fails
    before making any changes.
    """
    require_format(image_format)
    messages = filter_topics(recordings.messages, dumped_topics(messages_only))
    counts = checkpoint(
        message_counts(messages).withColumnRenamed("routed", "messages")
    )
    message_count, max_table_rows = counts.selectExpr(
        "nvl(sum(messages), 0)",
        f"nvl(max(greatest(images, {', '.join(SENSOR_FIELDS)})), 0)",
    ).first()
    dump = Dump(messages.sparkSession, output_dir)
    admitted = recordings.files.where("status = 'admitted'")

    tables = SENSOR_TABLES
    lines = _sample_csv_lines(messages)
    planned_paths = admitted.select(info_file_path())
    outputs = {
        _INFO_FILES: write_info_files(recordings.descriptions(), dump.folder),
        _COUNTS: counts,
        SKIPPED_INPUT: recordings.skipped_input(),
    }
    with scratch(messages.sparkSession) as temp_dir:
        if not messages_only:
            frames = _validate_frames(messages, image_format, temp_dir)
            labelled = _interpolate_labels(frames.where("reason IS NULL"), messages)
            tables += (CAMERA, INTERPOLATED)
            lines = lines.union(_frame_csv_lines(labelled, CAMERA, INTERPOLATED))
            outputs[_QUARANTINE] = frames.where("reason IS NOT NULL")
            files = _image_files(frames)
            outputs[_IMAGE_FILES] = _write_images(
                frames, files, recordings, image_format, dump
            )
            planned_paths = planned_paths.union(files.selectExpr(_IMAGE_PATH_EXPR))

        datasets = admitted.select("dataset").union(counts.select("dataset")).distinct()
        if dump.ledger.labels():
            planned_paths = planned_paths.union(
                planned_csv_files(lines, tables, datasets)
            )
            check_no_stale_files(dump.files(), planned_paths, dump.folder)
        outputs[_TABLE_FILES] = write_csv_tables(
            lines, tables, datasets, dump.folder, max_table_rows
        )
        dump.ledger.commit("dump", outputs)

    warn_on_skipped_input(dump.ledger)
    logger.info("dumped %d messages to %s", message_count, dump.folder.uri)
    return dump


def dump_camera_table(
    messages: DataFrame, output_dir: str, image_format: str = "jpg"
) -> Dump:
    """Write only each drive's camera table, using the input frames as is."""
    require_format(image_format)
    dump = Dump(messages.sparkSession, output_dir)
    with scratch(messages.sparkSession) as temp_dir:
        frames = _validate_frames(messages, image_format, temp_dir)
        lines = _frame_csv_lines(frames.where("reason IS NULL"), CAMERA)
        datasets = frames.groupBy("dataset").count()
        (max_table_rows,) = datasets.selectExpr("nvl(max(count), 0)").first()
        outputs = {
            _TABLE_FILES: write_csv_tables(
                lines, [CAMERA], datasets, dump.folder, max_table_rows
            ),
            _QUARANTINE: frames.where("reason IS NOT NULL"),
        }
        dump.ledger.commit("camera table", outputs)
    return dump


def _validate_frames(
    messages: DataFrame, image_format: str, temp_dir: Folder
) -> DataFrame:
    """Validate frames and stage only their metadata: file name and dimensions or failure reason."""
    frames = filter_topics(messages, get_topics("camera"))
    validated = validate_images(frames).withColumnRenamed("error", "reason")
    filename = image_filename(image_format).alias("filename")
    return stage(
        validated.select(*IDENTITY, "frame_id", filename, "reason", "width", "height"),
        temp_dir,
    )


def _sample_csv_lines(messages: DataFrame) -> DataFrame:
    """Format each sample as a CSV line for its sensor's table. NaN is written as an empty field."""
    line_exprs = []
    for table in SENSOR_TABLES:
        values = ["stamp_ns"]
        for column, field in SENSOR_FIELDS[table.name].items():
            value = f"{table.name}.{field}"
            values.append(
                f"nanvl({value}, NULL)" if table.columns[column] == "DOUBLE" else value
            )
        line_exprs.append(
            when(matches_topics(get_topics(table.name)), csv_line(values))
        )
    samples = filter_topics(messages, dumped_topics(messages_only=True))
    line = coalesce(*line_exprs)
    return samples.select(*IDENTITY, sensor_kind().alias("table"), line.alias("line"))


def _frame_csv_lines(frames: DataFrame, *tables: CsvTable) -> DataFrame:
    """Format each frame as one CSV line per table."""
    lines = [
        part for table in tables for part in (lit(table.name), csv_line(table.columns))
    ]
    return frames.selectExpr("*", "stamp_ns AS timestamp").select(
        *IDENTITY, explode(create_map(lines)).alias("table", "line")
    )


def _interpolate_labels(frames: DataFrame, messages: DataFrame) -> DataFrame:
    samples = filter_topics(messages, get_topics(*LABELS))
    merged = frames.unionByName(samples, allowMissingColumns=True)
    labelled = interpolate_frames(
        merged, keep=("frame_id", "filename", "width", "height")
    )
    return labelled.withColumn(
        "index", format_nanos("stamp_ns", separator=" ", digits=9)
    )


def _image_files(frames: DataFrame) -> DataFrame:
    """Deduplicate valid frames by output file, keeping the last and counting all as ``frames``."""
    last_frame = expr(
        f"max(struct({', '.join(TIE_BREAK_COLUMNS)}, width, height)) AS last"
    )
    return (
        frames.where("reason IS NULL")
        .groupBy("dataset", "filename")
        .agg(count("*").alias("frames"), last_frame)
        .select("dataset", "filename", "frames", "last.*")
    )


def _write_images(
    frames: DataFrame,
    files: DataFrame,
    recordings: Recordings,
    image_format: str,
    dump: Dump,
) -> DataFrame:
    """Write each image file in the same task that reads its source bytes."""
    key = list(MESSAGE_KEY)
    frame_files = frames.select(key).join(files, key, "left")
    selected = recordings.images(
        frame_files.selectExpr(*key, "filename IS NOT NULL AS wanted")
    )
    images = (
        transcode_images(selected, image_format)
        .withColumn("filename", image_filename(image_format))
        .selectExpr(
            "dataset",
            "filename",
            "passed_through",
            _IMAGE_PATH_EXPR,
            "encoded AS content",
        )
    )
    return write_files(images, dump.folder).join(files, ["dataset", "filename"], "left")
