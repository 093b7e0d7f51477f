"""Queries that run a job end to end in a new shared folder and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

from roadreel.operators.alignment import LABELS
from roadreel.operators.training import Sampling
from roadreel.plans import dump, export
from roadreel.plans.incremental import IncrementalDump
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql
from roadreel.queries.corpus import ROW_COLUMNS
from roadreel.runtime import checkpoint, new_scratch_uri
from roadreel.sources.files import stat_files
from roadreel.sources.tables import read_table


def camera_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write each drive's camera table, with actual image dimensions, as CSV and read it back."""
    frames = corpus.frames_to_decode(spark, folder)
    dump_result = dump.dump_camera_table(frames, new_scratch_uri(spark, "dump"))
    return dump_result.read(dump.CAMERA).drop("table")


def dump_drives_png(spark: SparkSession, folder: str) -> DataFrame:
    """Dump the recordings with PNG images, and list the image files that exist in the output."""
    recordings = corpus.recordings(spark, folder, to_decode=True)
    dump_result = dump.dump_recordings(
        recordings, new_scratch_uri(spark, "dump"), "png"
    )
    reported_files = dump_result.image_files()
    paths = reported_files.withColumn(
        "file_path", concat_ws("/", "dataset", "filename")
    )
    existing_files = stat_files(paths.drop("size_bytes"), dump_result.folder).where(
        "size_bytes IS NOT NULL"
    )
    return existing_files.select(reported_files.columns)


def dump_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the interpolated table in monthly loads, recomputing only the affected drives."""
    table = IncrementalDump(spark, new_scratch_uri(spark, "interpolated"))
    table.load_by_month(
        read_table(spark, folder, "bag_infos"), corpus.messages(spark, folder)
    )
    return table.frames()


DUMP_INCREMENTAL_SQL = f"""
WITH RECURSIVE {sql.FILES}, {sql.COMBINED}, {sql.sensors("combined")},
{sql.estimated("frames", LABELS)},
loads AS (
    SELECT dataset, strftime(make_timestamp(epoch_us(max(scanned_at))), '%Y-%m') AS last_load
    FROM bag_infos GROUP BY dataset)
SELECT {sql.ROW}, frame_id, {sql.CAMERA_SIDE} || '/' || stamp_ns || '.jpg' AS filename,
       angle, torque, speed, lat, long, alt, last_load
FROM estimated f JOIN loads USING (dataset)"""


def export_train_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Export a 50% sample with a 20% validation split, and return each frame's outcome."""
    options = export.ExportOptions(
        sampling=Sampling(split=0.2, keep=0.5), check_all_images=True
    )
    output_uri = new_scratch_uri(spark, "export")
    frames = export.export_recordings(
        corpus.recordings(spark, folder), output_uri, options
    ).frames()
    return frames.selectExpr(
        *ROW_COLUMNS,
        "side",
        "kept",
        "error IS NULL AS valid",
        "draw",
        "outcome",
        "split",
        "shard",
    )


def export_validation_set(spark: SparkSession, folder: str) -> DataFrame:
    """Export a validation set of lossless center images, and read its labels back."""
    options = export.ExportOptions(
        image_format="png", sampling=Sampling(split="validation")
    )
    output_uri = new_scratch_uri(spark, "export")
    export_result = export.export_recordings(
        corpus.recordings(spark, folder), output_uri, options
    )
    return export_result.examples().drop("encoded")


def export_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Write half of an export's shards, resume the export, and summarize the final shards."""
    recordings = corpus.recordings(spark, folder)
    options = export.DEFAULT_OPTIONS
    output_uri = new_scratch_uri(spark, "export")
    partial_export = export.Export(spark, output_uri)
    export.plan_export(partial_export, recordings, options)
    shard_limit = (partial_export.planned_shards().count() + 1) // 2
    export.write_missing_shards(
        partial_export, recordings, options, at_most=shard_limit
    )

    resumed_export = export.export_recordings(
        recordings, output_uri, options, resume=True
    )
    return (
        resumed_export.examples()
        .groupBy("shard")
        .agg(
            expr("count(*) AS records"),
            expr("min_by(timestamp, record_index) AS first_ns"),
            expr("max_by(timestamp, record_index) AS last_ns"),
            expr("count_if(frame_id = 'center_camera') AS center_records"),
        )
    )


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile catalog counts with a default export's read, written and discarded counts."""
    recordings = corpus.recordings(spark, folder)
    frames = export.classify_frames(recordings)
    report = checkpoint(export.reconcile_export(recordings, frames))
    export.warn_on_mismatches(report)
    return report
