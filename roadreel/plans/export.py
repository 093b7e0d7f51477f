"""Export job: write frames captured while driving forward as sharded training examples.

All drives are combined into one training set::

    records/<split>-NNNNN-of-MMMMM    shard files
    export.json                       manifest with the completion status and shard patterns
    _reports/                         frame outcomes, motion gate transitions, counts, statistics

The motion gate and sampling run on rows without image data, and only frames that pass both are
validated. The job persists a plan with each frame's shard assignment before shuffling any image
bytes, so an interrupted run can resume by writing only the missing shards.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, expr, lit

from roadreel.functions.images import require_format
from roadreel.operators.alignment import drive_timeline
from roadreel.operators.catalog import expected_counts
from roadreel.operators.gate import MotionGateConfig, find_timeline_transitions
from roadreel.operators.quality import count_padded_labels
from roadreel.operators.sensors import IDENTITY, filter_topics, shift_clocks
from roadreel.operators.shards import (
    SHARD_SIZE,
    assign_shards,
    attach_shard_images,
    route_images_to_shards,
)
from roadreel.operators.statistics import label_statistics
from roadreel.operators.timeline import Timeline
from roadreel.operators.totals import sum_with_total
from roadreel.operators.training import (
    EXPORT_KINDS,
    ImageSource,
    Sampling,
    build_examples,
    select_sampled_images,
    export_events,
    label_frames,
    outcome_counts,
    with_outcomes,
)
from roadreel.plans.inputs import SKIPPED_INPUT, Recordings, warn_on_skipped_input
from roadreel.runtime import (
    broadcast_if_small,
    checkpoint,
    empty_dataframe,
    scratch,
    stage,
)
from roadreel.schemas import INVALID_FRAMES, NEIGHBOURS
from roadreel.sources.examples import (
    TEXT_COLUMNS,
    TRAINING_FEATURES,
    encode_examples,
    parse_examples,
)
from roadreel.sources.files import (
    LISTING_SCHEMA,
    stat_files,
    list_files,
    check_no_stale_files,
)
from roadreel.sources.ledger import Ledger, SnapshotTable
from roadreel.sources.records import filter_shards, write_records
from roadreel.storage import Folder
from roadreel.topics import CAMERA_TOPICS, get_topics

logger = logging.getLogger(__name__)

_PLANNED, _COMPLETE = "planned", "complete"
_MANIFEST = "export.json"

_FRAMES = SnapshotTable(
    name="frames",
    schema=f"""
        bag_path STRING, seq BIGINT, dataset STRING, topic STRING, stamp_ns BIGINT,
        frame_id STRING, side STRING, kept BOOLEAN, error STRING, width INT, height INT,
        draw DOUBLE, outcome STRING, split STRING,
        shard STRING, record_index BIGINT, shard_records BIGINT, {NEIGHBOURS}""",
)
_QUARANTINE = SnapshotTable(name="quarantine", schema=INVALID_FRAMES)
_COUNTS = SnapshotTable(
    name="counts", schema="outcome STRING, split STRING, frames BIGINT"
)
_STATISTICS = SnapshotTable(
    name="label_statistics",
    schema="""measure STRING, n BIGINT, skipped BIGINT,
              mean DOUBLE, std DOUBLE, minimum DOUBLE, maximum DOUBLE""",
)
_RECONCILIATION = SnapshotTable(
    name="reconciliation",
    schema="""is_total BOOLEAN, dataset STRING, expected_images BIGINT, expected_messages BIGINT,
              read_messages BIGINT, written BIGINT, discarded BIGINT, invalid BIGINT,
              messages_match BOOLEAN, images_match BOOLEAN""",
)
_EVENT_LOG = SnapshotTable(
    name="event_log",
    schema="""bag_path STRING, seq BIGINT, event STRING, dataset STRING, frame_ns BIGINT,
              side STRING, speed DOUBLE, gear INT, error STRING, stamp_ns BIGINT""",
)
_PREVIOUS_SHARDS = SnapshotTable(
    name="earlier_shards", schema="file_path STRING, modified_ns BIGINT"
)


@dataclass(frozen=True)
class ExportOptions:
    image_format: str = "jpg"
    sampling: Sampling = Sampling()
    center_only: bool = False
    """Use only the center camera. Always applies to a validation-only export."""
    gate: MotionGateConfig = MotionGateConfig()
    steering_offset_ns: int = 0
    gps_offset_ns: int = 0
    dataset_id: int = 0
    shard_size: int = SHARD_SIZE
    check_all_images: bool = False
    """Also validate the images of frames dropped by the motion gate or sampling, for reporting."""

    def __post_init__(self):
        require_format(self.image_format)
        if self.shard_size < 1:
            raise ValueError(
                f"a shard must hold at least one example, not {self.shard_size}"
            )

    @property
    def camera_topics(self) -> tuple[str, ...]:
        center_only = self.center_only or self.sampling.validation_share == 1
        return CAMERA_TOPICS["center"] if center_only else get_topics("camera")

    @property
    def topics(self) -> tuple[str, ...]:
        return self.camera_topics + get_topics(*EXPORT_KINDS)


DEFAULT_OPTIONS = ExportOptions()


class Export:
    """Read access to the latest export in a folder."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = Folder.at(spark, output_dir)
        self.records = self.folder / "records"
        self.ledger = Ledger(spark, self.folder / "_reports")

    @property
    def is_complete(self) -> bool:
        return self.ledger.labels()[-1:] == [_COMPLETE]

    def frames(self) -> DataFrame:
        """Return every frame with its ``outcome`` and, if written, its ``shard`` assignment."""
        return self.ledger.read(_FRAMES)

    def quarantine(self) -> DataFrame:
        """Return the frames selected for export that had no valid image, with the reason."""
        return self.ledger.read(_QUARANTINE)

    def skipped_input(self) -> DataFrame:
        return self.ledger.read(SKIPPED_INPUT)

    def counts(self) -> DataFrame:
        """Return frame counts by outcome and split."""
        return self.ledger.read(_COUNTS)

    def label_statistics(self) -> DataFrame:
        return self.ledger.read(_STATISTICS)

    def reconciliation(self) -> DataFrame:
        return self.ledger.read(_RECONCILIATION)

    def event_log(self) -> DataFrame:
        """Return gate transitions, missing neighbours and invalid images; see ``export_events``."""
        return self.ledger.read(_EVENT_LOG)

    def gate_transitions(self) -> DataFrame:
        """Return the steering samples at which the motion gate opened or closed in this run."""
        transitions = self.event_log().where("event IN ('gate_opened', 'gate_shut')")
        return transitions.selectExpr(
            "* EXCEPT (event, side, error)", "event = 'gate_opened' opened"
        )

    def missing_neighbours(self) -> DataFrame:
        """Count the frames per drive that passed the motion gate but needed padded labels."""
        return count_padded_labels(self.frames())

    def planned_shards(self) -> DataFrame:
        """Return each shard's ``file_path``, ``split`` and expected number of ``records``."""
        first_frames = self.frames().where("record_index = 0")
        return first_frames.selectExpr(
            "shard AS file_path", "split", "shard_records AS records"
        )

    def shards(self) -> DataFrame:
        """Return the planned shards with an ``is_written`` flag.

        A file with a matching name does not count as written if it predates this export.
        """
        previous_shards = self.ledger.read(_PREVIOUS_SHARDS).toDF(
            "file_path", "earlier_ns"
        )
        is_written = expr(
            "modified_ns IS NOT NULL AND modified_ns IS DISTINCT FROM earlier_ns"
        )
        return (
            stat_files(self.planned_shards(), self.records)
            .join(previous_shards, "file_path", "left")
            .withColumn("is_written", is_written)
            .drop("earlier_ns")
        )

    def examples(self) -> DataFrame:
        """Read the examples of a completed export back from its shards."""
        if not self.is_complete:
            raise RuntimeError(f"the export in {self.folder.uri} is not complete")
        shards = self.planned_shards().withColumn("root", lit(self.records.uri))
        return read_training_examples(shards)


def export_training_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: ExportOptions = DEFAULT_OPTIONS,
    resume: bool = False,
) -> Export:
    """Export the bag files under ``input_dir``. See ``export_recordings``."""
    with Recordings.from_bags(spark, input_dir, options.topics) as recordings:
        return export_recordings(recordings, output_dir, options, resume)


def export_recordings(
    recordings: Recordings,
    output_dir: str,
    options: ExportOptions = DEFAULT_OPTIONS,
    resume: bool = False,
) -> Export:
    """Export recordings as a sharded training set.

    Overwrites any previous export in the folder, but fails before changing anything if that would
    leave stale shards behind. With ``resume``, completes the previous export instead, reusing its
    plan and the shards already written.
    """
    export = Export(recordings.spark, output_dir)
    plan_metadata = export.ledger.notes(_PLANNED)
    if not resume or plan_metadata is None:
        plan_export(export, recordings, options)
    elif plan_metadata["options"] != asdict(options):
        raise ValueError(
            f"cannot resume an export that had other options: {plan_metadata['options']}"
        )

    if not export.is_complete:
        write_missing_shards(export, recordings, options)
        finish_export(export)
    return export


def classify_frames(
    recordings: Recordings, options: ExportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return every frame from the selected cameras with its sensor samples and outcome."""
    return _compute_outcomes(
        _build_event_timeline(recordings, options), recordings, options
    )


def _build_event_timeline(recordings: Recordings, options: ExportOptions) -> Timeline:
    """Build the per-drive timeline of the selected topics, with clock offsets applied.

    Cameras are filtered before the motion gate, as its result depends on which frame consumes
    each steering sample.
    """
    selected_messages = filter_topics(recordings.messages, options.topics)
    shifted_messages = shift_clocks(
        selected_messages, options.steering_offset_ns, options.gps_offset_ns
    )
    return drive_timeline(shifted_messages, EXPORT_KINDS, keep=["frame_id"])


def _compute_outcomes(
    timeline: Timeline,
    recordings: Recordings,
    options: ExportOptions,
    scratch_folder: Folder | None = None,
) -> DataFrame:
    frames = stage(label_frames(timeline, options.gate), scratch_folder)
    if options.check_all_images:
        images = recordings.images(frames.withColumn("wanted", lit(True)))
    else:
        images = select_sampled_images(
            frames, "kept", recordings.images, options.sampling
        )
    return with_outcomes(frames, images, options.sampling)


def reconcile_export(
    recordings: Recordings, frames: DataFrame, options: ExportOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Reconcile catalog counts with those seen by ``classify_frames``, per drive and in total."""
    topics_by_column = {
        "expected_images": options.camera_topics,
        "expected_messages": options.topics,
    }
    selected_messages = filter_topics(recordings.messages, options.topics)
    read_counts = selected_messages.groupBy("dataset").agg(
        count("*").alias("read_messages")
    )
    outcomes = frames.selectExpr(
        "dataset",
        "int(outcome = 'written') AS written",
        "int(outcome NOT IN ('written', 'invalid')) AS discarded",
        "int(outcome = 'invalid') AS invalid",
    )
    counts = (
        expected_counts(recordings.files, topics_by_column)
        .unionByName(read_counts, allowMissingColumns=True)
        .unionByName(outcomes, allowMissingColumns=True)
    )
    return sum_with_total(counts, counts.drop("dataset").columns).selectExpr(
        "*",
        "read_messages = expected_messages AS messages_match",
        "written + discarded + invalid = expected_images AS images_match",
    )


def warn_on_mismatches(reconciliation: DataFrame) -> None:
    message_mismatches, image_mismatches = (
        reconciliation.where("NOT is_total")
        .selectExpr("count_if(NOT messages_match)", "count_if(NOT images_match)")
        .first()
    )
    if message_mismatches or image_mismatches:
        logger.warning(
            "the catalog disagrees with the messages read in %d drives, and with the frames in %d",
            message_mismatches,
            image_mismatches,
        )


def plan_export(export: Export, recordings: Recordings, options: ExportOptions) -> None:
    """Start a new export by committing frame outcomes, shard assignments and reports."""
    with scratch(export.spark) as scratch_folder:
        timeline = _build_event_timeline(recordings, options)
        frames = stage(
            _compute_outcomes(timeline, recordings, options, scratch_folder),
            scratch_folder,
        )
        frames_to_write = frames.where("outcome = 'written'")
        planned_frames = assign_shards(frames_to_write, options.shard_size).unionByName(
            frames.where("outcome != 'written'"), allowMissingColumns=True
        )
        previous_shards = shard_files(export.spark, export.records)
        if export.records.exists():
            planned_shards = planned_frames.where("record_index = 0").selectExpr(
                "shard AS file_path"
            )
            check_no_stale_files(previous_shards, planned_shards, export.records)

        export.folder.write(_MANIFEST, json.dumps({"complete": False}).encode())
        tables = {
            _FRAMES: planned_frames,
            _QUARANTINE: frames.where("outcome = 'invalid'").withColumnRenamed(
                "error", "reason"
            ),
            _COUNTS: outcome_counts(frames),
            _STATISTICS: label_statistics(frames_to_write),
            _RECONCILIATION: reconcile_export(recordings, frames, options),
            _EVENT_LOG: export_events(
                find_timeline_transitions(timeline, options.gate), frames
            ),
            _PREVIOUS_SHARDS: previous_shards,
            SKIPPED_INPUT: recordings.skipped_input(),
        }
        export.ledger.commit(_PLANNED, tables, options=asdict(options))
    warn_on_skipped_input(export.ledger)
    warn_on_mismatches(export.reconciliation())


def write_missing_shards(
    export: Export,
    recordings: Recordings,
    options: ExportOptions,
    at_most: int | None = None,
) -> None:
    """Write the planned shards that are missing, limited to the first ``at_most`` if given."""
    frames = export.frames()
    missing_shards = export.planned_shards()
    if export.records.exists() or at_most is not None:
        missing_shards = export.shards().where("NOT is_written").select("file_path")
        if at_most is not None:
            missing_shards = missing_shards.orderBy("file_path").limit(at_most)
        missing_shards = checkpoint(missing_shards)
        joined = frames.join(
            broadcast_if_small(missing_shards), expr("shard = file_path"), "left"
        )
        frames = joined.drop("shard").withColumnRenamed("file_path", "shard")
    write_shards(
        frames, missing_shards.count(), recordings.images, export.records, options
    )


def finish_export(export: Export) -> None:
    """Mark an export as complete, or raise if any of its shards are missing."""
    shards_by_split = export.shards().groupBy("split")
    totals = shards_by_split.agg(
        bool_and("is_written").alias("is_written"),
        F.sum("records").alias("examples"),
        count("*").alias("shards"),
    ).collect()
    if not all(total.is_written for total in totals):
        raise RuntimeError(
            "shards are missing; the input may have changed since it was planned"
        )

    splits = {
        split: {
            "examples": example_count,
            "shards": f"records/{split}-*-of-{shard_count - 1:05d}",
        }
        for split, _, example_count, shard_count in totals
    }
    options = export.ledger.notes(_PLANNED)["options"]
    manifest = {"complete": True, "options": options, "splits": splits}
    export.folder.write(
        _MANIFEST, json.dumps(manifest, indent=2, sort_keys=True).encode()
    )
    export.ledger.commit(_COMPLETE, {})
    logger.info("exported to %s: %s", export.folder.uri, splits)


def write_shards(
    frames: DataFrame,
    shard_count: int,
    image_source: ImageSource,
    folder: Folder,
    options: ExportOptions,
) -> None:
    """Fetch images for the frames given a ``shard`` by ``assign_shards`` and write the shards."""
    if shard_count == 0:
        return
    images = select_sampled_images(
        frames, "shard IS NOT NULL", image_source, options.sampling
    )
    assigned_frames = frames.where("shard IS NOT NULL")
    assignment_cols = (*IDENTITY, "split", "shard", "record_index", "shard_records")
    examples = build_examples(
        assigned_frames, options.image_format, options.dataset_id, assignment_cols
    )
    routed_images = route_images_to_shards(
        images, assigned_frames, options.image_format
    )
    examples_with_images = attach_shard_images(examples, routed_images, shard_count)
    written_count = write_records(encode_examples(examples_with_images), folder).count()
    if written_count != shard_count:
        raise RuntimeError(
            f"found the images for only {written_count} of {shard_count} shards"
        )
    logger.info("wrote %d shards to %s", written_count, folder.uri)


def shard_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the shard files in a folder. The result is empty if the folder does not exist."""
    files = (
        list_files(spark, folder.uri)
        if folder.exists()
        else empty_dataframe(spark, LISTING_SCHEMA)
    )
    return filter_shards(files)


def read_training_examples(shards: DataFrame) -> DataFrame:
    """Read all features of the shards' valid examples, keyed by ``shard`` and ``record_index``."""
    parsed = parse_examples(shards, TRAINING_FEATURES).where(
        "status = 'ok' AND error IS NULL"
    )
    examples = parsed.drop("split", "status", "error").withColumnRenamed(
        "shard_path", "shard"
    )
    return examples.withColumns(
        {name: expr(f"string({name})") for name in TEXT_COLUMNS}
    )
