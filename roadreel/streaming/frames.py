"""Streaming jobs that store or export frames as the reorder buffer releases them."""

from __future__ import annotations

import logging
import threading
import time
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from roadreel.operators.alignment import drive_events
from roadreel.operators.gate import DEFAULT_GATE_CONFIG, MotionGateConfig
from roadreel.operators.quality import REORDER_BUFFER_NS
from roadreel.operators.recordings import pick_frames
from roadreel.operators.sensors import IDENTITY, filter_topics, shift_clocks
from roadreel.operators.shards import assign_shards
from roadreel.operators.training import (
    EXPORT_KINDS,
    select_sampled_images,
    with_outcomes,
)
from roadreel.plans.export import (
    DEFAULT_OPTIONS,
    ExportOptions,
    read_training_examples,
    shard_files,
    write_shards,
)
from roadreel.runtime import scratch, stage
from roadreel.schemas import MESSAGE_KEY
from roadreel.sources.ledger import GroupedTable, KeyedTable, Table
from roadreel.storage import Folder
from roadreel.streaming import reorder
from roadreel.streaming.arrivals import Inbox
from roadreel.streaming.jobs import CommittingJob
from roadreel.topics import get_topics
from roadreel.workers import arrow_schema

logger = logging.getLogger(__name__)

_DRIVES = KeyedTable(name="drives", schema=reorder.DRIVES, key=("dataset",))
_PENDING_EVENTS = GroupedTable(name="waiting", schema=reorder.EVENTS, index=_DRIVES)
_FRAMES = Table(name="frames", schema=f"{reorder.RELEASED}, run STRING")
# The fields needed to rewrite a frame's training example after a restart.
_SHARD_LAYOUT_FIELDS = (
    "split STRING, width INT, height INT, record_index BIGINT, shard_records BIGINT"
)
_OUTCOMES = Table(
    name="outcomes",
    schema=f"{_FRAMES.schema}, outcome STRING, error STRING, shard STRING, {_SHARD_LAYOUT_FIELDS}",
)

# An export step commits its frames first, then commits this marker once its shards are written.
_PUBLISHED = "published"
_COMMITS_PER_STEP = 2


@dataclass(frozen=True)
class BufferOptions:
    """Controls how long frames stay in the reorder buffer."""

    length_ns: int = REORDER_BUFFER_NS
    idle_seconds: int | None = None
    """Idle timeout: flush a drive after it has received no messages for this long."""

    def __post_init__(self):
        if self.length_ns < 0:
            raise ValueError(
                f"a buffer's length must not be negative, but is {self.length_ns}"
            )


DEFAULT_BUFFER = BufferOptions()


class RunReport(NamedTuple):
    released: int
    """Number of frames released during the run."""
    waiting: int
    """Number of frames still buffered after the run."""
    out_of_order: int
    """Number of the run's messages with a receive time before one seen in an earlier batch."""


class BufferedJob(CommittingJob):
    """Base class for jobs that pass an inbox's messages through a per-drive reorder buffer.

    Each micro-batch includes everything that has arrived since the previous one, so files
    delivered together may be in any order. Buffered rows are stored in a table, and a micro-batch
    rewrites only the rows of the drives it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: Inbox,
        buffer: BufferOptions = DEFAULT_BUFFER,
        gate: MotionGateConfig = DEFAULT_GATE_CONFIG,
    ):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.buffer = buffer
        self.gate = gate
        self._stepping = threading.Lock()
        self._run_name = None
        self._final_label = None

    def start(self, **trigger) -> StreamingQuery:
        messages = self.inbox.deliveries().selectExpr(
            "*",
            "_metadata.file_path AS source_file",
            "unix_micros(received_at) AS arrival",
        )
        extra_cols = ("frame_id", "source_file", "arrival")
        query = self._run(
            drive_events(self._choose(messages), EXPORT_KINDS, extra_cols), trigger
        )
        if self.buffer.idle_seconds:
            threading.Thread(
                target=self._finish_idle_drives, args=[query], daemon=True
            ).start()
        return query

    def catch_up(self, flush: bool = True, name: str | None = None) -> RunReport:
        """Process all available data, flush every drive if ``flush`` is set, and return a report.

        Frames released by this call have their ``run`` column set to ``name``.
        """
        before, self._run_name = self._totals(), name
        # Flush in the same step as the single new micro-batch, so that its images are scanned for
        # one set of shards. A micro-batch replayed after a crash runs first and must not flush.
        self._final_label = self._next_new_label() if flush else None
        try:
            self.start(availableNow=True).awaitTermination()
        finally:
            self._final_label = None
        if flush:
            self.finish()
        released, pending, out_of_order = self._totals()
        report = RunReport(
            released - before.released, pending, out_of_order - before.out_of_order
        )
        logger.log(
            logging.WARNING if report.waiting or report.out_of_order else logging.INFO,
            "released %d frames; %d frames are still waiting; %d messages came out of order",
            *report,
        )
        return report

    def finish(self, where: str = "true") -> None:
        """Flush all buffered frames of the ``drives`` that match the SQL predicate ``where``.

        Each drive retains its watermark, frame count, run and latest samples, so processing
        resumes from that state if more data arrives.
        """
        with self._stepping:
            to_flush = (
                self.drives()
                .where(f"waiting_frames > 0 AND ({where})")
                .select("dataset")
            )
            if not to_flush.isEmpty():
                self._advance(to_flush, None, self._end_label())
            self._publish()

    def drives(self) -> DataFrame:
        """Return per-drive state, including the ``waiting_frames`` and ``out_of_order`` counts.

        A message is out of order if its receive time precedes that of a message in an earlier
        micro-batch. It is treated as having arrived when it was delivered.
        """
        return self.ledger.read(_DRIVES)

    def _totals(self) -> RunReport:
        columns = ("latest.position", "waiting_frames", "out_of_order")
        return RunReport(
            *self.drives().selectExpr([f"nvl(sum({c}), 0)" for c in columns]).first()
        )

    def _choose(self, messages: DataFrame) -> DataFrame:
        return messages

    def _end_label(self, ahead: int = 0) -> str:
        """Return the commit label for a flush that starts ``ahead`` commits from now."""
        return f"end{len(self.ledger.labels()) + ahead:08d}"

    def _commit(
        self, label: str, released: DataFrame, state: dict, work_dir: Folder
    ) -> None:
        """Commit a step's released frames together with the changes to the buffer's ``state``."""
        self.ledger.commit(label, {_FRAMES: released, **state})

    def _publish(self) -> None:
        """Hook for subclasses to publish any outstanding output of the last committed step."""

    def _store(self, batch: DataFrame, label: str) -> None:
        with self._stepping:
            target_drives = reorder.count_events_per_drive(batch)
            if label == self._final_label:
                to_flush = self.drives().where("waiting_frames > 0").select("dataset")
                target_drives = target_drives.unionByName(
                    to_flush, allowMissingColumns=True
                )
            self._advance(target_drives, batch, label)
            self._publish()

    def _advance(
        self, target_drives: DataFrame, batch: DataFrame | None, label: str
    ) -> None:
        """Advance the reorder buffers of ``target_drives`` by one step and commit the result.

        If ``batch`` is given, ``target_drives`` holds its counts from ``count_events_per_drive``.
        """
        self._publish()
        with scratch(self.spark) as work_dir:
            # Materialize the drive list, or every state read would rescan the micro-batch for it.
            target_drives = stage(target_drives, work_dir)
            datasets, event_counts = target_drives.select("dataset"), None
            events = self.ledger.read(_PENDING_EVENTS, datasets).selectExpr(
                "*", "double(NULL) AS seen_at"
            )
            if batch is not None:
                event_counts = target_drives.union(
                    reorder.count_events_per_drive(events)
                )
                events = events.unionByName(
                    batch.withColumn("seen_at", lit(time.time()))
                )
            drives = self.ledger.read(_DRIVES, datasets)
            settings = (
                self.buffer.length_ns,
                self.gate,
                batch is None or label == self._final_label,
            )
            step = reorder.advance(drives, events, *settings, work_dir, event_counts)
            released = step.released.withColumn(
                "run", lit(self._run_name).cast("string")
            )
            self._commit(
                label,
                released,
                {_PENDING_EVENTS: step.waiting, _DRIVES: step.drives},
                work_dir,
            )

    def _finish_idle_drives(self, query: StreamingQuery) -> None:
        try:
            while not query.awaitTermination(self.buffer.idle_seconds):
                self.finish(f"seen_at < {time.time() - self.buffer.idle_seconds}D")
        finally:
            query.stop()


class ReorderStream(BufferedJob):
    """Appends each drive's frames to a table in release order."""

    def frames(self) -> DataFrame:
        """Return the frames released so far, with ``position``, ``mark_ns`` and ``late``."""
        return self.ledger.read(_FRAMES).select(
            "bag_path",
            "seq",
            "dataset",
            "topic",
            "stamp_ns",
            "position",
            "mark_ns",
            "late",
        )

    def _choose(self, messages: DataFrame) -> DataFrame:
        return filter_topics(messages, get_topics("camera"))


class AlignStream(BufferedJob):
    """Appends released frames to a table, with their samples and the motion gate result.

    Each frame is evaluated once, on release, using the samples that have arrived by then.
    """

    def frames(self) -> DataFrame:
        return self.ledger.read(_FRAMES)


class ExportStream(BufferedJob):
    """Publishes training shards as messages arrive in an inbox.

    Each step writes shards named ``records/<split>-<step>-NNNNN-of-MMMMM``. Frames are committed
    before their shards are written, so a restart rewrites the same files and every example is
    stored exactly once. Images are read from the inbox, so its files must be retained until their
    frames are released.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: Inbox,
        buffer: BufferOptions = DEFAULT_BUFFER,
        options: ExportOptions = DEFAULT_OPTIONS,
    ):
        super().__init__(spark, folder, inbox, buffer, options.gate)
        self.records = self.folder / "records"
        self.options = options

    def start(self, **trigger) -> StreamingQuery:
        self._publish()
        return super().start(**trigger)

    def frames(self) -> DataFrame:
        """Return every released frame with its ``outcome`` and, if written, its ``shard``."""
        labels = self.ledger.labels()
        published = range(len(labels) - (labels[-1:] != [_PUBLISHED]))
        return self.ledger.added_by(_OUTCOMES, published).drop(
            *arrow_schema(_SHARD_LAYOUT_FIELDS).names
        )

    def examples(self) -> DataFrame:
        """Read the training examples from all shards written so far."""
        return read_training_examples(shard_files(self.spark, self.records))

    def quarantine(self) -> DataFrame:
        """Return the frames selected for export that had no valid image, with the reason."""
        invalid = self.frames().where("outcome = 'invalid'")
        return invalid.selectExpr(*IDENTITY, "error AS reason")

    def _choose(self, messages: DataFrame) -> DataFrame:
        filtered = filter_topics(messages, self.options.topics)
        return shift_clocks(
            filtered, self.options.steering_offset_ns, self.options.gps_offset_ns
        )

    def _end_label(self, ahead: int = 0) -> str:
        # Shard names include this label and must not depend on whether a flush had its own step.
        return super()._end_label(ahead + _COMMITS_PER_STEP * self._shared_flushes())

    def _shared_flushes(self) -> int:
        """Return the number of flushes so far that ran in the same step as a micro-batch."""
        labels = self.ledger.labels()
        return self.ledger.notes(labels[-1]).get("shared_flushes", 0) if labels else 0

    def _commit(
        self, label: str, released: DataFrame, state: dict, work_dir: Folder
    ) -> None:
        series = lit(f"{label}-")
        shared_flushes = self._shared_flushes()
        if (
            label == self._final_label
            and not released.where("mark_ns IS NULL").isEmpty()
        ):
            flush_label = self._end_label(ahead=_COMMITS_PER_STEP)
            series = when(isnull("mark_ns"), f"{flush_label}-").otherwise(series)
            shared_flushes += 1

        # The sample columns make rows wide, so join them back only after shard assignment.
        projected = released.select(*IDENTITY, "kept", series.alias("series"))
        outcomes = with_outcomes(
            projected, images := self._kept_images(released), self.options.sampling
        )
        outcomes = stage(outcomes.drop("kept", "side", "draw"), work_dir)
        to_write, skipped = (
            outcomes.where(f"outcome {op} 'written'") for op in ("=", "!=")
        )
        assignments = assign_shards(
            to_write, self.options.shard_size, col("series"), in_place=True
        )
        assignments = assignments.unionByName(skipped, allowMissingColumns=True)
        assignments = assignments.drop("dataset", "topic", "stamp_ns", "position")
        frames = released.join(assignments, list(MESSAGE_KEY), "left")
        self.ledger.commit(
            label, {_OUTCOMES: frames, **state}, shared_flushes=shared_flushes
        )
        self._publish(images)

    def _kept_images(self, frames: DataFrame) -> DataFrame:
        # Includes this micro-batch's files and the source files of previously buffered frames.
        (files,) = frames.where("kept").selectExpr("collect_set(source_file)").first()
        read_images = partial(pick_frames, self.inbox.read(files))
        return select_sampled_images(frames, "kept", read_images, self.options.sampling)

    def _publish(self, sampled_images: DataFrame | None = None) -> None:
        labels = self.ledger.labels()
        if not labels or labels[-1] == _PUBLISHED:
            return
        if not (commit_metadata := self.ledger.notes(labels[-1])):
            raise RuntimeError(
                f"an earlier version must finish its last step in {self.folder.uri}"
            )
        frames = self.ledger.added_by(_OUTCOMES, [len(labels) - 1])
        images = self._kept_images(frames) if sampled_images is None else sampled_images
        shard_count = frames.where("record_index = 0").count()
        write_shards(frames, shard_count, lambda _: images, self.records, self.options)
        self.ledger.commit(_PUBLISHED, {}, **commit_metadata)
