"""Base classes for streaming jobs that commit each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadreel.functions.names import name_matches
from roadreel.runtime import new_scratch_uri, scratch, stage
from roadreel.sources.files import list_files, filter_new_or_changed
from roadreel.sources.ledger import Ledger
from roadreel.storage import Folder
from roadreel.workers import ship_package

_DEFAULT_TRIGGER = {"processingTime": "30 seconds"}


def _format_increment_label(batch_id: int) -> str:
    return f"{batch_id:08d}"


class CommittingJob(ABC):
    """Base class for jobs that update their tables in one commit per micro-batch.

    The checkpoint is stored in the output folder, so a restarted job resumes where it stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder.at(spark, folder)
        self.ledger = Ledger(spark, self.folder)

    @abstractmethod
    def _store(self, batch: DataFrame, label: str) -> None:
        """Commit a micro-batch's changes to the ledger under ``label``."""

    def _run(
        self, stream: DataFrame, trigger: dict, output_mode: str = "append"
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            label = _format_increment_label(batch_id)
            if label in self.ledger.labels():
                # Spark replays a micro-batch that it did not record as complete. Its rows are
                # already committed, but it must still be evaluated to advance the streaming state.
                batch.write.format("noop").mode("append").save()
            else:
                self._store(batch, label)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(writer, (self.folder / "checkpoint").uri, trigger)

    def _next_new_label(self) -> str:
        """Return the label of the first micro-batch not yet in the checkpoint's offset log."""
        names = (
            info.base_name for _, info in self.folder.entries("checkpoint/offsets")
        )
        return _format_increment_label(
            max(map(int, filter(str.isdigit, names)), default=-1) + 1
        )

    def _start(
        self, writer: DataStreamWriter, checkpoint: str, trigger: dict
    ) -> StreamingQuery:
        # Ship the package first: files added from within a query are visible only to its tasks.
        ship_package(self.spark)
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()


class FileJob(CommittingJob):
    """Base class for jobs that process whole files, from a file stream or a directory tree."""

    def start(self, files: DataFrame, **trigger) -> StreamingQuery:
        return self._run(self._choose(files), trigger)

    def watch(
        self,
        root: str,
        files_per_increment: int = 1000,
        unfinished: str | None = None,
        **trigger,
    ) -> StreamingQuery:
        """Poll ``root`` and process every new or changed file under it, oldest first.

        Spark's file source skips empty files and names that begin with ``.`` or ``_``, so each
        trigger lists the tree as the batch jobs do and compares it with the processed files.
        Files whose names match the pattern ``unfinished`` are in-progress uploads and are skipped.
        """

        def process_new_files(_batch: DataFrame, _batch_id: int) -> None:
            with scratch(self.spark) as work_dir:
                files = self._choose(
                    list_files(self.spark, root, scratch_folder=work_dir)
                )
                if unfinished:
                    files = files.where(~name_matches("file_path", unfinished))
                while True:
                    pending = filter_new_or_changed(files, self._known_files())
                    oldest = pending.orderBy("modified_ns", "file_path").limit(
                        files_per_increment
                    )
                    if (batch := stage(oldest, work_dir)).isEmpty():
                        return
                    self._store(batch, "listed")

        timer = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = timer.writeStream.foreachBatch(process_new_files)
        return self._start(
            writer, new_scratch_uri(self.spark, "clock"), trigger or _DEFAULT_TRIGGER
        )

    @abstractmethod
    def _choose(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to those that this job processes."""

    @abstractmethod
    def _known_files(self) -> DataFrame:
        """Return the path, size and modification time of each file processed so far."""
