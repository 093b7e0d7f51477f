"""Shared input for the dump and export jobs: files with admission status and corrected messages."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadreel.operators.admission import admit_files
from roadreel.operators.catalog import admitted_files
from roadreel.operators.images import validate_images
from roadreel.operators.recordings import (
    FILE_FLAGS,
    combine_recordings,
    correct_messages,
    pick_frames,
    recorded_topics,
)
from roadreel.operators.sensors import select_camera_frames
from roadreel.runtime import checkpoint, scratch, stage
from roadreel.sources.bags import (
    BAG_PATTERN,
    decode_bags,
    describe_bags,
    fetch_messages,
    read_catalog,
    readable_messages,
    unreadable_parts,
)
from roadreel.sources.files import list_files
from roadreel.sources.ledger import Ledger, SnapshotTable
from roadreel.storage import Folder
from roadreel.topics import KNOWN_TOPICS

logger = logging.getLogger(__name__)

SKIPPED_INPUT = SnapshotTable(
    name="skipped_input",
    schema="bag_path STRING, dataset STRING, status STRING, first_seq BIGINT, reason STRING",
)


class Recordings:
    """Classified bag files and their messages. Create with ``from_tables`` or ``from_bags``."""

    spark: SparkSession
    files: DataFrame
    """The catalog with each file's admission ``status``."""
    messages: DataFrame
    """The combined messages of the admitted files. Use ``images`` to fetch their image bytes."""
    unreadable: DataFrame | None
    """Chunks and messages that failed to decode."""

    @staticmethod
    def from_tables(
        catalog: DataFrame, messages: DataFrame, unreadable: DataFrame | None = None
    ) -> Recordings:
        """Create recordings from an existing catalog and already decoded messages."""
        files = checkpoint(admit_files(catalog))
        return _TableRecordings(
            files.sparkSession, files, combine_recordings(messages, files), unreadable
        )

    @staticmethod
    @contextmanager
    def from_bags(
        spark: SparkSession,
        input_dir: str,
        topics: Iterable[str] = KNOWN_TOPICS,
        check_images: bool = False,
    ) -> Iterator[Recordings]:
        """Lazily read the selected topics from the admitted bags under ``input_dir``.

        Messages are staged in scratch space, without their image bytes, until the context exits.
        With ``check_images``, all images are validated in the same pass that decodes the messages.
        """
        with scratch(spark) as scratch_folder:
            yield _BagRecordings(
                spark, input_dir, recorded_topics(topics), check_images, scratch_folder
            )

    def images(self, flagged_frames: DataFrame) -> DataFrame:
        """Return the frames flagged ``wanted`` with their ``camera`` payload; see ``pick_frames``."""
        return pick_frames(self.messages, flagged_frames)

    def descriptions(self) -> DataFrame:
        """Return all available metadata for each admitted file."""
        return self.files.where("status = 'admitted'")

    def skipped_files(self) -> DataFrame:
        """Return the files with status ``untimed`` or ``orphan``."""
        reason_expr = "problem" if "problem" in self.files.columns else "string(NULL)"
        return self.files.where("status != 'admitted'").selectExpr(
            "bag_path",
            "dataset",
            "status",
            "bigint(NULL) AS first_seq",
            f"{reason_expr} AS reason",
        )

    def skipped_input(self) -> DataFrame:
        """Return the skipped files and the ``damaged`` parts of the remaining files."""
        if self.unreadable is None:
            return self.skipped_files()
        damaged_parts = self.unreadable.selectExpr("*", "'damaged' AS status")
        return self.skipped_files().unionByName(damaged_parts)


@dataclass(eq=False)
class _TableRecordings(Recordings):
    spark: SparkSession
    files: DataFrame
    messages: DataFrame
    unreadable: DataFrame | None


@dataclass(eq=False)
class _BagRecordings(Recordings):
    spark: SparkSession
    root: str
    topics: set[str]
    check_images: bool
    work: Folder

    @cached_property
    def files(self) -> DataFrame:
        bag_files = list_files(self.spark, self.root, BAG_PATTERN, self.work)
        return checkpoint(admit_files(stage(read_catalog(bag_files), self.work)))

    @cached_property
    def messages(self) -> DataFrame:
        return correct_messages(readable_messages(self._decoded))

    @property
    def unreadable(self) -> DataFrame:
        return unreadable_parts(self._decoded)

    def images(self, flagged_frames: DataFrame) -> DataFrame:
        messages = fetch_messages(
            self._admitted, flagged_frames.where("wanted"), FILE_FLAGS
        )
        return select_camera_frames(correct_messages(messages))

    def descriptions(self) -> DataFrame:
        return describe_bags(self._admitted)

    @cached_property
    def _admitted(self) -> DataFrame:
        root = lit(Folder.at(self.spark, self.root).uri)
        path_cols = {"file_path": col("bag_path"), "root": root}
        return admitted_files(self.files).withColumns(path_cols)

    @cached_property
    def _decoded(self) -> DataFrame:
        decoded = decode_bags(
            self._admitted, self.topics, FILE_FLAGS, images=self.check_images
        )
        if self.check_images:
            decoded = validate_images(decoded)
        return stage(decoded.drop("camera"), self.work)


def warn_on_skipped_input(ledger: Ledger) -> None:
    counts = ledger.read(SKIPPED_INPUT).selectExpr(
        *[
            f"count_if(status = '{status}')"
            for status in ("untimed", "orphan", "damaged")
        ]
    )
    untimed_count, orphan_count, damaged_count = counts.first()
    if untimed_count or orphan_count or damaged_count:
        logger.warning(
            "skipped %d untimed files, %d orphan files and %d damaged parts; see %s",
            untimed_count,
            orphan_count,
            damaged_count,
            (ledger.folder / SKIPPED_INPUT.name).uri,
        )
