"""Repair job: recover bags that the other jobs skip because their index is missing.

A recorder power loss or an interrupted upload leaves complete chunks without an index. Each such
file is rebuilt from those chunks with a new index, at the same relative path in the output folder.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadreel import schemas
from roadreel.operators.admission import admit_files
from roadreel.runtime import scratch, stage
from roadreel.sources.bag_rebuild import RecoveryScan
from roadreel.sources.bags import BAG_PATTERN, read_catalog
from roadreel.sources.files import repartition_files, list_files, open_file
from roadreel.sources.ledger import Ledger, SnapshotTable
from roadreel.storage import Folder
from roadreel.workers import flat_map

logger = logging.getLogger(__name__)

_ATTEMPTS_SCHEMA = """bag_path STRING, dataset STRING, chunks BIGINT, messages BIGINT, size_bytes BIGINT,
               losses ARRAY<STRUCT<position BIGINT, reason STRING>>"""

_FILES = SnapshotTable(
    name="files",
    schema=f"""bag_path STRING, dataset STRING, status STRING, chunks BIGINT, messages BIGINT,
               start_ns BIGINT, end_ns BIGINT, topics {schemas.TOPIC_COUNTS}""",
)
_LOSSES = SnapshotTable(
    name="losses", schema="bag_path STRING, position BIGINT, reason STRING"
)


class Repair:
    """Read access to the reports of the latest repair run in a folder."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.folder = Folder.at(spark, output_dir)
        self.ledger = Ledger(spark, self.folder / "_reports")

    def files(self) -> DataFrame:
        """Return each untimed file with a summary of its repaired copy.

        ``status`` is the admission status the copy would have in its drive (``admitted`` or
        ``orphan``), or ``lost`` if the file is unrecoverable and has no copy.
        """
        return self.ledger.read(_FILES)

    def losses(self) -> DataFrame:
        """Return byte offsets of skipped chunks and unreadable trailing data, with the reason."""
        return self.ledger.read(_LOSSES)


def repair_recordings(spark: SparkSession, input_dir: str, output_dir: str) -> Repair:
    """Write repaired copies of the untimed bags under ``input_dir``; originals are not modified."""
    repair = Repair(spark, output_dir)
    repair.folder.require_apart_from(Folder.at(spark, input_dir))
    with scratch(spark) as scratch_folder:
        bag_files = list_files(spark, input_dir, BAG_PATTERN, scratch_folder)
        catalog = stage(read_catalog(bag_files, keep=["root"]), scratch_folder)
        untimed_files = catalog.where("problem IS NOT NULL").withColumn(
            "file_path", col("bag_path")
        )
        rebuild = partial(_rebuild_bag, repair.folder)
        attempts = stage(
            flat_map(
                repartition_files(untimed_files, read_whole=True),
                rebuild,
                _ATTEMPTS_SCHEMA,
            ),
            scratch_folder,
        )

        repaired_files = attempts.where("messages > 0").withColumnRenamed(
            "bag_path", "file_path"
        )
        repaired_catalog = read_catalog(
            repaired_files.withColumn("root", lit(repair.folder.uri))
        )
        valid_catalog = catalog.where("problem IS NULL").select(
            repaired_catalog.columns
        )
        classified_files = admit_files(
            stage(valid_catalog.union(repaired_catalog), scratch_folder)
        ).drop("dataset", "size_bytes")
        files = attempts.join(classified_files, "bag_path", "left").fillna(
            "lost", "status"
        )
        losses = attempts.selectExpr("bag_path", "inline(losses)")
        repair.ledger.commit("repair", {_FILES: files, _LOSSES: losses})

    status_counts = dict(repair.files().groupBy("status").count().collect())
    logger.info("repaired into %s: %s", repair.folder.uri, status_counts)
    if "lost" in status_counts:
        logger.warning(
            "%d files are lost; see %s", status_counts["lost"], repair.ledger.folder.uri
        )
    return repair


def _rebuild_bag(output: Folder, file: dict) -> Iterator[dict]:
    with open_file(file) as source:
        scan, size_bytes = RecoveryScan.of(source), None
        if scan.chunks:
            with output.publishing(file["file_path"]) as sink:
                size_bytes = sum(map(sink.write, scan.rebuilt(source)))
        elif not scan.losses:
            scan.losses.append((source.size(), "no messages"))
    message_count = sum(chunk.counts.total() for chunk in scan.chunks)
    recovery_stats = {
        "chunks": len(scan.chunks),
        "messages": message_count,
        "losses": scan.losses,
    }
    yield file | recovery_stats | {"size_bytes": size_bytes}
