"""Merge job: combine the valid records of existing exports into one evenly sharded set per split.

Records are validated and assigned to shards first, without retaining their payloads. The payloads
are then re-read, shuffled once to their target shards and written unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from roadreel.operators.readback import IMAGE_SIZE, check_records
from roadreel.operators.shards import SHARD_SIZE, assign_shards, attach_shard_images
from roadreel.plans.export import shard_files
from roadreel.plans.verify import FAILED_RECORDS_SCHEMA
from roadreel.runtime import broadcast_if_small, checkpoint, scratch, stage
from roadreel.sources.files import list_files, check_no_stale_files
from roadreel.sources.ledger import Ledger, SnapshotTable
from roadreel.sources.records import filter_shards, read_records, write_records
from roadreel.storage import Folder

logger = logging.getLogger(__name__)

_SOURCE_ALIASES = {"shard_path": "source_path", "record_index": "source_index"}
_SOURCE_KEY = tuple(_SOURCE_ALIASES.values())

_SHARD_ASSIGNMENTS = SnapshotTable(
    name="places",
    schema="shard STRING, record_index BIGINT, source_path STRING, source_index BIGINT",
)
_QUARANTINE = SnapshotTable(name="quarantine", schema=FAILED_RECORDS_SCHEMA)
_COUNTS = SnapshotTable(
    name="counts", schema="split STRING, read BIGINT, written BIGINT, rejected BIGINT"
)


class MergedSet:
    """Read access to the latest completed merge in a folder."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = Folder.at(spark, output_dir)
        self.shards = self.folder / "records"
        self.ledger = Ledger(spark, self.folder / "_reports")

    def records(self) -> DataFrame:
        """Read back the shards and return each record's source, payload size and payload hash."""
        stored_records = read_records(shard_files(self.spark, self.shards)).selectExpr(
            "shard_path AS shard",
            "record_index",
            "bigint(length(payload)) AS size_bytes",
            "sha2(payload, 256) AS payload_sha256",
        )
        return self.ledger.read(_SHARD_ASSIGNMENTS).join(
            stored_records, ["shard", "record_index"], "right"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records, with the reason."""
        return self.ledger.read(_QUARANTINE)

    def counts(self) -> DataFrame:
        """Return the number of records read, written and rejected per split."""
        return self.ledger.read(_COUNTS)


def merge_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    image_size: tuple[int, int] = IMAGE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> MergedSet:
    """Merge the records under ``input_dir`` that pass read-back verification, in path order.

    Fails before changing anything if the run would leave stale shards in the output folder.
    """
    merged = MergedSet(spark, output_dir)
    merged.folder.require_apart_from(Folder.at(spark, input_dir))
    with scratch(spark) as scratch_folder:
        source_shards = filter_shards(
            list_files(spark, input_dir, scratch_folder=scratch_folder)
        )
        checked_records = stage(
            check_records(source_shards, image_size), scratch_folder
        )
        valid_records = checked_records.where("verdict = 'passed'").withColumnsRenamed(
            _SOURCE_ALIASES
        )
        assignments = assign_shards(
            valid_records.select("split", *_SOURCE_KEY), shard_size, order=_SOURCE_KEY
        )
        assignments = stage(assignments, scratch_folder)
        planned_shards = assignments.where("record_index = 0").selectExpr(
            "shard AS file_path"
        )
        if merged.shards.exists():
            check_no_stale_files(
                shard_files(spark, merged.shards), planned_shards, merged.shards
            )
        _write_shards(source_shards, assignments, planned_shards.count(), merged.shards)

        counts = checked_records.groupBy("split").agg(
            expr("count(*) AS read"),
            expr("count_if(verdict = 'passed') AS written"),
            expr("count_if(verdict != 'passed') AS rejected"),
        )
        rejected_records = checked_records.where("verdict != 'passed'")
        merged.ledger.commit(
            "merge",
            {
                _SHARD_ASSIGNMENTS: assignments,
                _QUARANTINE: rejected_records,
                _COUNTS: counts,
            },
        )
    for row in merged.counts().collect():
        logger.info("%s: read %d records, wrote %d and rejected %d", *row)
    return merged


def _write_shards(
    source_shards: DataFrame, assignments: DataFrame, shard_count: int, folder: Folder
) -> None:
    if shard_count == 0:
        return
    index_bounds = F.min("source_index").alias("first"), F.max("source_index").alias(
        "last"
    )
    shard_ranges = checkpoint(
        assignments.groupBy("source_path", "shard").agg(*index_bounds)
    )
    payloads = (
        read_records(source_shards)
        .withColumnsRenamed(_SOURCE_ALIASES)
        .join(broadcast_if_small(shard_ranges), "source_path")
        .where("source_index BETWEEN first AND last")
        .selectExpr("shard", *_SOURCE_KEY, "payload AS encoded")
    )
    records = attach_shard_images(assignments, payloads, shard_count, order=_SOURCE_KEY)
    written_shards = write_records(
        records.withColumnRenamed("encoded", "payload"), folder
    )
    if written_shards.count() < shard_count:
        raise RuntimeError(
            "shards are missing; the input may have changed since it was checked"
        )
