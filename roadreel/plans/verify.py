"""Verification job: check that a training set can be read back before it is used for training."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadreel.operators.readback import (
    BATCH_SIZE,
    IMAGE_SIZE,
    check_records,
    with_batches,
)
from roadreel.runtime import new_scratch_uri, stage
from roadreel.sources.files import list_files
from roadreel.sources.ledger import Ledger, SnapshotTable
from roadreel.sources.records import filter_shards
from roadreel.storage import Folder

logger = logging.getLogger(__name__)

FAILED_RECORDS_SCHEMA = (
    "shard_path STRING, record_index BIGINT, verdict STRING, reason STRING"
)

_QUARANTINE = SnapshotTable(name="quarantine", schema=FAILED_RECORDS_SCHEMA)


class VerificationResult(NamedTuple):
    batches: DataFrame
    """The labels of the examples that passed verification, each with its ``batch``."""
    quarantine: DataFrame
    """The records that failed verification, with the reason."""
    records_read: int
    examples_passed: int


def verify_training_set(
    spark: SparkSession,
    folder: str,
    split: str = "train",
    report_dir: str | None = None,
    image_size: tuple[int, int] = IMAGE_SIZE,
    batch_size: int = BATCH_SIZE,
) -> VerificationResult:
    """Verify, parse and decode every record in the ``<split>-*`` files under ``folder``.

    Failed records are quarantined in ``report_dir``, which defaults to a new shared scratch folder.
    """
    shards = filter_shards(list_files(spark, folder), [split])
    records = stage(check_records(shards, image_size))
    ledger = Ledger(
        spark, Folder.at(spark, report_dir or new_scratch_uri(spark, "verification"))
    )
    ledger.commit(split, {_QUARANTINE: records.where("verdict != 'passed'")})

    read_count, passed_count = records.selectExpr(
        "count(*)", "count_if(verdict = 'passed')"
    ).first()
    logger.info("read %d records, of which %d passed", read_count, passed_count)
    if read_count == 0 and shards.isEmpty():
        logger.warning("found no shards of split %r below %s", split, folder)
    if passed_count < read_count:
        logger.warning(
            "%d records failed; see %s", read_count - passed_count, ledger.folder.uri
        )

    examples = records.where("verdict = 'passed'").drop("verdict", "reason")
    return VerificationResult(
        with_batches(examples, batch_size),
        ledger.read(_QUARANTINE),
        read_count,
        passed_count,
    )
