"""Streaming jobs that process bags, scan results and shards as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadreel.functions.names import parent_folder
from roadreel.operators.admission import admit_files
from roadreel.operators.catalog import catalog_from_scans
from roadreel.operators.readback import (
    IMAGE_SIZE,
    check_records,
    count_verdicts_by_shard,
)
from roadreel.plans.ingest import MessageStore
from roadreel.plans.verify import FAILED_RECORDS_SCHEMA
from roadreel.runtime import checkpoint, repartition_if_small
from roadreel.sources.bags import filter_bags
from roadreel.sources.ledger import GroupedTable, KeyedTable
from roadreel.sources.records import filter_shards
from roadreel.streaming.jobs import CommittingJob, FileJob

_STATUSES = KeyedTable(
    name="statuses",
    schema="""bag_path STRING, dataset STRING, start_ns BIGINT, end_ns BIGINT,
              status STRING, swapped BOOLEAN""",
    key=("dataset", "bag_path"),
)
_VERIFICATION_RESULTS = KeyedTable(
    name="verdicts",
    schema="""shard_path STRING, records BIGINT, damaged BIGINT, unparsed BIGINT,
              bad_images BIGINT, passed BIGINT, size_bytes BIGINT, modified_ns BIGINT""",
    key=("shard_path",),
)
_FAILED_RECORDS = GroupedTable(
    name="quarantine", schema=FAILED_RECORDS_SCHEMA, index=_VERIFICATION_RESULTS
)


class IngestStream(FileJob):
    """Decodes bags as they arrive and appends their messages to a message store."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = MessageStore(spark, folder)

    def _choose(self, files: DataFrame) -> DataFrame:
        return filter_bags(files)

    def _known_files(self) -> DataFrame:
        return self.store.known_files()

    def _store(self, batch: DataFrame, label: str) -> None:
        self.store.add(repartition_if_small(batch, parent_folder("file_path")), label)


class CatalogStream(CommittingJob):
    """Keeps each file's admission status up to date as scan results arrive.

    Files are evaluated in path order, so a late file can change the status of its neighbours. Each
    micro-batch re-evaluates the affected drives and upserts the rows that changed.
    """

    def start(self, scans: DataFrame, **trigger) -> StreamingQuery:
        time_ranges = catalog_from_scans(scans).select(
            "bag_path", "dataset", "start_ns", "end_ns"
        )
        return self._run(time_ranges, trigger)

    def statuses(self) -> DataFrame:
        return self.ledger.read(_STATUSES)

    def _store(self, batch: DataFrame, label: str) -> None:
        existing = checkpoint(self.ledger.read(_STATUSES, only=batch.select("dataset")))
        recomputed = admit_files(existing.select(batch.columns).union(batch))
        changed = recomputed.join(
            existing, ["bag_path", "status", "swapped"], "left_anti"
        )
        self.ledger.commit(label, {_STATUSES: changed})


class VerifyStream(FileJob):
    """Validates each shard as it arrives, to detect corruption before training starts."""

    def __init__(
        self, spark: SparkSession, folder: str, image_size: tuple[int, int] = IMAGE_SIZE
    ):
        super().__init__(spark, folder)
        self.image_size = image_size

    def verdicts(self) -> DataFrame:
        """Return per-shard counts of passed records and of each type of failure."""
        return self.ledger.read(_VERIFICATION_RESULTS).drop("size_bytes", "modified_ns")

    def quarantine(self) -> DataFrame:
        """Return the records that failed validation, with the failure reason."""
        return self.ledger.read(_FAILED_RECORDS)

    def _choose(self, files: DataFrame) -> DataFrame:
        return filter_shards(files)

    def _known_files(self) -> DataFrame:
        return self.ledger.read(_VERIFICATION_RESULTS).select(
            "shard_path", "size_bytes", "modified_ns"
        )

    def _store(self, batch: DataFrame, label: str) -> None:
        records = checkpoint(
            check_records(repartition_if_small(batch), self.image_size)
        )
        files = batch.selectExpr("file_path AS shard_path", "size_bytes", "modified_ns")
        changes = {
            _VERIFICATION_RESULTS: count_verdicts_by_shard(batch, records).join(
                files, "shard_path"
            ),
            _FAILED_RECORDS: records.where("verdict != 'passed'"),
        }
        self.ledger.commit(label, changes)
