"""Ingest job: decode bags once into a message table shared by all downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from roadreel import schemas
from roadreel.functions.names import drive_partition_key, sensor_kind
from roadreel.plans.inputs import Recordings
from roadreel.runtime import broadcast_if_small, checkpoint
from roadreel.sources.bags import (
    BAG_PATTERN,
    decode_bags,
    read_catalog,
    readable_messages,
    unreadable_parts,
)
from roadreel.sources.files import list_files, filter_new_or_changed
from roadreel.sources.ledger import KeyedTable, Ledger, Table
from roadreel.storage import Folder

# Decode failures come from the same pass as the messages and get their own ``kind`` partition.
_UNREADABLE = "unreadable"

_DECODED = Table(
    name="messages",
    schema=f"{schemas.MESSAGES}, problem STRING, version INT, drive STRING, kind STRING",
    partition_by=("drive", "kind"),
)
# A file's ``version`` is the number of times it has changed since it was first ingested.
_CATALOG = KeyedTable(
    name="catalog",
    schema=f"{schemas.CATALOG}, problem STRING, modified_ns BIGINT, version INT",
    key=("bag_path",),
)


class MessageStore:
    """Decoded messages, partitioned by drive and sensor kind, and their source file catalog."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = Ledger(spark, Folder.at(spark, folder))

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> MessageStore:
        """Open a store, raising if it does not exist so that a mistyped path is not read as empty."""
        store = cls(spark, folder)
        if not store.ledger.labels():
            raise FileNotFoundError(f"there is no message store in {folder}")
        return store

    def messages(self) -> DataFrame:
        """Return all messages as recorded. Filters on ``drive`` and ``kind`` prune partitions."""
        return readable_messages(self._decoded().where(f"kind != '{_UNREADABLE}'"))

    def catalog(self) -> DataFrame:
        return self.ledger.read(_CATALOG)

    def quarantine(self) -> DataFrame:
        """Return the files, chunks and messages that could not be read, with the reason."""
        return unreadable_parts(self._decoded().where(f"kind = '{_UNREADABLE}'"))

    def recordings(self) -> Recordings:
        """Return the store's contents as input for a dump or export job."""
        damaged_parts = self.quarantine().where("first_seq IS NOT NULL")
        return Recordings.from_tables(self.catalog(), self.messages(), damaged_parts)

    def known_files(self) -> DataFrame:
        """Return each file's path, size and modification time as of ingestion."""
        return self.catalog().select("bag_path", "size_bytes", "modified_ns")

    def add(self, bags: DataFrame, label: str = "ingest") -> None:
        """Decode and store new or changed bags in a single commit.

        A file whose size or modification time has changed is decoded again, and its new rows
        supersede the old ones. It may have been repaired, or ingested while still uploading.
        """
        next_versions = self.catalog().selectExpr(
            "bag_path AS file_path", "version + 1 AS version"
        )
        pending_bags = filter_new_or_changed(bags, self.known_files()).join(
            next_versions, "file_path", "left"
        )
        pending_bags = pending_bags.fillna(0, "version")
        kind = when(expr("problem IS NULL"), sensor_kind()).otherwise(_UNREADABLE)
        decoded = decode_bags(pending_bags, keep=["version"])
        changes = {
            _DECODED: decoded.withColumns(
                {"drive": drive_partition_key(), "kind": kind}
            ),
            _CATALOG: read_catalog(pending_bags, keep=["modified_ns", "version"]),
        }
        self.ledger.commit(label, changes)

    def _decoded(self) -> DataFrame:
        decoded = self.ledger.read(_DECODED)
        if len(self.ledger.labels()) > 1:
            changed_files = (
                self.catalog().where("version > 0").select("bag_path", "version")
            )
            latest_versions = broadcast_if_small(
                checkpoint(changed_files.toDF("changed_path", "latest"))
            )
            decoded = decoded.join(
                latest_versions,
                expr("bag_path = changed_path AND version < latest"),
                "anti",
            )
        return decoded.drop("version")


def ingest_recordings(
    spark: SparkSession, input_dir: str, output_dir: str
) -> MessageStore:
    """Ingest new or changed bags under ``input_dir`` into the store in ``output_dir``."""
    store = MessageStore(spark, output_dir)
    store.add(list_files(spark, input_dir, BAG_PATTERN))
    return store
