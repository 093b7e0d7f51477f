"""Track the ingestion progress of each drive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from roadreel.functions.names import matches_topics
from roadreel.sources.ledger import KeyedTable, SnapshotTable
from roadreel.streaming.jobs import CommittingJob
from roadreel.topics import get_topics

_ARRIVED_COUNTS = KeyedTable(
    name="arrived",
    schema="dataset STRING, messages BIGINT, images BIGINT, newest_frame_ns BIGINT",
    key=("dataset",),
)
_EXPECTED_COUNTS = SnapshotTable(
    name="announced",
    schema="dataset STRING, expected_messages BIGINT, expected_images BIGINT",
)


class ProgressStream(CommittingJob):
    """Compares each drive's received message and image counts with its catalog's totals."""

    def announce(self, catalog: DataFrame) -> None:
        """Set the expected counts to the catalog's totals across all files and topics."""
        image_count = when(matches_topics(get_topics("camera")), col("messages"))
        expected_counts = (
            catalog.dropDuplicates(["bag_path"])
            .selectExpr("dataset", "inline_outer(topics)")
            .groupBy("dataset")
            .agg(
                F.sum("messages").alias("expected_messages"),
                F.sum(image_count).alias("expected_images"),
            )
        )
        self.ledger.commit("announcement", {_EXPECTED_COUNTS: expected_counts})

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        frame_timestamp = when(matches_topics(get_topics("camera")), col("stamp_ns"))
        totals = messages.groupBy("dataset").agg(
            count("*").alias("messages"),
            count(frame_timestamp).alias("images"),
            F.max(frame_timestamp).alias("newest_frame_ns"),
        )
        return self._run(totals, trigger, output_mode="update")

    def progress(self) -> DataFrame:
        """Return one row per drive that is expected or has started to arrive."""
        return (
            self.ledger.read(_ARRIVED_COUNTS)
            .join(self.ledger.read(_EXPECTED_COUNTS), "dataset", "full")
            .fillna(0, ["messages", "images", "expected_messages", "expected_images"])
            .selectExpr(
                "*",
                "messages = expected_messages AND images = expected_images AS complete",
            )
        )

    def _store(self, batch_df: DataFrame, label: str) -> None:
        self.ledger.commit(label, {_ARRIVED_COUNTS: batch_df})
