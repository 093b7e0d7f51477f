"""A table of interpolated frames that is updated incrementally as uploads arrive.

A late-arriving file can change the admission status of adjacent files or swap the cameras for a
whole drive, so the drive is the unit of work: each load recomputes only the drives with new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    substring_index,
    xxhash64,
)

from roadreel import schemas
from roadreel.functions.clock import utc_day
from roadreel.functions.names import drive_partition_key, image_filename
from roadreel.operators.alignment import LABELS
from roadreel.operators.catalog import catalog_from_scans
from roadreel.operators.interpolation import interpolate_frames
from roadreel.operators.sensors import IDENTITY, filter_topics
from roadreel.plans.ingest import MessageStore
from roadreel.plans.inputs import Recordings
from roadreel.runtime import broadcast_if_small, checkpoint, scratch, stage
from roadreel.sources.ledger import GroupedTable, KeyedTable, Ledger
from roadreel.storage import Folder
from roadreel.topics import get_topics

# Above this many drives, a load scans the whole store instead of pruning partitions by drive.
_MAX_NAMED_DRIVES = 5000

_CATALOG = KeyedTable(
    name="catalog",
    schema=f"{schemas.CATALOG}, version INT",
    key=("dataset", "bag_path"),
)
_DRIVES = KeyedTable(name="drives", schema="dataset STRING", key=("dataset",))
_FRAMES = GroupedTable(
    name="interpolated",
    schema=f"""bag_path STRING, seq BIGINT, dataset STRING, stamp_ns BIGINT, frame_id STRING,
               filename STRING, {schemas.LABELS}, last_load STRING, drive STRING""",
    partition_by=("drive",),
    index=_DRIVES,
)


class IncrementalDump:
    """Interpolated steering and position for every frame in the files loaded so far."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = Ledger(spark, Folder.at(spark, folder))

    def frames(self) -> DataFrame:
        """Return the current table. ``last_load`` identifies the load that wrote each row."""
        return self.ledger.read(_FRAMES).drop("drive")

    def load(self, load_name: str, new_files: DataFrame, messages: DataFrame) -> None:
        """Upsert ``new_files`` into the catalog by path and recompute the affected drives.

        Does nothing if ``load_name`` is already committed. ``messages`` must cover all current
        files of the affected drives; messages from other files are ignored.
        """
        if load_name in self.ledger.labels():
            return
        drives = new_files.select("dataset").distinct()
        if "version" not in new_files.columns:
            new_files = new_files.withColumn("version", lit(0))
        known_files = self.ledger.read(_CATALOG, only=drives).join(
            new_files, "bag_path", "anti"
        )
        catalog = known_files.union(new_files.select(known_files.columns))
        combined_messages = Recordings.from_tables(catalog, messages).messages
        frames = interpolate_frames(combined_messages, is_stored=True).withColumns(
            {
                "filename": image_filename("jpg"),
                "last_load": lit(load_name),
                "drive": drive_partition_key(),
            }
        )
        self.ledger.commit(
            load_name, {_CATALOG: new_files, _DRIVES: drives, _FRAMES: frames}
        )

    def refresh(self, store: MessageStore) -> None:
        """Load a message store's new or changed files, reading only their drives' partitions."""
        known_files = self.ledger.read(_CATALOG)
        new_files = checkpoint(
            store.catalog().join(known_files, ["bag_path", "version"], "left_anti")
        )
        drives = (
            new_files.select(drive_partition_key())
            .distinct()
            .take(_MAX_NAMED_DRIVES + 1)
        )
        messages = store.messages()
        if len(drives) <= _MAX_NAMED_DRIVES:
            messages = messages.where(col("drive").isin([drive for (drive,) in drives]))
        if drives:
            self.load(f"refresh {len(self.ledger.labels()) + 1}", new_files, messages)

    def load_by_month(self, scans: DataFrame, messages: DataFrame) -> None:
        """Backfill with one load per UTC arrival month, skipping months already loaded.

        Messages are read once and staged, partitioned by the set of months in which their drive
        received files. Each load then reads only the drives it affects.
        """
        arrival_month = substring_index(utc_day("scanned_at"), "-", 2)
        catalog = catalog_from_scans(scans).withColumn("month", arrival_month)
        drives = checkpoint(
            catalog.groupBy("dataset")
            .agg(sort_array(collect_set("month")).alias("months"))
            .withColumn("lot", xxhash64("months"))
        )
        partitions_by_month = drives.select(
            explode("months").alias("month"), "lot"
        ).groupBy("month")
        files = checkpoint(
            catalog.join(drives, "dataset").select("bag_path", "lot").distinct()
        )
        selected_messages = filter_topics(messages, get_topics("camera", *LABELS))
        selected_messages = selected_messages.select(*IDENTITY, "frame_id", *LABELS)
        with scratch(scans.sparkSession) as scratch_folder:
            staged = stage(
                selected_messages.join(broadcast_if_small(files), "bag_path"),
                scratch_folder,
                by=["lot"],
            )
            for month, partition_keys in sorted(
                partitions_by_month.agg(collect_set("lot")).collect()
            ):
                new_files = catalog.where(col("month") == month)
                self.load(
                    month, new_files, staged.where(col("lot").isin(partition_keys))
                )
