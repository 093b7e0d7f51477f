"""A persistent file catalog, updated incrementally to avoid redundant scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadreel import schemas
from roadreel.sources.ledger import KeyedTable, Ledger
from roadreel.storage import Folder

# Removed files are kept as tombstones, so that a late-arriving older scan cannot restore them.
_SCANS = KeyedTable(name="scans", schema=schemas.RESCANS, key=("bag_path",))

# An initial scan has a null scan_id, which sorts before any other ID.
_RECENCY = "struct(scanned_at, scan_id)"


class CatalogStore:
    """Stores the latest scan of each bag file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = Ledger(spark, Folder.at(spark, folder))

    def scans(self) -> DataFrame:
        """Return the latest scan of each file, excluding removed files."""
        return self.ledger.read(_SCANS).where("NOT removed").drop("removed")

    def merge(self, scans: DataFrame) -> None:
        """Upsert or soft-delete by path when the incoming scan is newer than the stored one.

        The merge is idempotent, and batches can arrive out of order. Rows without ``scan_id`` and
        ``removed`` columns are treated as initial scans.
        """
        if "scan_id" not in scans.columns:
            scans = scans.selectExpr("bigint(NULL) AS scan_id", "false AS removed", "*")
        latest_scan = expr(
            f"max_by(struct({', '.join(scans.columns)}), {_RECENCY}) AS scan"
        )
        incoming = scans.groupBy("bag_path").agg(latest_scan).select("scan.*")
        stored = self.ledger.read(_SCANS, only=scans.select("bag_path")).selectExpr(
            "bag_path AS stored_path", f"{_RECENCY} AS stored_recency"
        )
        is_stale = expr(f"bag_path = stored_path AND {_RECENCY} <= stored_recency")
        self.ledger.commit(
            "merge", {_SCANS: incoming.join(stored, is_stale, "left_anti")}
        )
