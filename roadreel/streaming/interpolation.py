"""Maintain a table of interpolated values, updating it as new or late samples arrive.

Frames and samples are stored together in event-time buckets. A new sample only affects frames up
to the nearest known value on either side. A micro-batch therefore rewrites just the buckets that
it falls into and their neighbours, regardless of the length of the drive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from roadreel import schemas
from roadreel.functions.clock import MINUTE
from roadreel.operators.alignment import LABELS, drive_events, event_timeline
from roadreel.operators.interpolation import LABEL_COLUMNS, with_interpolated_values
from roadreel.runtime import checkpoint
from roadreel.sources.ledger import GroupedTable, KeyedTable
from roadreel.streaming.jobs import CommittingJob

_BUCKET_KEY = ("dataset", "bucket")

# Events are hash-partitioned by drive, so that partition pruning skips most unaffected drives.
_HASH_PARTITION_EXPR = "int(pmod(xxhash64(dataset), 32))"

# ``known`` is a bitmask of the label columns that have a value in the bucket.
_BUCKETS = KeyedTable(
    name="buckets", schema="dataset STRING, bucket BIGINT, known INT", key=_BUCKET_KEY
)
_EVENTS = GroupedTable(
    name="events",
    schema=f"""dataset STRING, bucket BIGINT, stamp_ns BIGINT, topic STRING, bag_path STRING,
               seq BIGINT, is_sample BOOLEAN, steering {schemas.SAMPLES["steering"]},
               gps {schemas.SAMPLES["gps"]}, {schemas.LABELS}, lane INT""",
    partition_by=("lane",),
    index=_BUCKETS,
)


class InterpolateStream(CommittingJob):
    """Keeps each frame's interpolated steering and position up to date. Never drops late data.

    ``bucket_ns`` must not change between runs that use the same output folder.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_ns: int = 10 * MINUTE):
        super().__init__(spark, folder)
        self.bucket_ns = bucket_ns

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        bucket = expr(f"stamp_ns div {self.bucket_ns}")
        return self._run(
            drive_events(messages, LABELS).withColumn("bucket", bucket), trigger
        )

    def frames(self) -> DataFrame:
        frames = self.ledger.read(_EVENTS).where("NOT is_sample")
        return frames.select("bag_path", "seq", "dataset", "stamp_ns", *LABEL_COLUMNS)

    def _store(self, batch: DataFrame, label: str) -> None:
        updated_buckets = checkpoint(_summarize_buckets(batch))
        stored_buckets = self.ledger.read(
            _BUCKETS, only=updated_buckets.select("dataset")
        )
        nearby_buckets = checkpoint(
            _with_barrier_distances(stored_buckets, updated_buckets).where(
                "distance <= 1"
            )
        )

        (partition_ids,) = updated_buckets.selectExpr(
            f"collect_set({_HASH_PARTITION_EXPR})"
        ).first()
        stored_events = self.ledger.read(
            _EVENTS, only=nearby_buckets.select(*_BUCKET_KEY)
        )
        stored_events = stored_events.where(col("lane").isin(partition_ids))
        events = checkpoint(stored_events.select(batch.columns).union(batch))
        affected_buckets = nearby_buckets.where("distance = 0")
        recomputed = checkpoint(
            with_interpolated_values(event_timeline(events)).rows.join(
                affected_buckets, list(_BUCKET_KEY), "left_semi"
            )
        )
        partitioned = recomputed.withColumn("lane", expr(_HASH_PARTITION_EXPR)).hint(
            "rebalance", "lane"
        )
        self.ledger.commit(
            label, {_EVENTS: partitioned, _BUCKETS: _summarize_buckets(recomputed)}
        )


def _summarize_buckets(events: DataFrame) -> DataFrame:
    label_cols = [f"{kind}.{field}" for kind in LABELS for field in LABELS[kind]]
    bitmask_expr = " + ".join(
        f"IF(nanvl({column}, NULL) IS NULL, 0, {1 << bit})"
        for bit, column in enumerate(label_cols)
    )
    return events.groupBy(*_BUCKET_KEY).agg(expr(f"bit_or({bitmask_expr}) AS known"))


def _with_barrier_distances(
    stored_buckets: DataFrame, updated_buckets: DataFrame
) -> DataFrame:
    """Return each bucket with the number of barriers between it and the nearest updated bucket.

    A barrier is a bucket with no new events and a value for every label present in its drive, so
    no change propagates past it. Frames at distance 0 can change, and need the samples up to
    distance 1. The window functions run over one row per bucket, not one per message.
    """
    by_drive = "PARTITION BY dataset"
    forward = f"{by_drive} ORDER BY bucket"
    backward = f"{by_drive} ORDER BY bucket DESC"
    barriers_if_updated = "IF(touched, barriers, NULL)"
    return (
        stored_buckets.withColumn("touched", lit(False))
        .unionByName(updated_buckets.withColumn("touched", lit(True)))
        .repartition("dataset")
        .groupBy(*_BUCKET_KEY)
        .agg(expr("bit_or(known) AS known"), expr("bool_or(touched) AS touched"))
        .selectExpr(
            "*",
            f"int(NOT touched AND known = bit_or(known) OVER ({by_drive})) AS barrier",
        )
        .selectExpr("*", f"sum(barrier) OVER ({forward}) AS barriers")
        .selectExpr(
            *_BUCKET_KEY,
            f"""least(barriers - barrier - max({barriers_if_updated}) OVER ({forward}),
                      min({barriers_if_updated}) OVER ({backward}) - barriers) AS distance""",
        )
    )
