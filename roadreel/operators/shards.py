"""Assign frames to shards and attach their encoded images."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, expr, format_string, lit

from roadreel.operators.images import transcode_images
from roadreel.operators.timeline import Timeline, count_before, group_count
from roadreel.runtime import broadcast_if_small, checkpoint, task_count
from roadreel.schemas import TIE_BREAK_COLUMNS

# Target records per shard: about 200 MB at 35 to 40 KB per image.
SHARD_SIZE = 6000

_FRAME_ORDER = ("dataset", "stamp_ns", *TIE_BREAK_COLUMNS)

# Routes are joined per chunk of this many messages, so a huge file does not skew the join.
_ROUTE_MESSAGES = 1 << 16

# Target shards sorted per task. The task count is capped to limit shuffle overhead.
_SHARDS_PER_TASK = 4
_MAX_TASKS = 1 << 15


def assign_shards(
    frames: DataFrame,
    shard_size: int = SHARD_SIZE,
    series: str | Column = "",
    order: Sequence[str] = _FRAME_ORDER,
    in_place: bool = False,
) -> DataFrame:
    """Assign each ``split``'s frames, in order, to shards whose sizes differ by at most one.

    Adds ``position``, ``record_index``, the record count ``shard_records`` and the file name
    ``shard``. Names have the form ``<split>-<series>NNNNN-of-MMMMM``, where ``MMMMM`` is the last
    shard index, not the shard count. If ``series`` is a column, each of its values is sharded
    separately. See ``Timeline`` for ``in_place``.
    """

    def shard_start_sql(shard_index: str) -> str:
        return f"(({shard_index}) * _frames + _shards - 1) div _shards"

    name_format = "%s-%s%05d-of-%05d"
    partition_cols = ["split"] if isinstance(series, str) else ["split", "_series"]
    return (
        Timeline.of(
            frames.withColumn("_series", lit(series)),
            partition_cols,
            order,
            in_place=in_place,
        )
        .scan(position=count_before(), _frames=group_count())
        .derive(
            _shards=f"greatest(_frames div {shard_size}, 1)",
            _frames="CAST(_frames AS DECIMAL(17))",
        )
        .derive(_number="CAST(position AS DECIMAL(17)) * _shards div _frames")
        .derive(
            shard=format_string(
                name_format, "split", "_series", "_number", expr("_shards - 1")
            ),
            record_index=f"position - {shard_start_sql('_number')}",
            shard_records=f"{shard_start_sql('_number + 1')} - {shard_start_sql('_number')}",
        )
        .table()
        .drop("_series", "_frames", "_shards", "_number")
    )


def route_images_to_shards(
    images: DataFrame, sharded_frames: DataFrame, image_format: str
) -> DataFrame:
    """Return the candidate ``encoded`` images for each ``shard``.

    ``images`` are frames with their ``camera`` payload and assigned ``split``. Joining them
    directly to ``sharded_frames`` would shuffle the image bytes twice: once for the join and once
    for sharding. They are instead joined to a routing table that maps file ranges to shards. It
    has roughly one row per file plus one per shard, and is broadcast if small enough.
    """
    chunk_id = expr(f"seq div {_ROUTE_MESSAGES}")
    join_keys = ["split", "bag_path", "run"]
    routes = checkpoint(
        sharded_frames.withColumn("run", chunk_id)
        .groupBy(*join_keys, "shard")
        .agg(
            F.min("stamp_ns").alias("first_ns"),
            F.max("stamp_ns").alias("last_ns"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    routed_images = (
        images.withColumn("run", chunk_id)
        .join(broadcast_if_small(routes), join_keys)
        .where(
            "stamp_ns BETWEEN first_ns AND last_ns AND seq BETWEEN first_seq AND last_seq"
        )
    )
    return transcode_images(routed_images, image_format).select(
        "shard", *_FRAME_ORDER, "encoded"
    )


def attach_shard_images(
    sharded_frames: DataFrame,
    routed_images: DataFrame,
    shard_count: int,
    order: Sequence[str] = _FRAME_ORDER,
) -> DataFrame:
    """Add each frame's ``encoded`` image, returning each shard's rows contiguous and sorted.

    This takes only one shuffle and one sort, because each image shares its frame's sort key.
    """
    num_partitions = max(
        min(shard_count, task_count(routed_images.sparkSession)),
        min(shard_count // _SHARDS_PER_TASK, _MAX_TASKS),
    )
    # Partition shards round-robin. They are few and large, so hash partitioning would cause skew.
    shard_index = expr(
        "int(substring_index(substring_index(shard, '-of-', 1), '-', -1))"
    )
    key_cols = ["turn", "shard", *order]
    frames = sharded_frames.withColumn("turn", shard_index).selectExpr(
        *key_cols, f"struct(* EXCEPT ({', '.join(key_cols)})) AS frame"
    )
    return (
        frames.unionByName(
            routed_images.withColumn("turn", shard_index), allowMissingColumns=True
        )
        .repartitionById(num_partitions, "turn")
        .groupBy(*key_cols)
        .agg(
            *[
                any_value(name, ignoreNulls=True).alias(name)
                for name in ("frame", "encoded")
            ]
        )
        .where("frame IS NOT NULL AND encoded IS NOT NULL")
        .sortWithinPartitions(*key_cols)
        .select("shard", *order, "frame.*", "encoded")
    )
