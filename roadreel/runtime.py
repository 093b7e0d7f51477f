"""Spark session setup, intermediate results on shared storage, and task sizing."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from roadreel.storage import Folder, resolve_uri

# Session config key for the maximum measured size, in bytes, of a broadcast table.
BROADCAST_BYTES_SETTING = "spark.roadreel.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 256 << 20

# A task that processes more than this is slow to retry after executor loss.
_MAX_TASK_BYTES = 1 << 30

# Limit the image data that a task buffers in memory. After a run of small samples, Parquet would
# otherwise buffer 10,000 rows before checking their size.
PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.max": "200",
}


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Build a session with the recommended settings. The library also works with any other."""
    builder = SparkSession.builder.appName("roadreel").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # The default batch sizes assume rows far smaller than an image.
            "spark.sql.parquet.columnarReaderBatchSize": "1024",
            "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
            # A single micro-batch generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # The JVM does not JIT-compile methods larger than this.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            **settings,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> Folder:
    """Return the ``spark.checkpoint.dir`` folder. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="roadreel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder.at(spark, path)


def new_scratch_uri(spark: SparkSession, prefix: str) -> str:
    """Return the URI of an unused folder on shared storage."""
    return _unique_subfolder(shared_folder(spark), prefix).uri


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder to ``stage`` tables in, and delete it on exit."""
    folder = _unique_subfolder(shared_folder(spark), "scratch")
    try:
        yield folder
    finally:
        _delete_scratch_folder(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, parent: Folder | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table on shared storage.

    Unlike a checkpoint, the table supports column pruning and partition pruning on the ``by``
    columns, and Spark knows its actual size when choosing a join strategy. It is deleted with its
    ``scratch`` folder, or at process exit if no folder is given.
    """
    spark = rows.sparkSession
    table_dir = _unique_subfolder(
        parent or _process_scratch_folder(shared_folder(spark)), "stage"
    )
    rows.write.options(**PARQUET_OPTIONS).partitionBy(*by).parquet(table_dir.uri)
    return spark.read.schema(rows.schema).parquet(table_dir.literal_uri)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).select().to(StructType.fromDDL(schema)).limit(0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized table of strings, numbers and numeric arrays; broadcast it if small.

    Intended for joins with images or long strings, where a shuffle is so expensive that a broadcast
    is worthwhile well above Spark's own threshold. Larger tables use a sort-merge join.
    """
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    row_size_expr = " + ".join(
        _value_size_expr(name, sql_type) for name, sql_type in df.dtypes
    )
    (size_bytes,) = df.selectExpr(f"nvl(sum({row_size_expr}), 0)").first()
    return broadcast(df) if size_bytes <= int(threshold) else df.hint("merge")


def task_count(spark: SparkSession, size_bytes: int = 0) -> int:
    """Return the number of tasks to use when Spark cannot estimate the cost per row.

    ``size_bytes`` is the total amount of data the tasks will process, if known.
    """
    num_tasks = max(
        spark.sparkContext.defaultParallelism, size_bytes // _MAX_TASK_BYTES
    )
    if _is_local(spark):
        return num_tasks
    # A cluster may scale up, so its current core count is not a reliable guide.
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_if_small(df: DataFrame, *by: Column) -> DataFrame:
    """Repartition a small scan across all cores before costly work. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *by)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def _value_size_expr(column: str, sql_type: str) -> str:
    if sql_type in ("string", "binary"):
        return f"16 + nvl(octet_length({column}), 0)"
    return (
        f"24 + 8 * nvl(array_size({column}), 0)"
        if sql_type.startswith("array")
        else "8"
    )


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def _unique_subfolder(parent: Folder, prefix: str) -> Folder:
    return parent / f"{prefix}-{uuid.uuid4().hex}"


@cache
def _process_scratch_folder(shared: Folder) -> Folder:
    folder = _unique_subfolder(shared, "scratch")
    atexit.register(_delete_scratch_folder, folder)
    return folder


def _delete_scratch_folder(own_scratch: Folder) -> None:
    filesystem, path = resolve_uri(own_scratch.uri)
    with suppress(FileNotFoundError):
        filesystem.delete_dir(path)
