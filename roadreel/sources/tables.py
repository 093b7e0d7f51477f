"""Read a corpus stored as Parquet tables at ``<folder>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roadreel import schemas

_SCHEMAS = {
    "messages": schemas.MESSAGES,
    "bag_infos": schemas.SCANS,
    "bag_rescans": schemas.RESCANS,
    "bag_files": schemas.BAG_FILES,
    "record_shards": schemas.RECORD_SHARDS,
}

TABLE_NAMES = tuple(_SCHEMAS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
