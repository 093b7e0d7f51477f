"""Queries that return a flat DataFrame per sensor, with the same rows a dump writes as CSV."""

from pyspark.sql import DataFrame, SparkSession

from roadreel.operators.sensors import sensor_table
from roadreel.queries import corpus
from roadreel.queries import sql_parts as sql
from roadreel.queries.corpus import ROW_COLUMNS
from roadreel.topics import SENSOR_FIELDS

_SAMPLES_SQL = f"""
WITH RECURSIVE {sql.FILES}, {sql.COMBINED}, {sql.sensors("combined")}
SELECT {sql.ROW}"""


def steering_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return wheel angle, torque and speed for each steering report in the admitted files."""
    return _table(spark, folder, "steering")


STEERING_TABLE_SQL = f"{_SAMPLES_SQL}, angle, torque, speed FROM steering_samples f"


def gps_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return status and position for each GPS sample, using one GPS topic per admitted file."""
    return _table(spark, folder, "gps")


GPS_TABLE_SQL = f"{_SAMPLES_SQL}, status, service, lat, long, alt FROM gps_samples f"


def imu_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return acceleration (x forward, y left, z up) for each IMU sample in the admitted files."""
    return _table(spark, folder, "imu")


IMU_TABLE_SQL = f"{_SAMPLES_SQL}, ax, ay, az FROM imu_samples f"


def gear_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the engaged and commanded gear for each gear report in the admitted files."""
    return _table(spark, folder, "gear")


GEAR_TABLE_SQL = f"{_SAMPLES_SQL}, gear_state, gear_cmd FROM gear_samples f"


def throttle_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pedal position for each throttle report in the admitted files."""
    return _table(spark, folder, "throttle")


THROTTLE_TABLE_SQL = f"{_SAMPLES_SQL}, throttle_input FROM throttle_samples f"


def brake_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pedal position for each brake report in the admitted files."""
    return _table(spark, folder, "brake")


BRAKE_TABLE_SQL = f"{_SAMPLES_SQL}, brake_input FROM brake_samples f"


def _table(spark: SparkSession, folder: str, sensor_kind: str) -> DataFrame:
    samples = sensor_table(corpus.recordings(spark, folder).messages, sensor_kind)
    return samples.select(*ROW_COLUMNS, *SENSOR_FIELDS[sensor_kind])
