"""Time-aligned tables and training sets from vehicle sensor recordings, on Apache Spark."""

__version__ = "0.1.0"
