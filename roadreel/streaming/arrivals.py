"""File sources for streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from roadreel.storage import Folder

# By default Spark ignores files a week older than the newest, but uploads can be months late.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Inbox:
    """A landing folder for Parquet files that share a schema."""

    spark: SparkSession
    path: str
    schema: str
    bytes_per_increment: int = 8 << 30

    def stream(self) -> DataFrame:
        """Stream incoming files, oldest first, in micro-batches of bounded size."""
        return self._stream(maxBytesPerTrigger=self.bytes_per_increment)

    def deliveries(self) -> DataFrame:
        """Stream all new files in a single micro-batch per trigger, for order-sensitive jobs."""
        return self._stream()

    def read(self, files: Iterable[str]) -> DataFrame:
        """Read the given files, identified by their ``_metadata.file_path`` in the stream."""
        paths = [Folder(unquote(file)).literal_uri for file in files]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _stream(self, **limits) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).options(
            **_FILE_SOURCE_OPTIONS, **limits
        )
        return reader.parquet(Folder.at(self.spark, self.path).literal_uri)
