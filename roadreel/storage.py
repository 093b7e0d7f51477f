"""File-level I/O on shared storage, for formats that Spark has no reader or writer for."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cache, cached_property, partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(r"([a-zA-Z][\w+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_WILDCARD = re.compile(r"[\\*?\[\]{}]")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_WRITE_BUFFER_BYTES = 64 << 10
_REMOTE_THREADS = 16

# On these filesystems, uploads are atomic and a rename requires a copy.
_OBJECT_STORES = ("s3", "gcs")


@cache
def _filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    if scheme == "file":
        return fs.LocalFileSystem(), ""
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path. As in Spark, the path is not percent-decoded."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    filesystem, base = _filesystem(scheme, authority)
    return filesystem, base.rstrip("/") + path


@dataclass(frozen=True)
class Folder:
    """A folder accessible to every executor. Paths passed to its methods are relative to it."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | os.PathLike) -> Folder:
        """Resolve ``path`` to a folder the same way Spark's readers and writers do."""
        path = os.fspath(path)
        if not _URI.fullmatch(path):
            default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
                "fs.defaultFS"
            )
            if default_fs.startswith("file:"):
                path = f"file:{os.path.abspath(path)}"
            elif path.startswith("/"):
                path = default_fs.rstrip("/") + path
            else:
                raise ValueError(f"give an absolute path or a URI instead of {path!r}")
        return cls(path.rstrip("/"))

    @property
    def path(self) -> str:
        """The URI without its scheme and host."""
        return _URI.fullmatch(self.uri).group(3) or ""

    @property
    def literal_uri(self) -> str:
        """The URI with glob characters escaped, so that Spark's readers treat it literally."""
        return _WILDCARD.sub(r"\\\g<0>", self.uri)

    @property
    def threads(self) -> int:
        """The number of small files a task should process concurrently to hide storage latency."""
        return 1 if self.uri.startswith("file:") else _REMOTE_THREADS

    def require_apart_from(self, source: Folder) -> None:
        """Raise ``ValueError`` if this output folder overlaps the input folder ``source``."""
        out_uri, in_uri = (
            f"{folder.uri}/".replace(":///", ":/", 1) for folder in (self, source)
        )
        if out_uri.startswith(in_uri) or in_uri.startswith(out_uri):
            raise ValueError(
                f"the output {self.uri} and the input {source.uri} must not overlap"
            )

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}")

    def __reduce__(self):
        # Pickle only the URI, so that each task opens its own storage connection.
        return Folder, (self.uri,)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return resolve_uri(self.uri)

    def _resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        parts = [part for part in path.split("/") if part not in ("", ".")]
        if ".." in parts:
            raise ValueError(f"{path!r} leads out of {self.uri}")
        filesystem, root = self._location
        return filesystem, "/".join([root, *parts])

    def info(self, path: str = "") -> fs.FileInfo:
        filesystem, target = self._resolve(path)
        return filesystem.get_file_info(target)

    def exists(self, path: str = "") -> bool:
        return self.info(path).type != fs.FileType.NotFound

    def entries(
        self, path: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """List files and folders under ``path``, including hidden ones, with relative paths."""
        filesystem, target = self._resolve(path)
        root_length = len(self._location[1]) + 1
        selector = fs.FileSelector(target, allow_not_found=True, recursive=recursive)
        return (
            (info.path[root_length:], info)
            for info in filesystem.get_file_info(selector)
        )

    def open(self, path: str) -> pa.NativeFile:
        filesystem, target = self._resolve(path)
        return filesystem.open_input_file(target)

    def read(self, path: str) -> bytes:
        with self.open(path) as source:
            return source.read()

    def write(self, path: str, content: bytes) -> None:
        """Write a file atomically."""
        filesystem, target = self._resolve(path)
        if filesystem.type_name in _OBJECT_STORES:
            writer = filesystem.open_output_stream(target, compression=None)
        else:
            writer = self.publishing(path)
        with writer as sink:
            sink.write(content)

    @contextmanager
    def publishing(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it to ``path`` on success.

        This prevents a failed or retried task from exposing a partial file to readers.
        """
        filesystem, target = self._resolve(path)
        parent = posixpath.dirname(target)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
        open_sink = partial(
            filesystem.open_output_stream, temp_path, None, _WRITE_BUFFER_BYTES
        )
        try:
            sink = open_sink()
        except FileNotFoundError:
            filesystem.create_dir(parent)
            sink = open_sink()
        try:
            with sink:
                yield sink
            filesystem.move(temp_path, target)
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise
