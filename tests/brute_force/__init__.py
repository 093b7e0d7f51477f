"""Brute-force Python reference implementations of the jobs. They share no code with the library."""

from functools import cache

import pyarrow.parquet as pq


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_file_tree(folder: str, name: str) -> dict[str, bytes]:
    """Read a table of files into a mapping of path to content."""
    return {path: content for path, _, content in map(dict.values, table(folder, name))}
