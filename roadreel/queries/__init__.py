"""Predefined queries over a corpus stored as Parquet tables in one folder.

Each query takes a SparkSession and the folder path and returns a DataFrame. Queries expressible in
plain SQL have an equivalent ``..._SQL`` constant in DuckDB's dialect, which the tests compare against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "catalog",
    "sensors",
    "alignment",
    "gate",
    "images",
    "training",
    "records",
    "quality",
    "geography",
    "jobs",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module_name in _QUERY_MODULES
        for name, function in vars(
            importlib.import_module(f"{__name__}.{module_name}")
        ).items()
        if inspect.isfunction(function)
        and function.__module__ == f"{__name__}.{module_name}"
        and not name.startswith("_")
    }
