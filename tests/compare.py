"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from roadreel.sources.tables import TABLE_NAMES


def collect_rows(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def read_files_recursively(root: Path, without: str = "_reports") -> dict[str, bytes]:
    files = (
        path for path in root.rglob("*") if path.is_file() and without not in path.parts
    )
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in files}


def physical_plan(result: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        result.explain(mode)
    return output.getvalue()


def sql_rows(statement: str, corpus_dir: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the Parquet tables in a corpus directory."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that rows match in any order, comparing only the columns in `expected`."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    for got, wanted in zip(_sort_rows(actual, columns), _sort_rows(expected, columns)):
        assert _values_match(
            got, wanted
        ), f"{dict(zip(columns, got))} != {dict(zip(columns, wanted))}"


def _sort_rows(rows: list[dict], columns: list[str]) -> list[list]:
    values = [[_normalize_value(row[column]) for column in columns] for row in rows]
    return sorted(
        values,
        key=lambda row: (_sort_key(row, floats=False), _sort_key(row, floats=True)),
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return [_normalize_value(item) for _, item in sorted(value.items())]
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value, floats: bool) -> str:
    if isinstance(value, list):
        return ",".join(_sort_key(item, floats) for item in value)
    if isinstance(value, float):
        return f"{value + 0.0:.7g}" if floats else ""
    return repr(value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
