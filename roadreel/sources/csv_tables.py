"""Read and write CSV tables stored in each drive's directory.

Each table is a directory of time-ordered part files, e.g. ``<dataset>/steering/part-00000.csv``.
Each part has its own header, so long drives can be written and read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, to_csv

from roadreel.functions.names import base_name, parent_folder
from roadreel.operators.timeline import Timeline, count_before
from roadreel.runtime import stage
from roadreel.schemas import TIE_BREAK_COLUMNS
from roadreel.sources.files import repartition_files, write_concatenated_files
from roadreel.storage import Folder
from roadreel.workers import arrow_schema, map_batches

ROWS_PER_FILE = 1_000_000

CSV_FILES_SCHEMA = (
    "dataset STRING, table STRING, file_path STRING, rows BIGINT, size_bytes BIGINT"
)

_LINE_ORDER = ("stamp_ns", *TIE_BREAK_COLUMNS)
_PART_PATH = "concat(dataset, '/', table, '/part-', lpad(part, 5, '0'), '.csv')"

# Follow RFC 4180: escape quotes by doubling them and preserve surrounding whitespace.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvTable(NamedTuple):
    name: str
    schema: str

    @property
    def columns(self) -> dict[str, str]:
        """Mapping of column names to SQL types, in file order."""
        return dict(column.split() for column in self.schema.split(","))


def csv_line(expressions: Iterable[str]) -> Column:
    """Format the values of SQL expressions as a single CSV line."""
    return to_csv(expr(f"struct({', '.join(expressions)})"), _DIALECT)


def write_csv_tables(
    lines: DataFrame,
    tables: Sequence[CsvTable],
    datasets: DataFrame,
    folder: Folder,
    max_table_rows: int,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Lazily write each message's ``line`` to its ``table`` in time order.

    Every table is written for every dataset, as a header-only file if it has no rows. No drive's
    table may exceed ``max_table_rows``. Returns one row per file; the write runs when the result
    is evaluated.
    """
    lines = lines.select("dataset", "table", *_LINE_ORDER, "line")
    header_cases = " ".join(
        f"WHEN '{table.name}' THEN '{','.join(table.columns)}'" for table in tables
    )
    header_expr = f"CASE table {header_cases} END"
    if max_table_rows <= rows_per_file:
        lines = lines.withColumn("part", lit(0))
    else:
        starts_new_part = f"position > 0 AND position % {rows_per_file} = 0"
        lines = (
            Timeline.of(stage(lines), ["dataset", "table"], _LINE_ORDER)
            .scan(position=count_before())
            .derive(
                part=f"position div {rows_per_file}",
                line=rf"IF({starts_new_part}, concat({header_expr}, '\n', line), line)",
            )
            .table()
        )

    headers = _first_parts(tables, datasets).withColumn("line", expr(header_expr))

    # Header rows have a null timestamp, so they sort first.
    chunks = (
        lines.unionByName(headers, allowMissingColumns=True)
        .withColumn("file_path", expr(_PART_PATH))
        .repartition("file_path")
        .sortWithinPartitions("file_path", *_LINE_ORDER)
        .selectExpr("file_path", r"binary(concat(line, '\n')) AS content")
    )
    written_files = write_concatenated_files(chunks, folder).withColumn(
        "folder", parent_folder("file_path")
    )
    return written_files.select(
        parent_folder("folder").alias("dataset"),
        base_name("folder").alias("table"),
        "file_path",
        expr("pieces - 1 AS rows"),
        "size_bytes",
    )


def planned_csv_files(
    lines: DataFrame, tables: Sequence[CsvTable], datasets: DataFrame
) -> DataFrame:
    """Return each ``file_path`` that ``write_csv_tables`` would write."""
    part_expr = f"explode(sequence(0, (count - 1) div {ROWS_PER_FILE})) AS part"
    non_empty_parts = (
        lines.groupBy("dataset", "table")
        .count()
        .selectExpr("dataset", "table", part_expr)
    )
    return non_empty_parts.union(_first_parts(tables, datasets)).selectExpr(
        f"{_PART_PATH} AS file_path"
    )


def _first_parts(tables: Sequence[CsvTable], datasets: DataFrame) -> DataFrame:
    table_names = explode(lit([table.name for table in tables])).alias("table")
    return datasets.select("dataset", table_names, lit(0).alias("part"))


def read_csv_tables(
    files: DataFrame, tables: Sequence[CsvTable], folder: Folder
) -> DataFrame:
    """Read the files listed in the output of ``write_csv_tables``.

    Returns ``dataset``, ``table`` and the columns of all the given tables. Empty fields are read
    as null in numeric columns and as empty strings in string columns.
    """
    column_types = {
        name: sql_type for table in tables for name, sql_type in table.columns.items()
    }
    value_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in column_types.items()
    )
    value_schema = arrow_schema(value_ddl)

    def read_partition(batches):
        options = {
            "read_options": csv.ReadOptions(use_threads=False),
            "parse_options": csv.ParseOptions(newlines_in_values=True),
            "convert_options": csv.ConvertOptions(
                column_types=value_schema,
                null_values=[""],
                include_columns=value_schema.names,
                include_missing_columns=True,
            ),
        }
        for file in (file for batch in batches for file in batch.to_pylist()):
            with folder.open(file.pop("file_path")) as source:
                for csv_batch in csv.open_csv(source, **options):
                    metadata_columns = [
                        pa.repeat(value, len(csv_batch)) for value in file.values()
                    ]
                    yield pa.record_batch(
                        metadata_columns + csv_batch.columns,
                        [*file, *value_schema.names],
                    )

    selected_files = files.where(
        col("table").isin([table.name for table in tables])
    ).where("rows > 0")
    selected_files = repartition_files(
        selected_files.select("dataset", "table", "file_path")
    )
    return map_batches(
        selected_files, read_partition, f"dataset STRING, table STRING, {value_ddl}"
    )
