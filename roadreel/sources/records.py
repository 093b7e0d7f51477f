"""Read and write TFRecord shards.

Each record consists of the payload length, a length checksum, the payload and a payload checksum.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from roadreel.functions import jvm
from roadreel.functions.names import base_name
from roadreel.sources.files import (
    repartition_files,
    open_file,
    write_concatenated_files,
)
from roadreel.storage import Folder
from roadreel.workers import flat_map

SPLITS = ("train", "validation")

_RECORD_HEADER = struct.Struct("<QI")
_CHECKSUM_BYTES = 4
_READ_AHEAD_BYTES = 8 << 20

# Checksums are stored as masked CRC-32C: rotated right by 15 bits, plus a constant.
_CRC32C_POLYNOMIAL = 0x82F63B78
_CHECKSUM_DELTA = 0xA282EAD8

_FRAMING_SCHEMA = """shard_path STRING, record_index BIGINT, split STRING, status STRING,
              byte_offset BIGINT, checksum BIGINT"""


def filter_shards(files: DataFrame, splits: Iterable[str] = SPLITS) -> DataFrame:
    """Keep files named ``<split>-...`` and add a ``split`` column."""
    file_name = base_name("file_path")
    split_column = coalesce(
        *[when(file_name.startswith(f"{split}-"), split) for split in splits]
    )
    return files.withColumn("split", split_column).where("split IS NOT NULL")


def read_records(
    shards: DataFrame,
    parse: Callable[[bytes], dict] = lambda payload: {},
    parsed_schema: str = "",
) -> DataFrame:
    """Return one row per record, including partial records, in the files from ``filter_shards``.

    ``status`` is ``ok``, ``bad_data``, ``bad_length`` or ``cut`` (truncated). The last two stop the
    shard's scan because the next record cannot be located. ``parse`` runs on each payload as it is
    read to produce the columns in ``parsed_schema``. Those columns and ``payload`` are null unless
    the status is ``ok``.
    """
    jvm.register_functions(shards.sparkSession)
    raw_records = flat_map(
        repartition_files(shards, read_whole=True),
        partial(_split_records, parse=parse),
        ", ".join(filter(None, [_FRAMING_SCHEMA, "payload BINARY", parsed_schema])),
        weigh=lambda record: len(record.get("payload", b"")),
    )
    status_expr = "coalesce(status, IF(checksum = roadreel_record_checksum(payload), 'ok', 'bad_data'))"
    data_columns = raw_records.columns[raw_records.columns.index("payload") :]
    return (
        raw_records.withColumn("status", expr(status_expr))
        .withColumns(
            {name: expr(f"IF(status = 'ok', {name}, NULL)") for name in data_columns}
        )
        .drop("checksum")
    )


def _split_records(file: dict, parse: Callable[[bytes], dict]) -> Iterator[dict]:
    with open_file(file) as source:
        file_size = source.size()
        stream = io.BufferedReader(source, min(_READ_AHEAD_BYTES, file_size + 1))
        shard_metadata = {"shard_path": file["file_path"], "split": file["split"]}
        index = offset = 0
        while offset < file_size:
            record = shard_metadata | {"record_index": index, "byte_offset": offset}
            if offset + _RECORD_HEADER.size > file_size:
                yield record | {"status": "cut"}
                return
            length, length_checksum = _RECORD_HEADER.unpack(
                stream.read(_RECORD_HEADER.size)
            )
            if length_checksum != _length_checksum(length):
                yield record | {"status": "bad_length"}
                return
            index, offset = (
                index + 1,
                offset + _RECORD_HEADER.size + length + _CHECKSUM_BYTES,
            )
            if offset > file_size:
                yield record | {"status": "cut"}
                return
            payload = stream.read(length)
            checksum = int.from_bytes(stream.read(_CHECKSUM_BYTES), "little")
            yield record | {"payload": payload, "checksum": checksum} | parse(payload)


def write_records(records: DataFrame, folder: Folder) -> DataFrame:
    """Write each ``payload`` to its ``shard`` when the result is evaluated.

    Each shard's rows must be contiguous and ordered. A shard is published only if its record count
    matches ``shard_records``. Returns one row per shard.
    """
    jvm.register_functions(records.sparkSession)
    framed_records = records.selectExpr(
        "shard AS file_path",
        "shard_records AS pieces",
        "roadreel_frame_record(payload) AS content",
    )
    written_files = write_concatenated_files(framed_records, folder)
    return written_files.selectExpr(
        "file_path AS shard", "pieces AS records", "size_bytes"
    )


@lru_cache(maxsize=1 << 16)
def _length_checksum(length: int) -> int:
    """Compute the masked CRC-32C of a record length.

    The length must be validated before the payload is read, so this cannot be deferred to the JVM.
    """
    crc = length ^ 0xFFFFFFFF
    for _ in range(64):
        crc = (crc >> 1) ^ (_CRC32C_POLYNOMIAL if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + _CHECKSUM_DELTA) & 0xFFFFFFFF
