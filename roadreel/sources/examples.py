"""Encode and parse protobuf training examples: named lists of bytes, floats or integers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, substr, when

from roadreel.functions import jvm
from roadreel.sources.records import read_records
from roadreel.workers import import_optional_dependency

_SQL_TYPES = {"bytes": "BINARY", "float": "FLOAT", "int64": "BIGINT"}

_DESCRIPTOR = """
    name: "example.proto" syntax: "proto3"
    message_type { name: "Bytes"
        field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
    message_type { name: "Floats"
        field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
    message_type { name: "Integers"
        field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
    message_type { name: "Feature" oneof_decl { name: "kind" }
        field { name: "bytes" number: 1 type_name: "Bytes" oneof_index: 0 }
        field { name: "float" number: 2 type_name: "Floats" oneof_index: 0 }
        field { name: "int64" number: 3 type_name: "Integers" oneof_index: 0 } }
    message_type { name: "Entry"
        field { name: "name" number: 1 type: TYPE_STRING }
        field { name: "feature" number: 2 type_name: "Feature" } }
    message_type { name: "Features"
        field { name: "entries" number: 1 label: LABEL_REPEATED type_name: "Entry" } }
    message_type { name: "Example"
        field { name: "features" number: 1 type_name: "Features" } }
"""


class Feature(NamedTuple):
    """A fixed-length feature. Maps to a scalar column if ``count`` is 1, otherwise to an array."""

    name: str
    kind: str
    count: int = 1
    default: bytes | float | int | None = None
    """Fill value for each element when the feature is missing from an example."""

    @property
    def column(self) -> str:
        return self.name.removeprefix("image/").replace("/", "_")

    @property
    def sql_type(self) -> str:
        element_type = _SQL_TYPES[self.kind]
        return element_type if self.count == 1 else f"ARRAY<{element_type}>"


# Features of an exported example. Two-value features hold the samples before and after the frame.
LABEL_FEATURES = (
    Feature("image/timestamp", "int64"),
    Feature("image/frame_id", "bytes"),
    Feature("image/height", "int64"),
    Feature("image/width", "int64"),
    Feature("image/channels", "int64"),
    Feature("image/colorspace", "bytes"),
    Feature("image/format", "bytes"),
    Feature("image/dataset_id", "int64"),
    Feature("steer/timestamp", "int64", 2),
    Feature("steer/angle", "float", 2),
    Feature("steer/torque", "float", 2),
    Feature("steer/speed", "float", 2),
    Feature("gps/timestamp", "int64", 2),
    Feature("gps/lat", "float", 2),
    Feature("gps/long", "float", 2),
    Feature("gps/alt", "float", 2),
)
TRAINING_FEATURES = (*LABEL_FEATURES, Feature("image/encoded", "bytes"))
TEXT_COLUMNS = ("frame_id", "colorspace", "format")

# Features used to train steering angle models, with their defaults.
STEERING_FEATURES = (
    Feature("image/encoded", "bytes", default=b""),
    Feature("image/timestamp", "int64", default=-1),
    Feature("steer/angle", "float", 2, default=0.0),
    Feature("steer/timestamp", "int64", 2, default=-1),
)


def encode_examples(examples: DataFrame) -> DataFrame:
    """Replace the training feature columns with the serialized example in ``payload``."""
    jvm.register_functions(examples.sparkSession)
    feature_exprs = ", ".join(
        f"CAST({feature.column} AS {feature.sql_type}) AS `{feature.name}`"
        for feature in TRAINING_FEATURES
    )
    encoded = examples.selectExpr(
        "*", f"roadreel_encode_example(struct({feature_exprs})) AS payload"
    )
    return encoded.drop(*[feature.column for feature in TRAINING_FEATURES])


def parse_examples(
    shards: DataFrame, features: Sequence[Feature] = STEERING_FEATURES
) -> DataFrame:
    """Read shards with ``read_records`` and parse each requested feature into a column.

    On failure, ``error`` is ``malformed`` for an undecodable payload, or ``wrong_feature`` for an
    unexpected feature type or value count.
    """
    column_types = {feature.column: feature.sql_type for feature in features}
    slice_exprs = {}
    for feature in filter(_is_sliced_in_jvm, features):
        byte_span = col(feature.column)
        column_types[feature.column] = "ARRAY<INT>"
        default = when(expr("status = 'ok' AND error IS NULL"), lit(feature.default))
        slice_exprs[feature.column] = coalesce(
            substr("payload", byte_span[0] + 1, byte_span[1]), default
        )
    feature_ddl = ", ".join(
        f"{column} {sql_type}" for column, sql_type in column_types.items()
    )
    extract_features = partial(
        _extract, {feature.column: feature for feature in features}
    )
    parsed = read_records(shards, extract_features, f"error STRING, {feature_ddl}")
    return parsed.withColumns(slice_exprs).drop("byte_offset", "payload")


def describe_examples(shards: DataFrame) -> DataFrame:
    """Read shards with ``read_records`` and list the ``features`` of each well-formed example."""
    feature_ddl = (
        "features ARRAY<STRUCT<feature: STRING, kind: STRING, value_count: INT>>"
    )
    return read_records(shards, _describe, feature_ddl)


@cache
def _protobuf(module: str):
    return import_optional_dependency(f"google.protobuf.{module}", "protobuf")


@cache
def _example_class() -> type:
    descriptor = _protobuf("descriptor_pb2").FileDescriptorProto()
    pool = _protobuf("descriptor_pool").DescriptorPool()
    pool.Add(_protobuf("text_format").Parse(_DESCRIPTOR, descriptor))
    return _protobuf("message_factory").GetMessageClass(
        pool.FindMessageTypeByName("Example")
    )


def _stored_features(payload: bytes) -> dict | None:
    """Return features by name, keeping the last duplicate, or None if the payload is malformed."""
    try:
        example = _example_class().FromString(payload)
    except _protobuf("message").DecodeError:
        return None
    return {entry.name: entry.feature for entry in example.features.entries}


def _kind_and_values(feature_proto) -> tuple[str, Sequence]:
    kind = None if feature_proto is None else feature_proto.WhichOneof("kind")
    return (kind, getattr(feature_proto, kind).value) if kind else ("none", ())


def _extract(features: Mapping[str, Feature], payload: bytes) -> dict:
    feature_protos = _stored_features(payload)
    if feature_protos is None:
        return {"error": "malformed"}
    row = {}
    for column, feature in features.items():
        kind, values = _kind_and_values(feature_protos.get(feature.name))
        if kind != "none" and (kind != feature.kind or len(values) != feature.count):
            return {"error": "wrong_feature"}
        if _is_sliced_in_jvm(feature):
            row[column] = _locate_value(values[0], payload) if values else None
        else:
            values = values or [feature.default] * feature.count
            row[column] = values[0] if feature.count == 1 else values[:]
    return row


def _is_sliced_in_jvm(feature: Feature) -> bool:
    """Return whether the value is sliced from the payload in the JVM.

    The JVM already receives the payload to verify its checksum.
    """
    return feature.sql_type == "BINARY" and feature.column not in TEXT_COLUMNS


def _locate_value(value: bytes, payload: bytes) -> tuple[int, int]:
    prefix_offset = payload.find(value[:16])
    return (
        prefix_offset
        if payload.startswith(value, prefix_offset)
        else payload.find(value)
    ), len(value)


def _describe(payload: bytes) -> dict:
    feature_protos = _stored_features(payload)
    if feature_protos is None:
        return {}
    feature_values = {
        name: _kind_and_values(feature) for name, feature in feature_protos.items()
    }
    return {
        "features": [
            (name, kind, len(values)) for name, (kind, values) in feature_values.items()
        ]
    }
