"""Decode Example messages into Arrow columns with the protobuf runtime."""

from collections.abc import Iterator
from functools import cache

import pyarrow as pa

from embedmill.arrays import unpack_lists

# Each message's fields as (name, type, is_repeated), numbered from 1. The feature map is
# declared as repeated entries, matching its wire format.
_MESSAGES = {
    "BytesList": [("value", "bytes", True)],
    "FloatList": [("value", "float", True)],
    "Int64List": [("value", "int64", True)],
    "Feature": [
        ("bytes", "BytesList", False),
        ("float", "FloatList", False),
        ("int64", "Int64List", False),
    ],
    "Entry": [("key", "string", False), ("value", "Feature", False)],
    "Features": [("feature", "Entry", True)],
    "Example": [("features", "Features", False)],
}
_FEATURE_SHAPE_TYPE = pa.struct(
    {"feature_name": pa.string(), "kind": pa.string(), "n_values": pa.int32()}
)


def parse(payloads: pa.Array, schema: dict[str, str]) -> pa.StructArray:
    """Parse the features in `schema` (feature name to Spark type name). Malformed payloads become null."""
    readers = [
        (name, _READERS[spark_type][0], []) for name, spark_type in schema.items()
    ]
    malformed_mask = []
    for features in _parse_feature_maps(payloads):
        malformed_mask.append(features is None)
        for name, read_value, values in readers:
            values.append(
                read_value(features[name]) if features and name in features else None
            )
    columns = [_READERS[schema[name]][1](values) for name, _, values in readers]
    return pa.StructArray.from_arrays(
        columns, list(schema), mask=pa.array(malformed_mask, pa.bool_())
    )


def describe(payloads: pa.Array) -> pa.ListArray:
    """Return the name, kind and value count of each payload's features. Malformed payloads become null."""

    def describe_feature(name: str, feature) -> tuple[str, str, int]:
        kind = feature.WhichOneof("kind")
        return (
            (name, kind, len(getattr(feature, kind).value))
            if kind
            else (name, "none", 0)
        )

    descriptions = [
        (
            None
            if features is None
            else [describe_feature(*entry) for entry in features.items()]
        )
        for features in _parse_feature_maps(payloads)
    ]
    return pa.array(descriptions, pa.list_(_FEATURE_SHAPE_TYPE))


def _first_bytes(feature) -> bytes | None:
    values = feature.bytes.value
    return values[0] if values else None


def _first_text(feature) -> str | None:
    try:
        return None if (value := _first_bytes(feature)) is None else value.decode()
    except UnicodeDecodeError:
        return None


def _float_bytes(feature) -> bytes | None:
    """Slice the packed values from the end of the serialized FloatList, avoiding a Python object per float."""
    if not feature.HasField("float"):
        return None
    float_list = feature.float
    float_list.DiscardUnknownFields()
    return float_list.SerializeToString()[-4 * len(float_list.value) :]


# Maps each Spark type to a (feature value extractor, Arrow column builder) pair.
_READERS = {
    "string": (_first_text, lambda values: pa.array(values, pa.string())),
    "binary": (_first_bytes, lambda values: pa.array(values, pa.binary())),
    "array<float>": (
        _float_bytes,
        lambda values: unpack_lists(pa.array(values, pa.large_binary()), "<f4"),
    ),
}
READABLE_TYPES = tuple(_READERS)


def _parse_feature_maps(payloads: pa.Array) -> Iterator[dict | None]:
    example_class, decode_error = _protobuf_classes()
    for payload in payloads.to_numpy(zero_copy_only=False):
        try:
            entries = (
                None
                if payload is None
                else example_class.FromString(payload).features.feature
            )
        except decode_error:
            entries = None
        yield (
            None
            if entries is None
            else {entry.key: entry.value for entry in entries[:]}
        )


@cache
def _protobuf_classes() -> tuple[type, type]:
    """Build the Example message class and return it with protobuf's `DecodeError`."""
    try:
        from google.protobuf import descriptor_pb2, message, message_factory
    except ImportError as error:
        raise ImportError(
            "Reading Examples needs protobuf on every executor."
        ) from error
    field_class = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="example.proto", syntax="proto3"
    )
    for message_name, fields in _MESSAGES.items():
        message_proto = file_proto.message_type.add(name=message_name)
        for number, (name, field_type, is_repeated) in enumerate(fields, 1):
            label = (
                field_class.LABEL_REPEATED
                if is_repeated
                else field_class.LABEL_OPTIONAL
            )
            field = message_proto.field.add(name=name, number=number, label=label)
            if field_type in _MESSAGES:
                field.type, field.type_name = field_class.TYPE_MESSAGE, f".{field_type}"
            else:
                field.type = field_class.Type.Value(f"TYPE_{field_type.upper()}")
        if message_name == "Feature":
            message_proto.oneof_decl.add(name="kind")
            for field in message_proto.field:
                field.oneof_index = 0
    return message_factory.GetMessages([file_proto])["Example"], message.DecodeError
