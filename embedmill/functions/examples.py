"""Serialize columns as training Examples."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import StructType

from embedmill.formats import example_writer
from embedmill.tasks import arrow_column

_WRITABLE_TYPES = (
    "string",
    "binary",
    "float",
    "double",
    "array<float>",
    "array<double>",
)


def check_feature_types(features: StructType, exempt: Collection[str] = ()) -> None:
    """Reject columns that cannot be written as bytes or float features, before any job runs."""
    if not features.names or len(set(features.names)) < len(features.names):
        raise ValueError(
            f"An Example needs features with distinct names, not {features.names}."
        )
    for field in features:
        data_type = field.dataType.simpleString()
        if data_type not in _WRITABLE_TYPES and field.name not in exempt:
            raise TypeError(
                f"Feature '{field.name}' is {data_type}; supported are {_WRITABLE_TYPES}."
            )


def serialized_example(features: dict[str, Column]) -> Column:
    """Serialize the features deterministically as one Example per row.

    String and binary columns become bytes features; floats and float arrays become float32 features.
    A feature is omitted if its value is null or is a vector containing a null.
    """
    names = list(features)

    def serialize_examples(*columns: pa.Array) -> pa.Array:
        return example_writer.serialize(dict(zip(names, columns)))

    return arrow_column(serialize_examples, "binary", *features.values())
