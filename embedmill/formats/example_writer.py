"""Serialize Arrow columns to Example messages deterministically.

The protobuf runtime does not guarantee map entry order and copies floats one at a time. Here each
feature's prefix depends only on its content length, so a whole batch is serialized with a single
element-wise concatenation of columns.
"""

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embedmill.arrays import list_offsets, pack_lists

# Field numbers of the bytes list and the float list in a Feature message.
_BYTES_LIST = 1
_FLOAT_LIST = 2


def serialize(features: Mapping[str, pa.Array]) -> pa.Array:
    """Serialize each row as an Example, with features sorted by name. Null features are omitted."""
    parts = []
    for name in sorted(features):
        kind, content = _encode_feature_values(features[name])
        parts += [
            _build_length_prefixes(
                pc.binary_length(content), _feature_prefix, name, kind
            ),
            content,
        ]
    body_lengths = sum(pc.binary_length(part).fill_null(0).to_numpy() for part in parts)
    prefix = _build_length_prefixes(pa.array(body_lengths), _field_prefix, 1)
    return pc.binary_join_element_wise(prefix, *parts, b"", null_handling="replace")


def _pack_floats(vectors: pa.ListArray) -> pa.Array:
    """Pack each vector as little-endian float32 bytes, or null if it is null or contains a null."""
    flat_values = vectors.flatten()
    offsets = list_offsets(vectors)
    valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    if flat_values.null_count:
        null_indices = np.flatnonzero(
            flat_values.is_null().to_numpy(zero_copy_only=False)
        )
        valid_mask[np.searchsorted(offsets, null_indices, side="right") - 1] = False
    floats = flat_values.to_numpy(zero_copy_only=False).astype("<f4", copy=False)
    if (is_nan := np.isnan(floats)).any():
        floats = np.where(is_nan, np.float32("nan"), floats)
    return pack_lists(floats, offsets, valid_mask)


def _encode_feature_values(values: pa.Array) -> tuple[int, pa.Array]:
    if pa.types.is_floating(values.type):
        values = pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32), values
        )
    if pa.types.is_list(values.type):
        return _FLOAT_LIST, _pack_floats(values)
    return _BYTES_LIST, values.cast(pa.binary())


def _build_length_prefixes(lengths: pa.Array, prefix_fn, *args) -> pa.Array:
    encoded = lengths.dictionary_encode()
    prefixes = [
        prefix_fn(*args, length) for length in encoded.dictionary.to_numpy().tolist()
    ]
    return pa.array(prefixes, pa.binary()).take(encoded.indices)


@lru_cache(maxsize=1 << 14)
def _feature_prefix(name: str, kind: int, length: int) -> bytes:
    """Build the map entry bytes that precede a feature's content, from the innermost message outwards."""
    prefix = b"" if kind == _FLOAT_LIST and length == 0 else _field_prefix(1, length)
    prefix = _field_prefix(kind, len(prefix) + length) + prefix
    prefix = _field_prefix(2, len(prefix) + length) + prefix
    prefix = _field_prefix(1, len(name.encode())) + name.encode() + prefix
    return _field_prefix(1, len(prefix) + length) + prefix


@lru_cache(maxsize=1 << 14)
def _field_prefix(number: int, length: int) -> bytes:
    """Encode the tag and length (as a minimal varint) of a length-delimited field."""
    prefix = bytearray([number << 3 | 2])
    while length > 0x7F:
        prefix.append(length & 0x7F | 0x80)
        length >>= 7
    prefix.append(length)
    return bytes(prefix)
