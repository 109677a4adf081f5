"""Small helpers for Arrow and NumPy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def batch_slices(count: int, size: int) -> Iterator[slice]:
    """Consecutive slices of at most `size` that cover `count` rows."""
    return (slice(start, start + size) for start in range(0, count, size))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts in `lists.flatten()`, and where the last ends. Null lists are empty."""
    offsets = np.zeros(len(lists) + 1, np.int32)
    np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), out=offsets[1:])
    return offsets


def group_like(items: pa.Array, like: pa.ListArray) -> pa.ListArray:
    """Group `items` into lists as long as those of `like`."""
    return pa.ListArray.from_arrays(list_offsets(like), items)


def pack_lists(
    items: np.ndarray, offsets: np.ndarray, valid: np.ndarray | None = None
) -> pa.Array:
    """The raw bytes of the stretches of `items` that `offsets` mark, null where not `valid`."""
    validity = (
        None if valid is None else pa.py_buffer(np.packbits(valid, bitorder="little"))
    )
    buffers = [
        validity,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(packed: pa.LargeBinaryArray, item_type: str) -> pa.ListArray:
    """Lists of numbers from their raw bytes in the NumPy `item_type`, without copying them."""
    _, bounds, content = packed.buffers()
    ends = np.frombuffer(bounds, np.int64, packed.offset + len(packed) + 1)[
        packed.offset :
    ]
    offsets = ends // np.dtype(item_type).itemsize
    items = np.frombuffer(content, item_type, offsets[-1])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), items, mask=packed.is_null()
    )


def first_occurrence_indices(lists: pa.ListArray) -> np.ndarray:
    """For each list of numbers, the index of the first list that equals it."""
    codes = (
        pack_lists(lists.flatten().to_numpy(), list_offsets(lists))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.unique(codes, return_index=True)[1][codes]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Non-null vectors of one width as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def from_matrix(
    matrix: np.ndarray, null_rows: np.ndarray | None = None
) -> pa.ListArray:
    """The rows of a matrix as vectors, null where `null_rows` is true."""
    count, width = matrix.shape
    offsets = pa.array(np.arange(count + 1) * width, pa.int32())
    mask = None if null_rows is None else pa.array(null_rows)
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=mask)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, in single precision. A row of zeros stays as it is."""
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))[:, None]
    return np.divide(
        matrix,
        np.where(lengths > 0, lengths, 1),
        out=np.empty(matrix.shape, np.float32),
    )
