"""Compress embeddings to one byte per subvector with product quantization (Jegou et al., 2011).

Integer arithmetic keeps codebooks and codes deterministic across partitionings and task retries.
Training uses all vectors, without sampling. Each iteration shuffles only per-task partial sums, never vectors,
and the result collected to the driver is about the size of the codebooks.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import (
    from_matrix,
    list_offsets,
    pack_lists,
    to_struct_array,
    to_matrix,
    unpack_lists,
)
from embedmill.cluster import checkpoint
from embedmill.functions.vectors import is_finite
from embedmill.llm.shuffles import lookup
from embedmill.llm.slicing import SlicedCodebook
from embedmill.tasks import Batches, arrow_column, map_batches, slice_batches

_STEP_ROWS = 4096
# The largest distance whose square fits in a long, minus a margin for rounding.
_MAX_DISTANCE = 3e9


@dataclass(frozen=True)
class ProductQuantizer:
    """Product quantization settings. Each component x is quantized to floor(`scale` * x).

    Vectors are split into `parts` contiguous subvectors of equal length. Each subspace has a codebook of
    `entries` centroids, trained for up to `rounds` k-means iterations.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if not (1 <= self.entries <= 256 and self.parts >= 1 and self.scale >= 1):
            raise ValueError(
                "A codebook must have 1 to 256 entries, and parts and scale must be positive."
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids in units of 1 / `scale`. `entries` has shape (subspaces, centroids, subvector dimension)."""

    entries: np.ndarray
    scale: int

    @property
    def parts(self) -> int:
        return len(self.entries)

    @property
    def width(self) -> int:
        return self.parts * self.entries.shape[2]

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each integer vector's nearest centroid index per subspace and its total squared distance."""
        matches = (
            book.nearest(part)
            for book, part in zip(self._sliced, np.split(points, self.parts, axis=1))
        )
        codes, distances = zip(*matches)
        return np.column_stack(codes), sum(distances)

    def encode(self, vectors: pa.ListArray) -> pa.StructArray:
        """Return the `code` and `error` of each vector. Both are null if the codebooks cannot encode it."""
        points = _quantize(vectors, self.scale, self.parts)
        is_valid = pc.binary_length(points).fill_null(-1).to_numpy() == 4 * self.width
        codes = np.zeros((len(is_valid), self.parts), np.uint8)
        errors = np.zeros(len(is_valid), np.int64)
        if is_valid.any():
            codes[is_valid], errors[is_valid] = self.assign(
                _unpack_points(points.filter(is_valid), self.width)
            )
        packed = pack_lists(
            codes.ravel(), np.arange(len(is_valid) + 1) * self.parts, is_valid
        )
        return to_struct_array(code=packed, error=pa.array(errors, mask=~is_valid))

    def decode(self, codes: pa.BinaryArray) -> pa.ListArray:
        is_null = codes.is_null().to_numpy(zero_copy_only=False)
        centroids = self.entries[
            np.arange(self.parts), _to_byte_matrix(codes.drop_null(), self.parts)
        ]
        vectors = np.zeros((len(codes), self.width), np.float32)
        vectors[~is_null] = centroids.reshape(len(centroids), self.width) / self.scale
        return from_matrix(vectors, is_null)

    @cached_property
    def _sliced(self) -> list[SlicedCodebook]:
        return [SlicedCodebook.of(centroids) for centroids in self.entries]


def train_codebooks(
    vectors: DataFrame, quantizer: ProductQuantizer = ProductQuantizer()
) -> Codebooks:
    """Train codebooks with k-means on every `embedding` that `compress_vectors` can encode.

    Centroids are initialized from the vectors with the smallest `vec_id`, or from all vectors if there are too
    few. Null ids sort last, and ties are broken lexicographically by vector. Each iteration updates a centroid
    to the floored mean of its assigned subvectors; centroids of empty clusters are unchanged. If dimensions
    differ, the most common one divisible by `quantizer.parts` is used, with ties going to the smallest.
    """
    quantize = partial(_quantize, scale=quantizer.scale, parts=quantizer.parts)
    finite_df = _filter_finite_vectors(vectors.select("vec_id", "embedding"))
    points_df = checkpoint(
        finite_df.select(
            "vec_id", arrow_column(quantize, "binary", "embedding").alias("point")
        )
    )
    width = (F.octet_length("point") / 4).cast("int").alias("width")
    most_common = (
        points_df.groupBy(width)
        .count()
        .dropna()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if most_common is None:
        return Codebooks(np.zeros((quantizer.parts, 0, 0), np.int64), quantizer.scale)

    points_df = points_df.filter(width == most_common["width"])
    seed_points = (
        points_df.orderBy(F.asc_nulls_last("vec_id"), "point")
        .limit(quantizer.entries)
        .toArrow()["point"]
    )
    centroids = np.split(
        _unpack_points(seed_points.combine_chunks(), most_common["width"]),
        quantizer.parts,
        axis=1,
    )
    codebooks = Codebooks(np.stack(centroids), quantizer.scale)
    for _ in range(quantizer.rounds):
        previous = codebooks
        codebooks = _refine_codebooks(codebooks, points_df.select("point"))
        if np.array_equal(previous.entries, codebooks.entries):
            break
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace `embedding` with its `code` (one byte per subvector) and squared `error` in scaled units.

    Ties between centroids go to the lowest index. Rows whose vector is null or has a null or non-finite
    component are dropped. Vectors with the wrong dimension, or a norm so large that the error could overflow a
    long, get a null code and error. Other columns pass through, and duplicate rows are allowed. No shuffle occurs.
    """
    encoded = arrow_column(
        codebooks.encode, "code binary, error long", "embedding", step_rows=_STEP_ROWS
    )
    fields = {name: F.col("embedding")[name] for name in ("code", "error")}
    return (
        _filter_finite_vectors(vectors)
        .withColumn("embedding", encoded)
        .withColumns(fields)
        .drop("embedding")
    )


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code. A null code returns null."""
    return arrow_column(codebooks.decode, "array<float>", code)


def with_label_errors(compressed_df: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` per `label`. Null labels form a single group.

    The sum is null if it overflows a long.
    """
    keyed_df = checkpoint(
        compressed_df.select(
            F.struct("label").alias("group"), F.struct("*").alias("row")
        )
    )
    totals_df = keyed_df.groupBy("group").agg(F.try_sum("row.error").alias("total"))
    joined_df = lookup(keyed_df, totals_df, "group", salt="row")
    return joined_df.select(
        F.col("row").withField("label_error", F.col("total")).alias("row")
    ).select("row.*")


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    width = F.array_size("embedding")
    return vectors.filter((width == 0) | is_finite("embedding", width))


def _refine_codebooks(codebooks: Codebooks, points_df: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each centroid's accumulator holds its component sums followed by its count."""
    parts, n_centroids, part_width = codebooks.entries.shape

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros((parts, n_centroids, part_width + 1), np.int64)
        for batch in slice_batches(batches, _STEP_ROWS):
            matrix = _unpack_points(batch["point"], codebooks.width)
            with_counts = np.pad(
                matrix.reshape(-1, parts, part_width),
                [(0, 0), (0, 0), (0, 1)],
                constant_values=1,
            )
            np.add.at(
                sums, (np.arange(parts), codebooks.assign(matrix)[0]), with_counts
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums_df = map_batches(
        points_df, compute_partial_sums, "place long, total long"
    )
    sparse_totals = (
        partial_sums_df.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros((parts, n_centroids, part_width + 1), np.int64)
    totals.put(sparse_totals["place"].to_numpy(), sparse_totals["total"].to_numpy())
    sums, counts = totals[..., :-1], totals[..., -1:]
    return Codebooks(
        np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
        codebooks.scale,
    )


def _quantize(vectors: pa.ListArray, scale: int, parts: int) -> pa.BinaryArray:
    """Quantize vectors to integers in an order-preserving binary format. Unencodable vectors become null."""
    offsets = list_offsets(vectors)
    row_indices = pc.list_parent_indices(vectors).to_numpy()
    components = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    quantized = np.floor(scale * components.clip(-_MAX_DISTANCE, _MAX_DISTANCE))
    # The norm of each reconstructed subvector can be as large as the largest full-vector norm.
    distance_bound = np.sqrt(np.bincount(row_indices, quantized**2, len(vectors))) * (
        1 + math.sqrt(parts)
    )
    is_valid = (
        (distance_bound < _MAX_DISTANCE)
        & (np.diff(offsets) > 0)
        & (np.diff(offsets) % parts == 0)
    )
    return pack_lists(
        (np.where(is_valid[row_indices], quantized, 0) + 2**31).astype(">u4"),
        offsets,
        is_valid,
    )


def _unpack_points(points: pa.BinaryArray, width: int) -> np.ndarray:
    """Unpack the output of `_quantize` into an integer matrix."""
    return _to_byte_matrix(points, 4 * width).view(">u4").astype(np.int64) - 2**31


def _to_byte_matrix(packed: pa.BinaryArray, length: int) -> np.ndarray:
    return to_matrix(unpack_lists(packed.cast(pa.large_binary()), "u1"), length)
