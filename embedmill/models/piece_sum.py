"""Sentence encoder that sums static WordPiece embeddings."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
import pyarrow.dataset as ds

from embedmill import storage
from embedmill.arrays import batch_slices, to_matrix
from embedmill.models.encoder import Encoder

# Small enough for the weights summed in each step to fit in the CPU cache.
_BYTES_PER_STEP = 1 << 19
# Summing this many int8 weights cannot overflow an int16 accumulator.
_MAX_POSITIONS_PER_STEP = 256


@dataclass(frozen=True)
class PieceSumEncoder:
    """Sums the embeddings of a sentence's unmasked tokens and clips each component to [-1, 1].

    Each worker reads the embeddings for `model_name` directly from a Parquet table with columns
    `model_name`, `piece_no` and `weights`. Token ids without weights contribute zero.
    """

    uri: str
    model_name: str
    digest: str

    @classmethod
    def from_table(cls, path: str, model_name: str) -> "PieceSumEncoder":
        uri = storage.qualify_path(path)
        return cls(uri, model_name, f"{model_name}:{storage.content_digest(uri)}")

    def load(self) -> Encoder:
        weights, scale = _to_8bit_if_lossless(self._read_weights())
        zero_row = len(weights) - 1
        sum_dtype = np.promote_types(weights.dtype, np.int16)

        def encoder(
            word_ids: np.ndarray, mask: np.ndarray, type_ids: np.ndarray
        ) -> np.ndarray:
            is_valid = (mask != 0) & (word_ids >= 0) & (word_ids < zero_row)
            rows_by_position = np.where(is_valid, word_ids, zero_row).T
            total = np.zeros((len(word_ids), weights.shape[1]), np.float32)
            step_size = min(
                1 + _BYTES_PER_STEP // (total.size * weights.itemsize),
                _MAX_POSITIONS_PER_STEP,
            )
            for positions in batch_slices(len(rows_by_position), step_size):
                total += weights.take(rows_by_position[positions], axis=0).sum(
                    axis=0, dtype=sum_dtype
                )
            total *= scale
            return np.clip(total, -1, 1, out=total)

        return encoder

    def _read_weights(self) -> np.ndarray:
        """Read the weight matrix, indexed by `piece_no`, with a trailing row of zeros."""
        filesystem, path = storage.locate(self.uri)
        dataset = ds.dataset(path, filesystem=filesystem).filter(
            ds.field("model_name") == self.model_name
        )
        max_piece_no = pc.max(
            dataset.to_table(["piece_no"], use_threads=False)[0]
        ).as_py()
        if max_piece_no is None:
            raise ValueError(f"{self.uri} has no model named '{self.model_name}'.")
        weights = None
        for batch in filter(
            len,
            dataset.to_batches(batch_size=256, batch_readahead=0, use_threads=False),
        ):
            if weights is None:
                weights = np.zeros(
                    (max_piece_no + 2, len(batch["weights"][0])), np.float32
                )
            weights[batch["piece_no"]] = to_matrix(batch["weights"], weights.shape[1])
        return weights


def _to_8bit_if_lossless(weights: np.ndarray) -> tuple[np.ndarray, np.float32]:
    """Return int8 weights and their scale if quantization is lossless, else the originals and 1.

    The encoder is memory-bound, and int8 weights are a quarter the size of float32.
    """
    _, exponent = np.frexp(max(weights.max(), -weights.min()))
    scale = np.ldexp(np.float32(1), exponent - 7)
    quantized = np.empty(weights.shape, np.int8)
    for rows in batch_slices(len(weights), 256):
        quantized[rows] = weights[rows] / scale
        if not np.array_equal(quantized[rows] * scale, weights[rows]):
            return weights, np.float32(1)
    return quantized, scale
