"""Encoder for smoke-testing a deployment without a trained model."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class OrderProbeEncoder:
    """Hashes a sentence's token ids and positions into multiples of 1/128.

    The vectors have no semantic meaning, but they are exactly representable and change if a token
    is dropped or reordered or the mask is wrong. Use them to verify that inputs reach the encoder
    intact.
    """

    width: int

    def __call__(
        self, word_ids: np.ndarray, mask: np.ndarray, type_ids: np.ndarray
    ) -> np.ndarray:
        positions = np.arange(1, word_ids.shape[1] + 1)
        checksum = (mask * (word_ids.astype(np.int64) + 1)) @ positions
        return (np.outer(checksum, np.arange(1, self.width + 1)) % 257 - 128) / 128
