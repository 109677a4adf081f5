"""A Bloom filter over 64-bit hashes, built with Spark and queried in tasks with vectorized lookups."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28

_BITS_PER_KEY = 128
_NUM_HASHES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at `MAX_BITS`. Exceeding its capacity only raises the false positive rate."""

    bitmap: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BloomFilter":
        n_bits = min(MAX_BITS, 64 << (df.count() * _BITS_PER_KEY // 64).bit_length())
        high = F.shiftrightunsigned(key, 32)
        low = F.col(key).bitwiseAND(0xFFFFFFFF)
        bit_positions = F.array(
            [
                (high + low * hash_index).bitwiseAND(n_bits - 1)
                for hash_index in range(_NUM_HASHES)
            ]
        )
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int")
        )
        positions_df = df.select(F.explode(bit_positions).alias("place"))
        nonzero_words = (
            positions_df.groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, "<i8")
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned `keys` that may be in the filter."""
        candidates = np.flatnonzero(self._has_bit(keys >> 32))
        for hash_index in range(1, _NUM_HASHES):
            candidates = candidates[
                self._has_bit(
                    (keys[candidates] >> 32)
                    + (keys[candidates] & 0xFFFFFFFF) * hash_index
                )
            ]
        return candidates

    def _has_bit(self, bit_positions: np.ndarray) -> np.ndarray:
        byte = self.bitmap[(bit_positions.view(np.int64) >> 3) & (len(self.bitmap) - 1)]
        return (byte >> (bit_positions.astype(np.uint8) & 7) & 1).view(bool)
