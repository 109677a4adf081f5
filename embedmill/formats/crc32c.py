"""Vectorized masked CRC-32C. Spark's built-in `crc32` uses a different polynomial.

Because a CRC is linear, messages can be split into fixed-size blocks that NumPy checksums in one batch.
Each block's CRC is then advanced by the number of blocks that follow it, and the results are combined.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to mask a checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
# Prefix bytes that set a zeroed register to all ones, the CRC's initial value.
_PRESET = bytes.fromhex("54641f64")
_BLOCK_LEVEL = 4
_BLOCK_BYTES = 4 << _BLOCK_LEVEL
_PADDING = [bytes(n_zeros) + _PRESET for n_zeros in range(_BLOCK_BYTES)]


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the masked CRC-32C that TFRecord stores for each message, as `uint32`."""
    if not messages:
        return np.zeros(0, np.uint32)
    sizes = np.fromiter(map(len, messages), np.int64, len(messages)) + len(_PRESET)
    parts = [b""] * (2 * len(messages))
    parts[0::2] = [_PADDING[n_zeros] for n_zeros in (-sizes % _BLOCK_BYTES).tolist()]
    parts[1::2] = messages
    blocks = np.frombuffer(b"".join(parts), "<u4").reshape(-1, _BLOCK_BYTES // 4)

    registers = np.zeros(len(blocks), np.uint32)
    for word in blocks.T:
        registers = _advance(registers ^ word, 0)

    block_counts = -(-sizes // _BLOCK_BYTES)
    end_offsets = np.cumsum(block_counts)
    n_trailing_blocks = np.repeat(end_offsets - 1, block_counts) - np.arange(
        len(blocks)
    )
    for bit in range(int(block_counts.max() - 1).bit_length()):
        block_indices = np.flatnonzero(n_trailing_blocks & (1 << bit))
        registers[block_indices] = _advance(
            registers[block_indices], _BLOCK_LEVEL + bit
        )

    checksums = ~np.bitwise_xor.reduceat(registers, end_offsets - block_counts)
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)


def _advance(registers: np.ndarray, level: int) -> np.ndarray:
    """Advance the CRC registers by `4 << level` zero bytes."""
    low_table, high_table = _advance_tables(level)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _advance_tables(level: int) -> tuple[np.ndarray, np.ndarray]:
    halfwords = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([halfwords, halfwords << 16])
    if level > 0:
        return tuple(_advance(_advance(registers, level - 1), level - 1))
    for _ in range(32):
        registers = (registers >> 1) ^ ((registers & 1) * np.uint32(_POLYNOMIAL))
    return tuple(registers)
