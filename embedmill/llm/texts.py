"""Text utilities for Spark columns, and for word tokenization and hashing within a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from embedmill.arrays import list_offsets
from embedmill.tasks import Batches

STEP_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def rebatch_by_text_bytes(
    batches: Batches, column: str = "text", step_bytes: int = STEP_BYTES
) -> Batches:
    """Split batches so that each holds about `step_bytes` of text, to bound task memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from (batch[row_slice] for row_slice in slices_by_size(sizes, step_bytes))


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose `sizes` sum to about `target_size`, without splitting any item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return slices_from_offsets(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
    )


def slices_from_offsets(offsets: Iterable[int]) -> Iterator[slice]:
    """Return the slices between consecutive offsets."""
    return (slice(start, end) for start, end in pairwise(map(int, offsets)))


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary, encoded.indices.to_numpy(), list_offsets(tokens)
        )
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        is_nonempty = pc.binary_length(vocabulary).to_numpy() > 0
        if is_nonempty.all():
            return Words(vocabulary, self.codes, self.offsets)
        nonempty_indices = np.flatnonzero(is_nonempty[self.codes])
        return Words(
            vocabulary,
            self.codes[nonempty_indices],
            np.searchsorted(nonempty_indices, self.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets).astype(np.int64)

    @property
    def text_index(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum `vocab_values`, which holds one value per vocabulary entry, over the words of each text."""
        return sum_segments(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive offsets. Empty segments sum to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_windows(
    hashes: np.ndarray, positions: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Hash the items at `positions` in each full sliding window of `hashes`. Positions must be ascending."""
    n_windows = max(0, len(hashes) - positions[-1])
    combined = np.full(n_windows, seed, np.uint64)
    for position in positions:
        combined += hashes[position : position + n_windows]
        combined *= _HASH_MULTIPLIER
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finalizer, a pseudorandom one-to-one mapping."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def repeated_word_counts(words: Words, window: int = 3) -> np.ndarray:
    """Count the words in each text covered by an n-gram of length `window` that repeats within that text."""
    text_index = words.text_index
    ngram_hashes = hash_windows(mix64(words.codes + (text_index << 32)), range(window))
    starts = np.flatnonzero(text_index[: len(ngram_hashes)] == text_index[window - 1 :])
    ngram_ids = pa.array(ngram_hashes[starts]).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(text_index), bool)
    for position in range(window):
        is_covered[repeated_starts + position] = True
    return sum_segments(is_covered, words.offsets)
