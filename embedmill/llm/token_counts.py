"""Count byte-level BPE tokens without materializing token ids.

Each pre-token starts as a linked list of bytes, with a heap of mergeable adjacent pairs. Each iteration pops
and merges the lowest-ranked pair, then pushes the new neighboring pairs. The token count is the number of
bytes minus the number of merges. A pre-token of n bytes takes O(n log n) time, even on repetitive input.
"""

import json
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from embedmill import storage
from embedmill.arrays import list_offsets, pack_lists, unpack_lists
from embedmill.llm.byte_bpe import SPLIT_PATTERN, split_at_safe_boundaries
from embedmill.llm.texts import sum_segments, text_or_empty, rebatch_by_text_bytes
from embedmill.tasks import Batches, map_batches

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# These limits keep each worker's cache of chunk token counts under 150 MB.
_CHUNK_CACHE_SIZE = 1 << 19
_MAX_CACHED_CHUNK_BYTES = 64

_STEP_BYTES = 4 << 20
_SPLIT_BATCH_SIZE = 32_000
_POSITION_BITS = 32
_NO_SYMBOL = -1


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a tokenizer's merge rules. Each special string counts as one token.

    `merges` holds three 32-bit symbols per rank: left, right and merged. Symbols 0 to 255 are the raw bytes.
    """

    merges: bytes = field(repr=False)
    special_strings: tuple[str, ...] = ()

    @classmethod
    def load(cls, path: str | None = None) -> "TokenCounter":
        """Load a `tokenizers` JSON file, by default from the TOKENIZER_DIR directory.

        Executors do not need access to the file. Raises ValueError if it is not a plain byte-level BPE tokenizer.
        """
        path = (
            path
            or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER_FILE}"
        )
        config = json.loads(storage.read_bytes(storage.qualify_path(path)))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer, so its counts would be wrong."
            )
        symbols = {char: byte for byte, char in _byte_alphabet().items()}
        merges = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merges += [
                symbols.setdefault(subword, len(symbols))
                for subword in (left, right, left + right)
            ]
        return cls(
            np.array(merges, "<i4").tobytes(),
            tuple(token["content"] for token in config["added_tokens"]),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. `texts` must not contain nulls."""
        if not self.special_strings:
            return self._count_ordinary(texts)
        longest_first = sorted(self.special_strings, key=len, reverse=True)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, longest_first))
        )
        return (
            sum_segments(
                self._count_ordinary(segments.flatten()) + 1, list_offsets(segments)
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(_make_chunk_counter(self.merges), distinct_chunks),
            np.int64,
            len(distinct_chunks),
        )
        return sum_segments(counts[chunks.indices.to_numpy()], offsets)


def count_tokens(
    docs_df: DataFrame, counter: TokenCounter, limit: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (`n_tokens` > `limit`) for each row.

    Counts match encoding the full text with `tokenizers` without adding special tokens. A special token that
    appears in the text counts as one token. Null or empty texts have zero bytes and tokens. Rows are processed
    independently with no shuffle, so duplicate rows and null `doc_id` values are allowed.
    """

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches, step_bytes=_STEP_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = counter.count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    texts_df = docs_df.select(F.col("doc_id").cast("long"), text_or_empty())
    counts_df = map_batches(
        texts_df, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


class PairMerger:
    """Applies BPE merges to pre-tokens. `merges` holds the left, right and merged symbols for each rank."""

    def __init__(self, merges: list[list[int]]) -> None:
        self._merges = merges
        self._priorities = {
            (left, right): rank << _POSITION_BITS
            for rank, (left, right, _) in enumerate(merges)
        }

    def count(self, piece: bytes) -> int:
        """Return the number of symbols left after all merges. Pairs of equal rank merge from left to right."""
        get_priority = self._priorities.get
        merges = self._merges
        count = len(piece)
        # A single sentinel covers both ends of the list, since index -1 also refers to it.
        symbols = [*piece, _NO_SYMBOL]
        next_pos = [*range(1, count + 1)]
        prev_pos = [*range(-1, count)]
        priorities = enumerate(map(get_priority, pairwise(piece)))
        heap = [priority | pos for pos, priority in priorities if priority is not None]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), 1 << _POSITION_BITS)
            left, right, merged = merges[rank]
            right_pos = next_pos[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            before, after = prev_pos[pos], next_pos[right_pos]
            next_pos[pos], prev_pos[after] = after, pos
            count -= 1
            if (priority := get_priority((symbols[before], merged))) is not None:
                heappush(heap, priority | before)
            if (priority := get_priority((merged, symbols[after]))) is not None:
                heappush(heap, priority | pos)
        return count


@lru_cache(maxsize=2)
def _make_chunk_counter(merges: bytes) -> Callable[[bytes], int]:
    merger = PairMerger(np.frombuffer(merges, "<i4").reshape(-1, 3).tolist())
    # Split with the tokenizer's own regex engine, since engines disagree on which characters are letters.
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")

    def count(chunk: bytes) -> int:
        if chunk.removeprefix(b" ").isalpha():
            return merger.count(chunk)
        parts = split_at_safe_boundaries(chunk.decode(), _SPLIT_BATCH_SIZE)
        return sum(
            merger.count(piece.encode())
            for part in parts
            for piece, _ in splitter.pre_tokenize_str(part)
        )

    cached_count = lru_cache(_CHUNK_CACHE_SIZE)(count)
    return lambda chunk: (
        cached_count(chunk) if len(chunk) <= _MAX_CACHED_CHUNK_BYTES else count(chunk)
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return roughly word-sized chunks that can be tokenized independently, and each text's chunk offset."""
    byte_lists = unpack_lists(texts.cast(pa.large_binary()), "u1")
    content = byte_lists.flatten().to_numpy()
    offsets = list_offsets(byte_lists)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = _build_safe_split_table()[
        content[:-1].astype(np.uint16) << 8 | content[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_lists(content, boundaries), np.searchsorted(boundaries, offsets)


@cache
def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the split pattern separates regardless of context."""
    is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
    may_end_space = np.isin(
        np.arange(256),
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
    )
    is_boundary = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
    is_boundary[:, ord(" ")] = ~may_end_space
    return is_boundary.ravel()


def _byte_alphabet() -> dict[int, str]:
    """Return the byte-to-Unicode map of tokenizer files: Latin-1 if visible, otherwise sequential from U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        byte: chr(
            256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte
        )
        for byte in range(256)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    is_byte_level = splitter.get("type") == "ByteLevel" and "merges" in model
    return (
        is_byte_level
        and not any(unsupported)
        and all(char in model["vocab"] for char in _byte_alphabet().values())
    )
