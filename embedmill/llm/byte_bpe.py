"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.arrays import list_offsets, batch_slices
from embedmill.llm.texts import (
    slices_from_offsets,
    text_or_empty,
    rebatch_by_text_bytes,
)
from embedmill.tasks import Batches, arrow_column, map_batches

# The pre-tokenization pattern used to train the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Safe chunk boundaries: no `SPLIT_PATTERN` match spans one, or changes if the text is truncated at one.
_SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)|(?<=[A-Za-z\u4e00-\u9fa5])(?=[!-@，。])")
# Very long whitespace runs overflow the stack in tiktoken's regex engine. Such a run is a single
# `SPLIT_PATTERN` match, excluding its last character if more text follows.
_LONG_SPACE = regex.compile(r"(?<!\s)(\s{1000,})(?!\S)")
_NO_SPLIT_PATTERN = r"(?s).+"
_DECODE_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec without special tokens. Long texts are encoded in chunks of about `chunk_chars` characters."""

    rank_file: bytes = field(repr=False)
    chunk_chars: int = 32_000

    @classmethod
    def load(cls, path: str | None = None, **kwargs) -> "BytePairCodec":
        """Load a rank file, by default from `TOKENIZER_DIR`. Executors do not need access to the file."""
        path = (
            path
            or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
        )
        return cls(storage.read_bytes(storage.qualify_path(path)), **kwargs)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            np.concatenate(list(self._encode_chunks(text or "")))
            for text in texts.to_pylist()
        ]
        offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        decode_bytes = _load_encoding(self.rank_file, SPLIT_PATTERN).decode_bytes

        def decode_sequence(ids: np.ndarray) -> bytes:
            return b"".join(
                decode_bytes(ids[batch_slice].tolist())
                for batch_slice in batch_slices(len(ids), _DECODE_BATCH_SIZE)
            )

        flat_ids = id_lists.flatten().to_numpy()
        return pa.array(
            [
                decode_sequence(flat_ids[row_slice])
                for row_slice in slices_from_offsets(list_offsets(id_lists))
            ],
            pa.binary(),
        )

    def _encode_chunks(self, text: str) -> Iterator[np.ndarray]:
        for chunk in split_at_safe_boundaries(text, self.chunk_chars):
            parts = (
                _LONG_SPACE.split(chunk)
                if len(chunk) > 2 * self.chunk_chars
                else [chunk]
            )
            for index, part in enumerate(parts):
                pattern = _NO_SPLIT_PATTERN if index % 2 else SPLIT_PATTERN
                yield _load_encoding(self.rank_file, pattern).encode_to_numpy(part)


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `token_ids` and, if `round_trip` is set, the `decoded` bytes.

    The ids match tiktoken's output for the full text; special-token strings are encoded as ordinary
    text. Empty text produces no ids. Rows are processed independently, so `doc_id` may be duplicated or null.
    """

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            ids = codec.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": ids, **decoded}
            )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_or_empty()),
        encode_batches,
        schema,
    )


def decode_tokens(token_ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode token id lists to raw bytes, which may be invalid UTF-8 if a list ends mid-character.

    Null lists and null ids produce no bytes. An out-of-vocabulary id raises an error.
    """
    return arrow_column(codec.decode, "binary", F.array_compact(token_ids))


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split `text` at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@lru_cache(maxsize=4)
def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
