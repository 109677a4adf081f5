"""Sentence encoder interface, configuration and batched inference."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from embedmill.arrays import (
    first_occurrence_indices,
    from_matrix,
    list_offsets,
    batch_slices,
    to_matrix,
)
from embedmill.functions.sentences import NUMERIC_PREFIXES, PREFIXES, Abbreviations
from embedmill.models.vocabulary import Vocabulary, tokenizer_settings
from embedmill.models.wordpiece import tokenizer_for

MAX_SEQ_LEN = 512
CHUNK_SIZE = 50
SPECIAL_TOKENS_PER_SENTENCE = 2
INPUT_NAMES = ("input_word_ids", "input_mask", "input_type_ids")
_PADDING_TOLERANCE = 32
# Tokenizers without a length limit report a very large sentinel value.
_UNLIMITED_LENGTH = 1 << 31

Encoder = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""Maps word ids, mask and type ids, each `int32[sentences, length]`, to `[sentences, width]`."""


class EncoderLoader(Protocol):
    """A hashable description of a model that each Python worker loads once.

    A loader or encoder function may expose a `digest`, a string that changes whenever its output
    would. Runs and stored tables use it to identify their encoder.
    """

    def load(self) -> Encoder: ...


@dataclass(frozen=True)
class EncoderConfig:
    """An encoder and its preprocessing settings.

    Attributes:
        encoder: The model, as a picklable function or an `EncoderLoader`.
        vocabulary: The WordPiece vocabulary the model was trained with.
        width: The embedding dimension. Output of any other dimension fails the job.
        max_seq_len: Maximum input length, including [CLS] and [SEP]. Longer inputs are truncated.
        chunk_size: Maximum number of sentences per model call.
        batch_size: Number of sentences a task sorts by length before splitting them into chunks.
            Larger values reduce padding but use more memory. Like `chunk_size`, it does not
            affect the embeddings.
        name: Identifies the model in multi-model jobs and in stored tables.
        prefixes: Abbreviations whose period never ends a sentence.
        numeric_prefixes: Abbreviations whose period does not end a sentence before a digit.
    """

    encoder: Encoder | EncoderLoader
    vocabulary: Vocabulary
    width: int = 768
    max_seq_len: int = MAX_SEQ_LEN
    chunk_size: int = CHUNK_SIZE
    batch_size: int = 2500
    name: str = "encoder"
    prefixes: tuple[str, ...] = PREFIXES
    numeric_prefixes: tuple[str, ...] = NUMERIC_PREFIXES

    def __post_init__(self):
        if min(self.width, self.chunk_size, self.batch_size) < 1:
            raise ValueError("width, chunk_size and batch_size must be positive.")
        if self.max_pieces < 0:
            raise ValueError("max_seq_len must leave room for [CLS] and [SEP].")

    @classmethod
    def with_tokenizer(
        cls, encoder: Encoder | EncoderLoader, tokenizer: str, **settings
    ) -> "EncoderConfig":
        """Build a config using a tokenizer's vocabulary, casing and maximum sequence length.

        `tokenizer` is any path accepted by `Vocabulary.load`.
        """
        return cls(
            encoder,
            Vocabulary.load(tokenizer),
            **{"max_seq_len": get_max_seq_len(tokenizer), **settings},
        )

    @property
    def abbreviations(self) -> Abbreviations:
        return Abbreviations(self.prefixes, self.numeric_prefixes)

    @property
    def max_pieces(self) -> int:
        """Maximum number of tokens per sentence, excluding [CLS] and [SEP]."""
        return self.max_seq_len - SPECIAL_TOKENS_PER_SENTENCE


def get_max_seq_len(tokenizer: str) -> int:
    """Return the tokenizer's configured length limit, or `MAX_SEQ_LEN` if it has none."""
    limit = tokenizer_settings(tokenizer).get("model_max_length", MAX_SEQ_LEN)
    return int(limit) if limit < _UNLIMITED_LENGTH else MAX_SEQ_LEN


def task_threads() -> int:
    """Return the model's thread limit: the CPUs allocated to the Spark task, or 1 outside a task."""
    context = TaskContext.get()
    return context.cpus() if context else 1


def encode(sentences: pa.ListArray, config: EncoderConfig) -> np.ndarray:
    """Encode each list of token ids as a vector.

    Each batch is deduplicated, then chunked so that sentences of similar length share a model call.
    """
    offsets = list_offsets(sentences)
    token_ids = sentences.flatten().to_numpy()
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), config.max_pieces)
    vectors = np.empty((len(sentences), config.width), np.float32)
    for batch in batch_slices(len(sentences), config.batch_size):
        rows = np.arange(*batch.indices(len(sentences)))
        first_occurrences = rows[first_occurrence_indices(sentences[batch])]
        is_duplicate = first_occurrences != rows
        longest_first = rows[~is_duplicate][
            np.argsort(-lengths[batch][~is_duplicate], kind="stable")
        ]
        for chunk_slice in _chunk_by_length(lengths[longest_first], config.chunk_size):
            chunk = longest_first[chunk_slice]
            inputs = _pack_inputs(
                token_ids, starts[chunk], lengths[chunk], config.vocabulary
            )
            vectors[chunk] = _call_model(inputs, config)
        vectors[rows[is_duplicate]] = vectors[first_occurrences[is_duplicate]]
    return vectors


def encode_packed(inputs: Sequence[pa.ListArray], config: EncoderConfig) -> np.ndarray:
    """Encode each row of padded word ids, mask and type ids, batching rows of equal length."""
    lengths = np.diff(list_offsets(inputs[0]))
    vectors = np.empty((len(lengths), config.width), np.float32)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for chunk_slice in batch_slices(len(rows), config.chunk_size):
            chunk = [
                to_matrix(column.take(rows[chunk_slice]), length) for column in inputs
            ]
            vectors[rows[chunk_slice]] = _call_model(chunk, config)
    return vectors


def encode_and_sum(documents: pa.ListArray, config: EncoderConfig) -> np.ndarray:
    """Return the sum of each document's sentence vectors, in double precision.

    Only one batch of sentence vectors is held in memory at a time, regardless of document length.
    """
    sentences = documents.flatten()
    doc_indices = np.repeat(np.arange(len(documents)), np.diff(list_offsets(documents)))
    sums = np.zeros((len(documents), config.width))
    for batch in batch_slices(len(sentences), config.batch_size):
        vectors = encode(sentences[batch], config)
        batch_doc_indices, starts = np.unique(doc_indices[batch], return_index=True)
        bounds = [*starts.tolist(), len(vectors)]
        for doc_index, start, end in zip(
            batch_doc_indices.tolist(), bounds, bounds[1:]
        ):
            sums[doc_index] += np.add.reduce(vectors[start:end], dtype=np.float64)
    return sums


def encode_and_average(documents: pa.ListArray, config: EncoderConfig) -> pa.ListArray:
    """Return the mean of each document's sentence vectors, or null if it has no sentences."""
    counts = np.diff(list_offsets(documents))
    means = np.empty((len(documents), config.width), np.float32)
    np.divide(
        encode_and_sum(documents, config), np.maximum(counts, 1)[:, None], out=means
    )
    return from_matrix(means, null_rows=counts == 0)


def embed(documents: pa.ListArray, config: EncoderConfig) -> pa.ListArray:
    """Tokenize each document's sentences, then apply `encode_and_average`."""
    tokens = tokenizer_for(config.vocabulary).token_ids_per_sentence(documents)
    return encode_and_average(tokens, config)


def _chunk_by_length(
    descending_lengths: np.ndarray, chunk_size: int
) -> Iterator[slice]:
    """Yield chunk slices, ending a chunk early to avoid padding short sentences to an outlier's length."""
    start = 0
    while start < len(descending_lengths):
        candidates = descending_lengths[start : start + chunk_size]
        size = np.count_nonzero(
            candidates[0] - candidates <= np.maximum(candidates, _PADDING_TOLERANCE)
        )
        yield slice(start, start + size)
        start += size


def _call_model(inputs: Sequence[np.ndarray], config: EncoderConfig) -> np.ndarray:
    model = (
        config.encoder if callable(config.encoder) else _load_encoder(config.encoder)
    )
    output = model(*inputs)
    if np.shape(output) != (len(inputs[0]), config.width):
        raise ValueError(
            f"Encoder '{config.name}' returned shape {np.shape(output)} for {len(inputs[0])} "
            f"sentences, but its configured width is {config.width}."
        )
    return output


@lru_cache(maxsize=8)
def _load_encoder(loader: EncoderLoader) -> Encoder:
    return loader.load()


def _pack_inputs(
    token_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build word ids, mask and type ids for one chunk, padded to its longest sentence."""
    positions = np.arange(lengths.max() + SPECIAL_TOKENS_PER_SENTENCE)
    word_ids = np.full((len(lengths), len(positions)), vocabulary.pad_id, np.int32)
    is_content_token = (positions > 0) & (positions <= lengths[:, None])
    word_ids[is_content_token] = token_ids[
        (starts[:, None] + positions - 1)[is_content_token]
    ]
    word_ids[:, 0] = vocabulary.cls_id
    word_ids[np.arange(len(lengths)), lengths + 1] = vocabulary.sep_id
    mask = (positions <= lengths[:, None] + 1).astype(np.int32)
    return word_ids, mask, np.zeros_like(word_ids)
