"""WordPiece tokenization (Wu et al. 2016; Devlin et al. 2019) of Arrow string arrays.

Words repeat often in natural language, so each worker tokenizes a space-separated span once and
caches the result as raw bytes. Python processes only the distinct spans in a batch; Arrow splits
the texts and concatenates the results.
"""

import string
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embedmill.arrays import list_offsets, group_like, unpack_lists
from embedmill.models.vocabulary import Vocabulary

MAX_WORD_LENGTH = 100

# Unicode blocks of CJK ideographs, as inclusive code point ranges.
_IDEOGRAPHS = [
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x2A6DF),
    (0x2A700, 0x2CEAF),
    (0x2F800, 0x2FA1F),
]


class _CharacterTable(dict):
    """A `str.translate` table that lazily computes and caches each character's replacement."""

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._rule(chr(code_point)))


def _remove_control_char(char: str) -> str:
    is_control = (
        unicodedata.category(char) in ("Cc", "Cf", "Co")
        or char == "\N{REPLACEMENT CHARACTER}"
    )
    return "" if is_control and char not in "\t\n\r" else char


def _pad_standalone_char(char: str) -> str:
    is_ideograph = any(first <= ord(char) <= last for first, last in _IDEOGRAPHS)
    is_standalone = (
        unicodedata.category(char).startswith("P")
        or char in string.punctuation
        or is_ideograph
    )
    return f" {char} " if is_standalone else char


def _normalize_and_pad_char(char: str) -> str:
    return (
        "" if unicodedata.category(char) == "Mn" else _pad_standalone_char(char).lower()
    )


_CLEANUP_TABLE = _CharacterTable(_remove_control_char)
_PADDING_TABLE = _CharacterTable(_pad_standalone_char)
_NORMALIZATION_TABLE = _CharacterTable(_normalize_and_pad_char)


def _split_span_into_words(span: str, lower_case: bool) -> list[str]:
    """Split a span into words, treating each punctuation mark or ideograph as a separate word.

    Lowercasing also strips accents.
    """
    if span.isascii() and span.isalnum():
        return [span.lower() if lower_case else span]
    if lower_case:
        return (
            unicodedata.normalize("NFD", span.translate(_CLEANUP_TABLE))
            .translate(_NORMALIZATION_TABLE)
            .split()
        )
    return span.translate(_CLEANUP_TABLE).translate(_PADDING_TABLE).split()


class _SpanCache(dict):
    """A bounded cache that memoizes a function of a span's words. Only short spans are cached."""

    MAX_ENTRIES = 1 << 19
    MAX_SPAN_BYTES = 32

    def __init__(self, function: Callable[[list[str]], bytes], lower_case: bool):
        self._function = function
        self._lower_case = lower_case

    def __missing__(self, span: bytes) -> bytes:
        result = self._function(
            _split_span_into_words(span.decode(errors="replace"), self._lower_case)
        )
        if len(span) <= self.MAX_SPAN_BYTES:
            if len(self) >= self.MAX_ENTRIES:
                self.clear()
            self[span] = result
        return result

    def per_text(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Concatenate the results for each text's spans. Null texts are treated as empty."""
        spans = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b" ")
        encoded = spans.flatten().dictionary_encode()
        distinct_spans = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array([self[span] for span in distinct_spans], pa.large_binary())
        return pc.binary_join(
            group_like(results.take(encoded.indices), spans),
            pa.scalar(b"", results.type),
        )


def _serialize_words(words: list[str]) -> bytes:
    return " ".join(["", *words]).encode()


def _deserialize_words(serialized: pa.Array) -> pa.ListArray:
    return pc.list_slice(pc.split_pattern(serialized.cast(pa.string()), " "), 1)


_word_caches = {
    lower_case: _SpanCache(_serialize_words, lower_case) for lower_case in (True, False)
}


def normalized_words(texts: pa.Array, lower_case: bool = True) -> pa.ListArray:
    """Return the normalized words of each text, before WordPiece splitting."""
    return _deserialize_words(_word_caches[lower_case].per_text(texts))


class Tokenizer:
    """Splits words into pieces from left to right using greedy longest-match-first search."""

    def __init__(self, vocabulary: Vocabulary):
        ids = {
            piece: array("i", [piece_id]).tobytes()
            for piece_id, piece in enumerate(vocabulary.pieces)
        }
        continuation_ids = {
            piece[2:]: ids[piece] for piece in ids if piece.startswith("##")
        }
        self._first_pieces = ids, max(map(len, ids))
        self._later_pieces = continuation_ids, max(
            map(len, continuation_ids), default=0
        )
        self._starts_word = np.array(
            [not piece.startswith("##") for piece in vocabulary.pieces]
        )
        self._unknown = ids["[UNK]"]
        self._token_ids = _SpanCache(
            lambda words: b"".join(map(self._cover, words)), vocabulary.lower_case
        )
        self._unknown_words = _SpanCache(
            lambda words: _serialize_words(
                [word for word in words if self._cover(word) == self._unknown]
            ),
            vocabulary.lower_case,
        )

    def token_ids(self, texts: pa.Array) -> pa.ListArray:
        return unpack_lists(self._token_ids.per_text(texts), "i")

    def token_ids_per_sentence(self, documents: pa.ListArray) -> pa.ListArray:
        return group_like(self.token_ids(documents.flatten()), documents)

    def word_ids(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Map each token to the index of its word within the text."""
        offsets = list_offsets(token_ids)
        cumulative_words = np.cumsum(
            np.append(0, self._starts_word[token_ids.flatten()]), dtype=np.int32
        )
        word_offsets = np.repeat(cumulative_words[offsets[:-1]], np.diff(offsets))
        return group_like(pa.array(cumulative_words[1:] - 1 - word_offsets), token_ids)

    def unknown_words(self, texts: pa.Array) -> pa.ListArray:
        """Return the words in each text that map to [UNK], including duplicates."""
        return _deserialize_words(self._unknown_words.per_text(texts))

    def _cover(self, word: str) -> bytes:
        if len(word) > MAX_WORD_LENGTH:
            return self._unknown
        packed_ids, (ids, max_piece_len) = b"", self._first_pieces
        while word:
            piece = word[:max_piece_len]
            while piece and piece not in ids:
                piece = piece[:-1]
            if not piece:
                return self._unknown
            packed_ids += ids[piece]
            word, (ids, max_piece_len) = word[len(piece) :], self._later_pieces
        return packed_ids


@lru_cache(maxsize=4)
def tokenizer_for(vocabulary: Vocabulary) -> Tokenizer:
    """Return the worker's tokenizer for a vocabulary, reusing it and its span caches across tasks."""
    return Tokenizer(vocabulary)
