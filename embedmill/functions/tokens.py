"""WordPiece tokenization. Token lists are never truncated and do not include [CLS] or [SEP]."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from embedmill.arrays import group_like, to_struct_array
from embedmill.models import Vocabulary
from embedmill.models.encoder import MAX_SEQ_LEN, SPECIAL_TOKENS_PER_SENTENCE
from embedmill.models.wordpiece import tokenizer_for
from embedmill.tasks import arrow_column


def unknown_words(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the normalized words that map to [UNK], once per occurrence."""

    def find_unknown_words(texts: pa.Array) -> pa.Array:
        return tokenizer_for(vocabulary).unknown_words(texts)

    return arrow_column(find_unknown_words, "array<string>", text)


def token_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Tokenize text into WordPiece token ids."""

    def tokenize(texts: pa.Array) -> pa.Array:
        return tokenizer_for(vocabulary).token_ids(texts)

    return arrow_column(tokenize, "array<int>", text)


def token_and_word_ids(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of `token_ids` and `word_ids`, the index of the word each token belongs to."""

    def tokenize_with_word_ids(texts: pa.Array) -> pa.Array:
        tokenizer = tokenizer_for(vocabulary)
        ids = tokenizer.token_ids(texts)
        return to_struct_array(token_ids=ids, word_ids=tokenizer.word_ids(ids))

    return arrow_column(
        tokenize_with_word_ids, "token_ids array<int>, word_ids array<int>", text
    )


def token_ids_per_sentence(sentences: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a list of token ids for each sentence in an array."""

    def tokenize_sentences(documents: pa.Array) -> pa.Array:
        return tokenizer_for(vocabulary).token_ids_per_sentence(documents)

    return arrow_column(tokenize_sentences, "array<array<int>>", sentences)


def token_count_per_sentence(sentences: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the token count of each sentence in an array."""

    def count_tokens(documents: pa.Array) -> pa.Array:
        ids = tokenizer_for(vocabulary).token_ids(documents.flatten())
        return group_like(ids.value_lengths(), documents)

    return arrow_column(count_tokens, "array<int>", sentences)


def token_count(ids: Column | str) -> Column:
    """Return the length of a token list, or 0 if it is null."""
    return F.coalesce(F.array_size(ids), F.lit(0))


def input_length(n_tokens: Column, max_seq_len: int = MAX_SEQ_LEN) -> Column:
    """Return the encoder input length, including special tokens, after truncation and before padding."""
    return F.least(n_tokens + SPECIAL_TOKENS_PER_SENTENCE, F.lit(max_seq_len))


def tokens_cut(n_tokens: Column, max_seq_len: Column | int) -> Column:
    """Return the number of tokens dropped when a sentence is truncated to `max_seq_len`."""
    return F.greatest(n_tokens + SPECIAL_TOKENS_PER_SENTENCE - max_seq_len, F.lit(0))
