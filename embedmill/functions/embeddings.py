"""Sentence and document embeddings.

Each function runs as a single Python UDF. A second UDF in the same task would start a second worker,
and eventually every worker would load its own copy of the model.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column

from embedmill.arrays import from_matrix, group_like, to_struct_array
from embedmill.functions.sentences import sentences
from embedmill.models.encoder import (
    EncoderConfig,
    embed,
    encode,
    encode_and_average,
    encode_and_sum,
    encode_packed,
)
from embedmill.models.wordpiece import tokenizer_for
from embedmill.tasks import arrow_column


def sentences_to_encode(text: Column | str, config: EncoderConfig) -> Column:
    """Split text into sentences using the abbreviations in `config`."""
    return sentences(text, config.prefixes, config.numeric_prefixes)


def text_embedding(text: Column | str, config: EncoderConfig) -> Column:
    """Return the unweighted mean of a text's sentence embeddings, or null if it has no sentences.

    Documents are not exploded, so tokens and sentence embeddings never leave the task.
    """
    return arrow_column(
        partial(embed, config=config), "array<float>", sentences_to_encode(text, config)
    )


def tokens_and_embedding(text: Column | str, config: EncoderConfig) -> Column:
    """Return a struct of a text's untruncated `tokens` per sentence and its `embedding`."""

    def tokenize_and_embed(documents: pa.Array) -> pa.Array:
        tokens = tokenizer_for(config.vocabulary).token_ids_per_sentence(documents)
        return to_struct_array(
            tokens=tokens, embedding=encode_and_average(tokens, config)
        )

    result_type = "tokens array<array<int>>, embedding array<float>"
    return arrow_column(
        tokenize_and_embed, result_type, sentences_to_encode(text, config)
    )


def embedding_per_field(
    sentences_by_field: Mapping[str, Column | str], config: EncoderConfig
) -> Column:
    """Embed each field's array of sentences and return a struct keyed by field name."""
    names = list(sentences_by_field)

    def embed_each_field(*fields: pa.Array) -> pa.Array:
        return to_struct_array(
            **{name: embed(field, config) for name, field in zip(names, fields)}
        )

    result_type = ", ".join(f"`{name}` array<float>" for name in names)
    return arrow_column(embed_each_field, result_type, *sentences_by_field.values())


def embedding_per_model(text: Column | str, configs: Sequence[EncoderConfig]) -> Column:
    """Return a text's `token_lens` and `embedding` for each model, as a struct keyed by config name."""
    if len({(config.prefixes, config.numeric_prefixes) for config in configs}) > 1:
        raise ValueError(
            "The text is split once, so all configurations need the same abbreviations."
        )

    def embed_with_each_model(documents: pa.Array) -> pa.Array:
        vocabularies = {config.vocabulary for config in configs}
        tokenized = {
            vocab: tokenizer_for(vocab).token_ids_per_sentence(documents)
            for vocab in vocabularies
        }
        results = {}
        for config in configs:
            tokens = tokenized[config.vocabulary]
            results[config.name] = to_struct_array(
                token_lens=group_like(tokens.flatten().value_lengths(), tokens),
                embedding=encode_and_average(tokens, config),
            )
        return to_struct_array(**results)

    model_result_type = "struct<token_lens: array<int>, embedding: array<float>>"
    result_type = ", ".join(
        f"`{config.name}` {model_result_type}" for config in configs
    )
    return arrow_column(
        embed_with_each_model, result_type, sentences_to_encode(text, configs[0])
    )


def sentence_embedding(sentence: Column | str, config: EncoderConfig) -> Column:
    """Return a struct of a sentence's `n_tokens` before truncation and its embedding, `pooled_output`."""

    def embed_sentences(texts: pa.Array) -> pa.Array:
        ids = tokenizer_for(config.vocabulary).token_ids(texts)
        return to_struct_array(
            n_tokens=ids.value_lengths(), pooled_output=from_matrix(encode(ids, config))
        )

    result_type = "n_tokens int, pooled_output array<float>"
    return arrow_column(
        embed_sentences, result_type, sentence, step_rows=config.batch_size
    )


def sentence_vector(token_ids: Column | str, config: EncoderConfig) -> Column:
    """Encode a list of token ids. Null is treated as an empty list, which still produces a vector."""

    def encode_sentences(ids: pa.Array) -> pa.Array:
        return from_matrix(encode(ids, config))

    return arrow_column(
        encode_sentences, "array<float>", token_ids, step_rows=config.batch_size
    )


def packed_sentence_vector(
    word_ids: str, mask: str, type_ids: str, config: EncoderConfig
) -> Column:
    """Encode an input that already includes special tokens and padding."""

    def encode_inputs(*inputs: pa.Array) -> pa.Array:
        return from_matrix(encode_packed(inputs, config))

    return arrow_column(
        encode_inputs,
        "array<float>",
        word_ids,
        mask,
        type_ids,
        step_rows=config.batch_size,
    )


def sum_of_sentence_vectors(token_lists: Column | str, config: EncoderConfig) -> Column:
    """Encode an array of token lists and return the element-wise sum of the vectors, as doubles."""

    def sum_embeddings(documents: pa.Array) -> pa.Array:
        return from_matrix(encode_and_sum(documents, config))

    return arrow_column(sum_embeddings, "array<double>", token_lists)


def mean_of_sentence_vectors(
    token_lists: Column | str, config: EncoderConfig
) -> Column:
    """Encode an array of token lists and return the unweighted mean vector, or null if the array is empty."""
    return arrow_column(
        partial(encode_and_average, config=config), "array<float>", token_lists
    )
