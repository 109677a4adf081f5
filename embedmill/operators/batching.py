"""Build batches, chunks and padded inputs as DataFrames, for encoders that run outside Spark.

All operators expect one row per sentence, keyed by `doc_id` and `sent_idx`, with a `token_ids` column.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.functions.tokens import input_length, token_count
from embedmill.models import Vocabulary
from embedmill.models.encoder import (
    CHUNK_SIZE,
    MAX_SEQ_LEN,
    SPECIAL_TOKENS_PER_SENTENCE,
)
from embedmill.operators.numbering import add_group_positions

MAX_BATCH_DOCUMENTS = 1000


def batch_by_id_range(batch_docs: int = MAX_BATCH_DOCUMENTS) -> Column:
    """Return the batch id `floor(doc_id / batch_docs)`, which is independent of other rows."""
    truncated_quotient = F.call_function("div", F.col("doc_id"), F.lit(batch_docs))
    return truncated_quotient - (F.col("doc_id") % batch_docs < 0).cast("long")


def batch_by_hash(
    sentences: DataFrame, mean_docs: int = MAX_BATCH_DOCUMENTS // 2
) -> Column:
    """Return a hash-based batch id with about `mean_docs` documents per batch, even for sparse ids.

    With the default, a batch size of `MAX_BATCH_DOCUMENTS` is 22 standard deviations above the mean.
    """
    n_documents = sentences.select("doc_id").distinct().count()
    return F.pmod(
        F.xxhash64("doc_id"), F.lit(max(1, math.ceil(n_documents / mean_docs)))
    )


def batch_by_length(
    sentences: DataFrame, batch_id: Column | None = None, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Split each batch into chunks by descending sentence length to reduce padding.

    Adds `n_tokens`, `batch_id`, `chunk_id` (zero-based within each batch) and `chunk_max_tokens`.
    Ties are broken by `doc_id` and `sent_idx`. If `batch_id` is omitted, documents are batched by hash.
    """
    if batch_id is None:
        batch_id = batch_by_hash(sentences)
    batched = sentences.withColumns(
        {"n_tokens": token_count("token_ids"), "batch_id": batch_id}
    )
    return _assign_chunks(batched, chunk_size)


def pack_inputs(
    sentences: DataFrame,
    vocabulary: Vocabulary,
    batch_id: Column | None = None,
    chunk_size: int = CHUNK_SIZE,
    max_seq_len: int = MAX_SEQ_LEN,
) -> DataFrame:
    """Replace `token_ids` with `input_word_ids`, `input_mask` and `input_type_ids`.

    Each sentence is truncated to fit `max_seq_len`, wrapped in [CLS] and [SEP], and padded to the
    longest sentence in its chunk. If `batch_id` is omitted, documents are batched by id range, which
    makes the result reproducible. Padding is added after the shuffle.
    """
    token_ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    truncated = sentences.withColumns(
        {
            "n_tokens": token_count("token_ids"),
            "batch_id": batch_by_id_range() if batch_id is None else batch_id,
            "token_ids": F.slice(
                token_ids, 1, max_seq_len - SPECIAL_TOKENS_PER_SENTENCE
            ),
        }
    )
    unpadded_len = input_length(F.col("n_tokens"), max_seq_len)
    padded_len = input_length(F.col("chunk_max_tokens"), max_seq_len)
    inputs = {
        "input_word_ids": F.concat(
            F.lit([vocabulary.cls_id]),
            "token_ids",
            F.lit([vocabulary.sep_id]),
            F.array_repeat(F.lit(vocabulary.pad_id), padded_len - unpadded_len),
        ),
        "input_mask": F.concat(
            F.array_repeat(F.lit(1), unpadded_len),
            F.array_repeat(F.lit(0), padded_len - unpadded_len),
        ),
        "input_type_ids": F.array_repeat(F.lit(0), padded_len),
    }
    chunked = _assign_chunks(truncated, chunk_size)
    return chunked.withColumns(inputs).drop("token_ids", "n_tokens", "chunk_max_tokens")


def _assign_chunks(batched: DataFrame, chunk_size: int) -> DataFrame:
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive.")
    return add_group_positions(
        batched.withColumn("_shortness", -F.col("n_tokens")),
        group="batch_id",
        order=["_shortness", "doc_id", "sent_idx"],
        then=partial(_add_chunk_columns, chunk_size=chunk_size),
    ).drop("_shortness", "position")


def _add_chunk_columns(numbered: DataFrame, chunk_size: int) -> DataFrame:
    max_tokens = F.max("n_tokens").over(Window.partitionBy("batch_id", "chunk_id"))
    chunk_id = F.floor(F.col("position") / chunk_size).cast("int")
    return numbered.withColumn("chunk_id", chunk_id).withColumn(
        "chunk_max_tokens", max_tokens
    )
