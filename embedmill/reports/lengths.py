"""Report sentence lengths in WordPiece tokens and the impact of truncation.

The input has one row per document, with `summary` and, for per-label reports, `label`. To
profile an export, pass the `abbreviations` from its encoder configuration.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.arrays import list_offsets, to_struct_array, to_matrix
from embedmill.cluster import checkpoint_with_metrics
from embedmill.functions.embeddings import sentences_to_encode
from embedmill.functions.sentences import Abbreviations, has_sentence, sentences
from embedmill.functions.tokens import (
    token_count_per_sentence,
    token_ids_per_sentence,
    tokens_cut,
)
from embedmill.functions.vectors import sum_over
from embedmill.models import EncoderConfig, Vocabulary
from embedmill.models.encoder import encode_and_average
from embedmill.models.wordpiece import tokenizer_for
from embedmill.tasks import arrow_column


def sentence_length_histogram(
    documents: DataFrame,
    vocabulary: Vocabulary,
    abbreviations: Abbreviations = Abbreviations(),
) -> DataFrame:
    """Count sentences by length, with the cumulative shares of sentences and tokens."""
    histogram = (
        documents.select(
            F.explode(_sentence_lengths(vocabulary, abbreviations)).alias("n_tokens")
        )
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_sentences"))
    )
    # A single-partition window is safe here: T tokens yield fewer than sqrt(2 T) + 1 distinct lengths.
    cumulative_window = Window.orderBy("n_tokens")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def cumulative_share(value: Column) -> Column:
        return F.try_divide(
            F.sum(value).over(cumulative_window), F.sum(value).over(total_window)
        )

    return histogram.withColumns(
        {
            "sentence_share_up_to": cumulative_share(F.col("n_sentences")),
            "token_share_up_to": cumulative_share(
                F.col("n_sentences") * F.col("n_tokens")
            ),
        }
    )


def sentence_length_quantiles(
    documents: DataFrame,
    vocabulary: Vocabulary,
    permilles: Sequence[int] = (500, 900, 990, 999),
    abbreviations: Abbreviations = Abbreviations(),
) -> DataFrame:
    """Compute sentence length quantiles per label, plus overall quantiles under a null label.

    Lengths are small integers, so an exact histogram is as cheap to merge as a quantile sketch.
    """
    histogram = (
        documents.select(
            "label",
            F.explode(_sentence_lengths(vocabulary, abbreviations)).alias("n_tokens"),
        )
        .groupingSets([["label", "n_tokens"], ["n_tokens"]], "label", "n_tokens")
        .agg(F.count("*").alias("_count"), F.grouping("label").alias("_overall"))
    )
    label_window = Window.partitionBy("_overall", "label")
    count_cols = {
        "n_sentences": F.sum("_count").over(label_window),
        "_up_to": F.sum("_count").over(label_window.orderBy("n_tokens")),
    }
    return (
        histogram.withColumns(count_cols)
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .filter(F.col("_up_to") * 1000 >= F.col("n_sentences") * F.col("permille"))
        .groupBy("_overall", "label", "permille", "n_sentences")
        .agg(F.min("n_tokens").alias("n_tokens"))
        .drop("_overall")
    )


def label_profile(
    documents: DataFrame,
    vocabulary: Vocabulary,
    abbreviations: Abbreviations = Abbreviations(),
) -> DataFrame:
    """Count records, sentences, tokens and unknown tokens per label."""
    token_ids = F.flatten("_tokens")
    doc_stats = documents.withColumn(
        "_tokens",
        token_ids_per_sentence(sentences("summary", *abbreviations), vocabulary),
    ).select(
        "label",
        F.array_size("_tokens").alias("sentences"),
        F.array_size(token_ids).alias("tokens"),
        F.array_size(F.array_remove(token_ids, vocabulary.unk_id)).alias("known"),
        F.array_max(F.transform("_tokens", F.array_size)).alias("longest"),
    )
    label_stats = doc_stats.groupBy("label").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("sentences") == 0).alias("n_without_sentences"),
        F.sum("sentences").alias("n_sentences"),
        F.sum("tokens").alias("n_tokens"),
        (F.sum("tokens") - F.sum("known")).alias("n_unknown"),
        F.max("sentences").alias("max_sentences"),
        F.coalesce(F.max("longest"), F.lit(0)).alias("max_tokens"),
    )
    profile, metrics = checkpoint_with_metrics(label_stats, records=F.sum("n_records"))
    share = (F.col("n_records") / (metrics["records"] or 1)).alias("record_share")
    return profile.select(
        "label", "n_records", share, *profile.drop("label", "n_records").columns
    )


def truncation_loss(
    documents: DataFrame,
    vocabulary: Vocabulary,
    limits: Sequence[int] = (32, 64, 128, 256, 512),
    abbreviations: Abbreviations = Abbreviations(),
) -> DataFrame:
    """Count the documents, sentences and tokens that would be truncated, per label and `max_seq_len`."""
    tokens_lost = F.transform(
        "_lengths", lambda n_tokens: tokens_cut(n_tokens, F.col("max_seq_len"))
    )
    n_truncated = F.array_size("_losses")
    return (
        documents.select(
            "label", _sentence_lengths(vocabulary, abbreviations).alias("_lengths")
        )
        .withColumn("_n_tokens", sum_over("_lengths"))
        .withColumn("max_seq_len", F.explode(F.lit(list(limits))))
        .withColumn("_losses", F.array_remove(tokens_lost, 0))
        .groupBy("label", "max_seq_len")
        .agg(
            F.count("*").alias("n_docs"),
            F.sum(F.array_size("_lengths")).alias("n_sentences"),
            F.sum("_n_tokens").alias("n_tokens"),
            F.count_if(n_truncated > 0).alias("n_docs_cut"),
            F.sum(n_truncated).alias("n_sentences_cut"),
            F.sum(sum_over("_losses")).alias("n_tokens_lost"),
        )
    )


def truncation_drift(
    documents: DataFrame, config: EncoderConfig, lower_limit: int
) -> DataFrame:
    """Measure embedding drift from lowering `max_seq_len`, excluding documents without sentences.

    Adds `n_tokens_dropped`, the Euclidean `distance`, and the `cosine` similarity (null for a zero
    vector). The encoding task returns only these three metrics, not the embeddings.
    """
    if lower_limit > config.max_seq_len:
        raise ValueError("lower_limit must not exceed the configuration's max_seq_len.")
    short_config = replace(config, max_seq_len=lower_limit)

    def measure_drift(batch: pa.Array) -> pa.Array:
        return _compute_drift_metrics(
            tokenizer_for(config.vocabulary).token_ids_per_sentence(batch),
            config,
            short_config,
        )

    result_type = "n_tokens_dropped long, distance double, cosine double"
    drift = arrow_column(
        measure_drift, result_type, sentences_to_encode("summary", config)
    )
    non_empty_docs = documents.filter(has_sentence("summary"))
    return non_empty_docs.withColumn("_drift", drift).select(
        *documents.columns, "_drift.*"
    )


def _compute_drift_metrics(
    token_lists: pa.ListArray, config: EncoderConfig, short_config: EncoderConfig
) -> pa.Array:
    lengths = np.diff(list_offsets(token_lists.flatten()))
    dropped = np.minimum(lengths, config.max_pieces) - np.minimum(
        lengths, short_config.max_pieces
    )
    n_dropped = np.diff(
        np.concatenate([[0], np.cumsum(dropped)])[list_offsets(token_lists)]
    )
    before = to_matrix(encode_and_average(token_lists, config), config.width).astype(
        np.float64
    )
    # Re-encode only documents that lose tokens; the other embeddings are unchanged.
    after, is_truncated = before.copy(), n_dropped > 0
    after[is_truncated] = to_matrix(
        encode_and_average(token_lists.filter(is_truncated), short_config), config.width
    )
    norms = np.sqrt(np.vecdot(before, before) * np.vecdot(after, after))
    cosine = pa.array(
        np.vecdot(before, after) / np.where(norms == 0, 1, norms), mask=norms == 0
    )
    delta = before - after
    return to_struct_array(
        n_tokens_dropped=n_dropped,
        distance=np.vecdot(delta, delta) ** 0.5,
        cosine=cosine,
    )


def _sentence_lengths(vocabulary: Vocabulary, abbreviations: Abbreviations) -> Column:
    return token_count_per_sentence(sentences("summary", *abbreviations), vocabulary)
