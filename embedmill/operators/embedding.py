"""Run an encoder over documents or sentences. Other columns pass through unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.cluster import (
    broadcast_if_small,
    checkpoint_with_metrics,
    estimate_task_count,
)
from embedmill.functions.embeddings import (
    embedding_per_field,
    embedding_per_model,
    mean_of_sentence_vectors,
    packed_sentence_vector,
    sentence_embedding,
    sentence_vector,
    sentences_to_encode,
    sum_of_sentence_vectors,
)
from embedmill.functions.tokens import token_count
from embedmill.models import EncoderConfig
from embedmill.models.encoder import INPUT_NAMES
from embedmill.operators.batching import pack_inputs
from embedmill.operators.features import require_text_columns, split_sentences
from embedmill.operators.pooling import collect_ordered, mean_pool

SENTENCES_PER_PART = 1024


def embed_documents(
    documents: DataFrame, config: EncoderConfig, text_cols: Sequence[str] = ("summary",)
) -> DataFrame:
    """Add `<text>_num_sentences` and `<text>_average_embeddings` for each text column.

    The embedding is the unweighted mean of all the text's sentence vectors, or null if it has no
    sentences. No shuffle is required.
    """
    require_text_columns(documents, *text_cols)
    sentence_cols = {name: f"_{name}_sentences" for name in text_cols}
    output_cols = {}
    for name in text_cols:
        output_cols[f"{name}_num_sentences"] = F.array_size(sentence_cols[name])
        output_cols[f"{name}_average_embeddings"] = F.col("_embeddings")[name]
    return (
        documents.withColumns(
            {
                sentence_cols[name]: sentences_to_encode(name, config)
                for name in text_cols
            }
        )
        .withColumn("_embeddings", embedding_per_field(sentence_cols, config))
        .withColumns(output_cols)
        .drop("_embeddings", *sentence_cols.values())
    )


def embed_with_models(
    documents: DataFrame, configs: Sequence[EncoderConfig], text_col: str = "summary"
) -> DataFrame:
    """Return one row per document and config, with `model_name`, `n_truncated` and `embedding`.

    The documents are read once, and tokenized once per vocabulary.
    """
    require_text_columns(documents, text_col)
    if not configs or len({config.name for config in configs}) < len(configs):
        raise ValueError("Give at least one configuration, and each a name of its own.")

    def build_model_struct(config: EncoderConfig) -> Column:
        result = F.col("_results")[config.name]
        lengths_over_limit = F.filter(
            result["token_lens"], lambda length: length > config.max_pieces
        )
        return F.struct(
            F.lit(config.name).alias("model_name"),
            F.array_size(lengths_over_limit).alias("n_truncated"),
            result["embedding"].alias("embedding"),
        )

    embedded = documents.withColumn("_results", embedding_per_model(text_col, configs))
    return embedded.select(
        *documents.columns, F.inline(F.array(*map(build_model_struct, configs)))
    )


def encode_sentences(
    df: DataFrame, config: EncoderConfig, tokens_col: str = "token_ids"
) -> DataFrame:
    """Add `pooled_output`, the encoder's vector for each row's token ids."""
    return df.withColumn("pooled_output", sentence_vector(tokens_col, config))


def encode_packed_inputs(packed: DataFrame, config: EncoderConfig) -> DataFrame:
    """Replace the three array columns from `pack_inputs` with the encoder's `pooled_output`."""
    return packed.withColumn(
        "pooled_output", packed_sentence_vector(*INPUT_NAMES, config)
    ).drop(*INPUT_NAMES)


def embed_features(
    features: DataFrame,
    config: EncoderConfig,
    text_col: str = "summary",
    in_steps: bool = False,
) -> DataFrame:
    """Add `<text>_average_embeddings` to the output of `document_features`, using only its tokens.

    By default, no shuffle is required. With `in_steps`, sentences are packed, encoded and pooled as
    separate DataFrames, which shuffles and requires a unique `doc_id`. Both modes produce the same
    embeddings.
    """
    tokens_col = f"{text_col}_tokens"
    output_col = f"{text_col}_average_embeddings"
    if not in_steps:
        return features.withColumn(
            output_col, mean_of_sentence_vectors(tokens_col, config)
        )
    sentences = features.select(
        "doc_id", F.posexplode(tokens_col).alias("sent_idx", "token_ids")
    )
    packed = pack_inputs(
        sentences, config.vocabulary, None, config.chunk_size, config.max_seq_len
    )
    pooled = mean_pool(
        encode_packed_inputs(packed, config), ["doc_id"], "pooled_output", config.width
    )
    return features.join(
        pooled.select("doc_id", F.col("mean_vector").alias(output_col)),
        "doc_id",
        "left",
    )


def embed_sentences(
    documents: DataFrame, config: EncoderConfig, text_col: str = "summary"
) -> DataFrame:
    """Return one row per sentence, with `n_tokens` (before truncation), `truncated` and `pooled_output`."""
    sentences = split_sentences(
        documents, text_col, config.prefixes, config.numeric_prefixes
    )
    return sentences.withColumn(
        "_result", sentence_embedding("sentence", config)
    ).select(
        *sentences.columns,
        "_result.n_tokens",
        (F.col("_result.n_tokens") > config.max_pieces).alias("truncated"),
        "_result.pooled_output",
    )


def embed_tokenized(
    df: DataFrame, config: EncoderConfig, sentences_per_part: int = SENTENCES_PER_PART
) -> DataFrame:
    """Aggregate unordered rows of `doc_id`, `sent_idx` and `token_ids` into one row per document.

    Returns `doc_id`, `num_sentences`, `n_truncated` and `embedding`. Tokens are much smaller than
    vectors, so they are shuffled before encoding, into parts of at most `sentences_per_part`
    sentences. Single-part documents are encoded and averaged in the same task. The parts of longer
    documents are encoded in different tasks, and only their partial sums are shuffled.
    """
    in_first_part = F.col("sent_idx").between(0, sentences_per_part - 1)
    df = df.select("doc_id", "sent_idx", "token_ids")
    first_parts = df.filter(in_first_part)
    remaining_parts = df.filter(~in_first_part)
    long_doc_ids, metrics = checkpoint_with_metrics(
        remaining_parts.groupBy("doc_id").count(), sentences=F.sum("count")
    )
    if metrics["count"] == 0:
        return _embed_whole_documents(df, df.count(), config)

    long_doc_ids = broadcast_if_small(long_doc_ids, metrics["count"])
    short_documents = first_parts.join(long_doc_ids, "doc_id", "anti")
    long_documents = first_parts.join(long_doc_ids, "doc_id", "semi").unionByName(
        remaining_parts
    )
    parts = long_documents.withColumn(
        "_part", F.floor(F.col("sent_idx") / sentences_per_part)
    )
    embedded = _embed_whole_documents(
        short_documents, df.count() - metrics["sentences"], config
    )
    return embedded.unionByName(_embed_in_parts(parts, metrics["sentences"], config))


def _collect_tokens(
    df: DataFrame, keys: list[str], n_rows: int, config: EncoderConfig
) -> DataFrame:
    return (
        df.repartition(estimate_task_count(df.sparkSession, n_rows), *keys)
        .groupBy(keys)
        .agg(
            F.count("*").alias("num_sentences"),
            F.count_if(token_count("token_ids") > config.max_pieces).alias(
                "n_truncated"
            ),
            F.collect_list(F.coalesce("token_ids", F.array().cast("array<int>"))).alias(
                "_tokens"
            ),
        )
    )


def _embed_whole_documents(
    df: DataFrame, n_rows: int, config: EncoderConfig
) -> DataFrame:
    documents = _collect_tokens(df, ["doc_id"], n_rows, config)
    return documents.withColumn(
        "embedding", mean_of_sentence_vectors("_tokens", config)
    ).drop("_tokens")


def _embed_in_parts(df: DataFrame, n_rows: int, config: EncoderConfig) -> DataFrame:
    count_cols = ["num_sentences", "n_truncated"]
    components = F.posexplode(sum_of_sentence_vectors("_tokens", config)).alias(
        "_dim", "_sum"
    )
    mean = (F.col("_sum") / F.col("num_sentences")).cast("float")
    return (
        _collect_tokens(df, ["doc_id", "_part"], n_rows, config)
        .select("doc_id", *count_cols, components)
        .groupBy("doc_id", "_dim")
        .agg(*(F.sum(name).alias(name) for name in [*count_cols, "_sum"]))
        .groupBy("doc_id", *count_cols)
        .agg(collect_ordered(mean, by="_dim").alias("embedding"))
    )
