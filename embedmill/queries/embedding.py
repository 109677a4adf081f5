"""Sentence and document embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint, create_scratch_dir
from embedmill.functions.embeddings import tokens_and_embedding
from embedmill.models import EncoderConfig, OnnxEncoder, OrderProbeEncoder
from embedmill.operators import batching, embedding, features, pooling
from embedmill.queries.film_data import FilmData
from embedmill.schemas import EMBEDDING


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's label and the mean of its base-model sentence vectors."""
    data = FilmData(spark, data_dir)
    embedded = embedding.embed_documents(data.films(), data.encoder("base"))
    return embedded.select("doc_id", "label", "summary_num_sentences", EMBEDDING)


def embed_documents_stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each film with the small model, using a sentence-level DataFrame at each step.

    Splitting, tokenizing, packing, encoding and pooling are separate operators here, so any step
    can be persisted, inspected or run on other hardware. `embed_documents` is faster.
    """
    data = FilmData(spark, data_dir)
    config = data.encoder("small")
    sentences = features.split_sentences(data.films().select("doc_id", "summary"))
    tokens = features.tokenize(sentences, config.vocabulary).select(
        "doc_id", "sent_idx", "token_ids"
    )
    packed = batching.pack_inputs(checkpoint(tokens), config.vocabulary)
    vectors = embedding.encode_packed_inputs(packed, config)
    pooled = pooling.mean_pool(vectors, ["doc_id"], "pooled_output", config.width)
    return (
        data.table("film_summaries")
        .join(pooled, "doc_id", "left")
        .select(
            "doc_id",
            F.col("genre").alias("label"),
            F.coalesce("n_vectors", F.lit(0))
            .cast("int")
            .alias("summary_num_sentences"),
            F.col("mean_vector").alias(EMBEDDING),
        )
    )


def embed_stored_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each film's document features to Parquet, then embed the stored tokens with the small model."""
    data = FilmData(spark, data_dir)
    films = data.films().select("doc_id", "summary", "label")
    featurized = features.document_features(films, data.vocabulary, label_col="label")
    path = f"{output or create_scratch_dir(spark, 'document-features')}/features"
    featurized.write.parquet(path)
    stored = spark.read.schema(featurized.schema).parquet(path)
    return embedding.embed_features(stored, data.encoder("small"), in_steps=True)


def embed_with_model_tokenizer(
    spark: SparkSession, data_dir: str, tokenizer: str, encoder: str, width: int
) -> DataFrame:
    """Tokenize and embed each film using an ONNX `encoder` file and its `tokenizer` directory."""
    config = EncoderConfig.with_tokenizer(
        OnnxEncoder.from_file(encoder), tokenizer, width=width
    )
    films = FilmData(spark, data_dir).films()
    embedded = films.withColumn("_result", tokens_and_embedding("summary", config))
    return embedded.select("doc_id", "label", "_result.*").toDF(
        "doc_id", "label", "summary_tokens", EMBEDDING
    )


def embed_title_and_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each film's title and summary separately with the small model."""
    data = FilmData(spark, data_dir)
    text_cols = ["movie", "summary"]
    return embedding.embed_documents(
        data.films(), data.encoder("small"), text_cols
    ).drop(*text_cols)


def embed_with_two_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each film with the base model, and with the small model at a length limit of 128."""
    data = FilmData(spark, data_dir)
    configs = [data.encoder("base"), data.encoder("small", max_seq_len=128)]
    embedded = embedding.embed_with_models(data.films(), configs)
    return embedded.select("doc_id", "model_name", "n_truncated", "embedding")


def embed_with_custom_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the long documents with an encoder defined in code rather than loaded from a file."""
    data = FilmData(spark, data_dir)
    config = EncoderConfig(OrderProbeEncoder(width=32), data.vocabulary, width=32)
    return embedding.embed_documents(
        data.spread_table("documents"), config, ["text"]
    ).select(
        "doc_id",
        F.col("lang").alias("label"),
        F.col("text_num_sentences").alias("num_sentences"),
        F.col("text_average_embeddings").alias("embedding"),
    )


def encode_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each tokenized sentence with the base model."""
    data = FilmData(spark, data_dir)
    encoded = embedding.encode_sentences(
        data.spread_table("sentence_tokens"), data.encoder("base")
    )
    return encoded.drop("token_ids")


def embed_sentences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a small-model vector for each catalogue sentence to Parquet and return the stored table."""
    data = FilmData(spark, data_dir)
    films = data.films().select("doc_id", "summary")
    sentences = embedding.embed_sentences(films, data.encoder("small"))
    path = f"{output or create_scratch_dir(spark, 'sentence-embeddings')}/sentences"
    sentences.write.parquet(path)
    return spark.read.schema(sentences.schema).parquet(path)


def embed_pretokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each document of the tokenized corpus with the base model."""
    data = FilmData(spark, data_dir)
    return embedding.embed_tokenized(
        data.table("sentence_tokens"), data.encoder("base")
    ).select(
        "doc_id",
        F.col("num_sentences").cast("int").alias("summary_num_sentences"),
        F.col("n_truncated").cast("int"),
        F.col("embedding").alias(EMBEDDING),
    )
