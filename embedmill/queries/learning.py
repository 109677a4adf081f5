"""Classification, clustering, dimensionality reduction and search on the film embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint, create_scratch_dir
from embedmill.functions.embeddings import text_embedding
from embedmill.learning import classification
from embedmill.learning.classification import HOLD_OUT_EVERY, LinearClassifier
from embedmill.learning.clustering import cluster
from embedmill.learning.neighbours import approximate_neighbours
from embedmill.learning.projection import Projection
from embedmill.learning.search import search_texts
from embedmill.models import EncoderConfig, OnnxEncoder
from embedmill.queries.film_data import STORED_WIDTH, FilmData
from embedmill.schemas import EMBEDDING


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's genre from its small-model embedding.

    The `role` column is `no_text`, `unlabelled`, `held_out` (reserved for measuring accuracy)
    or `train`.
    """
    data = FilmData(spark, data_dir)
    config = data.encoder("small")
    vector = text_embedding("summary", config).alias("vector")
    embedded = checkpoint(
        data.spread_table("film_summaries").select("doc_id", "genre", vector)
    )
    role = (
        F.when(F.col("vector").isNull(), "no_text")
        .when(F.col("genre").isNull(), "unlabelled")
        .when(F.col("doc_id") % HOLD_OUT_EVERY == 0, "held_out")
        .otherwise("train")
    )
    films = embedded.withColumn("role", role)
    training = films.filter(F.col("role") == "train")
    predictions = LinearClassifier.fit(
        training, "genre", "vector", config.width
    ).predict(films, "vector")
    return predictions.select(
        "doc_id", "genre", "role", F.col("predicted_label").alias("predicted_genre")
    )


def nearest_centroid_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearest-centroid confusion matrix for the embedded summaries."""
    summaries = FilmData(spark, data_dir).table("embedded_summaries")
    return classification.nearest_centroid_confusion(
        summaries, "label", EMBEDDING, STORED_WIDTH
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embedded summaries into 20 clusters without using their labels."""
    summaries = FilmData(spark, data_dir).table("embedded_summaries")
    clustered = cluster(summaries, EMBEDDING, STORED_WIDTH, k=20)
    return clustered.select("doc_id", "label", "cluster_id", "sq_distance")


def reduce_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project the summary embeddings onto 16 principal components and save the projection for reuse."""
    summaries = FilmData(spark, data_dir).table("embedded_summaries")
    path = f"{output or create_scratch_dir(spark, 'projection')}/projection.json"
    Projection.fit(summaries, EMBEDDING, STORED_WIDTH, n_axes=16).save(path)
    reduced = Projection.load(path).apply(summaries, EMBEDDING)
    return reduced.select("doc_id", "centred_sq_norm", "reduced", "sq_error")


def search_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten films most similar to each search phrase, using the base model."""
    data = FilmData(spark, data_dir)
    return search_texts(
        data.films(), data.table("search_phrases"), data.encoder("base"), k=10
    )


def search_with_model_tokenizer(
    spark: SparkSession, data_dir: str, tokenizer: str, encoder: str, width: int
) -> DataFrame:
    """Return the top ten films per search phrase, using an ONNX `encoder` file and its `tokenizer` directory."""
    data = FilmData(spark, data_dir)
    config = EncoderConfig.with_tokenizer(
        OnnxEncoder.from_file(encoder), tokenizer, width=width
    )
    return search_texts(data.films(), data.table("search_phrases"), config, k=10)


def similar_summaries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to ten approximate nearest neighbours of each embedded summary."""
    summaries = FilmData(spark, data_dir).table("embedded_summaries")
    return approximate_neighbours(summaries, "doc_id", EMBEDDING, STORED_WIDTH, k=10)
