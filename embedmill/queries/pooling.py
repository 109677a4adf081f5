"""Mean pooling and validation of stored vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import create_scratch_dir
from embedmill.operators import pooling
from embedmill.queries.film_data import STORED_WIDTH, FilmData
from embedmill.reports import vectors as vector_reports
from embedmill.schemas import EMBEDDING
from embedmill.sources.quarantine import quarantine


def mean_pool(
    spark: SparkSession, data_dir: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Mean-pool each document's stored sentence vectors. Invalid vectors are quarantined."""
    vectors = FilmData(spark, data_dir).table("sentence_vectors")
    rejected = pooling.find_rejected_vectors(vectors, STORED_WIDTH)
    quarantine(
        rejected, quarantine_folder or create_scratch_dir(spark, "rejected-vectors")
    )
    return pooling.pool_sentence_vectors(vectors, STORED_WIDTH)


def attach_pooled_vectors(
    spark: SparkSession, data_dir: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Join each film to the mean of its stored vectors. Invalid and orphaned vectors are quarantined."""
    data = FilmData(spark, data_dir)
    vectors = data.table("sentence_vectors")
    films = data.table("film_summaries").select(
        "doc_id", "summary", F.col("genre").alias("label")
    )
    rejected = pooling.find_rejected_vectors(vectors, STORED_WIDTH, films)
    quarantine(
        rejected, quarantine_folder or create_scratch_dir(spark, "rejected-vectors")
    )
    return pooling.attach_pooled_vectors(films, vectors, STORED_WIDTH, EMBEDDING)


def validate_sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document's stored vectors are complete, well-formed and finite."""
    data = FilmData(spark, data_dir)
    return vector_reports.validate_sentence_vectors(
        data.table("sentence_vectors"), data.table("film_summaries"), STORED_WIDTH
    )


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's centroid and the mean squared distance of its embeddings from it."""
    embeddings = FilmData(spark, data_dir).table("embeddings")
    centroids = pooling.compute_centroids(
        embeddings, "label", "embedding", STORED_WIDTH
    )
    return centroids.withColumn("centroid", F.col("centroid").cast("array<float>"))


def embedding_dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-dimension statistics for the summary embeddings."""
    summaries = FilmData(spark, data_dir).table("embedded_summaries")
    return vector_reports.dimension_stats(summaries, EMBEDDING, STORED_WIDTH)
