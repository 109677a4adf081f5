"""Queries for line parsing, sentence splitting, tokenization and encoder input preparation."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.operators import batching, features, parsing
from embedmill.queries.film_data import FilmData


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the genre and summary from every corpus line containing the delimiter, including headers."""
    return parsing.parse_records(FilmData(spark, data_dir).lines(), on_malformed="drop")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalogue's summaries into sentences, indexed within each film."""
    return features.split_sentences(
        FilmData(spark, data_dir).films().select("doc_id", "summary")
    )


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every sentence in the catalogue with WordPiece."""
    vocabulary = FilmData(spark, data_dir).vocabulary
    return features.tokenize(split_sentences(spark, data_dir), vocabulary).drop(
        "sentence"
    )


def document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film with its text, per-sentence tokens and token counts, and label."""
    data = FilmData(spark, data_dir)
    films = data.films().select("doc_id", "summary", "label")
    return features.document_features(films, data.vocabulary, label_col="label")


def batch_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every tokenized sentence to a batch and a chunk."""
    sentences = FilmData(spark, data_dir).table("sentence_tokens")
    return batching.batch_by_length(sentences).drop("token_ids")


def pack_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the padded encoder input for every tokenized sentence."""
    data = FilmData(spark, data_dir)
    return batching.pack_inputs(data.table("sentence_tokens"), data.vocabulary)
