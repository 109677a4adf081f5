"""Queries that profile the raw corpus and estimate the cost of embedding it."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.cluster import create_scratch_dir
from embedmill.queries.film_data import FilmData
from embedmill.reports import cost, lengths, lines, vocabulary


def validate_corpus_files(
    spark: SparkSession, data_dir: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Count each input file's lines by error type and quarantine the invalid lines."""
    quarantine_folder = quarantine_folder or create_scratch_dir(spark, "faulty-lines")
    return lines.validate_files(FilmData(spark, data_dir).lines(), quarantine_folder)


def reader_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus lines that parse differently from the left and from the right."""
    return lines.find_ambiguous_lines(FilmData(spark, data_dir).lines())


def sentence_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sentence lengths in the corpus."""
    data = FilmData(spark, data_dir)
    return lengths.sentence_length_histogram(data.corpus_records(), data.vocabulary)


def approx_sentence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of sentence length, per label and overall."""
    data = FilmData(spark, data_dir)
    return lengths.sentence_length_quantiles(data.corpus_records(), data.vocabulary)


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label size statistics for the training set that the corpus would produce."""
    data = FilmData(spark, data_dir)
    return lengths.label_profile(data.corpus_records(), data.vocabulary)


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the catalogue each length limit from 32 to 512 would truncate, per label."""
    data = FilmData(spark, data_dir)
    return lengths.truncation_loss(data.films(), data.vocabulary)


def truncation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each film's base-model embedding drift when the length limit drops from 512 to 64."""
    data = FilmData(spark, data_dir)
    drift = lengths.truncation_drift(data.films(), data.encoder("base"), lower_limit=64)
    return drift.select("doc_id", "n_tokens_dropped", "distance", "cosine")


def vocabulary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary token in the corpus."""
    data = FilmData(spark, data_dir)
    return vocabulary.vocabulary_usage(data.corpus_records(), data.vocabulary)


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus words that map to the unknown token."""
    data = FilmData(spark, data_dir)
    return vocabulary.unknown_words(data.corpus_records(), data.vocabulary)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts, per input file and overall."""
    data = FilmData(spark, data_dir)
    return vocabulary.approx_distinct_words(data.corpus_records(), data.vocabulary)


def padding_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the token slots that each padding strategy would use for the tokenized corpus."""
    return cost.padding_cost(FilmData(spark, data_dir).table("sentence_tokens"))


def estimate_run_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, shard count and estimated encoder workload of a full corpus run."""
    data = FilmData(spark, data_dir)
    return cost.estimate_run_size(data.lines(), data.vocabulary)
