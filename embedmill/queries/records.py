"""Write TFRecord training sets from tables, and audit existing ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import create_scratch_dir
from embedmill.operators import examples, sharding
from embedmill.plans import training_set
from embedmill.queries.film_data import FilmData
from embedmill.reports import shards as shard_reports
from embedmill.schemas import FEATURES
from embedmill.sources import tfrecord_writer
from embedmill.sources.runs import Run
from embedmill.sources.shards import verify_shards
from embedmill.sources.tfrecord_reader import read_run


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedded summary to a shard of about 50 records."""
    ids = FilmData(spark, data_dir).table("embedded_summaries").select("doc_id")
    return sharding.assign_shards(ids, key=["doc_id"])


def to_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each embedded summary as a hex-encoded Example."""
    summaries = FilmData(spark, data_dir).table("embedded_summaries")
    return examples.to_examples(summaries, FEATURES).select(
        "doc_id",
        F.lower(F.hex("example")).alias("example_hex"),
        F.octet_length("example").alias("n_bytes"),
    )


def write_tfrecords(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the embedded summaries as a new run, and return its records with their lengths and CRCs."""
    summaries = FilmData(spark, data_dir).table("embedded_summaries")
    run = Run.at(output or create_scratch_dir(spark, "tfrecords"))
    tfrecord_writer.write_tfrecords(summaries, run, FEATURES, key=["doc_id"])
    framing_cols = ["payload_length", "length_crc", "payload_crc"]
    return read_run(spark, run).select(
        "shard_id", "num_shards", *FEATURES, *framing_cols
    )


def table_to_tfrecords(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the long documents, labelled by language, as a small-model training set and return it."""
    data = FilmData(spark, data_dir)
    run = Run.at(output or create_scratch_dir(spark, "tfrecords"))
    training_set.table_to_tfrecords(
        data.table("documents"),
        run,
        data.encoder("small"),
        "text",
        "lang",
        key=["doc_id"],
    )
    return read_run(spark, run).select(*FEATURES, "num_shards")


def verify_tfrecords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the integrity status and valid record and byte counts of each file from previous runs."""
    verified = verify_shards(FilmData(spark, data_dir).shards(suffix=""))
    return verified.select("file_name", "status", "n_bytes", "n_records", "valid_bytes")


def audit_shard_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check previous batch runs for completeness and corruption."""
    runs = shard_reports.audit_runs(FilmData(spark, data_dir).shards())
    return runs.filter(F.col("prefix") == "").drop("prefix")


def profile_example_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature names, types and lengths in each previous run's records."""
    return shard_reports.profile_features(FilmData(spark, data_dir).shards())


def reconcile_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records of previous runs against the catalogue, per label."""
    data = FilmData(spark, data_dir)
    return shard_reports.reconcile(data.table("film_summaries"), data.shards())
