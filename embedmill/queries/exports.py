"""Export text files to TFRecords with a custom model or abbreviations, and return the written records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    create_scratch_dir,
)
from embedmill.functions.sentences import Abbreviations
from embedmill.models import EncoderConfig, OnnxEncoder
from embedmill.operators.features import document_features
from embedmill.plans.training_set import text_to_tfrecords
from embedmill.reports.lengths import label_profile
from embedmill.schemas import FEATURES
from embedmill.sources.runs import Run
from embedmill.sources.tfrecord_reader import read_run


def export_with_model(
    spark: SparkSession,
    source: str,
    encoder: str,
    tokenizer: str,
    width: int = 768,
    output: str | None = None,
) -> DataFrame:
    """Export text files using the ONNX file `encoder` and return the training set with its `num_shards`."""
    config = EncoderConfig.with_tokenizer(
        OnnxEncoder.from_file(encoder), tokenizer, width=width
    )
    return _export(spark, source, config, output).select(*FEATURES, "num_shards")


def export_with_abbreviations(
    spark: SparkSession,
    source: str,
    config: EncoderConfig,
    abbreviations: Abbreviations,
    output: str | None = None,
) -> DataFrame:
    """Export and return a training set, splitting sentences with custom `abbreviations`.

    The embeddings, `summary_token_lens` and `label_sentences` all use the same sentence boundaries.
    """
    config = replace(config, **abbreviations._asdict())
    records = checkpoint(_export(spark, source, config, output).select(FEATURES))
    featurized = document_features(
        records, config.vocabulary, label_col="label", abbreviations=abbreviations
    )
    profile = label_profile(records, config.vocabulary, abbreviations)
    totals = profile.select("label", F.col("n_sentences").alias("label_sentences"))
    totals, metrics = checkpoint_with_metrics(
        totals, label_bytes=F.zeroifnull(F.sum(F.octet_length("label")))
    )
    joined = featurized.join(
        broadcast_if_small(totals, metrics["count"], metrics["label_bytes"]), "label"
    )
    return joined.select(*FEATURES, "summary_token_lens", "label_sentences")


def _export(
    spark: SparkSession, source: str, config: EncoderConfig, output: str | None
) -> DataFrame:
    run = Run.at(output or create_scratch_dir(spark, "tfrecords"))
    text_to_tfrecords(spark, source, run, config, f"{run.folder}/_quarantine/export")
    return read_run(spark, run)
