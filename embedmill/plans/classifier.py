"""Train and evaluate a classifier directly from a TFRecord training set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint
from embedmill.functions.vectors import is_finite
from embedmill.learning.classification import HOLD_OUT_EVERY, LinearClassifier
from embedmill.schemas import EMBEDDING
from embedmill.sources.tfrecord_reader import select_valid_examples, scan_examples


def train_classifier(shards_df: DataFrame, width: int, model_path: str) -> DataFrame:
    """Train a classifier on labelled records with a finite vector of length `width`, and save it.

    Every fifth record in a file is marked `held_out` and excluded from training. Returns both training
    and held-out records with the saved model's `predicted_label` and `confidence`.
    """
    records_df = select_valid_examples(
        scan_examples(shards_df, f"label string, {EMBEDDING} array<float>")
    )
    valid_df = checkpoint(
        records_df.filter(F.col("label").isNotNull() & is_finite(EMBEDDING, width))
    )
    split_df = valid_df.withColumn(
        "held_out", F.col("record_idx") % HOLD_OUT_EVERY == 0
    )
    LinearClassifier.fit(
        split_df.filter(~F.col("held_out")), "label", EMBEDDING, width
    ).save(model_path)
    model = LinearClassifier.load(shards_df.sparkSession, model_path, width)
    return model.predict(split_df, EMBEDDING).drop(EMBEDDING)
