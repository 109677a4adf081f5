"""A logistic regression classifier for text quality, using structural and lexical features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import from_matrix, to_matrix
from embedmill.llm.shuffles import document_key, prepare_join_side
from embedmill.llm.texts import (
    Words,
    hash_strings,
    repeated_word_counts,
    text_or_empty,
    rebatch_by_text_bytes,
)
from embedmill.tasks import Batches, map_batches

MAX_TRAINING_ROWS = 20_000

# Each pattern defines one feature: the fraction of a text's words that match it.
_WORD_KINDS = {
    "upper case": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalized": r"^\p{Lu}",
    "without letters": r"^\P{L}*$",
    "with a digit": r"[0-9]",
    "with a symbol": r"[#*$%&|<>{}=_~^\\]",
    "ends a sentence": r"\.$",
    "ends a clause": r"[,;:]$",
    "exclaims or asks": r"[!?]$",
    "short": r"^.{1,3}$",
}
_WORD_BUCKETS = 64
_SHAPE_FEATURES = 5
FEATURE_COUNT = len(_WORD_KINDS) + _SHAPE_FEATURES + _WORD_BUCKETS

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TextClassifier:
    """A linear model that scores a text by its log-likelihood ratio of good to bad quality."""

    weights: np.ndarray
    offset: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        return extract_text_features(texts) @ self.weights + self.offset


def train_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> TextClassifier:
    """Train a classifier on `docs` joined by `doc_id` to `labels` of 1 (good) or 0 (bad).

    At most `max_rows` documents are sampled by a hash of their key; only their `FEATURE_COUNT` features,
    not their text, are collected to the driver. Null labels are ignored, and conflicting labels resolve
    to the minimum. If either class is missing, the classifier scores every text as zero.
    """
    resolved_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(F.col(label_col).cast("int")).alias("label"))
        .dropna()
    )
    keys = docs.select("doc_id", document_key(docs).alias("document")).join(
        prepare_join_side(resolved_labels), "doc_id"
    )
    sampled_keys = (
        keys.select("document", "label")
        .distinct()
        .orderBy(F.xxhash64("document"))
        .limit(max_rows)
    )
    texts = docs.select(document_key(docs).alias("document"), text_or_empty())
    sample = texts.join(F.broadcast(sampled_keys), "document")
    sample = sample.select(F.xxhash64("document").alias("rank"), "label", "text")
    featurized = map_batches(
        sample, _featurize_batches, "rank long, label int, features array<float>"
    )
    training_table = featurized.dropDuplicates(["rank"]).toArrow().sort_by("rank")
    is_positive = training_table["label"].to_numpy() > 0
    if is_positive.all() or not is_positive.any():
        return TextClassifier(np.zeros(FEATURE_COUNT), 0.0)
    return _fit(to_matrix(training_table["features"], FEATURE_COUNT), is_positive)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_COUNT` features per text, each scaled to roughly [0, 1]."""
    words = Words.of(texts)
    word_counts = np.maximum(words.counts, 1)
    pattern_counts = [
        words.total(pc.match_substring_regex(words.vocabulary, pattern))
        for pattern in _WORD_KINDS.values()
    ]
    shape_features = [
        np.log(word_counts) / 10,
        np.log1p(words.total(pc.utf8_length(words.vocabulary)) / word_counts) / 3,
        np.log1p(word_counts / (pc.count_substring(texts, "\n").to_numpy() + 1)) / 10,
        repeated_word_counts(words, window=1) / word_counts,
        repeated_word_counts(words, window=3) / word_counts,
    ]
    bucket_ids = (hash_strings(pc.utf8_lower(words.vocabulary)) % _WORD_BUCKETS).astype(
        np.int64
    )[words.codes]
    bucket_counts = np.bincount(
        words.text_index * _WORD_BUCKETS + bucket_ids,
        minlength=len(texts) * _WORD_BUCKETS,
    )
    count_features = np.column_stack(
        [*pattern_counts, bucket_counts.reshape(-1, _WORD_BUCKETS)]
    )
    return np.column_stack(
        [*shape_features, count_features / word_counts[:, None]]
    ).astype(np.float32)


def _featurize_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        yield batch.drop_columns("text").append_column(
            "features", from_matrix(extract_text_features(batch["text"]))
        )


def _fit(features: np.ndarray, is_positive: np.ndarray) -> TextClassifier:
    """Fit L2-regularized logistic regression by Newton's method, subtracting the prior log-odds from the intercept."""
    feature_means = features.mean(axis=0, dtype=np.float64)
    design_matrix = np.column_stack([features - feature_means, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (is_positive - probabilities) - _RIDGE_PENALTY * weights,
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    prior_log_odds = np.log(is_positive.sum() / (~is_positive).sum())
    return TextClassifier(
        weights[:-1], float(weights[-1] - feature_means @ weights[:-1] - prior_log_odds)
    )
