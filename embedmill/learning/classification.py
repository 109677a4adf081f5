"""Predict labels from vectors."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embedmill.arrays import from_matrix, normalize_rows, to_struct_array, to_matrix
from embedmill.cluster import checkpoint, checkpoint_with_metrics
from embedmill.functions.vectors import is_finite
from embedmill.learning.moments import compute_moments
from embedmill.learning.side_input import SideInput
from embedmill.operators.pooling import compute_centroids
from embedmill.tasks import arrow_column

HOLD_OUT_EVERY = 5

_MODEL_SCHEMA = "label string, weights array<double>, bias double, by_direction boolean"
# Scores are rounded before comparison so that ties do not depend on floating-point summation order.
_SCORE_DECIMALS = 9
_PRIOR_ROWS_PER_DIMENSION = 10


@dataclass(frozen=True)
class LinearClassifier:
    """A linear classifier on raw or L2-normalized vectors, stored as a DataFrame with one row per label.

    Training is closed-form. It fits linear discriminant analysis (LDA) to normalized vectors, since
    an embedding's norm mostly reflects the length of its text. The norm can be informative, though, so a
    nearest-centroid model on the raw vectors is used instead if it has higher training accuracy.
    """

    classes: DataFrame
    width: int

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, vector_col: str, width: int
    ) -> "LinearClassifier":
        """Train on the rows that have a non-null label and a finite vector."""
        training = checkpoint(_labelled_vectors(df, label_col, vector_col, width))
        models = [
            cls(checkpoint(fit(training, width)), width)
            for fit in (_fit_lda, _fit_nearest_centroid)
        ]
        prediction_cols = [
            model._best("vector")["label"].alias(f"guess{n}")
            for n, model in enumerate(models)
        ]
        scored_df = training.select("label", *prediction_cols)
        correct_counts_df = scored_df.select(
            [
                F.count_if(F.col(name) == F.col("label"))
                for name in scored_df.columns[1:]
            ]
        )
        return models[np.argmax(correct_counts_df.first())]

    def save(self, path: str) -> None:
        self.classes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, width: int) -> "LinearClassifier":
        return cls(spark.read.schema(_MODEL_SCHEMA).parquet(path), width)

    def predict(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Add `predicted_label` and its probability, `confidence`.

        Both are null if the vector is not finite or the training set was empty.
        """
        prediction = self._best(
            F.when(is_finite(vector_col, self.width), F.col(vector_col))
        )
        return df.withColumn("_best", prediction).select(
            *df.columns,
            F.col("_best.label").alias("predicted_label"),
            "_best.confidence",
        )

    def _best(self, vector: Column | str) -> Column:
        width = self.width

        def compute_linear_scores(
            vectors: np.ndarray, classes: pa.RecordBatch
        ) -> np.ndarray:
            inputs = (
                normalize_rows(vectors)
                if classes["by_direction"][0].as_py()
                else vectors
            )
            return (
                inputs @ to_matrix(classes["weights"], width).T
                + classes["bias"].to_numpy()
            )

        return _predict_label(
            vector, SideInput(self.classes, width), width, compute_linear_scores
        )


def nearest_centroid_confusion(
    df: DataFrame, label_col: str, vector_col: str, width: int
) -> DataFrame:
    """Compute the confusion matrix of actual labels against nearest-centroid labels."""
    labelled_df = _labelled_vectors(df, label_col, vector_col, width)
    centroids = SideInput(
        compute_centroids(labelled_df, "label", "vector", width).select(
            "label", "centroid"
        ),
        width,
    )

    def score_by_distance(vectors: np.ndarray, classes: pa.RecordBatch) -> np.ndarray:
        centres = to_matrix(classes["centroid"], width)
        sq_norms = np.vecdot(vectors, vectors)[:, None] + np.vecdot(centres, centres)
        return 2 * vectors @ centres.T - sq_norms

    label_count = F.sum("n_docs").over(Window.partitionBy("label"))
    return (
        labelled_df.withColumn(
            "nearest_label",
            _predict_label("vector", centroids, width, score_by_distance)["label"],
        )
        .groupBy("label", "nearest_label")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("label_share", F.col("n_docs") / label_count)
    )


def _labelled_vectors(
    df: DataFrame, label_col: str, vector_col: str, width: int
) -> DataFrame:
    valid_df = df.filter(F.col(label_col).isNotNull() & is_finite(vector_col, width))
    label = F.col(label_col).cast("string")
    return valid_df.select(label.alias("label"), F.col(vector_col).alias("vector"))


def _fit_lda(training: DataFrame, width: int) -> DataFrame:
    """Fit LDA on L2-normalized vectors: one Gaussian per class, with a shared covariance matrix."""

    def l2_normalize(vectors: pa.Array) -> pa.Array:
        return from_matrix(normalize_rows(to_matrix(vectors, width)))

    normalized_df = checkpoint(
        training.withColumn(
            "vector", arrow_column(l2_normalize, "array<float>", "vector")
        )
    )
    means_df, metrics = checkpoint_with_metrics(
        compute_centroids(normalized_df, "label", "vector", width),
        vectors=F.sum("n_vectors"),
    )
    # Within-class scatter is the total scatter minus the count-weighted scatter of the class means.
    weighted_df = normalized_df.select("vector", F.lit(1).alias("weight")).union(
        means_df.select("centroid", -F.col("n_vectors"))
    )
    scatter = compute_moments(weighted_df, "vector", width, F.col("weight")).products
    precision = _shrunk_precision(scatter, (metrics["vectors"] or 0) - metrics["count"])

    def compute_coefficients(centroid: pa.Array, n_vectors: pa.Array) -> pa.Array:
        centres = to_matrix(centroid, width)
        weights = centres @ precision
        bias = np.log(n_vectors.to_numpy()) - np.vecdot(weights, centres) / 2
        return to_struct_array(weights=from_matrix(weights), bias=bias)

    coefficients = arrow_column(
        compute_coefficients,
        "weights array<double>, bias double",
        "centroid",
        "n_vectors",
    )
    return means_df.withColumn("_terms", coefficients).select(
        "label", "_terms.*", F.lit(True).alias("by_direction")
    )


def _fit_nearest_centroid(training: DataFrame, width: int) -> DataFrame:
    """Fit a nearest-centroid model: spherical Gaussians with a shared variance and uniform class priors."""
    variance = (
        F.sum(F.col("n_vectors") * F.col("mean_sq_distance"))
        / F.sum("n_vectors")
        / width
    )
    means_df, metrics = checkpoint_with_metrics(
        compute_centroids(training, "label", "vector", width), variance=variance
    )
    precision = 1 / (metrics["variance"] or 1)
    sq_norm = F.aggregate("centroid", F.lit(0.0), lambda acc, x: acc + x * x)
    return means_df.select(
        "label",
        F.transform("centroid", lambda x: x * precision).alias("weights"),
        (-sq_norm * precision / 2).alias("bias"),
        F.lit(False).alias("by_direction"),
    )


def _shrunk_precision(scatter: np.ndarray, degrees_of_freedom: int) -> np.ndarray:
    """Shrink the covariance towards a scaled identity and invert it. Fewer rows per dimension mean more shrinkage."""
    width = len(scatter)
    covariance = scatter / max(degrees_of_freedom, 1)
    variance = max(np.trace(covariance) / width, 1e-9)
    prior_rows = _PRIOR_ROWS_PER_DIMENSION * width
    shrinkage = max(prior_rows / (prior_rows + degrees_of_freedom), 1e-4)
    return np.linalg.inv(
        (1 - shrinkage) * covariance + shrinkage * variance * np.eye(width)
    )


def _predict_label(
    vector: Column | str,
    classes: SideInput,
    width: int,
    score_fn: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
) -> Column:
    """Return the top-scoring `label` and its softmax `confidence`. Ties go to the first label in byte order."""

    def predict_batch(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = np.zeros((len(vectors), width))
        matrix[is_valid] = to_matrix(vectors.drop_null(), width)
        labels = pa.nulls(len(vectors), pa.string())
        max_score = np.full(len(vectors), -np.inf)
        sum_exp = np.ones(len(vectors))
        for block in classes.blocks():
            block = block.sort_by("label")
            scores = score_fn(matrix, block).round(_SCORE_DECIMALS)
            candidates = block["label"].take(scores.argmax(axis=1))
            block_max = scores.max(axis=1)
            sorts_first = (
                pc.less(candidates, labels)
                .fill_null(True)
                .to_numpy(zero_copy_only=False)
            )
            labels = pc.if_else(
                (block_max > max_score) | (block_max == max_score) & sorts_first,
                candidates,
                labels,
            )
            new_max = np.maximum(max_score, block_max)
            sum_exp = sum_exp * np.exp(max_score - new_max) + np.exp(
                scores - new_max[:, None]
            ).sum(axis=1)
            max_score = new_max
        null_mask = pa.array(~is_valid | np.isinf(max_score))
        return pa.StructArray.from_arrays(
            [labels, 1 / sum_exp], ["label", "confidence"], mask=null_mask
        )

    return arrow_column(predict_batch, "label string, confidence double", vector)
