"""Data quality checks for stored vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.vectors import has_width, is_complete, is_finite


def validate_sentence_vectors(
    vectors: DataFrame, documents: DataFrame, width: int
) -> DataFrame:
    """Count duplicate, missing, incomplete and non-finite sentence vectors per `doc_id`.

    A document `is_ready` for averaging if it is in `documents` and has no index gaps or invalid
    vectors. Vectors are reduced to boolean flags before the shuffle.
    """
    sentence_checks = vectors.groupBy("doc_id", "sent_idx").agg(
        F.count("*").alias("_deliveries"),
        F.bool_and(is_complete("pooled_output", width)).alias("_complete"),
        F.bool_and(is_finite("pooled_output", width)).alias("_finite"),
    )
    n_expected = F.greatest(F.max("sent_idx").cast("long") + 1, F.lit(0))
    counts = sentence_checks.groupBy("doc_id").agg(
        F.count("*").alias("n_sentences"),
        (F.sum("_deliveries") - F.count("*")).alias("n_repeats"),
        (n_expected - F.count_if(F.col("sent_idx") >= 0)).alias("n_gaps"),
        F.count_if(~F.col("_complete")).alias("n_unusable"),
        F.count_if(F.col("_complete") & ~F.col("_finite")).alias("n_nonfinite"),
    )
    known_docs = documents.select("doc_id", F.lit(True).alias("known_film"))
    n_errors = F.col("n_gaps") + F.col("n_unusable") + F.col("n_nonfinite")
    return (
        counts.join(known_docs, "doc_id", "left")
        .fillna({"known_film": False})
        .withColumn("is_ready", F.col("known_film") & (n_errors == 0))
    )


def dimension_stats(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Compute the per-dimension mean, population standard deviation and range for vectors of `width`.

    Null, NaN and infinite components are counted in `n_bad`; the rest of the vector is still included.
    """
    components = df.filter(has_width(vector_col, width)).select(
        F.posexplode(vector_col).alias("dim", "_value")
    )
    finite_value = F.when(F.abs("_value") < float("inf"), F.col("_value"))
    return components.groupBy("dim").agg(
        F.count(finite_value).alias("n_values"),
        (F.count("*") - F.count(finite_value)).alias("n_bad"),
        F.avg(finite_value).alias("mean_value"),
        F.stddev_pop(finite_value).alias("std_value"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
