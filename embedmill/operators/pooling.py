"""Element-wise means and statistics of groups of vectors.

All operations use partial then final aggregation, so no task ever holds a large group.
Sums use double precision, and a NaN affects only its own component and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.functions.vectors import is_complete, is_finite
from embedmill.operators.joins import salted_anti_join
from embedmill.operators.repeats import deduplicate_by_keys

_COMPONENTS_PER_AGGREGATE = 64
_SENTENCES_PER_BLOCK = 256
_SENTENCE_KEY = ["doc_id", "sent_idx"]


def mean_pool(
    df: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    width: int,
    count_col: str | None = None,
) -> DataFrame:
    """Return one row per key with `n_vectors` and `mean_vector`, the unweighted mean.

    Only vectors with exactly `width` components, all non-null, are included. A key with no such vectors
    gets a count of 0 and a null mean. If set, `count_col` holds the total row count for the key.
    """
    return concat_slices(pool_slices(df, keys, vector_col, width, count_col), width)


def pool_slices(
    df: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    width: int,
    count_col: str | None = None,
) -> DataFrame:
    """Compute means per key and vector slice, the first step of `mean_pool`.

    This is a single aggregation, so it supports streaming. Vectors are sliced because Spark is slow
    to compile hundreds of sums. The sums share one count, which halves the shuffle size or streaming
    state compared with `avg`.
    """
    slice_size = min(width, _COMPONENTS_PER_AGGREGATE)
    sliced_df = df.select(
        *keys, F.when(is_complete(vector_col, width), df[vector_col]).alias("_v")
    )
    if slice_size < width:
        slices = F.array(
            *(
                F.slice("_v", start + 1, slice_size)
                for start in range(0, width, slice_size)
            )
        )
        sliced_df = sliced_df.select(*keys, F.posexplode(slices).alias("_slice", "_v"))
    means_sql = ", ".join(
        f"float(sum(get(_v, {component})) / count(_v))"
        for component in range(slice_size)
    )
    count_exprs = [F.count("*").alias(count_col)] if count_col else []
    return sliced_df.groupBy(sliced_df.columns[:-1]).agg(
        *count_exprs,
        F.count("_v").alias("n_vectors"),
        F.expr(f"array({means_sql})").alias("_means"),
    )


def concat_slices(slices_df: DataFrame, width: int) -> DataFrame:
    """Concatenate slice means into `mean_vector`, the second step of `mean_pool`.

    Requires all slices for each key, which every streaming update provides.
    """
    if "_slice" in slices_df.columns:
        vector = F.slice(F.flatten(collect_ordered("_means", by="_slice")), 1, width)
        slices_df = slices_df.groupBy(slices_df.drop("_slice", "_means").columns).agg(
            vector.alias("_means")
        )
    return slices_df.withColumn(
        "mean_vector", F.when(F.col("n_vectors") > 0, F.col("_means"))
    ).drop("_means")


def collect_ordered(value: Column | str, by: str) -> Column:
    """Collect values, such as vector components or slices, into an array sorted on the `by` column."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(by, value.alias("value"))))["value"]


def deduplicate_sentences(sentence_vectors_df: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once log or stream on `doc_id` and `sent_idx`."""
    return deduplicate_by_keys(
        sentence_vectors_df.select(*_SENTENCE_KEY, "pooled_output"), _SENTENCE_KEY
    )


def pool_sentence_vectors(sentence_vectors_df: DataFrame, width: int) -> DataFrame:
    """Deduplicate sentences and mean-pool `pooled_output` per `doc_id`.

    The deduplication shuffle also co-locates bounded blocks of each document's sentences, so vectors
    are shuffled only once. After that, only one partial sum per block is shuffled.
    """
    block_id = F.floor(F.col("sent_idx") / _SENTENCES_PER_BLOCK)
    sorted_sentences = F.sort_array(
        F.collect_set(F.struct("sent_idx", "pooled_output"))
    ).alias("_delivered")

    def is_first_occurrence(sentence: Column, index: Column) -> Column:
        return (index == 0) | (
            sentence["sent_idx"] != F.get("_delivered", index - 1)["sent_idx"]
        )

    blocks_df = sentence_vectors_df.groupBy("doc_id", block_id).agg(sorted_sentences)
    sentences_df = blocks_df.select(
        "doc_id", F.inline(F.filter("_delivered", is_first_occurrence))
    )
    return mean_pool(sentences_df, ["doc_id"], "pooled_output", width)


def attach_pooled_vectors(
    documents_df: DataFrame, sentence_vectors_df: DataFrame, width: int, output_col: str
) -> DataFrame:
    """Add `n_vectors` and the mean sentence vector to each document, joining on `doc_id`.

    Pooling runs first, so the join sees one row per document regardless of its sentence count.
    """
    return documents_df.join(
        pool_sentence_vectors(sentence_vectors_df, width), "doc_id", "left"
    ).select(
        *documents_df.columns,
        F.coalesce("n_vectors", F.lit(0)).alias("n_vectors"),
        F.col("mean_vector").alias(output_col),
    )


def find_rejected_vectors(
    sentence_vectors_df: DataFrame, width: int, documents_df: DataFrame | None = None
) -> DataFrame:
    """Return the sentence vectors excluded from pooling, with a `reason` column.

    The reason is `unusable`, or `unknown_document` for a valid vector whose `doc_id` is not in `documents_df`.
    """
    is_valid = is_complete("pooled_output", width)
    invalid_df = deduplicate_sentences(sentence_vectors_df.filter(~is_valid))
    rejected_df = invalid_df.withColumn("reason", F.lit("unusable"))
    if documents_df is None:
        return rejected_df
    unmatched_df = salted_anti_join(
        sentence_vectors_df, documents_df, "doc_id", salt=["sent_idx"]
    ).filter(is_valid)
    return rejected_df.unionByName(
        deduplicate_sentences(unmatched_df).withColumn(
            "reason", F.lit("unknown_document")
        )
    )


def compute_centroids(
    df: DataFrame, key: str, vector_col: str, width: int
) -> DataFrame:
    """Compute the `centroid` (as doubles) and `mean_sq_distance` of each key's finite vectors.

    `n_vectors` counts those vectors and `n_skipped` counts the key's other rows. Best suited to a few
    large groups: vectors are exploded to one row per component, and partial aggregation leaves very
    little to shuffle.
    """
    finite_vector = F.when(is_finite(vector_col, width), df[vector_col])
    component_stats_df = (
        df.select(key, F.posexplode_outer(finite_vector).alias("_dim", "_value"))
        .groupBy(key, "_dim")
        .agg(
            F.count("*").alias("_rows"),
            F.avg("_value").alias("_mean"),
            F.var_pop("_value").alias("_variance"),
        )
    )
    dim, row_count = F.col("_dim"), F.col("_rows")
    return component_stats_df.groupBy(key).agg(
        F.sum(F.when(dim == 0, row_count).otherwise(0)).alias("n_vectors"),
        F.sum(F.when(dim.isNull(), row_count).otherwise(0)).alias("n_skipped"),
        F.when(
            F.count(dim) > 0, F.array_compact(collect_ordered("_mean", by="_dim"))
        ).alias("centroid"),
        F.sum("_variance").alias("mean_sq_distance"),
    )
