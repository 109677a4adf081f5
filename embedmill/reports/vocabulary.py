"""Measure vocabulary coverage of a corpus. The input has one row per record, with `summary`."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import broadcast_if_small, checkpoint, temporary_settings
from embedmill.functions import tokens
from embedmill.models import Vocabulary
from embedmill.models.wordpiece import MAX_WORD_LENGTH, normalized_words
from embedmill.tasks import Batches, map_batches, slice_batches

# Sketches of 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14
_AGG_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def vocabulary_usage(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each vocabulary token's occurrences and the records containing it; unused tokens get 0."""
    token_counts = _count_items(
        records, tokens.token_ids("summary", vocabulary), "piece_no"
    )
    return (
        _create_vocabulary_df(records.sparkSession, vocabulary)
        .join(token_counts, "piece_no", "left")
        .fillna(0)
    )


def unknown_words(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return every normalized word that maps to [UNK], with the `reason` and its frequency."""
    word_counts = _count_items(
        records, tokens.unknown_words("summary", vocabulary), "word"
    )
    reason = F.when(F.length("word") > MAX_WORD_LENGTH, "too_long").otherwise(
        "not_covered"
    )
    return word_counts.select(
        "word", reason.alias("reason"), "n_occurrences", "n_records"
    )


def approx_distinct_words(
    records: DataFrame, vocabulary: Vocabulary, group_col: str = "file_name"
) -> DataFrame:
    """Count total, distinct and distinct out-of-vocabulary words per `group_col` and overall.

    `n_words` is exact. The distinct counts are HyperLogLog estimates, so only sketches are
    shuffled. The overall row has a null key and is computed from the union of the group sketches.
    """
    vocabulary_df = _create_vocabulary_df(
        records.sparkSession, vocabulary
    ).withColumnRenamed("piece", "word")
    vocabulary_bytes = len("".join(vocabulary.pieces).encode())
    sketches = (
        _partial_word_counts(records, group_col, vocabulary.lower_case)
        .join(
            broadcast_if_small(vocabulary_df, len(vocabulary.pieces), vocabulary_bytes),
            "word",
            "left",
        )
        .withColumn("_unlisted", F.when(F.col("piece_no").isNull(), F.col("word")))
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("n_words"),
            F.hll_sketch_agg("word", _SKETCH_BITS).alias("distinct_words"),
            F.hll_sketch_agg("_unlisted", _SKETCH_BITS).alias("distinct_unlisted"),
        )
    )
    # By default, a task with more than 128 groups falls back from hash to sort-based aggregation.
    with temporary_settings(
        records.sparkSession, {_AGG_FALLBACK_THRESHOLD_CONF: "2048"}
    ):
        sketches = checkpoint(sketches)
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("distinct_words", "distinct_unlisted")
    ]
    return sketches.rollup(group_col).agg(F.sum("n_words").alias("n_words"), *estimates)


def _partial_word_counts(
    records: DataFrame, group_col: str, lower_case: bool
) -> DataFrame:
    """Pre-aggregate counts by `group_col` and `word`, so each pair is sent to the JVM only once per batch."""

    def count_per_group(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = normalized_words(batch["summary"], lower_case)
            pairs = pa.table(
                {
                    group_col: batch[group_col].take(words.value_parent_indices()),
                    "word": words.flatten(),
                }
            )
            counts = pairs.group_by([group_col, "word"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns([group_col, "word", "count"]).to_batches()

    schema = records.select(group_col).schema.add("word", "string").add("count", "long")
    return map_batches(records.select(group_col, "summary"), count_per_group, schema)


def _count_items(records: DataFrame, items: Column, item_col: str) -> DataFrame:
    """Count each array item's occurrences and the records containing it in a single pass."""
    exploded_items = F.posexplode(F.concat("_items", F.array_distinct("_items"))).alias(
        "_position", item_col
    )
    is_occurrence = F.col("_position") < F.col("_size")
    return (
        records.select(items.alias("_items"))
        .withColumn("_size", F.array_size("_items"))
        .select("_size", exploded_items)
        .groupBy(item_col)
        .agg(
            F.count_if(is_occurrence).alias("n_occurrences"),
            F.count_if(~is_occurrence).alias("n_records"),
        )
    )


def _create_vocabulary_df(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    token_ids = pa.array(range(len(vocabulary.pieces)), pa.int64())
    return spark.createDataFrame(
        pa.table({"piece_no": token_ids, "piece": list(vocabulary.pieces)})
    )
