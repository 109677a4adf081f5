"""Incrementally update stored tables from streaming feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embedmill.functions.sentences import Abbreviations, sentences
from embedmill.functions.tokens import input_length, token_count_per_sentence
from embedmill.functions.vectors import sum_over
from embedmill.models import EncoderConfig, Vocabulary
from embedmill.models.encoder import MAX_SEQ_LEN
from embedmill.operators.pooling import (
    deduplicate_sentences,
    concat_slices,
    pool_slices,
)
from embedmill.operators.repeats import deduplicate_by_keys
from embedmill.plans.embedding_tables import BUCKETS, DocumentEmbeddingTable
from embedmill.schemas import REVISION_SCHEMA, SENTENCE_VECTOR_SCHEMA
from embedmill.sources.keyed_table import KeyedTable
from embedmill.streaming.feeds import Feed
from embedmill.tasks import ship_package


def stream_upsert_embeddings(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    config: EncoderConfig,
    n_buckets: int = BUCKETS,
) -> StreamingQuery:
    """Merge a feed of upserts and deletes into a `DocumentEmbeddingTable`.

    The table itself tracks the latest revision, so the stream is stateless.
    """
    ship_package(spark)

    def merge_batch(revisions_df: DataFrame, batch_id: int) -> None:
        DocumentEmbeddingTable(revisions_df.sparkSession, table_path, n_buckets).merge(
            revisions_df, config
        )

    return feed.start(feed.read_parquet(spark, REVISION_SCHEMA), merge_batch)


def stream_mean_pool(
    spark: SparkSession, feed: Feed, table_path: str, width: int
) -> StreamingQuery:
    """Maintain `n_sentences`, `n_vectors` and `mean_vector` per `doc_id` in a `KeyedTable`.

    The state holds the keys of the sentences seen and one running sum per document, never the
    individual vectors. Each micro-batch upserts only the documents that it changed.
    """
    vectors_df = deduplicate_sentences(feed.read_parquet(spark, SENTENCE_VECTOR_SCHEMA))
    slices_df = pool_slices(
        vectors_df, ["doc_id"], "pooled_output", width, count_col="n_sentences"
    )
    upsert_batch = _make_upsert_writer(table_path, "doc_id")
    return feed.start(
        slices_df,
        lambda batch_df, batch_id: upsert_batch(
            concat_slices(batch_df, width), batch_id
        ),
    )


def stream_daily_encoder_load(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    vocabulary: Vocabulary,
    max_seq_len: int = MAX_SEQ_LEN,
    abbreviations: Abbreviations = Abbreviations(),
) -> StreamingQuery:
    """Maintain the sentence and token slot counts for each day's revisions in a `KeyedTable`.

    The key is `revised_on`. Duplicate revisions count once, and a late revision updates the day on
    which it was made. `n_late` counts revisions that took more than 24 hours to arrive.
    """
    revisions_df = deduplicate_by_keys(
        feed.read_parquet(spark, REVISION_SCHEMA), ["revision_id"]
    )
    text = F.when(~F.col("deleted"), F.col("summary"))
    is_late = F.col("received_at") > F.col("revised_at") + F.expr("INTERVAL 24 HOURS")
    token_counts = token_count_per_sentence(sentences(text, *abbreviations), vocabulary)
    daily_df = (
        revisions_df.withColumn("_lengths", token_counts)
        .groupBy(F.col("revised_at").cast("date").alias("revised_on"))
        .agg(
            F.count("*").alias("n_revisions"),
            F.count_if("deleted").alias("n_removals"),
            F.count_if(is_late).alias("n_late"),
            F.sum(F.array_size("_lengths")).alias("n_sentences"),
            F.sum(sum_over("_lengths", lambda n: input_length(n, max_seq_len))).alias(
                "n_slots"
            ),
        )
    )
    return feed.start(daily_df, _make_upsert_writer(table_path, "revised_on"))


def _make_upsert_writer(table_path: str, key: str) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that upserts by `key`. Rows are replaced in full, so it is idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        KeyedTable(batch_df.sparkSession, table_path, key).replace(batch_df)

    return upsert_batch
