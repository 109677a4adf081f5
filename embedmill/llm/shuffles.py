"""Join and grouping helpers that handle key skew."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint_with_metrics, drop_size_estimate, text_bytes
from embedmill.tasks import Batches, map_batches

MAX_BROADCAST_BYTES = 32 << 20
MAX_FILTER_VALUES = 20_000
ROWS_PER_SALT = 100_000

_MAX_SALTED_KEYS = 100_000
_ROW_BYTES = 40
_FIELD_BYTES = 8
_MIN_TASK_ROWS = 20_000
_MIN_TASK_BYTES = 2 << 20


def document_key(docs: DataFrame) -> Column:
    """Build a null-safe join key from `doc_id` and a text hash, so that only duplicate rows match."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def compact_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of small rows and coalesce its partitions based on the row count.

    Drops the size estimate that a plain checkpoint inherits. A join multiplies the estimates of its inputs, so
    in a loop the number of digits would double on each iteration until that arithmetic dominates the runtime.
    """
    return compact_checkpoint_with_metrics(rows)[0]


def compact_checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like `compact_checkpoint`, but also return the metrics from `checkpoint_with_metrics`."""
    rows, metrics = checkpoint_with_metrics(rows, **aggregates)
    return (
        drop_size_estimate(rows).coalesce(1 + metrics["count"] // _MIN_TASK_ROWS),
        metrics,
    )


def prepare_join_side(table: DataFrame, nested_bytes: Column | int = 0) -> DataFrame:
    """Materialize a table and hint a broadcast join if it is small, or a sort-merge join otherwise.

    `nested_bytes` is the per-row size of its array and struct columns.
    """
    table, size_bytes = _materialize_with_size(table, nested_bytes)
    return (
        F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table.hint("merge")
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    salt: str,
    how: str = "inner",
    nested_bytes: Column | int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `rows` to a lookup `table` on a fixed-width key that may be heavily skewed in `rows`.

    A small table is broadcast. Otherwise each hot key is salted: its rows are hashed on the `salt` column
    into a number of buckets proportional to their count, and the table's rows are replicated per bucket.
    """
    table, size_bytes = _materialize_with_size(table, nested_bytes)
    if size_bytes <= min(max_broadcast_bytes, MAX_BROADCAST_BYTES):
        return rows.join(F.broadcast(table), on, how)
    buckets_per_key = rows.groupBy(F.col(on).alias("_key")).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_parts")
    )
    hot_keys = compact_checkpoint(
        buckets_per_key.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(_MAX_SALTED_KEYS)
    )
    bucket_count = F.coalesce("_parts", F.lit(1))

    def add_salt(df: DataFrame, bucket: Column) -> DataFrame:
        with_bucket_counts = df.join(
            F.broadcast(hot_keys), F.col(on).eqNullSafe(F.col("_key")), "left"
        )
        return with_bucket_counts.select(*df.columns, bucket.alias("_part"))

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(salt), bucket_count))
    replicated_table = add_salt(
        table, F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return salted_rows.join(replicated_table.hint("merge"), [on, "_part"], how).drop(
        "_part"
    )


def count_matching_keys(keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Count the occurrences in `keys` of each value in `target_keys`. Both must have the same single column.

    A small target set becomes an `isin` filter, so other values are never counted or shuffled. Otherwise
    all keys are counted before the join.
    """
    [key], values = keys.columns, [
        value for (value,) in target_keys.take(MAX_FILTER_VALUES + 1)
    ]
    if len(values) <= MAX_FILTER_VALUES:
        return keys.filter(F.col(key).isin(values)).groupBy(key).count()
    return keys.groupBy(key).count().join(target_keys.hint("merge"), key)


def apply_rejection_filter(
    docs: DataFrame, find_rejected: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is returned by `find_rejected`, preserving all columns.

    The callback receives `document_key` as the ID, so rows with a shared or null ID are evaluated separately.
    """
    rejected = (
        find_rejected(docs.withColumn("doc_id", document_key(docs)))
        .select("doc_id")
        .distinct()
    )
    rejected_keys = prepare_join_side(
        rejected.toDF("key"), nested_bytes=3 * _FIELD_BYTES
    )
    return docs.join(rejected_keys, document_key(docs) == rejected_keys["key"], "anti")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `rejected`, preserving all columns."""
    rejected_ids = prepare_join_side(rejected.select("doc_id").distinct()).alias(
        "rejected"
    )
    return docs.alias("docs").join(
        rejected_ids, F.col("docs.doc_id").eqNullSafe(F.col("rejected.doc_id")), "anti"
    )


def map_groups(
    rows: DataFrame,
    key: str,
    order: list[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `func` to batches of complete groups and their offsets, with each group sorted by `order`.

    The caller must bound the group size, and `key` must be a non-null integer. Unlike
    `applyInArrow`, this has no per-group overhead, which matters for millions of tiny groups.
    """

    def process_partition(batches: Batches) -> Batches:
        carryover = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*carryover, batch]) if carryover else batch
            keys = batch[key].to_numpy()
            offsets = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            carryover = [batch[offsets[-1] :]]
        for batch in carryover:
            yield from func(batch, np.array([0, len(batch)]))

    partitioned = (
        rows.repartition(key) if tasks is None else rows.repartition(tasks, key)
    )
    return map_batches(
        partitioned.sortWithinPartitions(key, *order), process_partition, schema
    )


def _materialize_with_size(
    table: DataFrame, nested_bytes: Column | int
) -> tuple[DataFrame, int]:
    fixed_bytes = _ROW_BYTES + _FIELD_BYTES * len(table.columns)
    row_bytes = text_bytes(table, *table.columns) + nested_bytes + fixed_bytes
    table, metrics = checkpoint_with_metrics(table, size=F.zeroifnull(F.sum(row_bytes)))
    return table.coalesce(1 + metrics["size"] // _MIN_TASK_BYTES), metrics["size"]
