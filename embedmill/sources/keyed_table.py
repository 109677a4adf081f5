"""A merge-on-read table with upsert semantics: new rows replace older rows with the same key."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import (
    broadcast_if_small,
    broadcast_size_ratio,
    checkpoint_with_metrics,
    text_bytes,
)
from embedmill.operators.joins import salted_lookup
from embedmill.sources.batches import BatchFolder

PATCH_COL = "is_patch"
MAX_CONCURRENT_BROADCASTS = 4

_BUCKET_COL = "key_bucket"
_CHANGE_COLUMNS = 3

_BatchRange = tuple[int, int]


class KeyedTable:
    """A table of versioned Parquet batches, where the latest batch containing a key determines its rows.

    An upsert writes only the changed rows and modifies no existing file, so readers see the previous
    snapshot until it commits. Once there are `max_batches` batches, the most recent are compacted into one.
    The base batch is only rewritten after changes reach `max_changed_share` of its row count, so the
    amortized cost of a changed row does not grow with the table.

    With `patch_cols`, rows carry an `is_patch` flag. A patch updates only those columns of a stored
    row, so the row's large columns need not be read or rewritten.

    With multiple `buckets`, batches are hash-partitioned by key. The bucket count must never change.
    A key lookup then opens only the matching buckets. Other reads and compactions process the buckets in
    groups with few enough changed keys to broadcast, which avoids shuffling the rows.

    If keys may be skewed, `spread_by` names the columns to salt on, which should vary within a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        patch_cols: Sequence[str] = (),
        max_batches: int = 16,
        buckets: int = 1,
        max_changed_share: float = 0.25,
        spread_by: Sequence[str] = (),
    ):
        self.key = key
        self.buckets = buckets
        self.patch_cols = list(patch_cols)
        self.max_batches = max(max_batches, 3)
        self.max_changed_share = max_changed_share
        self.spread_by = list(spread_by)
        self._folder = BatchFolder(spark, path)

    def exists(self) -> bool:
        return bool(self._folder.names())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table.

        A query plan contains at most `MAX_CONCURRENT_BROADCASTS` bucket groups. If the changed keys need more,
        the rows are shuffled. Use `read_in_groups` or `compact` to avoid that.
        """
        spans = self._live_spans()
        n_groups = self._group_count(spans)
        parts = self._merge_groups(
            spans, n_groups if n_groups <= MAX_CONCURRENT_BROADCASTS else 1
        )
        return reduce(DataFrame.unionByName, parts).drop(PATCH_COL)

    def read_in_groups(self) -> Iterator[DataFrame]:
        """Return the current snapshot as disjoint DataFrames, to be processed in sequential jobs."""
        spans = self._live_spans()
        return (
            part.drop(PATCH_COL)
            for part in self._merge_groups(spans, self._group_count(spans))
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`, without aggregating changes to other keys."""
        aggregates = {
            "buckets": F.collect_set(self._bucket),
            "bytes": F.zeroifnull(F.sum(text_bytes(keys_df, self.key))),
        }
        keys_df, metrics = checkpoint_with_metrics(
            keys_df.select(self.key), **aggregates
        )
        spans = self._live_spans()
        df = self._versions(spans)
        if self.buckets > 1:
            df = df.filter(F.col(_BUCKET_COL).isin(list(metrics["buckets"])))
        lookup_df = broadcast_if_small(
            keys_df.toDF("_key"), metrics["count"], metrics["bytes"]
        )
        df = df.join(lookup_df, F.equal_null(self.key, "_key"), "semi")
        n_keys, max_key_bytes = self._changed_keys(spans)
        return self._merge(
            df, spans, min(n_keys, metrics["count"]), max_key_bytes
        ).drop(PATCH_COL)

    def deal(self, df: DataFrame, n_partitions: int) -> DataFrame:
        """Repartition `df` so that writing it produces few files per bucket."""
        sub_bucket = F.pmod(
            F.hash(self.key), F.lit(math.ceil(4 * n_partitions / self.buckets))
        )
        return df.repartition(n_partitions, self._bucket, sub_bucket)

    def replace(self, df: DataFrame) -> None:
        """Upsert `df`, replacing all existing rows with a matching key."""
        spans = self._live_spans()
        if len(spans) >= self.max_batches:
            self._fold(self._worth_folding(spans))
        version = spans[-1][1] + 1 if spans else 0
        self._add((version, version), [df])
        if self._is_worth_compacting(self._live_spans()):
            self.compact()

    def compact(self) -> None:
        """Rewrite the current snapshot as a single batch, which can be read without a join."""
        self._fold(self._live_spans())

    def superseded(self) -> list[str]:
        """Return the names of batches superseded by compaction. The table's owner may delete them."""
        return sorted(
            set(self._folder.names()) - set(map(_format_batch_name, self._live_spans()))
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.buckets))

    def _live_spans(self) -> list[_BatchRange]:
        """Return the (first, last) versions of each batch not superseded by compaction, oldest first."""
        spans = [tuple(map(int, name.split("-"))) for name in self._folder.names()]
        live_spans = []
        for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
            if not live_spans or first > live_spans[-1][1]:
                live_spans.append((first, last))
        return live_spans

    def _add(self, span: _BatchRange, parts: list[DataFrame]) -> None:
        """Write a batch, recording its approximate key count and the estimated size of its keys and patch columns."""
        key_count = F.approx_count_distinct(self.key)
        max_key_bytes = F.zeroifnull(
            F.max(text_bytes(parts[0], self.key, *self.patch_cols))
        )
        bucket_cols = {_BUCKET_COL: self._bucket} if self.buckets > 1 else {}
        bucketed_parts = (part.withColumns(bucket_cols) for part in parts)
        self._folder.add_in_parts(
            _format_batch_name(span),
            bucketed_parts,
            list(bucket_cols),
            keys=key_count,
            key_bytes=key_count * max_key_bytes,
        )

    def _changed_keys(self, spans: list[_BatchRange]) -> tuple[int, int]:
        """Estimate the key count and maximum bytes per key across `spans`, excluding the base batch."""
        batch_metrics = [
            self._folder.figures(_format_batch_name(span))
            for span in spans
            if span[0] > 0
        ]
        key_sizes = [
            metrics["key_bytes"] // metrics["keys"]
            for metrics in batch_metrics
            if metrics["keys"]
        ]
        return sum(metrics["keys"] for metrics in batch_metrics), max(
            key_sizes, default=0
        )

    def _broadcasts_needed(self, spans: list[_BatchRange]) -> int:
        n_keys, max_key_bytes = self._changed_keys(spans)
        return 1 + math.floor(
            broadcast_size_ratio(n_keys, _CHANGE_COLUMNS, n_keys * max_key_bytes)
        )

    def _group_count(self, spans: list[_BatchRange]) -> int:
        """Return the minimum number of groups of whole buckets such that each group's changes fit in a broadcast."""
        return math.ceil(
            self.buckets / max(self.buckets // self._broadcasts_needed(spans), 1)
        )

    def _is_worth_compacting(self, spans: list[_BatchRange]) -> bool:
        """Return whether the changes justify a full compaction.

        Changes that fit in one broadcast barely slow a read, whatever fraction of the table they make up.
        """
        base_count, *change_counts = (
            self._folder.figures(_format_batch_name(span))["count"] for span in spans
        )
        return (
            sum(change_counts) >= self.max_changed_share * base_count
            and self._broadcasts_needed(spans) > 1
        )

    def _worth_folding(self, spans: list[_BatchRange]) -> list[_BatchRange]:
        """Select batches to compact: the last two, plus each preceding one no larger than all later ones combined.

        A large batch is therefore skipped until at least as many rows have been written after it, so a
        long-running stream rewrites each row only a few times.
        """
        row_counts = [
            self._folder.figures(_format_batch_name(span))["count"] for span in spans
        ]
        start = len(spans) - 2
        while start > 0 and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        return spans[start:]

    def _fold(self, spans: list[_BatchRange]) -> None:
        parts = self._merge_groups(spans, self._group_count(spans))
        self._add((spans[0][0], spans[-1][1]), parts)

    def _versions(self, spans: list[_BatchRange]) -> DataFrame:
        """Union the given batches, tagging each row with the `_version` of its batch."""
        if not spans:
            raise FileNotFoundError(f"There is no table at {self._folder.path}.")
        batches = (
            self._folder.get(_format_batch_name(span)).rows.withColumn(
                "_version", F.lit(span[0])
            )
            for span in spans
        )
        return reduce(DataFrame.unionByName, batches)

    def _merge_groups(self, spans: list[_BatchRange], n_groups: int) -> list[DataFrame]:
        df, (n_keys, max_key_bytes) = self._versions(spans), self._changed_keys(spans)
        parts = (
            [df.filter(F.col(_BUCKET_COL) % n_groups == n) for n in range(n_groups)]
            if n_groups > 1
            else [df]
        )
        keys_per_group = n_keys * math.ceil(self.buckets / n_groups) // self.buckets
        return [
            self._merge(part, spans, keys_per_group, max_key_bytes) for part in parts
        ]

    def _merge(
        self, df: DataFrame, spans: list[_BatchRange], n_keys: int, max_key_bytes: int
    ) -> DataFrame:
        """Return the latest rows for each key, with patches applied.

        `df` must contain every version of its keys, of which `n_keys` have changed. Only the changed keys
        are shuffled, as long as there are few enough to broadcast.
        """
        df = df.drop(_BUCKET_COL)
        if len(spans) == 1:
            return df.drop("_version")

        version = F.col("_version")
        is_full_row = ~F.col(PATCH_COL) if self.patch_cols else F.lit(True)
        changes_df = (
            df.filter(version > 0)
            .groupBy(F.col(self.key).alias("_key"))
            .agg(
                F.max(F.when(is_full_row, version)).alias("_last_whole"),
                F.max_by(F.struct(version, *self.patch_cols), version).alias("_last"),
            )
        )
        if (
            self.spread_by
            and broadcast_size_ratio(n_keys, _CHANGE_COLUMNS, n_keys * max_key_bytes)
            > 1
        ):
            joined_df = salted_lookup(
                df,
                changes_df.withColumnRenamed("_key", self.key),
                self.key,
                self.spread_by,
            )
        else:
            lookup_df = broadcast_if_small(changes_df, n_keys, n_keys * max_key_bytes)
            joined_df = df.join(lookup_df, F.equal_null(self.key, "_key"), "left")
        # A key with only patches falls back to the base batch. If that is not being merged, keep its latest patch.
        fallback_version = F.lit(0) if spans[0][0] == 0 else F.col("_last._version")
        patched_cols = {
            name: F.when(F.col("_last").isNull(), F.col(name)).otherwise(
                F.col("_last")[name]
            )
            for name in self.patch_cols
        }
        latest_df = joined_df.filter(
            version == F.coalesce("_last_whole", fallback_version)
        )
        return latest_df.withColumns(patched_cols).drop("_version", *changes_df.columns)


def _format_batch_name(span: _BatchRange) -> str:
    return "{:08d}-{:08d}".format(*span)
