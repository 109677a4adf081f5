"""Prune the records of deleted and updated documents from a TFRecord training set, in place.

Only digests and record indices are shuffled. A single task rewrites each affected file without the pruned
records and renames it over the original, so readers always see a complete version. An interrupted job
is safe to rerun.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.cluster import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    get_shared_dir,
    estimate_task_count,
)
from embedmill.formats import framing
from embedmill.operators.features import require_text_columns
from embedmill.operators.joins import content_digest, salted_anti_join
from embedmill.schemas import TEXT_SCHEMA
from embedmill.sources.quarantine import quarantine
from embedmill.sources.shards import shards_in_folder
from embedmill.sources.tfrecord_reader import MALFORMED, scan_examples
from embedmill.tasks import Batches, arrow_column, map_batches, slice_batches

_STALE = "stale"
_REMAINDER_ROW_BYTES = 1 << 20


def prune_stale_records(
    spark: SparkSession,
    folder: str,
    catalogue: DataFrame,
    quarantine_folder: str,
    revisions: DataFrame | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Keep only records whose text and label exactly match a current document's `summary` and `genre`.

    Current documents are the `catalogue` with the latest of any `revisions` applied per `doc_id`. Matching
    is null-safe and ignores vectors, and duplicates of a matching record are kept. File names and record
    order are preserved, and emptied files are kept. Files with nothing to prune are not rewritten.

    Malformed payloads are also removed, as is everything from a file's first corrupt record onward. These
    bytes are quarantined before any file changes. A corrupt tail is stored in chunks, each with its `offset`
    in the original file.

    Returns `file_name`, `n_stale`, `n_malformed`, `fault`, `n_bytes` and `n_bytes_kept` for each affected
    file. With `dry_run`, returns this report without quarantining or rewriting anything.
    """
    require_text_columns(catalogue, "summary", "genre")
    folder = storage.qualify_path(folder)
    if storage.is_file(folder):
        raise ValueError(
            f"{folder} is a file, but it is a folder of shards that is pruned."
        )
    shards_df = shards_in_folder(spark, folder)
    records_df = checkpoint(_describe_records(shards_df))
    valid_df = records_df.filter(F.col("fault").isNull())
    key_cols = ["file_name", "record_idx"]
    stale_df = salted_anti_join(
        valid_df, _get_current_digests(catalogue, revisions), "digest", salt=key_cols
    )
    invalid_df = records_df.filter(F.col("fault").isNotNull())
    deletes_df = checkpoint(
        stale_df.withColumn("fault", F.lit(_STALE))
        .union(invalid_df)
        .select(*key_cols, "fault", "size")
    )

    metric_exprs = {
        "records": F.sum("n_records"),
        "name_bytes": F.sum(F.octet_length("file_name")),
    }
    files_df, metrics = checkpoint_with_metrics(
        _plan_file_rewrites(shards_df, records_df, deletes_df), **metric_exprs
    )
    if metrics["count"] and not dry_run:
        num_tasks = estimate_task_count(spark, metrics["records"] + metrics["count"])
        malformed_df = records_df.filter(F.col("fault") == MALFORMED).select(
            *key_cols, "fault", "payload"
        )
        quarantine_df = _read_corrupt_tails(files_df, folder, num_tasks).unionByName(
            malformed_df, allowMissingColumns=True
        )
        quarantine(quarantine_df, quarantine_folder)
        sizes_df = files_df.select("file_name", "n_bytes", "n_bytes_kept")
        rewrite_df = deletes_df.select(key_cols).join(
            broadcast_if_small(sizes_df, metrics["count"], metrics["name_bytes"]),
            "file_name",
        )
        _rewrite_files(
            rewrite_df.repartition(num_tasks, "file_name").sortWithinPartitions(
                key_cols
            ),
            folder,
        )
    return files_df.select(
        "file_name", "n_stale", "n_malformed", "fault", "n_bytes", "n_bytes_kept"
    )


def _describe_records(shards_df: DataFrame) -> DataFrame:
    return scan_examples(shards_df, TEXT_SCHEMA).select(
        "file_name",
        "record_idx",
        "fault",
        "payload",
        F.zeroifnull(F.col("payload_length") + framing.FRAMING_BYTES).alias("size"),
        content_digest("example.summary", "example.label").alias("digest"),
    )


def _get_current_digests(
    catalogue: DataFrame, revisions: DataFrame | None
) -> DataFrame:
    digest = content_digest("summary", "genre")
    if revisions is None:
        return catalogue.select(digest.alias("digest"))
    revision = F.struct(
        "revised_at", "revision_id", F.when(~F.col("deleted"), digest).alias("digest")
    )
    latest_df = revisions.groupBy("doc_id").agg(F.max(revision).alias("latest"))
    joined_df = catalogue.select("doc_id", digest.alias("listed")).join(
        latest_df, "doc_id", "full"
    )
    current_digest = F.when(F.col("latest").isNull(), F.col("listed")).otherwise(
        F.col("latest.digest")
    )
    return joined_df.select(current_digest.alias("digest"))


def _plan_file_rewrites(
    shards_df: DataFrame, records_df: DataFrame, deletes_df: DataFrame
) -> DataFrame:
    """Return one row per file to rewrite. `n_records` and `valid_bytes` cover the data before any `fault`."""
    fault = F.col("fault")
    delete_stats_df = deletes_df.groupBy("file_name").agg(
        F.count_if(fault == _STALE).alias("n_stale"),
        F.count_if(fault == MALFORMED).alias("n_malformed"),
        F.max(F.when(~fault.isin(_STALE, MALFORMED), fault)).alias("fault"),
        F.sum("size").alias("lost_bytes"),
    )
    valid_stats_df = records_df.groupBy("file_name").agg(
        F.count_if(F.col("size") > 0).alias("n_records"),
        F.sum("size").alias("valid_bytes"),
    )
    files_df = delete_stats_df.join(valid_stats_df, "file_name").join(
        shards_df.select("file_name", "n_bytes").distinct(), "file_name"
    )
    return files_df.withColumn(
        "n_bytes_kept", F.col("valid_bytes") - F.col("lost_bytes")
    )


def _read_corrupt_tails(files_df: DataFrame, folder: str, num_tasks: int) -> DataFrame:
    """Read each corrupt file from its first fault to the end, returning one bounded-size chunk per row."""

    def read_chunk(file_names: pa.Array, offsets: pa.Array) -> pa.Array:
        filesystem, path = storage.locate(f"{folder}/{file_names[0].as_py()}")
        with filesystem.open_input_file(path) as file:
            return pa.array(
                [file.read_at(_REMAINDER_ROW_BYTES, offsets[0].as_py())], pa.binary()
            )

    offsets = F.sequence(
        "valid_bytes", F.col("n_bytes") - 1, F.lit(_REMAINDER_ROW_BYTES)
    )
    chunks_df = files_df.filter(F.col("fault").isNotNull()).select(
        "file_name",
        F.col("n_records").alias("record_idx"),
        "fault",
        F.explode(offsets).alias("offset"),
    )
    payload = arrow_column(read_chunk, "binary", "file_name", "offset", step_rows=1)
    return chunks_df.repartition(num_tasks, "file_name", "offset").withColumn(
        "payload", payload
    )


def _rewrite_files(deletes_df: DataFrame, folder: str) -> None:
    """Rewrite files without the records listed in `deletes_df`.

    The input must be partitioned by `file_name` and sorted within partitions by `file_name` and `record_idx`.
    """
    with storage.staging_folder(
        folder, get_shared_dir(deletes_df.sparkSession)
    ) as staging_dir:

        def rewrite_partition(batches: Batches) -> Batches:
            rows = (
                row for batch in slice_batches(batches) for row in batch.to_pylist()
            )
            for (file_name, *sizes), file_rows in groupby(
                rows, itemgetter("file_name", "n_bytes", "n_bytes_kept")
            ):
                rewrite_without_records(
                    f"{folder}/{file_name}",
                    (row["record_idx"] for row in file_rows),
                    *sizes,
                    staging_dir,
                )
            yield from ()

        map_batches(deletes_df, rewrite_partition, "unused int").collect()


def rewrite_without_records(
    uri: str,
    delete_indices: Iterator[int],
    n_bytes: int,
    n_bytes_kept: int,
    staging_dir: str,
) -> None:
    """Atomically replace a file of `n_bytes` with its valid records, skipping `delete_indices` (ascending).

    Files only ever shrink, so a retried task can tell from the size that the indices no longer apply.
    """
    filesystem, path = storage.locate(uri)
    with filesystem.open_input_file(path) as input_file:
        if input_file.size() == n_bytes_kept:
            return
        with storage.atomic_output(uri, staging_dir) as output_file:
            next_delete_idx, bytes_written = next(delete_indices, None), 0
            for record_idx, record in enumerate(_read_valid_records(input_file)):
                if record_idx == next_delete_idx:
                    next_delete_idx = next(delete_indices, None)
                else:
                    bytes_written += output_file.write(record)
            if (input_file.size(), bytes_written) != (n_bytes, n_bytes_kept):
                raise OSError(
                    f"{uri} changed while it was being pruned, and is left as it is."
                )


def _read_valid_records(file: pa.NativeFile) -> Iterator[bytes]:
    for records in framing.read_records(file, 0, file.size()):
        yield from framing.frame_records(
            records.payloads,
            (records.length_crcs.tolist(), records.payload_crcs.tolist()),
        )
