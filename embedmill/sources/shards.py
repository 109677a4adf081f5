"""Discover and verify TFRecord files.

Readers work on a DataFrame of *shards*: file byte ranges that each start at a record boundary. Build one
from a folder with `shards_in_folder`, or from a table of file contents with `shards_in_table`, and filter
it by `file_name` to read a subset. If the names are known, `find_shards_by_name` avoids listing the folder.
"""

import math
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from embedmill import storage
from embedmill.cluster import checkpoint, checkpoint_with_metrics, drop_size_estimate
from embedmill.formats import framing
from embedmill.sources.files import find_existing_files
from embedmill.sources.listing import Listing
from embedmill.sources.runs import SUFFIX
from embedmill.tasks import Batches, map_batches

_TASK_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 8 << 20
_OPEN_COST_BYTES = 128 << 10

_SHARD_STATS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_bytes": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_records": pa.int64(),
        "crc_sum": pa.int64(),
        "fault": pa.string(),
    }
)


def shards_in_folder(
    spark: SparkSession,
    folder: str,
    suffix: str = SUFFIX,
    split_bytes: int | None = None,
) -> DataFrame:
    """Return shards for the files in `folder` whose names end in `suffix`, including empty files.

    Files larger than twice `split_bytes` are split into byte ranges, which takes an extra pass over them.
    By default this applies to files larger than half the total bytes per core.
    """
    uri = storage.qualify_path(folder)
    listing = Listing.of(spark, uri, suffix)
    parent = posixpath.dirname(uri) if storage.is_file(uri) else uri
    tasks = _compute_task_count(spark, listing.n_files, listing.total_bytes)
    return _build_shards(
        listing.dealt(spark, tasks),
        parent,
        tasks,
        listing.total_bytes,
        listing.largest,
        split_bytes,
    )


def find_shards_by_name(names_df: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Return shards for the files in `names_df` that exist in `folder`, and the number of files found."""
    aggregates = {
        "total": F.zeroifnull(F.sum("n_bytes")),
        "largest": F.zeroifnull(F.max("n_bytes")),
    }
    files_df, metrics = checkpoint_with_metrics(
        find_existing_files(names_df, folder), **aggregates
    )
    tasks = _compute_task_count(
        names_df.sparkSession, metrics["count"], metrics["total"]
    )
    # Drop the file list's size estimate so that Spark does not broadcast the much larger record data in a join.
    balanced_df = drop_size_estimate(files_df).repartition(tasks)
    return (
        _build_shards(
            balanced_df,
            storage.qualify_path(folder),
            tasks,
            metrics["total"],
            metrics["largest"],
        ),
        metrics["count"],
    )


def shards_in_table(files_df: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    """Return shards from a table of `file_name` and `file_bytes`, keeping names that end in `suffix`."""
    matching_df = files_df.where(F.col("file_name").endswith(suffix)).select(
        "file_name", "file_bytes"
    )
    return _with_full_file_range(
        matching_df.withColumn("n_bytes", F.octet_length("file_bytes").cast("long"))
    )


def verify_shards(shards: DataFrame) -> DataFrame:
    """Return one row per file with its `status`: `ok`, `empty` or the first error found.

    `n_records` and `valid_bytes` cover the valid records before the error, and `crc_sum` is the sum of
    their payload checksums modulo 2^32.
    """
    is_empty = F.col("n_bytes") == 0
    return (
        _compute_shard_stats(shards)
        .groupBy("file_name", "n_bytes")
        .agg(
            F.coalesce(F.max("fault"), F.when(is_empty, "empty").otherwise("ok")).alias(
                "status"
            ),
            F.sum("n_records").alias("n_records"),
            F.max("end").alias("valid_bytes"),
            (F.sum("crc_sum") % 2**32).alias("crc_sum"),
        )
    )


def open_shards(batches: Batches) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each shard row with an open handle to its file. Runs inside a task."""
    for batch in batches:
        for row_index in range(len(batch)):
            [shard] = batch.slice(row_index, 1).to_pylist()
            if "file_bytes" in shard:
                yield shard, pa.BufferReader(shard["file_bytes"])
                continue
            filesystem, path = storage.locate(f"{shard['folder']}/{shard['file_name']}")
            with filesystem.open_input_file(path) as file:
                yield shard, file


def _build_shards(
    files_df: DataFrame,
    folder: str,
    tasks: int,
    total_bytes: int,
    largest: int,
    split_bytes: int | None = None,
) -> DataFrame:
    bytes_per_core = (
        total_bytes // files_df.sparkSession.sparkContext.defaultParallelism
    )
    split_bytes = split_bytes or max(_MIN_SPLIT_BYTES, bytes_per_core // 4)
    is_large = F.col("n_bytes") > 2 * split_bytes
    shards = _with_full_file_range(files_df.where(~is_large))
    if largest > 2 * split_bytes:
        ranges_df = _split_large_files(
            files_df.where(is_large), folder, split_bytes, tasks
        )
        shards = shards.unionByName(checkpoint(ranges_df).repartition(tasks))
    return shards.withColumn("folder", F.lit(folder))


def _compute_task_count(spark: SparkSession, n_files: int, total_bytes: int) -> int:
    """Return a task count that is a multiple of the core count and bounds the bytes and files per task."""
    cores = spark.sparkContext.defaultParallelism
    cost_bytes = total_bytes + n_files * _OPEN_COST_BYTES
    return cores * max(1, math.ceil(cost_bytes / (cores * _TASK_BYTES)))


def _with_full_file_range(files_df: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return files_df.withColumns(
        {"start": zero, "stop": F.col("n_bytes"), "first_record": zero}
    )


def _split_large_files(
    files_df: DataFrame, folder: str, split_bytes: int, tasks: int
) -> DataFrame:
    """Split large files at record boundaries, which TFRecord does not index.

    Each split finds a candidate start offset from a header checksum and scans its records. The offset is
    confirmed if the previous split is confirmed and ends there. The last confirmed range extends to the
    end of the file, so a false match can reduce parallelism but never loses records.
    """
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(split_bytes))
    )
    splits_df = files_df.withColumn("start", start_offsets).withColumns(
        {
            "stop": F.least(F.col("start") + split_bytes, "n_bytes"),
            "folder": F.lit(folder),
        }
    )
    file_window = Window.partitionBy("file_name").orderBy("start")
    return (
        _compute_shard_stats(splits_df.repartition(tasks), guess_start=True)
        .withColumn(
            "_follows", F.col("start") == F.lag("end", default=0).over(file_window)
        )
        .withColumn("_confirmed", F.bool_and("_follows").over(file_window))
        .where("_confirmed")
        .select(
            "file_name",
            "n_bytes",
            "start",
            F.coalesce(F.lead("start").over(file_window), "n_bytes").alias("stop"),
            (F.sum("n_records").over(file_window) - F.col("n_records")).alias(
                "first_record"
            ),
        )
    )


def _compute_shard_stats(shards: DataFrame, guess_start: bool = False) -> DataFrame:
    def scan_shard(shard: dict, file: pa.NativeFile) -> dict | None:
        start = shard["start"]
        if guess_start and start > 0:
            start = framing.find_header(file, start, shard["stop"])
        if start is None:
            return None
        stats = {"file_name": shard["file_name"], "n_bytes": shard["n_bytes"]}
        stats.update(start=start, end=start, n_records=0, crc_sum=0)
        for records in framing.read_records(file, start, shard["stop"]):
            stats.update(end=records.end, fault=records.fault)
            stats["n_records"] += len(records.payloads)
            stats["crc_sum"] = (
                stats["crc_sum"] + int(records.payload_crcs.sum())
            ) % 2**32
        return stats

    def check_shards(batches: Batches) -> Batches:
        for batch in batches:
            shard_stats = [
                scan_shard(shard, file) for shard, file in open_shards([batch])
            ]
            yield pa.RecordBatch.from_pylist(
                [row for row in shard_stats if row], _SHARD_STATS_SCHEMA
            )

    return map_batches(shards, check_shards, from_arrow_schema(_SHARD_STATS_SCHEMA))
