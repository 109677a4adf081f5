"""Compact many small shards into a few large ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.cluster import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    estimate_task_count,
)
from embedmill.formats.framing import FRAMING_BYTES
from embedmill.operators.joins import rows_digest
from embedmill.operators.sharding import assign_shards_round_robin
from embedmill.sources.many_runs import begin_runs
from embedmill.sources.quarantine import quarantine
from embedmill.sources.runs import extract_run_stamp, format_shard_name
from embedmill.sources.shards import (
    shards_in_folder,
    find_shards_by_name,
    verify_shards,
)
from embedmill.sources.tfrecord_reader import scan_records
from embedmill.sources.tfrecord_writer import FILE_COL, RECORD_COLS, PlannedFiles

RECORDS_PER_COMPACT_SHARD = 1000

_RECORD_KEY = ["file_name", "record_idx"]


def compact_tfrecords(
    spark: SparkSession,
    source: str,
    destination: str,
    quarantine_folder: str,
    records_per_shard: int = RECORDS_PER_COMPACT_SHARD,
) -> DataFrame:
    """Copy each run's valid records, byte for byte, into larger shards with the same run stamp.

    Source files are read and verified once, and record checksums are preserved. All runs share one
    shuffle but are written to separate shards. Corrupt files are listed in the quarantine. An interrupted
    compaction can be rerun, unless the records of a run it already started have changed.

    Returns one row per run with `n_files_before`, plus `n_files_after`, `n_records`, `n_bytes` and
    `crc_sum` computed by verifying the output files.
    """
    shards_df = shards_in_folder(spark, source)
    destination = storage.qualify_path(destination)
    scanned_df = checkpoint(scan_records(shards_df))
    files_df = checkpoint(_summarize_files(shards_df, scanned_df))
    quarantine(
        files_df.filter(F.col("status").isNotNull()).drop("digest"), quarantine_folder
    )

    num_shards = F.greatest(
        F.ceil(F.sum("n_records") / records_per_shard), F.lit(1)
    ).alias("num_shards")
    runs_df, metrics = checkpoint_with_metrics(
        _summarize_runs(files_df, num_shards, rows_digest(files_df).alias("digest")),
        records=F.zeroifnull(F.sum("n_records")),
        shards=F.zeroifnull(F.sum("num_shards")),
        stamps=F.zeroifnull(F.sum(F.octet_length("run_stamp"))),
    )
    plans_df = runs_df.select("run_stamp", "num_shards", F.col("digest").alias("input"))
    is_new = begin_runs(plans_df, metrics["count"], destination, records_per_shard)

    shard_counts_df = broadcast_if_small(
        runs_df.select("run_stamp", "num_shards"), metrics["count"], metrics["stamps"]
    )
    valid_df = scanned_df.filter(F.col("fault").isNull()).withColumn(
        "run_stamp", extract_run_stamp("file_name")
    )
    records_df = valid_df.join(shard_counts_df, "run_stamp")
    sharded_df = assign_shards_round_robin(
        records_df,
        _RECORD_KEY,
        records_per_shard,
        metrics["records"],
        per=["run_stamp"],
    )
    shard_name = format_shard_name(
        "", F.col("shard_id"), F.col("num_shards"), F.col("run_stamp")
    )
    output_df = sharded_df.withColumn(FILE_COL, shard_name)
    output_df = output_df.withColumnsRenamed(
        dict(zip(["payload", "length_crc", "payload_crc"], RECORD_COLS))
    )
    all_shards_df = runs_df.withColumn(
        "shard_id", F.explode(F.sequence(F.lit(0), F.col("num_shards") - 1))
    )
    shard_names_df = all_shards_df.select(shard_name).repartition(
        estimate_task_count(spark, metrics["shards"])
    )
    planned_files = PlannedFiles(
        destination, shard_names_df, metrics["shards"], records_per_shard
    )
    planned_files.write(output_df, RECORD_COLS, _RECORD_KEY, is_new=is_new)

    written_df, _ = find_shards_by_name(shard_names_df, destination)
    aggregates = F.sum("n_bytes").alias("n_bytes"), (F.sum("crc_sum") % 2**32).alias(
        "crc_sum"
    )
    stats_df = _summarize_runs(
        verify_shards(written_df), *aggregates
    ).withColumnRenamed("n_files", "n_files_after")
    return runs_df.select("run_stamp", F.col("n_files").alias("n_files_before")).join(
        stats_df, "run_stamp", "left"
    )


def _summarize_files(shards_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Return one row per file, including empty files, with any fault as `status` and a digest of its records."""
    record_stats_df = scanned_df.groupBy("file_name").agg(
        F.max("fault").alias("status"),
        F.count("payload").alias("n_records"),
        F.sum(F.octet_length("payload") + FRAMING_BYTES).alias("valid_bytes"),
        F.bit_xor(F.xxhash64("record_idx", "length_crc", "payload_crc")).alias(
            "digest"
        ),
    )
    files_df = (
        shards_df.select("file_name", "n_bytes")
        .distinct()
        .join(record_stats_df, "file_name", "left")
    )
    return files_df.fillna(0, ["n_records", "valid_bytes"])


def _summarize_runs(files_df: DataFrame, *aggregates: Column) -> DataFrame:
    return files_df.groupBy(extract_run_stamp("file_name").alias("run_stamp")).agg(
        F.count("*").alias("n_files"),
        F.sum("n_records").alias("n_records"),
        *aggregates
    )
