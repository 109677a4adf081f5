"""Audit exported training sets. See `embedmill.sources.shards` for the `shards` input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embedmill.operators.joins import content_digest
from embedmill.schemas import TEXT_SCHEMA
from embedmill.sources.runs import parse_shard_name, extract_run_stamp
from embedmill.sources.shards import verify_shards
from embedmill.sources.tfrecord_reader import (
    select_valid_examples,
    scan_examples,
    scan_feature_shapes,
)

MAX_MISSING_SHARDS = 10_000_000
VALID_STATUSES = ["ok", "empty"]

_RUN_KEY_COLS = ["prefix", "run_stamp", "num_shards"]
_INDEXES_PER_BLOCK = 4096


def audit_runs(shards: DataFrame) -> DataFrame:
    """Report missing and corrupt shards per run, ignoring files that do not match the shard name pattern.

    Each streaming delivery has its own `prefix`, and therefore its own row. Indexes are compared in
    blocks, so only the missing and corrupt ones are collected per run. Fails if a run is missing
    more than `MAX_MISSING_SHARDS` shards, which a misnamed file can cause.
    """
    runs = (
        _audit_blocks(shards)
        .groupBy(_RUN_KEY_COLS)
        .agg(
            F.sum(F.array_size("_present")).alias("n_files"),
            F.sort_array(F.flatten(F.collect_list("_missing"))).alias("missing_shards"),
            F.sort_array(F.flatten(F.collect_list("_damaged.shard_id"))).alias(
                "damaged_shards"
            ),
            F.sum("n_empty").alias("n_empty"),
            F.sum("n_records").alias("n_records"),
        )
    )
    n_errors = F.array_size("missing_shards") + F.array_size("damaged_shards")
    return runs.withColumn("is_sound", n_errors == 0)


def audit_shards(shards: DataFrame) -> DataFrame:
    """Return one row per expected shard of each run, with its `shard_id` and `status`.

    The status is `missing` or comes from `verify_shards`. Unlike `audit_runs`, this collects no
    per-run lists, so it scales to runs with millions of corrupt shards. It ignores or rejects the
    same file names.
    """
    missing = F.transform(
        "_missing",
        lambda index: F.struct(
            index.alias("shard_id"), F.lit("missing").alias("status")
        ),
    )
    return _audit_blocks(shards).select(
        *_RUN_KEY_COLS, F.inline(F.concat("_present", missing))
    )


def _audit_blocks(shards: DataFrame) -> DataFrame:
    """List the present, corrupt and missing shards in each block of a run's shard indexes."""
    name_parts = parse_shard_name(F.col("file_name"))
    shard_files = shards.filter(name_parts["shard_id"] < name_parts["num_shards"])
    last_index = F.col("num_shards") - 1
    block_start = F.col("_block")
    error_message = F.format_string(
        "Names of run %s claim %d shards: too many to list.", "run_stamp", "num_shards"
    )
    is_within_limit = F.col("num_shards") - F.col("count") <= MAX_MISSING_SHARDS
    checked_end = F.when(is_within_limit, last_index).otherwise(
        F.raise_error(error_message)
    )
    expected_blocks = (
        shard_files.withColumns(name_parts)
        .groupBy(_RUN_KEY_COLS)
        .count()
        .select(
            *_RUN_KEY_COLS,
            F.explode(
                F.sequence(F.lit(0), checked_end, F.lit(_INDEXES_PER_BLOCK))
            ).alias("_block"),
        )
    )
    shard_id = F.col("shard_id")
    status = F.col("status")
    blocks = (
        verify_shards(shard_files)
        .withColumns(name_parts)
        .withColumn("_block", shard_id - shard_id % _INDEXES_PER_BLOCK)
        .unionByName(expected_blocks, allowMissingColumns=True)
        .groupBy(*_RUN_KEY_COLS, block_start)
        .agg(
            F.collect_list(
                F.when(shard_id.isNotNull(), F.struct(shard_id, status))
            ).alias("_present"),
            F.count_if(status == "empty").alias("n_empty"),
            F.sum("n_records").alias("n_records"),
        )
    )
    indexes = F.sequence(
        block_start, F.least(block_start + _INDEXES_PER_BLOCK - 1, last_index)
    )
    corrupt = F.filter("_present", lambda shard: ~shard["status"].isin(VALID_STATUSES))
    return blocks.withColumns(
        {"_damaged": corrupt, "_missing": F.array_except(indexes, "_present.shard_id")}
    )


def profile_features(shards: DataFrame) -> DataFrame:
    """Count each run's Examples by feature name, kind and length, with the run total in `run_records`."""
    shape_cols = ["feature_name", "kind", "n_values"]
    shape_counts = (
        scan_feature_shapes(shards)
        .filter(F.col("fault").isNull())
        .select("file_name", F.posexplode_outer("example").alias("_position", "_shape"))
        .select(
            extract_run_stamp("file_name").alias("run_stamp"), "_position", "_shape.*"
        )
        .groupBy("run_stamp", *shape_cols)
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.coalesce("_position", F.lit(0)) == 0).alias("_leading"),
        )
    )
    # Counting only the first exploded row counts each record once, even a record without features.
    run_records = F.sum("_leading").over(Window.partitionBy("run_stamp"))
    profile = shape_counts.select(
        "run_stamp", *shape_cols, "n_records", run_records.alias("run_records")
    )
    return profile.filter(F.col("feature_name").isNotNull())


def reconcile(
    catalogue: DataFrame,
    shards: DataFrame,
    text_col: str = "summary",
    label_col: str = "genre",
) -> DataFrame:
    """Reconcile shards with the catalogue, counting matched, missing, duplicate and unknown rows per label.

    Texts and labels must match exactly. Only text digests are shuffled, not the texts themselves.
    """

    def select_match_keys(
        df: DataFrame, text: str, label: str, in_source: bool
    ) -> DataFrame:
        return df.select(
            F.col(label).alias("label"),
            content_digest(text).alias("_digest"),
            F.lit(in_source).alias("_in_source"),
        )

    records = select_valid_examples(scan_examples(shards, TEXT_SCHEMA))
    n_source = F.col("_source")
    n_written = F.col("_written")
    n_matched = F.least(n_source, n_written)
    return (
        select_match_keys(catalogue, text_col, label_col, True)
        .unionByName(select_match_keys(records, "summary", "label", False))
        .groupBy("label", "_digest")
        .agg(
            F.count_if("_in_source").alias("_source"),
            F.count_if(~F.col("_in_source")).alias("_written"),
        )
        .groupBy("label")
        .agg(
            F.sum(n_source).alias("n_source"),
            F.sum(n_written).alias("n_written"),
            F.sum(n_matched).alias("n_matched"),
            F.sum(n_source - n_matched).alias("n_missing"),
            F.sum(F.when(n_source > 0, n_written - n_matched).otherwise(0)).alias(
                "n_repeated"
            ),
            F.sum(F.when(n_source == 0, n_written).otherwise(0)).alias("n_unknown"),
        )
    )
