"""Distribute rows evenly across a fixed number of shards, with one shuffle and no global sort.

Shard assignment is deterministic and depends only on the data, so it is stable across task retries
and restarts on another cluster.

DataFrames passed to a writer keep their partitioning column, `TASK_COL`. All rows in a shard have
the same value, so grouping by it and by shard needs no additional shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.cluster import estimate_task_count

RECORDS_PER_SHARD = 50
TASK_COL = "_task"

# Minimum expected rows per hash group. At this size, the probability that a group (and therefore
# its shards) receives twice the expected number of rows is below 1e-33.
_MIN_GROUP_ROWS = 200


def shard_count(row_count: int, records_per_shard: int = RECORDS_PER_SHARD) -> int:
    """Return the number of shards (at least one) needed for about `records_per_shard` rows each."""
    if records_per_shard < 1:
        raise ValueError("records_per_shard must be positive.")
    return max(1, -(-row_count // records_per_shard))


def assign_shards(
    df: DataFrame,
    key: Sequence[str],
    records_per_shard: int = RECORDS_PER_SHARD,
    total_rows: int | None = None,
) -> DataFrame:
    """Add `shard_id` and `num_shards`.

    The `key` columns must uniquely identify a row. The shard count is based on `total_rows`, which
    defaults to `df.count()`.
    """
    total_rows = df.count() if total_rows is None else total_rows
    sharded_df = assign_shards_round_robin(df, key, records_per_shard, total_rows)
    num_shards = F.lit(shard_count(total_rows, records_per_shard)).cast("long")
    return sharded_df.select(*df.columns, "shard_id", num_shards.alias("num_shards"))


def assign_shards_by_position(
    df: DataFrame, position: Column, records_per_shard: int, total_rows: int
) -> DataFrame:
    """Add `shard_id` to rows that have unique positions in the range [0, `total_rows`).

    Consecutive rows share a shard. If the input is roughly sorted by position, each input partition
    therefore feeds only a few tasks, regardless of job size.
    """
    num_shards = shard_count(total_rows, records_per_shard)
    num_tasks = min(estimate_task_count(df.sparkSession, total_rows), num_shards)
    return (
        df.withColumn("shard_id", F.floor(position / records_per_shard))
        .withColumn(
            TASK_COL, F.floor(F.col("shard_id") * num_tasks / num_shards).cast("int")
        )
        .repartitionById(num_tasks, TASK_COL)
    )


def assign_shards_round_robin(
    df: DataFrame,
    key: Sequence[str],
    records_per_shard: int,
    total_rows: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add `shard_id` to rows uniquely identified by the `key` columns.

    Each key is hashed to a small group of shards, within which rows are assigned round-robin in key order.
    If `per` is set, each value of those columns is sharded separately, using its `num_shards` column.
    """
    shards_per_group = shard_count(_MIN_GROUP_ROWS, records_per_shard)
    num_shards = (
        F.col("num_shards")
        if per
        else F.lit(shard_count(total_rows, records_per_shard))
    )
    group = F.col("_group")
    num_groups = F.greatest(F.floor(num_shards / shards_per_group), F.lit(1))
    # Group g owns the shards g, g + num_groups, g + 2 * num_groups and so on.
    shards_in_group = F.ceil((num_shards - group) / num_groups)

    num_tasks = estimate_task_count(df.sparkSession, total_rows)
    task_offset = F.hash(*per) if per else F.lit(0)
    row_idx = (
        F.row_number().over(Window.partitionBy(TASK_COL, *per, group).orderBy(*key)) - 1
    )
    return (
        df.withColumn("_group", F.pmod(F.xxhash64(*key), num_shards) % num_groups)
        .withColumn(TASK_COL, F.pmod(task_offset + group, F.lit(num_tasks)).cast("int"))
        .repartitionById(num_tasks, TASK_COL)
        .withColumn("shard_id", group + num_groups * (row_idx % shards_in_group))
        .drop("_group")
    )
