"""Number rows within groups, including skewed groups that are too large for one task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embedmill.cluster import estimate_task_count

MAX_WINDOW_ROWS = 20_000
MAX_LISTED_GROUPS = 1000
MAX_UNLISTED_ROWS = 2_000_000


def add_group_positions(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    then: Callable[[DataFrame], DataFrame] = lambda numbered_df: numbered_df,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add `position`, the zero-based row number within each group, and apply `then` to the result.

    The `order` columns are sorted ascending and must uniquely identify a row within its group. The
    last must be an integer, and its cardinality is assumed to be the only source of skew (e.g.
    `sent_idx` in a very long document). Regular groups use a single window. Skewed groups are split
    into ranges of that column, numbered in parallel and offset by the row count of preceding ranges.

    Only the largest groups' keys are collected for separate handling. If a group with more than
    `MAX_UNLISTED_ROWS` rows could still reach the single window, all groups are numbered by range.

    `then` is applied before the union of regular and skewed groups, so that it can reuse the window's
    partitioning by group.
    """
    skewed_counts = _largest_groups(df, group, max_window_rows)
    range_size = max(
        max_window_rows // 4,
        _balanced_range_size(max(skewed_counts.values(), default=0)),
        1,
    )
    if (
        len(skewed_counts) == MAX_LISTED_GROUPS
        and min(skewed_counts.values()) > MAX_UNLISTED_ROWS
    ):
        num_tasks = estimate_task_count(df.sparkSession, df.count())
        return then(_number_by_range(df, group, order, range_size, num_tasks))

    is_skewed = F.coalesce(
        F.col(group).isin(list(skewed_counts)), F.lit(None in skewed_counts)
    )
    group_window = Window.partitionBy(group).orderBy(*order)
    regular_df = df.filter(~is_skewed) if skewed_counts else df
    result_df = then(
        regular_df.withColumn(
            "position", F.row_number().over(group_window).cast("long") - 1
        )
    )
    if not skewed_counts:
        return result_df
    num_tasks = estimate_task_count(df.sparkSession, sum(skewed_counts.values()))
    skewed_df = _number_by_range(
        df.filter(is_skewed), group, order, range_size, num_tasks
    )
    return result_df.unionByName(then(skewed_df))


def _largest_groups(df: DataFrame, group: str, min_rows: int) -> dict:
    counts_df = df.groupBy(group).count().filter(F.col("count") > min_rows)
    return dict(counts_df.orderBy(F.desc("count")).take(MAX_LISTED_GROUPS))


def _balanced_range_size(group_size: int) -> int:
    """Scale range size with the square root of the group size.

    This balances rows per range against ranges per group, since each is processed by a single task.
    """
    return min(group_size // 1000, 32 * math.isqrt(group_size))


def _number_by_range(
    df: DataFrame, group: str, order: Sequence[str], range_size: int, tasks: int
) -> DataFrame:
    *leading_cols, range_col = order
    range_keys = [group, *leading_cols, "_stretch"]
    bucketed_df = df.withColumn("_stretch", F.floor(F.col(range_col) / range_size))
    cumulative_window = Window.partitionBy(group).orderBy(*leading_cols, "_stretch")
    offsets_df = (
        bucketed_df.groupBy(range_keys)
        .count()
        .select(
            F.struct(range_keys).alias("_key"),
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    range_row_number = F.row_number().over(
        Window.partitionBy("_key").orderBy(range_col)
    )
    return (
        bucketed_df.withColumn("_key", F.struct(range_keys))
        .repartition(tasks, "_key")
        .join(offsets_df, "_key")
        .select(
            *df.columns, (F.col("_offset") + range_row_number - 1).alias("position")
        )
    )
