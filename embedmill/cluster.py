"""Shared scratch space, parallelism and size-checked broadcasts."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from embedmill import storage

MAX_BROADCAST_BYTES = 100 << 20
MIN_ROWS_PER_TASK = 200
MAX_ROWS_PER_TASK = 100_000
# Each shuffle map task keeps an entry per reduce task, so cap the task count and use larger tasks instead.
MAX_TASKS = 50_000

# Estimated per-row and per-field size in a broadcast hash table, excluding string data.
_ROW_BYTES = 40
_FIELD_BYTES = 8


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on cluster executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="embedmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    shared_dir = storage.qualify_path(shared_dir)
    storage.make_folder(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make an empty folder with a unique name inside the shared folder."""
    scratch_dir = f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    storage.make_folder(scratch_dir)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `rows` once and keep them in the shared folder, where they outlive any executor."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `df`, computing its row `count` and any extra aggregates in the same pass."""
    observation = Observation()
    metric_cols = [
        column.alias(name)
        for name, column in {"count": F.count("*"), **aggregates}.items()
    ]
    return checkpoint(df.observe(observation, *metric_cols)), observation.get


def broadcast_if_small(
    df: DataFrame, row_count: int, extra_bytes: int = 0
) -> DataFrame:
    """Hint a broadcast join if `df` fits the broadcast limit, and a sort-merge join otherwise.

    `extra_bytes` is the total size of its strings and other non-numeric values.
    """
    is_small = broadcast_size_ratio(row_count, len(df.columns), extra_bytes) <= 1
    return F.broadcast(df) if is_small else df.hint("merge")


def broadcast_size_ratio(row_count: int, n_columns: int, extra_bytes: int = 0) -> float:
    """Return the ratio of a table's estimated size to the broadcast limit."""
    return (row_count * (_ROW_BYTES + _FIELD_BYTES * n_columns) + extra_bytes) / max(
        MAX_BROADCAST_BYTES, 1
    )


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Drop the size statistics of `df` so Spark cannot propagate them. Rows and partitions are unchanged."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def text_bytes(df: DataFrame, *col_names: str) -> Column:
    """Return the total byte length per row of the string and binary columns in `col_names`."""
    text_cols = [
        name
        for name, dtype in df.dtypes
        if name in col_names and dtype in ("string", "binary")
    ]
    return sum((F.zeroifnull(F.octet_length(name)) for name in text_cols), F.lit(0))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks for a compute-heavy stage over `row_count` rows.

    Adaptive query execution sizes partitions by bytes, which is a poor proxy for encoder run time.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(row_count / (n_cores * MAX_ROWS_PER_TASK))
    return max(1, min(n_cores * n_waves, row_count // MIN_ROWS_PER_TASK, MAX_TASKS))


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
