"""Read Parquet tables with balanced partitions for expensive per-row processing."""

import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession

from embedmill import storage

_ROW_GROUPS_PER_CORE = 4
# Spark's default lower and upper bounds on split size.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20


def read_balanced(
    spark: SparkSession, path: str, schema: str, *partition_cols: Column | str
) -> DataFrame:
    """Read a Parquet table with its rows distributed across all cores.

    Row groups are not splittable, so a small table often ends up in a single task. Only tables that
    would split unevenly are repartitioned, by `partition_cols` if given.
    """
    df = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return df if _splits_evenly(path, cores) else df.repartition(cores, *partition_cols)


def _splits_evenly(path: str, cores: int) -> bool:
    filesystem, location = storage.locate(storage.qualify_path(path))
    dataset = ds.dataset(location, filesystem=filesystem)
    if len(dataset.files) >= cores * _ROW_GROUPS_PER_CORE:
        return True
    bytes_per_core = (
        sum(file.size for file in filesystem.get_file_info(dataset.files)) / cores
    )
    if (
        not _MIN_SPLIT_BYTES
        <= bytes_per_core
        <= _MAX_SPLIT_BYTES * _ROW_GROUPS_PER_CORE
    ):
        return bytes_per_core > _MIN_SPLIT_BYTES
    row_counts = [
        row_group.num_rows
        for file in dataset.get_fragments()
        for row_group in file.row_groups
    ]
    return max(row_counts) * cores * _ROW_GROUPS_PER_CORE <= sum(row_counts)
