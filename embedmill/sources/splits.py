"""Text scans with deterministic input splits and partitioning.

Spark splits files according to the config of the session that opened them. These scans use a clone of
the caller's session, so the caller's config is left unchanged.
"""

import io
import math
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.cluster import is_single_machine
from embedmill.tasks import arrow_column

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_MAX_PARTITIONS_CONF = "spark.sql.files.maxPartitionNum"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_BYTES_CONF = "spark.sql.files.openCostInBytes"
# The lower bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_BITS = 33


def repeatable_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text with a split size that stays fixed even if the executor count changes between passes."""
    if (
        not is_single_machine(spark)
        and spark.conf.get(_MIN_PARTITIONS_CONF, None) is None
    ):
        spark = _clone_session(spark)
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return spark.read.text(path, lineSep="\n")


def scan_with_headers(
    spark: SparkSession, path: str | Sequence[str], header_lines: int
) -> tuple[DataFrame, Column]:
    """Return a text DataFrame and a boolean column that flags the first `header_lines` rows of each file.

    Each task reads a single split, so its first rows are header rows if that split starts at offset 0.
    Splits use Spark's default size, increased if necessary to fit the longest header.
    """
    cloned_session = _clone_session(spark)
    df = cloned_session.read.text(path, lineSep="\n")
    split_bytes = _compute_default_split_bytes(df)
    if header_lines > 1:
        split_bytes = max(
            split_bytes,
            _estimate_max_header_bytes(spark, path, header_lines, split_bytes),
        )
    cloned_session.conf.unset(_MAX_PARTITIONS_CONF)
    # Setting the open cost to the maximum partition size stops Spark from packing multiple files into one task.
    for conf_key in (_MAX_PARTITION_BYTES_CONF, _OPEN_COST_BYTES_CONF):
        cloned_session.conf.set(conf_key, split_bytes)
    row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    return df, (F.col("_metadata.file_block_start") == 0) & (row_index < header_lines)


def _clone_session(spark: SparkSession) -> SparkSession:
    cloned_session = spark.newSession()
    for conf_key, value in spark.conf.getAll.items():
        if cloned_session.conf.isModifiable(conf_key) or not conf_key.startswith(
            "spark."
        ):
            cloned_session.conf.set(conf_key, value)
    return cloned_session


def _compute_default_split_bytes(df: DataFrame) -> int:
    spark = df.sparkSession
    total_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    min_partitions = int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    bytes_per_partition = max(
        math.ceil(total_bytes / min_partitions), spark._jconf.filesOpenCostInBytes(), 1
    )
    return min(bytes_per_partition, spark._jconf.filesMaxPartitionBytes())


def _estimate_max_header_bytes(
    spark: SparkSession,
    path: str | Sequence[str],
    header_lines: int,
    min_file_bytes: int,
) -> int:
    """Return an upper bound on stored header size, reading only the headers of files that would be split."""

    def estimate_header_bytes(uri: str) -> int:
        filesystem, location = storage.locate(uri)
        # bzip2 is the only splittable codec. In the worst case, compression slightly increases the size.
        compression, safety_factor = ("bz2", 2) if uri.endswith(".bz2") else (None, 1)
        with io.BufferedReader(
            filesystem.open_input_stream(location, compression)
        ) as lines:
            return safety_factor * sum(map(len, islice(lines, header_lines)))

    files_df = spark.read.format("binaryFile").load(
        path if isinstance(path, str) else list(path)
    )
    sizes = arrow_column(
        lambda uris: pa.array(map(estimate_header_bytes, uris.to_pylist()), pa.int64()),
        "long",
        "path",
    )
    return (
        files_df.filter(F.col("length") > min_file_bytes)
        .select(F.max(sizes))
        .first()[0]
        or 0
    )
