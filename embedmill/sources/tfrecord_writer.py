"""Write DataFrames as sharded, checksummed TFRecord files.

Each task writes a shard to a staging folder and renames it on completion, so readers never see a
partial file. Shard content depends only on the data, which makes writes idempotent: a retried task
publishes the same file again, and a restarted run only has to write the missing shards.
The run's manifest is used to verify that the input has not changed.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.arrays import batch_slices
from embedmill.cluster import (
    broadcast_if_small,
    checkpoint_with_metrics,
    get_shared_dir,
    estimate_task_count,
)
from embedmill.formats import example_writer, framing
from embedmill.functions.examples import check_feature_types
from embedmill.operators.joins import rows_digest
from embedmill.operators.sharding import (
    TASK_COL,
    assign_shards_round_robin,
    shard_count,
)
from embedmill.sources.files import find_missing_files
from embedmill.sources.runs import Run
from embedmill.tasks import Batches, map_batches, slice_batches

FILE_COL = "_shard_file"
RECORD_COLS = ["_payload", "_length_crc", "_payload_crc"]
_IS_LAST_COL = "_is_last"

# Small enough for the records to stay in the CPU cache while they are checksummed.
_RECORDS_PER_STEP = 250

Transforms = Mapping[str, Callable[[pa.Array], pa.Array]]


def write_tfrecords(
    df: DataFrame,
    run: Run,
    features: Sequence[Column | str],
    key: Sequence[str] | None = None,
    total_rows: int | None = None,
    transforms: Transforms | None = None,
    metadata: dict | None = None,
) -> int:
    """Write each row's `features` as one Example, and return the number of shards.

    The `key` columns must uniquely identify a row. Without a key, the rows are checkpointed with
    generated ids and the run cannot be restarted. Shards are sized for `total_rows`, which defaults
    to the row count. For `transforms` and `metadata`, see `write_shards`; if a key is given, a digest
    of the rows is added to the metadata.
    """
    feature_schema = df.select(*features).schema
    check_feature_types(feature_schema, exempt=transforms or ())
    metadata = {"features": feature_schema.simpleString(), **(metadata or {})}
    if key is None:
        if run.has_shards(df.sparkSession):
            raise ValueError(
                f"Run {run.name} has begun, and only rows with a key can be matched to it."
            )
        key = ["_row_id"]
        df, metrics = checkpoint_with_metrics(
            df.withColumn(*key, F.monotonically_increasing_id())
        )
    else:
        metrics = df.agg(
            F.count("*").alias("count"), rows_digest(df).alias("digest")
        ).collect()[0]
        metadata |= {"input": metrics["digest"], "key": list(key)}
    total_rows = metrics["count"] if total_rows is None else total_rows
    sharded_df = assign_shards_round_robin(df, key, run.records_per_shard, total_rows)
    return write_shards(
        sharded_df, run, features, key, total_rows, metadata, transforms
    )


def write_shards(
    sharded_df: DataFrame,
    run: Run,
    features: Sequence[Column | str],
    order: Sequence[str],
    total_rows: int,
    metadata: dict,
    transforms: Transforms | None = None,
) -> int:
    """Write the run's missing shards, including empty ones, from rows with an assigned `shard_id`.

    `metadata` describes everything that determines the records; a restart with different metadata is
    rejected. `transforms` maps feature names to functions applied in the write task, after the shuffle
    and only for missing shards. Using the encoder as a transform shuffles text rather than vectors,
    and avoids re-encoding completed shards on restart.
    """
    spark = sharded_df.sparkSession
    num_shards = shard_count(total_rows, run.records_per_shard)
    is_new = run.begin(spark, num_shards, metadata)
    output_df = sharded_df.withColumn(
        FILE_COL, run.file_name(F.col("shard_id"), num_shards)
    )
    planned_files = PlannedFiles(
        run.folder, run.file_names(spark, num_shards), num_shards, run.records_per_shard
    )
    planned_files.write(output_df, features, order, transforms, is_new)
    return num_shards


@dataclass(frozen=True)
class PlannedFiles:
    """The `count` output files that a job must write to a folder; `names` is a single-column DataFrame."""

    folder: str
    names: DataFrame
    count: int
    records_per_file: int

    def write(
        self,
        df: DataFrame,
        content: Sequence[Column | str],
        order: Sequence[str],
        transforms: Transforms | None = None,
        is_new: bool = False,
    ) -> None:
        """Write each row to the file named in `FILE_COL`, and create the remaining files empty.

        `content` is either the features of an Example or the `RECORD_COLS` of serialized records.
        Existing files are skipped. Set `is_new` to bypass that check when none can exist yet.
        """
        names_df = self.names.toDF(FILE_COL)
        n_missing = self.count
        if not is_new:
            missing_df = find_missing_files(names_df, self.folder)
            names_df, metrics = checkpoint_with_metrics(
                missing_df, name_bytes=F.sum(F.octet_length(FILE_COL))
            )
            if (n_missing := metrics["count"]) == 0:
                return
            df = df.join(
                broadcast_if_small(names_df, n_missing, metrics["name_bytes"]),
                FILE_COL,
                "semi",
            )
            n_tasks = estimate_task_count(
                df.sparkSession, n_missing * self.records_per_file
            )
            df = df.drop(TASK_COL).repartition(n_tasks, FILE_COL)
        if _write_files(df, self.folder, content, order, transforms) < n_missing:
            _write_files(
                find_missing_files(names_df, self.folder),
                self.folder,
                content=[],
                order=[FILE_COL],
            )


def _write_files(
    df: DataFrame,
    folder: str,
    content: Sequence[Column | str],
    order: Sequence[str],
    transforms: Transforms | None = None,
) -> int:
    # A Python worker cannot tell truncated input from complete input, so flag each file's last row.
    partition_cols = [name for name in (TASK_COL, FILE_COL) if name in df.columns]
    is_last = F.lead(F.lit(False), default=True).over(
        Window.partitionBy(partition_cols).orderBy(*order)
    )
    flagged_df = df.withColumn(_IS_LAST_COL, is_last).sortWithinPartitions(
        *partition_cols, *order
    )

    folder = storage.qualify_path(folder)
    storage.make_folder(folder)
    with storage.staging_folder(folder, get_shared_dir(df.sparkSession)) as staging:

        def write_partition(batches: Batches) -> Batches:
            n_files = _publish_files(
                _iter_framed_records(batches, transforms or {}), folder, staging
            )
            yield pa.record_batch({"n_files": [n_files]})

        file_counts_df = map_batches(
            flagged_df.select(FILE_COL, _IS_LAST_COL, *content),
            write_partition,
            "n_files long",
        )
        return file_counts_df.agg(F.sum("n_files")).first()[0] or 0


def _publish_files(
    records: Iterator[tuple[str, bool, bytes]], folder: str, staging: str
) -> int:
    n_files = 0
    for file_name, file_records in groupby(records, itemgetter(0)):
        with storage.atomic_output(f"{folder}/{file_name}", staging) as stream:
            for _, is_last, record in file_records:
                stream.write(record)
                if is_last:
                    break
            else:
                raise EOFError(f"The input for {file_name} broke off.")
        n_files += 1
    return n_files


def _iter_framed_records(
    batches: Batches, transforms: Transforms
) -> Iterator[tuple[str, bool, bytes]]:
    for batch in slice_batches(batches):
        columns = dict(zip(batch.column_names, batch.columns))
        file_names = columns.pop(FILE_COL).to_numpy(zero_copy_only=False)
        is_last = columns.pop(_IS_LAST_COL).to_numpy(zero_copy_only=False)
        if not columns:
            yield from zip(file_names, is_last, repeat(b""))
            continue
        if list(columns) == RECORD_COLS:
            payloads, *checksums = (column.to_pylist() for column in columns.values())
            yield from zip(
                file_names, is_last, framing.frame_records(payloads, checksums)
            )
            continue
        columns |= {
            name: transform(columns[name]) for name, transform in transforms.items()
        }
        payloads = example_writer.serialize(columns)
        for row_slice in batch_slices(len(batch), _RECORDS_PER_STEP):
            yield from zip(
                file_names[row_slice],
                is_last[row_slice],
                framing.frame_records(payloads[row_slice].to_pylist()),
            )
