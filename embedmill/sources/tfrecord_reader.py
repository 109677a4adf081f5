"""Read records and Examples from TFRecord files, verifying every checksum and recovering intact records.

The scan functions take a DataFrame of shards from `embedmill.sources.shards`.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, StructType

from embedmill.cluster import checkpoint
from embedmill.formats import example_reader, framing
from embedmill.schemas import TRAINING_SCHEMA
from embedmill.sources.quarantine import quarantine
from embedmill.sources.runs import SUFFIX, Run, parse_shard_name
from embedmill.sources.shards import open_shards, shards_in_folder, find_shards_by_name
from embedmill.tasks import Batches, map_batches

MALFORMED = "malformed_example"

_BATCH_BYTES = 2 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "record_idx": pa.int64(),
        "payload": pa.binary(),
        "length_crc": pa.int64(),
        "payload_crc": pa.int64(),
        "fault": pa.string(),
    }
)


def scan_records(shards_df: DataFrame) -> DataFrame:
    """Return one row per intact record: `file_name`, `record_idx`, `payload` and both stored checksums.

    Data after a corrupt record cannot be trusted, so a corrupt file ends with one extra row that
    has a null payload and the error type in `fault`.
    """
    return map_batches(
        shards_df, _iter_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def scan_examples(shards_df: DataFrame, schema: str = TRAINING_SCHEMA) -> DataFrame:
    """Like `scan_records`, but also decode the features in a DDL `schema` into the `example` struct.

    A `string` or `binary` field takes the first value of a bytes feature, and an `array<float>`
    field takes all values of a float feature. A field is null if its feature is missing, has a
    different type or is not valid UTF-8 text.

    A payload that is not a valid Example gets the fault `malformed_example`. Only malformed payloads
    are retained; for valid ones, `payload` is null and `payload_length` gives the original size.
    """
    struct = StructType.fromDDL(schema)
    feature_types = {field.name: field.dataType.simpleString() for field in struct}
    for name, feature_type in feature_types.items():
        if feature_type not in example_reader.READABLE_TYPES:
            raise TypeError(
                f"Feature '{name}' is {feature_type}, not one of {example_reader.READABLE_TYPES}."
            )
    return _scan_and_decode(
        shards_df, partial(example_reader.parse, schema=feature_types), struct
    )


def scan_feature_shapes(shards_df: DataFrame) -> DataFrame:
    """Like `scan_examples`, but `example` lists `feature_name`, `kind` and `n_values` of all features."""
    shapes_type = DataType.fromDDL(
        "array<struct<feature_name: string, kind: string, n_values: int>>"
    )
    return _scan_and_decode(shards_df, example_reader.describe, shapes_type)


def select_valid_examples(scan_df: DataFrame) -> DataFrame:
    """Select `file_name`, `record_idx` and the features from the valid rows of `scan_examples`."""
    return scan_df.where(F.col("fault").isNull()).select(
        "file_name", "record_idx", "example.*"
    )


def select_faults(scan_df: DataFrame) -> DataFrame:
    """Select the failure position of each corrupt file, and every malformed payload."""
    faults_df = scan_df.where(F.col("fault").isNotNull())
    return faults_df.select("file_name", "record_idx", "fault", "payload")


def fail_on_faults(scan_df: DataFrame) -> DataFrame:
    """Return the rows unchanged, with an assertion that fails the query on any fault."""
    error_message = F.format_string(
        "%s at record %d of %s", "fault", "record_idx", "file_name"
    )
    return scan_df.where(F.assert_true(F.col("fault").isNull(), error_message).isNull())


def read_tfrecords(
    spark: SparkSession,
    folder: str,
    schema: str = TRAINING_SCHEMA,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Read the valid Examples in a folder as typed columns, with `file_name` and `record_idx`.

    If `quarantine_folder` is given, all corruption and malformed payloads are recorded there first.
    The scan is checkpointed to the shared folder, so the files are still decoded only once.
    """
    scan_df = scan_examples(shards_in_folder(spark, folder), schema)
    if quarantine_folder is not None:
        scan_df = checkpoint(scan_df)
        quarantine(select_faults(scan_df), quarantine_folder)
    return select_valid_examples(scan_df)


def read_run(spark: SparkSession, run: Run, schema: str = TRAINING_SCHEMA) -> DataFrame:
    """Read one run's records with their `shard_id` and framing metadata. Any fault fails the read.

    `num_shards` is the number of files found. The folder is listed only if the run has no manifest.
    """
    parsed_name = parse_shard_name(F.col("file_name"))
    if n_planned := run.planned_shards():
        names_df = run.file_names(spark, n_planned)
    else:
        listing_df = (
            shards_in_folder(spark, run.folder, suffix=run.stamp + SUFFIX)
            .select("file_name")
            .distinct()
        )
        names_df = listing_df.where(
            parsed_name["shard_id"].isNotNull() & (parsed_name["prefix"] == run.prefix)
        )
    shards_df, n_files = find_shards_by_name(names_df, run.folder)
    return fail_on_faults(scan_examples(shards_df, schema)).select(
        parsed_name["shard_id"].alias("shard_id"),
        F.lit(n_files).cast("long").alias("num_shards"),
        "example.*",
        "payload_length",
        "length_crc",
        "payload_crc",
    )


def _scan_and_decode(
    shards_df: DataFrame, decode: Callable[[pa.Array], pa.Array], decoded_type: DataType
) -> DataFrame:
    def decode_records(batches: Batches) -> Batches:
        for batch in _iter_record_batches(batches):
            columns = dict(zip(batch.column_names, batch.columns))
            payloads = columns["payload"]
            decoded = decode(payloads)
            columns.update(
                payload=pc.if_else(decoded.is_null(), payloads, None),
                payload_length=pc.binary_length(payloads).cast(pa.int64()),
                example=decoded,
            )
            yield pa.record_batch(columns)

    schema = (
        from_arrow_schema(_RECORD_SCHEMA)
        .add("payload_length", "long")
        .add("example", decoded_type)
    )
    fault = F.coalesce("fault", F.when(F.col("example").isNull(), MALFORMED))
    return map_batches(shards_df, decode_records, schema).withColumn("fault", fault)


def _iter_record_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for shard, file in open_shards(batches):
        record_idx = shard["first_record"]
        for chunk in framing.read_records(file, shard["start"], shard["stop"]):
            buffer.append(_build_record_batch(shard["file_name"], record_idx, chunk))
            record_idx += len(chunk.payloads)
            buffered_bytes += buffer[-1].get_total_buffer_size()
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_record_batch(
    file_name: str, first_idx: int, chunk: framing.RecordChunk
) -> pa.RecordBatch:
    count = len(chunk.payloads)
    columns = [
        pa.array([file_name] * count, pa.string()),
        np.arange(first_idx, first_idx + count),
        pa.array(chunk.payloads, pa.binary()),
        chunk.length_crcs.astype(np.int64),
        chunk.payload_crcs.astype(np.int64),
        pa.nulls(count, pa.string()),
    ]
    batch = pa.record_batch(columns, schema=_RECORD_SCHEMA)
    if chunk.fault is None:
        return batch
    fault_row = {
        "file_name": file_name,
        "record_idx": first_idx + count,
        "fault": chunk.fault,
    }
    return pa.concat_batches(
        [batch, pa.RecordBatch.from_pylist([fault_row], _RECORD_SCHEMA)]
    )
