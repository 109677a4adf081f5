"""Jobs that embed labelled text and write it as a TFRecord training set.

Every record has the features `summary`, `label` and `summary_average_embeddings`. Each job returns
its number of shards. Calling it again with the same `Run` resumes the run, and fails if the input,
its layout, the encoder or its settings have changed in any way.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint
from embedmill.functions.embeddings import sentences_to_encode
from embedmill.models.encoder import EncoderConfig, embed
from embedmill.operators.features import require_text_columns
from embedmill.operators.joins import content_digest, salted_anti_join
from embedmill.operators.parsing import TextLayout
from embedmill.operators.sharding import assign_shards_by_position
from embedmill.plans.restarts import get_encoder_metadata
from embedmill.schemas import EMBEDDING, TEXT_SCHEMA
from embedmill.sources.quarantine import quarantine
from embedmill.sources.runs import Run, extract_run_stamp
from embedmill.sources.text import NumberedLines, read_numbered_lines
from embedmill.sources.tfrecord_reader import (
    select_faults,
    select_valid_examples,
    scan_examples,
)
from embedmill.sources.tfrecord_writer import Transforms, write_shards, write_tfrecords


def text_to_tfrecords(
    spark: SparkSession,
    source: str | list[str],
    run: Run,
    config: EncoderConfig,
    quarantine_folder: str,
    layout: TextLayout = TextLayout(),
) -> int:
    """Convert delimited text files whose last two fields are label and text into a training set.

    The shard count is based on the total line count. Lines without the delimiter are quarantined.
    """
    lines = read_numbered_lines(spark, source, set_aside=layout.lacks_delimiter())
    return lines_to_tfrecords(lines, run, config, quarantine_folder, layout)


def lines_to_tfrecords(
    lines: NumberedLines,
    run: Run,
    config: EncoderConfig,
    quarantine_folder: str,
    layout: TextLayout = TextLayout(),
) -> int:
    """Like `text_to_tfrecords`, for numbered lines. Lines without the delimiter must be in `lines.set_aside`."""
    metadata = {
        "input": lines.digest,
        "layout": asdict(layout),
        **get_encoder_metadata(lines.rows.sparkSession, config),
    }
    records = layout.records(lines.rows)
    sharded = assign_shards_by_position(
        records, F.col("position"), run.records_per_shard, lines.total
    )
    features = _feature_columns("summary", "genre", config)
    num_shards = write_shards(
        sharded,
        run,
        features,
        ["position"],
        lines.total,
        metadata,
        _encoding_transforms(config),
    )
    quarantine(
        layout.malformed(lines.set_aside),
        quarantine_folder,
        f"{run.name}.{lines.digest}",
    )
    return num_shards


def table_to_tfrecords(
    df: DataFrame,
    run: Run,
    config: EncoderConfig,
    text_col: str,
    label_col: str,
    key: list[str] | None = None,
    total_rows: int | None = None,
) -> int:
    """Write one record per row of `df`. See `write_tfrecords` for `key` and `total_rows`."""
    require_text_columns(df, text_col, label_col)
    selected = df.select(*dict.fromkeys([text_col, label_col, *(key or [])]))
    features = _feature_columns(text_col, label_col, config)
    metadata = {
        "columns": [text_col, label_col],
        **get_encoder_metadata(df.sparkSession, config),
    }
    return write_tfrecords(
        selected, run, features, key, total_rows, _encoding_transforms(config), metadata
    )


def export_missing_records(
    catalogue: DataFrame,
    shards: DataFrame,
    run: Run,
    config: EncoderConfig,
    text_col: str = "summary",
    label_col: str = "genre",
    id_col: str = "doc_id",
) -> int:
    """Write the catalogue rows with no exact text and label match among the valid records of `shards`."""
    require_text_columns(catalogue, text_col, label_col)
    existing = select_valid_examples(_read_texts_from_other_runs(shards, run))
    missing = salted_anti_join(
        catalogue.withColumn("_digest", content_digest(text_col, label_col)),
        existing.select(content_digest("summary", "label").alias("_digest")),
        on="_digest",
        salt=[id_col],
    )
    missing = checkpoint(missing.select(id_col, text_col, label_col))
    return table_to_tfrecords(missing, run, config, text_col, label_col, [id_col])


def reembed_tfrecords(
    shards: DataFrame, run: Run, config: EncoderConfig, quarantine_folder: str
) -> int:
    """Write the texts and labels of an existing training set with embeddings from a new encoder.

    The source files are read once. Corruption and malformed payloads are recorded in the quarantine.
    """
    scanned = checkpoint(_read_texts_from_other_runs(shards, run))
    key = ["file_name", "record_idx"]
    num_shards = table_to_tfrecords(
        select_valid_examples(scanned), run, config, "summary", "label", key
    )
    quarantine(select_faults(scanned), quarantine_folder, run.name)
    return num_shards


def _read_texts_from_other_runs(shards: DataFrame, run: Run) -> DataFrame:
    """Scan texts and labels, excluding the run's own output so that a restart sees the same input."""
    if "folder" in shards.columns:
        shards = shards.filter(
            (F.col("folder") != run.folder)
            | (extract_run_stamp("file_name") != run.stamp)
        )
    return scan_examples(shards, TEXT_SCHEMA)


def _feature_columns(
    text_col: str, label_col: str, config: EncoderConfig
) -> list[Column]:
    """Return the feature columns. The embedding column holds sentences until `_encoding_transforms` is applied."""
    text = F.col(text_col).alias("summary")
    label = F.col(label_col).alias("label")
    return [text, label, sentences_to_encode(text_col, config).alias(EMBEDDING)]


def _encoding_transforms(config: EncoderConfig) -> Transforms:
    return {EMBEDDING: partial(embed, config=config)}
