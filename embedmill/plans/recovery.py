"""Recover a catalogue's embeddings from existing training records without re-encoding.

Records have no id, so a digest of their text is used as the join key. The text itself is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.functions.vectors import is_finite
from embedmill.operators.features import require_text_columns
from embedmill.operators.joins import content_digest, salted_lookup
from embedmill.schemas import EMBEDDING
from embedmill.sources.runs import extract_run_stamp
from embedmill.sources.tfrecord_reader import select_valid_examples, scan_examples

_HEX_DIGITS = "0123456789ABCDEF"


def recover_embeddings(
    catalogue_df: DataFrame,
    shards_df: DataFrame,
    width: int,
    output_path: str,
    text_col: str = "summary",
    label_col: str = "genre",
    id_col: str = "doc_id",
) -> DataFrame:
    """Write a new Parquet table at `output_path` with one row per catalogue row, and read it back.

    Each row has its id, `label` and `n_candidates`: the number of valid records with identical text and a
    finite vector of length `width`, regardless of label. `file_name`, `record_idx` and the embedding come
    from the first candidate in the latest matching run, or are null if there is none. Null text never matches.
    """
    require_text_columns(catalogue_df, text_col, label_col)
    keyed_df = catalogue_df.select(
        id_col,
        F.col(label_col).alias("label"),
        content_digest(text_col).alias("_digest"),
    )
    joined_df = salted_lookup(
        keyed_df, _get_latest_per_text(shards_df, width), "_digest", salt=[id_col]
    )
    result_df = joined_df.drop("_digest").fillna(0, "n_candidates")
    result_df.write.parquet(output_path)
    return catalogue_df.sparkSession.read.schema(result_df.schema).parquet(output_path)


def _get_latest_per_text(shards_df: DataFrame, width: int) -> DataFrame:
    """For each text digest, return the candidate count and the first record from its latest run.

    Uses an aggregation rather than a window, so records with a frequent text are reduced before the shuffle.
    """
    records_df = select_valid_examples(
        scan_examples(shards_df, f"summary string, {EMBEDDING} array<float>")
    )
    valid_df = records_df.filter(
        F.col("summary").isNotNull() & is_finite(EMBEDDING, width)
    )
    record_cols = ["file_name", "record_idx", EMBEDDING]
    latest_record = F.min(
        F.struct(
            _descending_sort_key(extract_run_stamp("file_name")).alias("_age"),
            *record_cols,
        )
    ).alias("_best")
    grouped_by_digest = valid_df.groupBy(content_digest("summary").alias("_digest"))
    latest_df = grouped_by_digest.agg(F.count("*").alias("n_candidates"), latest_record)
    return latest_df.select("_digest", "n_candidates", "_best.*").drop("_age")


def _descending_sort_key(text: Column) -> Column:
    """Return a key that sorts strings in descending byte order."""
    return F.concat(
        F.translate(F.hex(text), _HEX_DIGITS, _HEX_DIGITS[::-1]), F.lit("~")
    )
