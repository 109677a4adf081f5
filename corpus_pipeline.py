"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last preserve their input columns,
regardless of column names. Text is never truncated, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.cluster import create_scratch_dir
from embedmill.llm.byte_bpe import BytePairCodec, encode_documents
from embedmill.llm.decontamination import find_contamination
from embedmill.llm.line_templates import drop_repeated_passages, drop_template_lines
from embedmill.llm.near_duplicates import drop_near_duplicates
from embedmill.llm.quality_classifier import classify_quality
from embedmill.llm.queries import read_table
from embedmill.llm.remnants import find_residual_duplicates
from embedmill.llm.shuffles import exclude_documents, apply_rejection_filter
from embedmill.llm.text_classifier import train_text_classifier


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without usable labels, all documents are kept.

    Null text is treated as empty, and a null source or language forms its own group. Rows with the same id
    and text are kept or dropped together; all others, including those with null ids, are classified independently.
    """
    classifier = train_text_classifier(docs, read_table(spark, sf_dir, "labels"))
    return apply_rejection_filter(
        docs, lambda df: classify_quality(df, classifier).filter(~F.col("kept"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents and recompute `n_chars`.

    A duplicate line is kept in the document with the smallest non-null id. Duplicate rows are counted once
    and all get the same result. Null and empty texts pass through unchanged.
    """
    return _remove_lines(docs, partial(drop_template_lines, passages=False))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group, then deduplicate shared passages.

    If `sf_dir` is set, the original `documents` table is also checked, to catch duplicates that line
    deduplication only partly removed. Passages are deduplicated last, because removing them first would hide
    near duplicates. Texts with no words are all kept. Only one row is kept per id, and null ids are dropped.
    """
    deduped_df = drop_near_duplicates(docs)
    if sf_dir:
        deduped_df = exclude_documents(
            deduped_df, find_residual_duplicates(deduped_df, read_table(spark, sf_dir))
        )
    return _remove_lines(deduped_df, drop_repeated_passages)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked independently, even if its id is null or duplicated. Null and empty texts are kept.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_rejection_filter(
        docs, lambda df: find_contamination(df, benchmark_df).filter("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and the SHA-256 digest of its decoded bytes.

    Produces one row per input row, even if its id is null or duplicated. Null or empty text has no tokens.
    """
    encoded_df = encode_documents(docs, BytePairCodec.load(), round_trip=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "token_ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def _remove_lines(
    docs: DataFrame, drop_lines: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    cleaned_df = drop_lines(packed_df).filter(
        (F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned_df.select(
        [
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table `documents`, storing each one's result in the shared folder."""
    docs = read_table(spark, sf_dir)
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
