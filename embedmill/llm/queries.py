"""Corpus queries over a directory of `documents`, `labels`, `benchmark`, `pages` and `embeddings` tables."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.llm.byte_bpe import BytePairCodec, encode_documents
from embedmill.llm.chosen_path import ChosenPath
from embedmill.llm.decontamination import find_contamination
from embedmill.llm.fill_in_middle import fill_in_middle
from embedmill.llm.html_extraction import extract_main_text
from embedmill.llm.language_model import score_documents, train_language_model
from embedmill.llm.license_catalogue import builtin_catalogue
from embedmill.llm.license_scan import find_licenses
from embedmill.llm.line_templates import drop_template_lines
from embedmill.llm.near_duplicates import find_near_duplicates
from embedmill.llm.quality_classifier import classify_quality
from embedmill.llm.quality_rules import METRIC_COLUMNS, apply_quality_rules
from embedmill.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from embedmill.llm.text_classifier import train_text_classifier
from embedmill.llm.token_counts import TokenCounter, count_tokens
from embedmill.llm.vector_codes import (
    compress_vectors,
    train_codebooks,
    with_label_errors,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated license IDs and whether its entire text is a license.

    Rows with the same `doc_id`, including null, are treated as one document and each gets the combined findings.
    """
    docs = read_table(spark, data_dir)
    findings = (
        find_licenses(docs, builtin_catalogue(spark))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license_id")).alias("ids"),
            F.bool_or(F.col("scope") == "text").alias("entire"),
        )
    )
    return _left_join_to_documents(docs, findings).select(
        "doc_id",
        F.zeroifnull(F.array_size("ids")).cast("long").alias("n_licenses"),
        F.concat_ws(",", "ids").alias("licenses"),
        F.coalesce("entire", F.lit(False)).alias("is_license_text"),
    )


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model, holding out about 10% and any with a null ID from training."""
    docs = read_table(spark, data_dir)
    held_out = F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % 10 == 0
    scores = score_documents(docs, train_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs = read_table(spark, data_dir)
    return classify_quality(
        docs, train_text_classifier(docs, read_table(spark, data_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document's text."""
    return drop_template_lines(read_table(spark, data_dir).select("doc_id", "text"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` spans, with counts and a digest of the base rule matches.

    Rows with the same `doc_id`, including null, are treated as one document and each gets the combined findings.
    """
    docs = read_table(spark, data_dir)
    rank = F.array_position(
        F.lit([rule.kind for rule in DEFAULT_RULES]), F.col("kind")
    ).alias("rank")
    span = F.struct(
        "start", rank, "kind", F.concat_ws(":", "kind", "start", "end").alias("written")
    )
    findings = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.coalesce(
            F.filter("spans", lambda span: span["kind"].isin(*kinds))["written"],
            F.array(),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return _left_join_to_documents(docs, findings).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(F.concat_ws(",", filter_spans(*base_kinds)), 256).alias("base_sha256"),
        F.concat_ws(",", "spans.written").alias("spans"),
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and the decoded bytes."""
    encoded = encode_documents(
        read_table(spark, data_dir), BytePairCodec.load(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results; `base_failed` flags texts that are too short or repetitive."""
    results = apply_quality_rules(read_table(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repetitive"])
    ).alias("base_failed")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed,
        "kept",
        failed_rules,
        "host_failure_rate",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir), ChosenPath(shingle_words=4)
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and BPE token counts, and whether it exceeds a 1,024-token context window."""
    return count_tokens(read_table(spark, data_dir), TokenCounter.load())


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, split points, and digests of the output and restored text."""
    transformed = fill_in_middle(read_table(spark, data_dir), round_trip=True)
    return transformed.drop("text").withColumnsRenamed(
        {"n_units": "n", "sha256": "output_sha256"}
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's hex code, quantization error and per-label error, with a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return with_label_errors(compress_vectors(vectors, codebooks)).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _left_join_to_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    findings = findings.withColumnRenamed("doc_id", "found_id")
    return docs.select("doc_id").join(
        findings, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    )
