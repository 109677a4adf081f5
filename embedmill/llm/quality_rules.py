"""Rule-based quality filtering at the document and host level."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint
from embedmill.llm.priors import fit_beta_prior
from embedmill.llm.shuffles import lookup
from embedmill.llm.texts import (
    Words,
    repeated_word_counts,
    text_or_empty,
    rebatch_by_text_bytes,
)
from embedmill.tasks import Batches, map_batches

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds, and the failure rate above which a host is rejected."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.6

    def failures(self) -> Column:
        """Return an array of the failed rule names for each row of `compute_document_metrics`."""
        n_words = F.col("n_words")
        conditions = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_word_percent * n_words,
            "symbol_heavy": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "long_words": F.col("word_chars") > self.max_mean_word_length * n_words,
        }
        return F.array_compact(
            F.array([F.when(failed, name) for name, failed in conditions.items()])
        )


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Mark documents as `kept` if they pass every rule and their host is not rejected.

    Returns one row per input row with `doc_id`, `host`, the `METRIC_COLUMNS`, `failed_rules`, the smoothed
    `host_failure_rate`, `host_rejected` and `kept`. Empty texts fail as too short. Documents with a null
    host have no host rate and are evaluated individually. Duplicate rows are all counted, and `doc_id`
    may be null.
    """
    rule_results = checkpoint(
        compute_document_metrics(docs, host).withColumn(
            "failed_rules", rules.failures()
        )
    )
    host_key = F.xxhash64("host").alias("host_key")
    host_results = evaluate_host_quality(rule_results, rules).select(
        host_key, "host_failure_rate", "host_rejected"
    )
    joined = lookup(
        rule_results.select("*", host_key),
        host_results,
        "host_key",
        salt="doc_id",
        how="left",
    )
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    is_accepted = (F.size("failed_rules") == 0) & ~host_rejected
    return joined.withColumns(
        {"host_rejected": host_rejected, "kept": is_accepted}
    ).drop("host_key")


def evaluate_host_quality(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute a failure rate and rejection flag per `host` from its documents' `failed_rules`.

    Failure rates are shrunk toward a beta prior fitted to all hosts, so that a small host is not
    rejected because of a few failing documents.
    """
    n_failed = F.count_if(F.size("failed_rules") > 0).alias("n_failed")
    docs_with_host = rule_results.filter(F.col("host").isNotNull())
    host_stats = checkpoint(
        docs_with_host.groupBy("host").agg(F.count("*").alias("n_docs"), n_failed)
    )
    rate = fit_beta_prior(host_stats, "n_failed", "n_docs").shrink(
        F.col("n_failed"), F.col("n_docs")
    )
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def compute_document_metrics(
    docs: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Return `doc_id`, `host` and the `METRIC_COLUMNS` for each row.

    The metrics count words, code points in words, `SYMBOLS`, non-blank lines that duplicate an earlier
    line, and words covered by a repeated word trigram.
    """
    df = docs.select("doc_id", host, text_or_empty()).toDF("doc_id", "host", "text")
    df = df.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "host": F.col("host").cast("string")}
    )
    schema = ", ".join(
        ["doc_id long", "host string", *(f"{name} long" for name in METRIC_COLUMNS)]
    )
    return map_batches(df, _compute_batch_metrics, schema)


def _compute_batch_metrics(batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        words = Words.of(batch["text"])
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        metrics = [
            words.counts,
            words.total(pc.utf8_length(words.vocabulary)),
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            repeated_word_counts(words),
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["host"], *metrics],
            ["doc_id", "host", *METRIC_COLUMNS],
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
