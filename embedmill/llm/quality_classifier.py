"""Score document quality with a hierarchical empirical Bayes model over corpus, host, path and text."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint
from embedmill.llm.priors import fit_beta_prior
from embedmill.llm.shuffles import lookup
from embedmill.llm.text_classifier import TextClassifier
from embedmill.llm.texts import text_or_empty, rebatch_by_text_bytes
from embedmill.tasks import Batches, map_batches


def classify_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Combine each document's classifier score with a prior estimated from its host and path.

    `path` identifies a section of a host, such as the first URL path segment or a language edition.
    Classifier probabilities are summed per section and host. Each host's rate of high-quality documents
    is shrunk toward the corpus rate, and each section's toward the rate for the rest of its host, with
    prior strengths fitted to the data. A document's prior is its section's leave-one-out rate, which
    avoids double counting. Hosts with few documents fall back to the corpus rate.

    Returns one row per input row with `doc_id`, `host`, `path`, `evidence`, `host_quality`, `path_quality`
    (the prior), `quality` (the posterior) and `kept` (`quality >= threshold`). A null host or path forms
    its own group. Empty texts are scored normally, duplicate rows are all counted, and `doc_id` may
    be null.
    """
    df = docs.select("doc_id", host, path, text_or_empty()).toDF(
        "doc_id", "host", "path", "text"
    )
    group_columns = [F.col(name).cast("string") for name in ("host", "path")]
    df = df.select("doc_id", *group_columns, "text")
    schema = f"{df.drop('text').schema.toDDL()}, evidence double"
    scored = checkpoint(map_batches(df, partial(_add_evidence, classifier), schema))
    scored = scored.withColumn("section", F.xxhash64(F.xxhash64("host"), "path"))
    doc_probability = _sigmoid(F.col("evidence"))

    by_section = scored.groupBy(F.xxhash64("host").alias("site"), "section")
    section_stats = checkpoint(
        by_section.agg(F.sum(doc_probability).alias("good"), F.count("*").alias("size"))
    )
    host_stats = section_stats.groupBy("site").agg(
        F.sum("good").alias("site_good"), F.sum("size").alias("site_size")
    )
    host_prior = fit_beta_prior(host_stats, "site_good", "site_size")
    path_prior = fit_beta_prior(section_stats, "good", "size", within="site")

    section_positives, section_size, host_positives, host_size = map(
        F.col, ("good", "size", "site_good", "site_size")
    )
    joined_stats = lookup(section_stats, host_stats, "site", salt="section")
    other_sections_rate = host_prior.shrink(
        host_positives - section_positives, host_size - section_size
    )
    prior = path_prior.shrink(
        section_positives - doc_probability,
        section_size - 1,
        toward=other_sections_rate,
    )
    quality = _sigmoid(F.col("evidence") + F.log(prior / (1 - prior)))
    return lookup(scored, joined_stats, "section", salt="doc_id").select(
        "doc_id",
        "host",
        "path",
        "evidence",
        host_prior.shrink(host_positives, host_size).alias("host_quality"),
        prior.alias("path_quality"),
        quality.alias("quality"),
        (quality >= threshold).alias("kept"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _add_evidence(classifier: TextClassifier, batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        yield batch.drop_columns("text").append_column(
            "evidence", pa.array(classifier.evidence(batch["text"]))
        )
