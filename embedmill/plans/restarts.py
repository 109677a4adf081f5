"""Encoder metadata that must match when resuming a run or updating an existing table."""

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from embedmill.functions.embeddings import sentence_vector
from embedmill.models import EncoderConfig

_PROBE_SENTENCES = 8


def get_encoder_metadata(spark: SparkSession, config: EncoderConfig) -> dict:
    """Return every setting that affects the output vectors, for storing in a manifest.

    A file-based model is identified by its content `digest`. An encoder without a `digest` has no
    stable identifier, so it is fingerprinted by its vectors for a fixed set of probe sentences.
    """
    return {
        "name": config.name,
        "encoder": getattr(config.encoder, "digest", None)
        or _encode_probe_sentences(spark, config),
        "width": config.width,
        "vocabulary": config.vocabulary.digest,
        "lower_case": config.vocabulary.lower_case,
        "max_seq_len": config.max_seq_len,
        "prefixes": sorted(config.prefixes),
        "numeric_prefixes": sorted(config.numeric_prefixes),
    }


def _encode_probe_sentences(spark: SparkSession, config: EncoderConfig) -> np.ndarray:
    """Encode fixed pseudo-random token sequences in a task, since the encoder may only run on executors."""
    vocab_size = F.lit(len(config.vocabulary.pieces))
    positions = F.sequence(F.lit(0), 4 * F.col("id"))
    token_ids = F.transform(
        positions, lambda position: F.pmod(F.hash("id", position), vocab_size)
    )
    vectors_df = spark.range(_PROBE_SENTENCES, numPartitions=1).select(
        sentence_vector(token_ids, config)
    )
    return np.array([row[0] for row in vectors_df.collect()], float)
