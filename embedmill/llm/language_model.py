"""Train a recurrent language model on a corpus, and score whole documents with it."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import list_offsets, unpack_lists
from embedmill.cluster import MAX_TASKS, checkpoint
from embedmill.llm.gru import Gru, GruShape
from embedmill.llm.lexicon import (
    ENCODED_COLUMNS,
    SMOOTHING,
    Lexicon,
    build_lexicon,
    count_tokens,
)
from embedmill.llm.shuffles import prepare_join_side, lookup, map_groups
from embedmill.llm.texts import text_or_empty, rebatch_by_text_bytes
from embedmill.tasks import Batches, map_batches

_SCORING_BATCH_BYTES = 4 << 20
_WAVE_GROWTH = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and hyperparameters for single-epoch training.

    Each task trains on a shard of about `shard_tokens` tokens. Counts for up to `lexicon_tokens`
    frequent tokens are broadcast and the rest are looked up with a join, so every count is exact.
    """

    shape: GruShape = GruShape()
    learning_rate: float = 0.02
    shard_tokens: int = 1_000_000
    lexicon_tokens: int = 250_000

    def __post_init__(self) -> None:
        if not 4 <= self.shape.symbols <= 1 << 16:
            raise ValueError("A network must have between 4 and 65,536 symbols.")


@dataclass(frozen=True)
class LanguageModel:
    """A class-based language model: P(token | history) = P(symbol | history) * P(token | symbol).

    The network predicts the symbol. P(token | symbol) comes from the smoothed `counts` of all training
    tokens, so the vocabulary size is unbounded.
    """

    network: Gru
    lexicon: Broadcast
    counts: DataFrame


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language model on all tokens in `docs`. Empty input leaves the network untrained.

    Documents are hash-partitioned into shards, which are processed in waves of increasing size. Each shard
    trains a replica of the current network, and the replicas are averaged. The order and partitioning of
    distinct rows do not affect the result. A null text yields only the end token, and duplicate rows all count.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("rank"), text_or_empty())
    counts = count_tokens(texts, training.shape.symbols)
    lexicon = build_lexicon(counts, training.shape.symbols, training.lexicon_tokens)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    shard_count = max(1, math.ceil(lexicon.total / training.shard_tokens))
    encoded = _assign_shards(
        _encode(texts, broadcast_lexicon), shard_count, training.shard_tokens
    )
    network = Gru.from_frequencies(training.shape, lexicon.masses)
    first_shard = 0
    while first_shard < shard_count:
        last_shard = min(first_shard * _WAVE_GROWTH, shard_count - 1)
        shards = encoded.filter(F.col("shard").between(first_shard, last_shard))
        network = _train_wave(network, shards, last_shard - first_shard + 1, training)
        first_shard = last_shard + 1
    return LanguageModel(network, broadcast_lexicon, counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document, including its end token.

    Returns, per input row, `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (unigram model with add-0.1 smoothing) and `score` (recurrent model). An empty text has
    one token. Rows are scored independently, so duplicates and null `doc_id` values are allowed.
    """
    lexicon: Lexicon = model.lexicon.value
    encoded = _encode(
        docs.select(F.col("doc_id").cast("long"), text_or_empty()), model.lexicon
    )
    encoded = checkpoint(encoded.withColumn("row_no", F.monotonically_increasing_id()))

    rare_tokens = encoded.select("row_no", F.explode("rare").alias("token"))
    rare_tokens = lookup(
        rare_tokens, model.counts.select("token", "count"), "token", salt="row_no"
    )
    rare_stats = rare_tokens.groupBy("row_no").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
    )
    # Score rare tokens as out-of-vocabulary first, then add a correction for those matched by the join.
    base_log_counts = F.col("log_counts") + F.size("rare") * math.log10(SMOOTHING)
    predictions = _predict(
        encoded.withColumn("log_counts", base_log_counts).drop("rare"),
        model.network,
        lexicon.masses,
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_gain")
    log_total = math.log10(lexicon.total + SMOOTHING * (lexicon.distinct + 1))
    return predictions.join(rare_stats, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_context")).alias("score"),
    )


def _encode(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Replace `text` with the `ENCODED_COLUMNS`, passing other columns through."""
    passthrough_schema = texts.drop("text").schema

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names}
                | lexicon.value.encode(batch["text"])
            )

    return map_batches(
        texts, encode_batches, f"{passthrough_schema.toDDL()}, {ENCODED_COLUMNS}"
    )


def _assign_shards(
    encoded: DataFrame, shard_count: int, shard_tokens: int
) -> DataFrame:
    """Return each row's `shard`, `rank` and `symbols`. Duplicates share a shard unless they would overflow it."""
    rows = checkpoint(
        encoded.select(
            "rank",
            "n_tokens",
            "symbols",
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    exceeds_shard_size = (F.sum("n_tokens") - F.max("n_tokens") > shard_tokens).alias(
        "overfills"
    )
    skewed_keys = prepare_join_side(
        rows.groupBy("rank").agg(exceeds_shard_size).filter("overfills")
    )
    shard_key = F.when(F.col("overfills"), F.xxhash64("row_no")).otherwise(
        F.col("rank")
    )
    return rows.join(skewed_keys, "rank", "left").select(
        F.pmod(shard_key, shard_count).alias("shard"), "rank", "symbols"
    )


def _train_wave(
    network: Gru, shards: DataFrame, shard_count: int, training: TrainingConfig
) -> Gru:
    """Train one replica of `network` per shard and average their parameters, weighted by token count."""

    def train_shards(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        for start, end in zip(offsets, offsets[1:]):
            symbols, _ = _unpack(batch["symbols"][start:end])
            params = network.trained(symbols, training.learning_rate).vector
            weights = np.full(len(params), len(symbols))
            yield pa.record_batch(
                {"place": np.arange(len(params)), "value": params, "weight": weights}
            )

    schema = "place long, value float, weight long"
    replica_params = map_groups(
        shards,
        "shard",
        ["rank"],
        train_shards,
        schema,
        tasks=min(shard_count, MAX_TASKS),
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("weight")) / F.sum(
        "weight"
    )
    mean_params = (
        replica_params.groupBy("place")
        .agg(weighted_mean.cast("float").alias("mean"))
        .toArrow()
        .sort_by("place")
    )
    return (
        Gru(network.shape, mean_params["mean"].to_numpy())
        if len(mean_params)
        else network
    )


def _predict(encoded: DataFrame, network: Gru, masses: np.ndarray) -> DataFrame:
    """Replace `symbols` with `log_context`, the sum of log10(P(symbol | history) / symbol mass)."""
    log_masses = np.log10(masses)

    def predict_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches, "symbols", _SCORING_BATCH_BYTES):
            symbols, offsets = _unpack(batch["symbols"])
            log_context = network.log_likelihoods(symbols, offsets) / math.log(10)
            log_context -= np.add.reduceat(log_masses[symbols], offsets[:-1])
            yield batch.drop_columns("symbols").append_column(
                "log_context", pa.array(log_context)
            )

    return map_batches(
        encoded,
        predict_batches,
        f"{encoded.drop('symbols').schema.toDDL()}, log_context double",
    )


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    documents = unpack_lists(packed.cast(pa.large_binary()), "<u2")
    return documents.flatten().to_numpy(), list_offsets(documents)
