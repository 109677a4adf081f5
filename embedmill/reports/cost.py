"""Estimate the encoding cost of a run."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from embedmill.cluster import estimate_task_count
from embedmill.functions.fields import split_fields
from embedmill.functions.sentences import Abbreviations, sentences
from embedmill.functions.tokens import (
    input_length,
    token_count,
    token_count_per_sentence,
)
from embedmill.functions.vectors import sum_over
from embedmill.models import Vocabulary
from embedmill.models.encoder import MAX_SEQ_LEN
from embedmill.operators.batching import batch_by_id_range
from embedmill.operators.numbering import add_group_positions
from embedmill.operators.parsing import TextLayout
from embedmill.operators.sharding import RECORDS_PER_SHARD, shard_count

_ESTIMATED_METRICS = ("sentences", "slots")


def padding_cost(
    df: DataFrame,
    chunk_sizes: Sequence[int] = (10, 50, 200),
    max_seq_len: int = MAX_SEQ_LEN,
) -> DataFrame:
    """Count token slots per padding strategy and chunk size, for tokenized sentences batched by id range.

    `fixed` pads every sentence to `max_seq_len`, `per_chunk` chunks in document order and pads to
    each chunk's longest sentence, and `sorted` does the same after sorting each batch by length.
    """
    input_lengths = df.select(
        batch_by_id_range().alias("batch_id"),
        "doc_id",
        "sent_idx",
        input_length(token_count("token_ids"), max_seq_len).alias("need"),
    )
    chunk_size = F.explode(F.lit(list(chunk_sizes)))
    # Seed the union with the chunk sizes so each appears in the output even if the input is empty.
    slot_counts = (
        df.sparkSession.range(1, numPartitions=1)
        .select(chunk_size.alias("chunk_size"))
        .unionByName(
            _count_slots_sorted(input_lengths, chunk_size), allowMissingColumns=True
        )
        .unionByName(
            _count_slots_in_document_order(input_lengths, chunk_size),
            allowMissingColumns=True,
        )
    )

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    totals = slot_counts.groupBy("chunk_size").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("n_chunks", "real_slots", "per_chunk", "sorted")
        ),
        (sum_or_zero("n_sentences") * max_seq_len).alias("fixed"),
    )
    id_cols = ["chunk_size", "n_chunks", "real_slots"]
    waste_share = F.try_divide(
        F.col("total_slots") - F.col("real_slots"), "total_slots"
    )
    return totals.unpivot(
        id_cols, ["fixed", "per_chunk", "sorted"], "strategy", "total_slots"
    ).select("strategy", *id_cols, "total_slots", waste_share.alias("waste_share"))


def _count_slots_sorted(input_lengths: DataFrame, chunk_size: Column) -> DataFrame:
    """Count slots from a length histogram, since a sorted chunk is padded to its first sentence's length."""
    batch_window = Window.partitionBy("batch_id")
    size = F.col("chunk_size")
    count = F.col("count")
    end = F.col("_end")
    histogram = input_lengths.groupBy("batch_id", "need").count()
    ranges = histogram.withColumns(
        {
            "_end": F.sum(count).over(batch_window.orderBy(F.desc("need"))),
            "_batch_rows": F.sum(count).over(batch_window),
        }
    )
    first_chunk = F.ceil((end - count) / size)
    next_chunk = F.ceil(end / size)
    padded_rows = F.least(next_chunk * size, "_batch_rows") - F.least(
        first_chunk * size, "_batch_rows"
    )
    return ranges.withColumn("chunk_size", chunk_size).select(
        size,
        count.alias("n_sentences"),
        (next_chunk - first_chunk).alias("n_chunks"),
        (count * F.col("need")).alias("real_slots"),
        (padded_rows * F.col("need")).alias("sorted"),
    )


def _count_slots_in_document_order(
    input_lengths: DataFrame, chunk_size: Column
) -> DataFrame:
    def count_padded_slots(numbered: DataFrame) -> DataFrame:
        return (
            numbered.withColumn("chunk_size", chunk_size)
            .groupBy(
                "batch_id",
                "chunk_size",
                F.floor(F.col("position") / F.col("chunk_size")),
            )
            .agg((F.max("need") * F.count("*")).alias("per_chunk"))
            .select("chunk_size", "per_chunk")
        )

    return add_group_positions(
        input_lengths, "batch_id", ["doc_id", "sent_idx"], then=count_padded_slots
    )


def estimate_run_size(
    lines: DataFrame,
    vocabulary: Vocabulary,
    layout: TextLayout = TextLayout(),
    records_per_shard: int = RECORDS_PER_SHARD,
    max_seq_len: int = MAX_SEQ_LEN,
    sample_lines: int = 15_000,
    max_relative_error: float = 0.01,
    abbreviations: Abbreviations = Abbreviations(),
) -> DataFrame:
    """Return one row with a run's exact line, shard, record and byte counts and estimated encoder workload.

    `est_sentences` and `est_slots` are estimated from about `sample_lines` lines, sampled with
    probability proportional to size, so the few very long lines are always included (Horvitz and
    Thompson 1952). The sample grows until the relative standard errors are within `max_relative_error`.
    """
    n_lines, line_bytes, n_records, summary_bytes = _compute_exact_sizes(lines, layout)
    lengths = token_count_per_sentence(sentences("summary", *abbreviations), vocabulary)
    while True:
        n_tasks = estimate_task_count(lines.sparkSession, min(sample_lines, n_lines))
        sample = layout.records(
            _sample_by_size(lines, sample_lines / max(line_bytes, 1))
        )
        stats = _estimate_encoder_work(
            sample.repartition(n_tasks), lengths, max_seq_len
        )
        # A sample with no sentences is inconclusive, unless every line was guaranteed to be included.
        errors = (
            stats[f"{name}_variance"] ** 0.5 / stats[name]
            for name in _ESTIMATED_METRICS
            if stats[name]
        )
        relative_error = max(errors, default=1.0)
        if relative_error <= max_relative_error or sample_lines >= line_bytes:
            break
        sample_lines = math.ceil(
            2 * sample_lines * (relative_error / max_relative_error) ** 2
        )
    metrics = {
        "n_lines": n_lines,
        "num_shards": shard_count(n_lines, records_per_shard),
        "n_records": n_records,
        "summary_bytes": summary_bytes,
        **{f"est_{name}": round(stats[name]) for name in _ESTIMATED_METRICS},
    }
    columns = [F.lit(value).cast("long").alias(name) for name, value in metrics.items()]
    return lines.sparkSession.range(1, numPartitions=1).select(columns)


def _compute_exact_sizes(lines: DataFrame, layout: TextLayout) -> Row:
    """Return the line count, total line bytes, record count and total summary bytes, in that order."""
    summary = F.element_at(split_fields("line_text", layout.delimiter), -1)
    sizes = lines.select(
        F.octet_length("line_text").alias("line"),
        F.when(layout.is_record(), F.octet_length(summary)).alias("text"),
    )
    return (
        sizes.agg(F.count("line"), F.sum("line"), F.count("text"), F.sum("text"))
        .fillna(0)
        .first()
    )


def _sample_by_size(lines: DataFrame, probability_per_byte: float) -> DataFrame:
    """Return a deterministic, size-weighted sample of lines, with the inclusion probability in `_chance`."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("file_name", "line_no"), 11) / 2**53
    probability = F.least(
        F.octet_length("line_text") * probability_per_byte, F.lit(1.0)
    )
    return lines.withColumn("_chance", probability).filter(
        uniform_hash < F.col("_chance")
    )


def _estimate_encoder_work(
    records: DataFrame, lengths: Column, max_seq_len: int
) -> Row:
    sample = (
        records.withColumn("_lengths", lengths)
        .withColumn("sentences", F.array_size("_lengths"))
        .withColumn(
            "slots", sum_over("_lengths", lambda n: input_length(n, max_seq_len))
        )
    )
    aggregates = []
    for name in _ESTIMATED_METRICS:
        weighted = F.col(name) / F.col("_chance")
        variance = (1 - F.col("_chance")) * weighted * weighted
        aggregates += [
            F.sum(weighted).alias(name),
            F.sum(variance).alias(f"{name}_variance"),
        ]
    return sample.agg(*aggregates).fillna(0.0).first()
