"""Exact prefix and positional filters for a similarity join (Xiao et al., 2008).

When shingles are sorted by ascending document frequency, two similar sets must have overlapping prefixes.
From their first common shingle, each must also have enough shingles left to reach the minimum overlap
required for their sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint
from embedmill.llm.chosen_path import ChosenPath
from embedmill.llm.shuffles import compact_checkpoint, lookup
from embedmill.llm.texts import rebatch_by_text_bytes
from embedmill.tasks import Batches, map_batches


def prefix_entries(texts: DataFrame, join: ChosenPath) -> DataFrame:
    """Return a row for each prefix shingle, i.e. one that could be the first a text shares with a similar text.

    The columns are `node` (the shingle), `doc_id`, `n_shingles` and `room` (the maximum number of shingles
    that a text first matching at this shingle can have).
    """

    def compute_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            sets = [
                shingles.view(np.int64) for shingles in join.shingle_sets(batch["text"])
            ]
            columns = {
                "n_shingles": list(map(len, sets)),
                "nodes": pa.array(sets, pa.list_(pa.int64())),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    sets = checkpoint(
        map_batches(
            texts, compute_shingles, "doc_id long, n_shingles long, nodes array<long>"
        )
    )
    exploded = sets.select("doc_id", "n_shingles", F.explode("nodes").alias("node"))
    # Shingles unique to one text sort first and cannot match, so they can be omitted.
    shared = lookup(
        exploded,
        exploded.groupBy("node").count().filter(F.col("count") > 1),
        "node",
        salt="doc_id",
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "node")))[
        "node"
    ].alias("nodes")
    sorted_sets = shared.groupBy("doc_id", "n_shingles").agg(
        by_frequency, F.count("*").alias("n_shared")
    )

    threshold_pct = join.threshold_percent
    size = F.col("n_shingles")
    prefix_length = F.greatest(
        F.col("n_shared") - F.ceil(size * threshold_pct / 100) + 1, F.lit(0)
    ).cast("int")
    entries = sorted_sets.select(
        "*", F.posexplode(F.slice("nodes", 1, prefix_length)).alias("place", "node")
    )
    max_match_size = (
        F.floor(
            (F.col("n_shared") - F.col("place")) * (100 + threshold_pct) / threshold_pct
        )
        - size
    )
    return compact_checkpoint(
        entries.select("node", "doc_id", "n_shingles", max_match_size.alias("room"))
    )


def filter_candidate_entries(entries: DataFrame, is_inside: Column) -> DataFrame:
    """Keep `entries` whose size bounds allow a match in their node, ignoring pairs where both satisfy `is_inside`."""

    def size_bounds(condition: Column) -> Column:
        min_size = F.min(F.when(condition, F.col("n_shingles")))
        max_match_size = F.max(F.when(condition, F.col("room")))
        return F.struct(min_size.alias("n_shingles"), max_match_size.alias("room"))

    node_bounds = entries.groupBy("node").agg(
        size_bounds(F.lit(True)).alias("all"), size_bounds(~is_inside).alias("outside")
    )
    bounds = F.when(is_inside, F.col("outside")).otherwise(F.col("all"))
    can_match = (bounds["n_shingles"] <= F.col("room")) & (
        F.col("n_shingles") <= bounds["room"]
    )
    return (
        lookup(entries, node_bounds, "node", salt="doc_id", nested_bytes=48)
        .filter(can_match)
        .select(entries.columns)
    )
