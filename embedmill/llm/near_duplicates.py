"""Group near-duplicate documents with a chosen-path set similarity join.

Only connected components are needed, which keeps large duplicate clusters cheap. Identical shingle sets
are deduplicated first. Each tree node is then compared in chunks, and only a spanning forest of its best
candidate pairs is verified against the full sets. This resolves most nodes. The rest are compared
exhaustively if small or expanded further if large, skipping pairs that are already connected. Pages that
share a template can collide at every depth without reaching the similarity threshold, so nodes that are
still large at the maximum depth are pruned with exact filters.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import to_matrix, unpack_lists
from embedmill.llm.chosen_path import (
    NUM_PERMUTATIONS,
    ChosenPath,
    count_signature_matches,
    maximum_spanning_forest,
    minhash_signature,
)
from embedmill.llm.components import connected_components
from embedmill.llm.prefix_filter import prefix_entries, filter_candidate_entries
from embedmill.llm.shuffles import (
    compact_checkpoint,
    prepare_join_side,
    lookup,
    map_groups,
    compact_checkpoint_with_metrics,
    exclude_documents,
)
from embedmill.llm.texts import (
    mix64,
    slices_from_offsets,
    text_or_empty,
    rebatch_by_text_bytes,
)
from embedmill.tasks import Batches, map_batches, slice_batches

# Candidate texts are shuffled by group anyway, so broadcasting them saves little.
_MAX_BROADCAST_TEXT_BYTES = 1 << 20


def find_near_duplicates(docs: DataFrame, join: ChosenPath = ChosenPath()) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Text is split on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest ID in the
    connected component, and that document is marked `kept`. Every edge is verified against the full
    shingle sets. Texts with no words match nothing. Rows with the same `doc_id` are treated as one
    document, using the text with the smallest hash. Rows with a null `doc_id` are dropped.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).dropna(
        subset="doc_id"
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    signatures = _compute_signatures(texts, join)
    sets = _min_row_per_key(
        signatures.filter(F.col("n_shingles") > 0),
        "digest",
        ["doc_id", "text_hash", "tokens"],
    )
    components = _find_components(sets, texts, join).toDF("doc_id", "component_id")

    set_components = sets.join(components, "doc_id", "left")
    set_components = set_components.select(
        "digest", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    joined = lookup(
        signatures.select("doc_id", "n_shingles", "digest"),
        set_components,
        "digest",
        "doc_id",
        how="left",
    )
    component_id = F.coalesce("component_id", "doc_id")
    is_canonical = (component_id == F.col("doc_id")).alias("kept")
    return joined.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(docs: DataFrame, join: ChosenPath = ChosenPath()) -> DataFrame:
    """Return one row, with all input columns, for each document that `find_near_duplicates` keeps.

    Only rows with duplicate IDs are shuffled to select one row per ID.
    """
    duplicates = find_near_duplicates(docs, join).filter(~F.col("kept"))
    remaining = exclude_documents(docs.dropna(subset="doc_id"), duplicates)
    duplicate_ids = prepare_join_side(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return remaining
    rows = remaining.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    deduped = (
        rows.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min_by("row", "text_hash").alias("row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "anti")
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def _compute_signatures(texts: DataFrame, join: ChosenPath) -> DataFrame:
    """Compute the size, 128-bit `digest` and MinHash signature (`tokens`) of each document's shingle set."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            sets = list(join.shingle_sets(batch["text"]))
            columns = {
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "tokens": [minhash_signature(shingles).tobytes() for shingles in sets],
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **columns}
            )

    rows = map_batches(
        texts,
        compute_batch_signatures,
        "doc_id long, text_hash long, n_shingles long, digest binary, tokens binary",
    )
    return _min_row_per_key(
        rows, "doc_id", ["text_hash", "n_shingles", "digest", "tokens"]
    )


def _min_row_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return compact_checkpoint(
        df.groupBy(key)
        .agg(F.min(F.struct(columns)).alias("least"))
        .select(key, "least.*")
    )


def _find_components(sets: DataFrame, texts: DataFrame, join: ChosenPath) -> DataFrame:
    """Find the connected components of the distinct `sets`, in the format of `connected_components`."""
    roots = F.lit(mix64(np.arange(join.trees)).view(np.int64).tolist()).alias("nodes")
    members = _expand_nodes(sets.select("doc_id", "tokens", roots), join)
    # Most documents share no node with any other, so filter them out early.
    sets = compact_checkpoint(
        sets.drop("digest").join(members.select("doc_id").distinct(), "doc_id")
    )
    chunks = members.select(
        F.xxhash64("node", _assign_chunk("size", join)).alias("tile"), "doc_id"
    )
    chunks = chunks.withColumn("component", F.col("doc_id"))
    forests = _compare_tiles(chunks, sets, join, only_forest=True)
    components = connected_components(_confirm(forests, sets, texts, join))
    known_components = prepare_join_side(components.toDF("doc_id", "component"))

    leaves = []
    is_leaf = F.col("outsiders") <= join.leaf_size
    for depth in count(join.levels, join.levels):
        members, metrics = compact_checkpoint_with_metrics(
            _unresolved_members(members, known_components),
            branching=F.count_if(~is_leaf),
        )
        leaves.append(members.filter(is_leaf))
        if not metrics["branching"]:
            break
        if depth >= join.max_depth:
            large_nodes = members.filter(~is_leaf)
            leaves.append(
                _split_large_nodes(
                    large_nodes,
                    _lookup_texts(large_nodes, sets, texts),
                    known_components,
                    join,
                )
            )
            break
        parents = (
            members.filter(~is_leaf)
            .groupBy("doc_id")
            .agg(F.collect_list("node").alias("nodes"))
        )
        members = _expand_nodes(
            parents.join(sets.select("doc_id", "tokens"), "doc_id"), join
        )
    tiles = _build_tiles(
        _merge_leaves(reduce(DataFrame.unionByName, leaves), join), join
    )
    candidates = _compare_tiles(tiles, sets, join, only_forest=False)
    return connected_components(
        components.unionByName(_confirm(candidates, sets, texts, join))
    )


def _expand_nodes(parents: DataFrame, join: ChosenPath) -> DataFrame:
    """Expand each document's `nodes`; return `node`, `doc_id` and `size` for descendants with multiple documents."""

    def descend(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            row_indices = pc.list_parent_indices(batch["nodes"]).to_numpy()
            nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
            row_indices, nodes = join.descend(
                _signature_matrix(batch), row_indices, nodes
            )
            yield pa.record_batch(
                {
                    "node": nodes.view(np.int64),
                    "doc_id": batch["doc_id"].take(row_indices),
                }
            )

    children = map_batches(parents, descend, "node long, doc_id long")
    size = F.col("size")
    min_max_ids = F.array(F.min("doc_id"), F.max("doc_id")).alias("ends")
    shared_nodes = compact_checkpoint(
        children.groupBy("node")
        .agg(F.count("*").alias("size"), min_max_ids)
        .filter(size > 1)
    )
    # Most shared nodes hold only their min and max IDs. Joining just the rest keeps a broadcast viable on far larger inputs.
    pairs = shared_nodes.filter(size == 2).select(
        "node", F.explode("ends").alias("doc_id"), "size"
    )
    larger_nodes = lookup(
        children, shared_nodes.filter(size > 2).drop("ends"), "node", salt="doc_id"
    )
    return compact_checkpoint(larger_nodes.unionByName(pairs))


def _unresolved_members(members: DataFrame, known_components: DataFrame) -> DataFrame:
    """Return members of nodes that span multiple components; `outsiders` counts those not in the `largest` one."""
    members = members.drop("size").join(known_components, "doc_id", "left")
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    component_counts = members.groupBy("node", "component").count()
    node_stats = component_counts.groupBy("node").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(F.struct("count", "component"))["component"].alias("largest"),
    )
    return lookup(
        members, node_stats.filter(F.col("outsiders") > 0), "node", salt="doc_id"
    )


def _split_large_nodes(
    large_nodes: DataFrame,
    texts: DataFrame,
    known_components: DataFrame,
    join: ChosenPath,
) -> DataFrame:
    """Use prefix filtering to build leaves that cover every similar pair in `large_nodes` but few other pairs.

    Similar documents share a rare shingle, which serves as their bucket key. Documents in oversized buckets
    are compared either there or in their original nodes, whichever produces fewer tile rows.
    """
    entries = compact_checkpoint(
        _unresolved_members(prefix_entries(texts, join), known_components)
    )
    entries = filter_candidate_entries(
        entries, is_inside=F.col("component") == F.col("largest")
    )
    is_large = F.col("outsiders") > join.leaf_size
    tile_rows = F.zeroifnull(F.sum(F.when(is_large, _chunk_count("outsiders", join))))
    buckets, bucket_metrics = compact_checkpoint_with_metrics(
        _unresolved_members(entries.select("node", "doc_id"), known_components),
        tiled=tile_rows,
    )
    if not bucket_metrics["tiled"]:
        return buckets
    fallback = large_nodes.select("node", "doc_id").join(
        buckets.filter(is_large).select("doc_id").distinct(), "doc_id"
    )
    fallback, fallback_metrics = compact_checkpoint_with_metrics(
        _unresolved_members(fallback, known_components), tiled=tile_rows
    )
    return (
        buckets
        if bucket_metrics["tiled"] <= fallback_metrics["tiled"]
        else buckets.filter(~is_large).unionByName(fallback)
    )


def _merge_leaves(leaves: DataFrame, join: ChosenPath) -> DataFrame:
    """Merge leaves that have the same largest component, unless that would produce more tile rows.

    Each tree finds the candidates for a component independently, but they only need to be compared once.
    """
    tile_rows = F.sum(_chunk_count("outsiders", join)).alias("rows")
    documents = leaves.groupBy("largest", "doc_id", "component").agg(tile_rows)
    size = F.count("*")
    n_outside_largest = F.count_if(F.col("component") != F.col("largest"))
    merged = F.struct(
        F.xxhash64("largest").alias("node"),
        size.alias("size"),
        n_outside_largest.alias("outsiders"),
    )
    merged_if_cheaper = F.when(
        size * _chunk_count(n_outside_largest, join) <= F.sum("rows"), merged
    ).alias("merged")
    joined = lookup(
        leaves,
        documents.groupBy("largest").agg(merged_if_cheaper),
        "largest",
        salt="doc_id",
        nested_bytes=32,
    )
    updated_columns = {
        name: F.coalesce(f"merged.{name}", name)
        for name in ("node", "size", "outsiders")
    }
    return joined.withColumns(updated_columns).drop("merged").distinct()


def _assign_chunk(size: Column | str, join: ChosenPath) -> Column:
    """Hash-partition `size` members of a node into chunks of about `leaf_size`, salted by node."""
    return F.pmod(F.xxhash64("node", "doc_id"), _chunk_count(size, join))


def _chunk_count(size: Column | str, join: ChosenPath) -> Column:
    return F.ceil(F.try_divide(size, F.lit(join.leaf_size)))


def _build_tiles(members: DataFrame, join: ChosenPath) -> DataFrame:
    """Split nodes into two-chunk tiles that pair each member outside the largest component with all other members.

    Chunks of the largest component are numbered last and need no comparison with each other.
    """
    n_in_largest = F.col("size") - F.col("outsiders")
    is_in_largest = F.col("component") == F.col("largest")
    n_outside_chunks = _chunk_count("outsiders", join)
    chunk_id = F.when(
        is_in_largest, n_outside_chunks + _assign_chunk(n_in_largest, join)
    ).otherwise(_assign_chunk("outsiders", join))
    n_paired_chunks = n_outside_chunks + F.when(is_in_largest, 0).otherwise(
        _chunk_count(n_in_largest, join)
    )
    chunk_pairs = members.withColumn("own", chunk_id).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1))
    )
    tile = F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
    return chunk_pairs.filter(F.col("own") != F.col("other")).select(
        tile.alias("tile"), "doc_id", "component"
    )


def _compare_tiles(
    tiles: DataFrame, sets: DataFrame, join: ChosenPath, only_forest: bool
) -> DataFrame:
    """Compare signatures pairwise within each tile and return the `doc_ids` that need exact verification.

    Only likely matches from different components are candidates. Each tile emits one list of all its
    candidate documents, or the edges of a spanning forest if `only_forest` is set, so the output is
    linear in the tile size.
    """

    def compare_signatures(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        ids = batch["doc_id"].to_numpy()
        components = batch["component"].to_numpy()
        signatures = _signature_matrix(batch)
        candidates = set()
        for tile in slices_from_offsets(offsets):
            weights = count_signature_matches(signatures[tile])
            weights *= (weights >= join.min_equal_tokens) & (
                components[tile, None] != components[tile]
            )
            matched = np.flatnonzero(weights.any(axis=0))
            groups = (
                map(sorted, maximum_spanning_forest(weights))
                if only_forest and len(matched) > 2
                else [matched]
            )
            candidates.update(tuple(ids[tile][group].tolist()) for group in groups)
        yield pa.record_batch(
            {"doc_ids": pa.array(candidates - {()}, pa.list_(pa.int64()))}
        )

    with_signatures = tiles.join(
        sets.select("doc_id", "tokens").hint("merge"), "doc_id"
    )
    return map_groups(
        with_signatures, "tile", ["doc_id"], compare_signatures, "doc_ids array<long>"
    ).distinct()


def _confirm(
    candidates: DataFrame, sets: DataFrame, texts: DataFrame, join: ChosenPath
) -> DataFrame:
    """Verify each candidate group by exact similarity and return spanning forest edges (`left`, `right`)."""
    groups = compact_checkpoint(
        candidates.withColumn("group", F.monotonically_increasing_id())
    )
    members = groups.select("group", F.explode("doc_ids").alias("doc_id"))
    member_texts = _lookup_texts(members, sets, texts)
    with_texts = lookup(
        members,
        member_texts,
        "doc_id",
        salt="group",
        max_broadcast_bytes=_MAX_BROADCAST_TEXT_BYTES,
    )
    return map_groups(
        with_texts,
        "group",
        ["doc_id"],
        partial(_find_similar_pairs, join),
        "left long, right long",
    )


def _lookup_texts(members: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `doc_id` and `text` of each document in `members`."""
    join_keys = prepare_join_side(
        sets.select("doc_id", "text_hash").join(
            members.select("doc_id").distinct(), "doc_id"
        )
    )
    return (
        texts.join(join_keys, ["doc_id", "text_hash"], "semi")
        .select("doc_id", "text")
        .distinct()
    )


def _find_similar_pairs(
    join: ChosenPath, batch: pa.RecordBatch, offsets: np.ndarray
) -> Batches:
    ids, edges = batch["doc_id"].to_numpy(), []
    sets = (
        shingles
        for sub_batch in rebatch_by_text_bytes([batch])
        for shingles in join.shingle_sets(sub_batch["text"])
    )
    for group in slices_from_offsets(offsets):
        adjacency = join.are_similar([next(sets) for _ in ids[group]])
        edges += [
            ids[group][list(edge)]
            for edge in maximum_spanning_forest(adjacency.astype(np.int8))
        ]
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"left": left, "right": right})


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_matrix(
        unpack_lists(batch["tokens"].cast(pa.large_binary()), "<u2"), NUM_PERMUTATIONS
    )
