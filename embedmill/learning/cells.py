"""Per-task kernels for nearest-neighbour search: exact comparisons within groups of bounded size.

Search results are *hits*: for each row `id`, lists of neighbour `ids` and their similarities, `cosines`.
"""

import numpy as np
import pyarrow as pa

from embedmill.arrays import (
    from_matrix,
    list_offsets,
    normalize_rows,
    batch_slices,
    to_struct_array,
    to_matrix,
)
from embedmill.learning.routes import ROUNDING_TOLERANCE, SCORES_PER_BATCH, Routes
from embedmill.tasks import Batches

HIT_LISTS_SCHEMA = "ids array<long>, cosines array<double>"
HITS_SCHEMA = f"id long, {HIT_LISTS_SCHEMA}"
ROUTE_SCHEMA = "floor float, horizon float, home int, visited array<int>"

_PROBE_BATCH_ELEMENTS = 1 << 20


def plan_probes(
    residents: pa.Table, width: int, count: int, routes: Routes
) -> pa.Table:
    """Add the `ROUTE_SCHEMA` columns to one block. `floor` is a lower bound on a row's top `count` similarities."""
    vectors = normalize_rows(to_matrix(residents["vector"], width))
    candidates = vectors[np.unique(residents["id"].to_numpy(), return_index=True)[1]]
    thresholds = np.full(len(vectors), -2, np.float32)
    if len(candidates) >= count:
        for batch in batch_slices(
            len(vectors), max(1, SCORES_PER_BATCH // len(candidates))
        ):
            thresholds[batch] = (
                np.partition(vectors[batch] @ candidates.T, -count, axis=1)[:, -count]
                - ROUNDING_TOLERANCE
            )
    home_regions = routes.regions[residents["block"].to_numpy()]
    probes, probe_thresholds = routes.follow(vectors, home_regions[0])
    route_cols = {
        "floor": thresholds,
        "horizon": probe_thresholds,
        "home": home_regions,
        "visited": from_matrix(probes),
    }
    return pa.table(dict(zip(residents.column_names, residents.columns)) | route_cols)


def search_cell(
    visitors: pa.Table, residents: pa.Table, width: int, count: int, centres: np.ndarray
) -> pa.Table:
    """For each query in `visitors`, find up to `count` nearest neighbours in `residents` scoring at least `floor`.

    A query probes its own block, the nearest block in this cell, and every block whose centroid similarity
    meets its `horizon` threshold. Candidates are selected in single precision and rescored in double precision.
    """
    residents = residents.sort_by([("block", "ascending"), ("id", "ascending")])
    ids = residents["id"].to_numpy()
    vectors = residents["vector"]
    block_ids, starts = np.unique(residents["block"].to_numpy(), return_index=True)
    blocks = np.split(normalize_rows(to_matrix(vectors, width)), starts[1:])
    hits = [_to_hits_batch(ids, starts[:0], ids[:0], np.empty(0))]
    for query_slice in batch_slices(
        len(visitors) if len(residents) else 0, max(1, _PROBE_BATCH_ELEMENTS // width)
    ):
        batch = visitors[query_slice]
        queries = _unit_vectors(batch["vector"], width)
        thresholds = batch["floor"].to_numpy()
        queries_f32, candidates = queries.astype(np.float32), []
        similarity = centres[block_ids] @ queries_f32.T
        probe_mask = similarity >= np.minimum(
            batch["horizon"].to_numpy() - ROUNDING_TOLERANCE, similarity.max(axis=0)
        )
        probe_mask |= block_ids[:, None] == batch["block"].to_numpy()
        for start, block, query_idx in zip(
            starts, blocks, map(np.flatnonzero, probe_mask)
        ):
            for chunk in batch_slices(
                len(query_idx), max(1, SCORES_PER_BATCH // len(block))
            ):
                rows, cols, scores = _filter_scores(
                    queries_f32[query_idx[chunk]] @ block.T,
                    thresholds[query_idx[chunk]],
                    count,
                )
                candidates.append((query_idx[chunk][rows], cols + start, scores))
            if sum(len(rows) for rows, _, _ in candidates) > 2 * count * len(batch):
                candidates = [_merge_top_k(candidates, count)]
        rows, cols, _ = _merge_top_k(candidates, count)
        cosines = np.empty(len(rows))
        for chunk in batch_slices(len(rows), max(1, SCORES_PER_BATCH // width)):
            cosines[chunk] = np.vecdot(
                queries[rows[chunk]], _unit_vectors(vectors.take(cols[chunk]), width)
            )
        hits.append(_to_hits_batch(batch["id"].to_numpy(), rows, ids[cols], cosines))
    return pa.Table.from_batches(hits)


def local_join(neighbourhoods: pa.ListArray, width: int) -> Batches:
    """Compare all pairs within each neighbourhood and yield the hits that score above a row's `floor`."""
    max_size = max(1, np.diff(list_offsets(neighbourhoods)).max(initial=0))
    for batch in batch_slices(
        len(neighbourhoods), max(1, SCORES_PER_BATCH // (max_size * width))
    ):
        members = neighbourhoods[batch].flatten()
        offsets = list_offsets(neighbourhoods[batch])
        ids = members.field("id").to_numpy()
        thresholds = members.field("floor").to_numpy()
        vectors = _unit_vectors(members.field("vector"), width)
        candidates = []
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            neighbourhood = vectors[start:end]
            scores = neighbourhood @ neighbourhood.T
            np.fill_diagonal(scores, -np.inf)
            rows, cols = np.nonzero(scores > thresholds[start:end, None])
            candidates.append(
                (
                    rows + start,
                    cols + start,
                    np.vecdot(neighbourhood[rows], neighbourhood[cols]),
                )
            )
        rows, cols, cosines = map(np.concatenate, zip(*candidates))
        yield _to_hits_batch(ids, rows, ids[cols], cosines)


def best_hits(
    id_lists: pa.ListArray, cosine_lists: pa.ListArray, count: int
) -> pa.StructArray:
    """Deduplicate each row's hits and return the top `count`, by descending similarity and then ascending id."""
    offsets = list_offsets(id_lists)
    rows = np.repeat(np.arange(len(id_lists)), np.diff(offsets))
    ids = id_lists.flatten().to_numpy()
    cosines = cosine_lists.flatten().to_numpy().clip(-1, 1)
    distinct_ids, ranks = np.unique(ids, return_inverse=True)
    _, unique_idx = np.unique(rows * len(distinct_ids) + ranks, return_index=True)
    order = unique_idx[np.lexsort((-cosines[unique_idx], rows[unique_idx]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < count
    ]
    hit_offsets = np.searchsorted(rows[order], np.arange(len(offsets)))
    return to_struct_array(
        ids=pa.ListArray.from_arrays(hit_offsets, ids[order]),
        cosines=pa.ListArray.from_arrays(hit_offsets, cosines[order]),
    )


def _filter_scores(
    scores: np.ndarray, thresholds: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices, column indices and values of the `scores` that meet their row's threshold.

    If more than `count` per row qualify on average, only each row's top `count` are considered.
    """
    meets_threshold = scores >= thresholds[:, None]
    if np.count_nonzero(meets_threshold) > count * len(scores):
        top_k = np.argpartition(scores, -count, axis=1)[:, -count:]
        rows, positions = np.nonzero(np.take_along_axis(meets_threshold, top_k, axis=1))
        cols = top_k[rows, positions]
    else:
        rows, cols = np.divmod(np.flatnonzero(meets_threshold), scores.shape[1])
    return rows, cols, scores[rows, cols]


def _merge_top_k(
    candidates: list[tuple[np.ndarray, ...]], count: int
) -> tuple[np.ndarray, ...]:
    """Merge (rows, columns, scores) tuples, keeping the top `count` scores per row in ascending row order."""
    rows, cols, scores = map(np.concatenate, zip(*candidates))
    # Cosine similarities span less than 4, so a single sort key orders by row and then by descending score.
    order = np.argsort(4.0 * rows - scores)
    order = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < count
    ]
    return rows[order], cols[order], scores[order]


def _to_hits_batch(
    ids: np.ndarray, rows: np.ndarray, neighbour_ids: np.ndarray, cosines: np.ndarray
) -> pa.RecordBatch:
    """Group hits by row into a record batch. `rows` indexes into `ids` and must be sorted ascending."""
    unique_rows, starts = np.unique(rows, return_index=True)
    hit_lists = [
        pa.ListArray.from_arrays(np.append(starts, len(rows)), values)
        for values in (neighbour_ids, cosines)
    ]
    return pa.record_batch(
        [pa.array(ids[unique_rows]), *hit_lists], ["id", "ids", "cosines"]
    )


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = to_matrix(vectors, width).astype(np.float64)
    return matrix / np.sqrt(np.vecdot(matrix, matrix))[:, None]
