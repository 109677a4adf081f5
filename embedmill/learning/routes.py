"""Query routing for neighbour search: map each row to the blocks with the nearest centroids, within a few regions.

Centroids are fitted on a bounded sample, so the routing data stays small regardless of the number of rows.
"""

from dataclasses import dataclass

import numpy as np

from embedmill.arrays import normalize_rows, batch_slices

SCORES_PER_BATCH = 1 << 19
# Differences between float32 cosines below this value may be rounding error.
ROUNDING_TOLERANCE = 1e-5

_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class Routes:
    """Routing table: a row probes its `probes` nearest regions and scans any of its `reach` nearest blocks in them.

    `centres` and `regions` have one entry per block; empty blocks have region -1. The distance to a region is
    the distance to its nearest block.
    """

    centres: np.ndarray
    regions: np.ndarray
    probes: int
    reach: int

    @classmethod
    def by_block(
        cls, centroids: np.ndarray, nonempty_blocks: np.ndarray, probes: int
    ) -> "Routes":
        """Create routes with one region per non-empty block."""
        regions = np.full(len(centroids), -1, np.int32)
        regions[nonempty_blocks] = np.arange(len(nonempty_blocks))
        return cls(
            centroids,
            regions,
            min(probes, len(nonempty_blocks)),
            min(probes, len(nonempty_blocks)),
        )

    def widened(
        self,
        unit_vectors: np.ndarray,
        query_indices: np.ndarray,
        target_blocks: np.ndarray,
        max_miss_rate: float,
    ) -> "Routes":
        """Merge regions and increase `reach` until at most `max_miss_rate` of the (query, target block) pairs are missed."""
        nonempty_blocks = np.flatnonzero(self.regions >= 0)
        regions = self.regions.copy()
        centroids = self.centres[nonempty_blocks]
        target_blocks = np.searchsorted(nonempty_blocks, target_blocks)
        similarities = unit_vectors @ centroids.T
        merged_regions = regions[nonempty_blocks]
        while merged_regions.max() + 1 >= self.probes:
            regions[nonempty_blocks] = merged_regions
            is_missed = (
                _ranks(
                    _max_by_region(similarities, merged_regions),
                    query_indices,
                    merged_regions[target_blocks],
                )
                >= self.probes
            )
            if is_missed.mean() <= max_miss_rate / 2:
                break
            region_centroids = fit_centres(
                centroids, max(self.probes, (merged_regions.max() + 1) * 3 // 4)
            )
            merged_regions = np.unique(
                nearest_centres(centroids, region_centroids), return_inverse=True
            )[1]
        target_ranks = np.sort(
            _ranks(similarities, query_indices, target_blocks)[~is_missed]
        )
        reach = (
            target_ranks[
                min(
                    int((1 - max_miss_rate) * len(query_indices)), len(target_ranks) - 1
                )
            ]
            + 1
            if len(target_ranks)
            else self.reach
        )
        return Routes(self.centres, regions, self.probes, int(reach))

    def follow(
        self, unit_vectors: np.ndarray, assigned_region: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each row in `assigned_region`, return the regions to probe and the cosine with its `reach`-th nearest centroid."""
        nonempty_blocks = np.flatnonzero(self.regions >= 0)
        centroids = self.centres[nonempty_blocks]
        regions = self.regions[nonempty_blocks]
        probed_regions = np.empty((len(unit_vectors), self.probes), np.int32)
        cutoffs = np.empty(len(unit_vectors), np.float32)
        for batch_slice in batch_slices(
            len(unit_vectors), max(1, SCORES_PER_BATCH // len(centroids))
        ):
            similarities = unit_vectors[batch_slice] @ centroids.T
            region_similarities = _max_by_region(similarities, regions)
            region_similarities[:, assigned_region] = np.inf
            probed_regions[batch_slice] = np.argpartition(
                region_similarities, -self.probes, axis=1
            )[:, -self.probes :]
            cutoffs[batch_slice] = np.partition(similarities, -self.reach, axis=1)[
                :, -self.reach
            ]
        return probed_regions, cutoffs


def fit_centres(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit spherical k-means centroids, initialized from the first `count` vectors."""
    centroids = unit_vectors[:count]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_centres(unit_vectors, centroids), unit_vectors)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids


def nearest_centres(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    assignments = np.empty(len(unit_vectors), np.int32)
    for batch_slice in batch_slices(
        len(unit_vectors), max(1, SCORES_PER_BATCH // len(centroids))
    ):
        assignments[batch_slice] = (unit_vectors[batch_slice] @ centroids.T).argmax(
            axis=1
        )
    return assignments


def _max_by_region(similarities: np.ndarray, regions: np.ndarray) -> np.ndarray:
    order = np.argsort(regions)
    starts = np.flatnonzero(np.diff(regions[order], prepend=-1))
    return np.maximum.reduceat(similarities.take(order, axis=1), starts, axis=1)


def _ranks(
    similarities: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return each given entry's zero-based descending rank in its row. Values within `ROUNDING_TOLERANCE` tie."""
    return np.array(
        [
            np.count_nonzero(similarities[r] > similarities[r, c] + ROUNDING_TOLERANCE)
            for r, c in zip(rows, columns)
        ]
    )
