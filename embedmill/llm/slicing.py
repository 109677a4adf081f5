"""Exact nearest-neighbour search in a codebook by intersecting per-dimension slices (Nene and Nayar, 1997).

Coordinates are sorted per dimension, and each position stores a prefix bitmask of the preceding entries.
The XOR of two masks gives the entries within a radius of a coordinate, and the AND across all dimensions
gives the entries in a hypercube around the query point. Distances are computed only for those candidates.
"""

from dataclasses import dataclass

import numpy as np

_MASK_BITS = 64
_UNMEASURED = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SlicedCodebook:
    """A codebook of integer `entries`, indexed by sorted `coordinates` and `prefix_masks` per dimension.

    Each bitmask is an array of 64-bit words, so any number of entries is supported.
    """

    entries: np.ndarray
    coordinates: np.ndarray
    prefix_masks: np.ndarray
    initial_radius: int

    @classmethod
    def of(cls, entries: np.ndarray) -> "SlicedCodebook":
        """Build the index, with an initial radius of half the median nearest-neighbour distance."""
        indices = np.arange(len(entries), dtype=np.uint64)
        bits = np.zeros((len(entries), -(-len(entries) // _MASK_BITS)), "<u8")
        bits[indices, indices // _MASK_BITS] = 1 << (indices % _MASK_BITS)
        masks = np.bitwise_or.accumulate(bits[np.argsort(entries.T)], axis=1)
        nearest_sq_distances = [
            np.sort(_squared_norms(entries - entry))[:2].max() for entry in entries
        ]
        radius = int(np.sqrt(np.median(nearest_sq_distances))) // 2
        return cls(
            entries, np.sort(entries.T), np.pad(masks, [(0, 0), (1, 0), (0, 0)]), radius
        )

    def candidates(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the entries within its radius in every dimension."""
        candidate_masks = np.repeat(self.prefix_masks[:1, -1], len(points), axis=0)
        for values, coordinates, masks in zip(
            points.T, self.coordinates, self.prefix_masks
        ):
            start = coordinates.searchsorted(values - radii)
            end = coordinates.searchsorted(values + radii, "right")
            candidate_masks &= masks[end] ^ masks[start]
        return candidate_masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index.

        A point's search ends once its radius covers the distance to its best candidate. Otherwise the radius
        grows to that distance, or doubles if there are no candidates. Each distance is computed at most once.
        """
        distances = np.full((len(points), len(self.entries)), _UNMEASURED)
        pending = np.arange(len(points))
        radii = np.full(len(points), self.initial_radius)
        visited_masks = 0
        while len(pending):
            masks = self.candidates(points[pending], radii)
            rows, entry_indices = np.nonzero(
                np.unpackbits(
                    (masks ^ visited_masks).view(np.uint8), axis=1, bitorder="little"
                )
            )
            distances[pending[rows], entry_indices] = _squared_norms(
                points[pending[rows]] - self.entries[entry_indices]
            )
            min_distances = distances[pending].min(axis=1)
            next_radii = (
                np.where(
                    min_distances == _UNMEASURED,
                    2 * radii,
                    np.sqrt(min_distances).astype(np.int64),
                )
                + 1
            )
            needs_expansion = next_radii > radii
            pending = pending[needs_expansion]
            radii = next_radii[needs_expansion]
            visited_masks = masks[needs_expansion]
        return distances.argmin(axis=1), distances.min(axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
