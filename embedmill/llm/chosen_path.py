"""Task-local computations for a Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature of `NUM_PERMUTATIONS` values. Each tree node samples on
average 1 / threshold signature positions, and a set is routed to one child per sampled value. Two sets at
the threshold therefore share one node per level on average, while less similar sets quickly diverge.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embedmill.llm.texts import Words, hash_windows, mix64, slices_from_offsets

NUM_PERMUTATIONS = 128

_PERMUTATIONS = (mix64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | 1)[:, None]
_PERMUTE_BATCH_SIZE = 1024
_COMPARE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class ChosenPath:
    """Similarity criteria and tree parameters for near-duplicate detection.

    Documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `threshold_percent`. Nodes with more than `leaf_size` documents are expanded `levels` levels at a time,
    up to `max_depth`. The number of trees is chosen so that a pair exactly at the threshold is found with
    probability `recall` even at that depth; recall is much higher for more similar pairs and shallower nodes.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    recall: float = 0.99
    leaf_size: int = 128
    levels: int = 4
    max_depth: int = 12

    def __post_init__(self) -> None:
        if not (50 <= self.threshold_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 50 to 100 percent, and the recall between 0 and 1."
            )

    @property
    def second_branch(self) -> float:
        """Probability that a node samples two signature positions instead of one."""
        return 100 / self.threshold_percent - 1

    @cached_property
    def trees(self) -> int:
        """Number of trees needed to reach `recall`, modelling a pair's shared nodes as a branching process."""
        match_rate, extinction_prob = np.arange(
            NUM_PERMUTATIONS + 1
        ) / NUM_PERMUTATIONS, np.zeros(NUM_PERMUTATIONS + 1)
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - match_rate * (1 - extinction_prob)
            extinction_prob = branch_miss_prob * (
                1 - self.second_branch + self.second_branch * branch_miss_prob
            )
        extinction_prob[: self.min_equal_tokens] = 1
        return next(
            n_trees
            for n_trees in count(1)
            if self._equal_token_odds @ extinction_prob**n_trees <= 1 - self.recall
        )

    @cached_property
    def min_equal_tokens(self) -> int:
        """Minimum signature matches for a pair to be verified exactly; uses 2% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._equal_token_odds), 0.02 * (1 - self.recall))
        )

    @cached_property
    def _equal_token_odds(self) -> np.ndarray:
        """Binomial distribution of the number of signature matches for a pair at the threshold."""
        p = self.threshold_percent / 100
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, k)
                * p**k
                * (1 - p) ** (NUM_PERMUTATIONS - k)
                for k in range(NUM_PERMUTATIONS + 1)
            ]
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. Texts with too few words get one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_windows(hashes, range(self.shingle_words))
        for text_slice in slices_from_offsets(words.offsets):
            n_words = text_slice.stop - text_slice.start
            if n_words >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[
                        text_slice.start : text_slice.stop - self.shingle_words + 1
                    ]
                )
                yield sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            else:
                yield hash_windows(hashes[text_slice], range(max(n_words, 1)))

    def descend(
        self, signatures: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand (signature row index, node) pairs into their descendant pairs `levels` levels deeper."""
        for _ in range(self.levels):
            branch_indices = np.flatnonzero(
                (nodes >> 40) < self.second_branch * (1 << 24)
            )
            first_positions = (nodes % NUM_PERMUTATIONS).astype(np.intp)
            second_positions = (
                first_positions[branch_indices]
                + 1
                + ((nodes[branch_indices] >> 8) % (NUM_PERMUTATIONS - 1)).astype(
                    np.intp
                )
            ) % NUM_PERMUTATIONS
            row_indices = np.concatenate([row_indices, row_indices[branch_indices]])
            nodes = np.concatenate([nodes, ~nodes[branch_indices]])
            nodes = mix64(
                nodes
                + signatures[
                    row_indices, np.concatenate([first_positions, second_positions])
                ]
            )
        return row_indices, nodes

    def are_similar(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix marking the pairs of sets whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(shingles) for shingles in sets])
        intersection_sizes = _intersection_sizes(sets, sizes)
        return 100 * intersection_sizes >= self.threshold_percent * (
            sizes[:, None] + sizes - intersection_sizes
        )


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of the minimum shingle hash under each of `NUM_PERMUTATIONS` permutations."""
    hashes = (shingles >> 32).astype(np.uint32)
    min_hashes = np.full(NUM_PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), _PERMUTE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (_PERMUTATIONS * hashes[start : start + _PERMUTE_BATCH_SIZE]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.astype("<u2")


def count_signature_matches(signatures: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of rows in `signatures`."""
    return np.bitwise_count((signatures[:, None] == signatures).view(np.uint64)).sum(
        axis=2, dtype=np.int32
    )


def maximum_spanning_forest(weights: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the edges of a maximum spanning forest using Prim's algorithm. A weight of 0 means no edge."""
    is_unvisited = weights.any(axis=0)
    best_weights = np.zeros(len(weights), weights.dtype)
    parents = np.zeros(len(weights), np.intp)
    for _ in range(is_unvisited.sum()):
        vertex = int(np.where(is_unvisited, best_weights, -1).argmax())
        if best_weights[vertex]:
            yield int(parents[vertex]), vertex
        is_unvisited[vertex] = False
        parents[weights[vertex] > best_weights] = vertex
        np.maximum(best_weights, weights[vertex], out=best_weights)


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix of shared shingles by its transpose."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    is_duplicate = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_duplicate[1:] | is_duplicate[:-1]
    columns = np.cumsum(~is_duplicate[:-1][is_shared])
    set_indices = set_indices[is_shared]
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    batch_starts = np.flatnonzero(np.diff(columns // _COMPARE_BATCH_SIZE, prepend=-1))
    for batch_slice in slices_from_offsets([*batch_starts, len(columns)]):
        batch_columns = columns[batch_slice] - columns[batch_slice.start]
        incidence = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        incidence[set_indices[batch_slice], batch_columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes
