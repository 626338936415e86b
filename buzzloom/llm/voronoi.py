"""Task-local metric-space similarity join (based on Jacox and Samet, "Metric space similarity joins", TODS 2008)."""

import numpy as np
from pyspark.sql import Column

from buzzloom.llm import arrays

NUM_PIVOTS = 8
# Regions with at most this many sets use an all-pairs comparison.
LEAF_SIZE = 16


class JaccardSpace:
    """Non-empty sets under the Jaccard distance, stored as bitsets over the elements found in at least two sets."""

    def __init__(self, elements: np.ndarray, bounds: np.ndarray, percent: int):
        self.sizes = np.diff(bounds)
        self._percent = percent
        _, inverse, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        bit_idx = (np.cumsum(counts > 1) - 1)[inverse[is_shared]].astype(np.uint64)
        self._bits = np.zeros(
            (len(self.sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        np.add.at(
            self._bits,
            (arrays.group_indices(bounds)[is_shared], bit_idx // 64),
            np.uint64(1) << bit_idx % 64,
        )

    def compare(
        self, members: np.ndarray, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance matrix of `members` (rows) to `others` (columns) and an exact mask of similar pairs.

        A set compared with itself acts as a copy with different unique elements, which is still a valid pivot.
        """
        rows = self._bits[members]
        overlap = np.column_stack(
            [
                np.bitwise_count(rows & bits).sum(1, np.int64)
                for bits in self._bits[others]
            ]
        )
        union = self.sizes[members, None] + self.sizes[others] - overlap
        return 1 - overlap / union, 100 * overlap >= self._percent * union

    def regions(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask assigning sets (rows) to pivot regions (columns) so that any two similar sets share one.

        Each set belongs to its nearest pivot's region. By the triangle inequality, a similar set's nearest pivot is at
        most twice the radius further away. The set is replicated to the regions within that margin, but only those of
        lower-indexed pivots, since replicating one side of each pair is enough.
        """
        cutoff = (
            distances.min(axis=1, keepdims=True) + 2 * (1 - self._percent / 100) + 1e-9
        )
        return (distances <= cutoff) & (
            np.arange(distances.shape[1]) <= distances.argmin(axis=1, keepdims=True)
        )

    def links(self) -> np.ndarray:
        """Return the adjacency matrix of similar pairs. Regions are split recursively while that saves comparisons."""
        adjacency = np.zeros((len(self.sizes),) * 2, bool)
        rng = np.random.default_rng(0)
        stack = [np.arange(len(self.sizes))]
        while stack:
            members = stack.pop()
            if len(members) > LEAF_SIZE:
                membership = self.regions(
                    self.compare(
                        members, rng.choice(members, NUM_PIVOTS, replace=False)
                    )[0]
                )
                if should_split(np.square(membership.sum(axis=0)).sum(), len(members)):
                    stack += [
                        members[region] for region in membership.T if region.sum() > 1
                    ]
                    continue
            adjacency[np.ix_(members, members)] = self.compare(members, members)[1]
        np.fill_diagonal(adjacency, False)
        return adjacency


def should_split(
    sum_squared_sizes: float | Column, parent_size: int | Column
) -> bool | Column:
    """Return whether the subregions need substantially fewer pairwise comparisons than their parent region."""
    return sum_squared_sizes < 0.9 * parent_size * parent_size


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        root = frontier[0]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
