"""A vantage-point tree over 64-bit fingerprints under the Hamming distance (Yianilos, SODA 1993)."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_N_DISTANCES = 65
_LEAF_SIZE = 64
_QUERY_BATCH_SIZE = 8192
_COMPARISON_BATCH_SIZE = 1 << 20


class VantageTree(NamedTuple):
    """A complete binary tree. Node ``n`` routes points within ``radius`` of its ``vantage`` point to child ``2n``.

    All other points go to child ``2n + 1``. The root is node 1, and leaves are numbered from 0.
    """

    depth: int
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "VantageTree":
        """Build the tree level by level, splitting each node at the median distance from one of its own points."""
        tree = cls(
            depth, np.zeros(1 << depth, np.uint64), np.zeros(1 << depth, np.int16)
        )
        points = np.random.default_rng(0).permutation(np.sort(points))
        node = np.ones(len(points), np.int64)
        for level in range(depth):
            nodes, first_indices, group = np.unique(
                node, return_index=True, return_inverse=True
            )
            tree.vantage[nodes] = points[first_indices]
            distance = np.bitwise_count(points ^ tree.vantage[node])
            counts = np.bincount(
                group * _N_DISTANCES + distance, minlength=len(nodes) * _N_DISTANCES
            )
            cumulative_counts = counts.reshape(-1, _N_DISTANCES).cumsum(axis=1)
            tree.radius[nodes] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            node = 2 * node + (distance > tree.radius[node])
            order = np.random.default_rng(level + 1).permutation(len(points))
            points, node = points[order], node[order]
        return tree

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (self._beyond(points, node) > 0)
        return node - (1 << self.depth)

    def leaves_near(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs for leaves that may hold a neighbour, pruning by triangle inequality."""
        indices = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            margin = self._beyond(points[indices], node)
            visit_inner = margin <= max_distance
            visit_outer = margin > -max_distance
            indices = np.concatenate([indices[visit_inner], indices[visit_outer]])
            node = np.concatenate([2 * node[visit_inner], 2 * node[visit_outer] + 1])
        return indices, node - (1 << self.depth)

    def _beyond(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        return np.bitwise_count(points ^ self.vantage[node]) - self.radius[node]


def required_depth(n_points: int, leaf_size: int) -> int:
    return math.ceil(math.log2(max(n_points / leaf_size, 1)))


class HammingIndex:
    """An index of one shard's fingerprints, bucketed by the leaves of a vantage-point tree fitted to them."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._tree = VantageTree.fit(points, required_depth(len(points), _LEAF_SIZE))
        self._members = dict(
            _group_by_leaf(np.arange(len(points)), self._tree.leaf_of(points))
        )

    def neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all pairs within ``max_distance`` as batches of (query indices, point indices)."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            indices, leaves = self._tree.leaves_near(
                queries[start : start + _QUERY_BATCH_SIZE], max_distance
            )
            matches = [
                pairs
                for leaf, query_indices in _group_by_leaf(start + indices, leaves)
                if leaf in self._members
                for pairs in self._compare(
                    queries, query_indices, self._members[leaf], max_distance
                )
            ]
            if matches:
                yield tuple(map(np.concatenate, zip(*matches)))

    def _compare(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        members: np.ndarray,
        max_distance: int,
    ) -> Iterator:
        batch_size = max(1, _COMPARISON_BATCH_SIZE // len(members))
        for start in range(0, len(query_indices), batch_size):
            batch = query_indices[start : start + batch_size]
            matches = np.flatnonzero(
                np.bitwise_count(queries[batch, None] ^ self._points[members])
                <= max_distance
            )
            yield batch[matches // len(members)], members[matches % len(members)]


def _group_by_leaf(
    indices: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves)
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    return zip(leaf_ids.tolist(), np.split(indices[order], starts[1:]))
