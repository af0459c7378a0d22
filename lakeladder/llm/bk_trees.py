"""Burkhard-Keller (BK) trees over 64-bit fingerprints, built and searched level by level.

Each edge is labelled with the Hamming distance from the parent to every node in the child's
subtree. By the triangle inequality, a query at distance ``d`` from a node can only have neighbours
in subtrees with edge labels from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lakeladder.llm.arrays import offsets, concat_ranges

_EDGES_PER_NODE = 65
_SEARCH_BATCH_SIZE = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per bucket. Root nodes have parent index -1."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build a forest equivalent to inserting the fingerprints sequentially."""
        _, roots, tree_ids = np.unique(buckets, return_index=True, return_inverse=True)
        parents = roots[tree_ids]
        edges = np.zeros(len(buckets), np.int8)
        parents[roots] = -1
        pending = np.flatnonzero(parents >= 0)
        while len(pending):
            edges[pending] = hamming_distance(
                fingerprints[pending], fingerprints[parents[pending]]
            )
            edge_keys = parents[pending] * _EDGES_PER_NODE + edges[pending]
            _, first_indices, edge_ids = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            child_nodes = pending[first_indices][edge_ids]
            has_collision = child_nodes != pending
            pending = pending[has_collision]
            parents[pending] = child_nodes[has_collision]
        return cls(buckets, fingerprints, parents.astype(np.int32), edges)

    def neighbours(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) index pairs in the same bucket and within ``radius``."""
        nodes_by_parent = np.lexsort((self.buckets, self.parents))
        child_offsets = offsets(
            np.bincount(self.parents + 1, minlength=len(self.parents) + 1)
        )
        roots = nodes_by_parent[: child_offsets[1]]
        first_child = child_offsets[1:]
        child_counts = np.diff(child_offsets[1:])
        query_ids = np.flatnonzero(np.isin(buckets, self.buckets[roots]))
        stack = [
            (query_ids, roots[np.searchsorted(self.buckets[roots], buckets[query_ids])])
        ]
        while stack:
            query_ids, nodes = stack.pop()
            distances = hamming_distance(queries[query_ids], self.fingerprints[nodes])
            yield query_ids[distances <= radius], nodes[distances <= radius]

            counts = child_counts[nodes]
            child_nodes = nodes_by_parent[concat_ranges(first_child[nodes], counts)]
            in_range = (
                np.abs(self.edges[child_nodes] - np.repeat(distances, counts)) <= radius
            )
            frontier = np.stack(
                [np.repeat(query_ids, counts)[in_range], child_nodes[in_range]]
            )
            for start in range(0, frontier.shape[1], _SEARCH_BATCH_SIZE):
                stack.append(frontier[:, start : start + _SEARCH_BATCH_SIZE])
