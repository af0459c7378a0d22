"""Connected components by randomised contraction.

Each iteration maps every node to a nearby node of lower random priority and rewrites the edges
between the remaining nodes. This removes a constant fraction of the nodes on average, so the number
of iterations grows with the logarithm of the graph's size rather than with its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each task first
merges its partition's edges in bounded batches, which saves most of the iterations. The final
iteration runs once the remaining edges fit in a single batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.operators.joins import lookup_join
from lakeladder.session import materialize

EDGES_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Find the connected components of an edge list with bigint columns ``a`` and ``b``.

    Returns each connected ``node`` with ``group_id`` (the smallest node in its component) and
    ``group_size``.
    """
    edges = materialize(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while edges.count() > edges_per_merge:
        mapping = materialize(
            _find_contraction_targets(edges, len(mappings), edges_per_merge)
        )
        mappings.append(mapping)
        remapped = lookup_join(edges, mapping.toDF("a", "new_a"), "a")
        remapped = lookup_join(
            remapped, mapping.toDF("b", "new_b"), "b", keys_from=edges
        )
        edges = materialize(
            _normalize_edges(remapped.selectExpr("new_a AS a", "new_b AS b"))
        )
    mappings.append(
        materialize(
            _find_contraction_targets(edges.coalesce(1), len(mappings), edges_per_merge)
        )
    )

    roots = reduce(_compose_mappings, reversed(mappings))
    components = roots.groupBy("target").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(roots, components, "target").drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_contraction_targets(
    edges: DataFrame, seed: int, edges_per_merge: int
) -> DataFrame:
    """Map each node to the lowest-priority ``target`` that any task found connected to it."""
    edges_with_priority = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    return (
        edges_with_priority.mapInArrow(
            _make_edge_merger(edges_per_merge), "node long, target long, priority long"
        )
        .groupBy("node")
        .agg(F.min_by("target", "priority").alias("target"))
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined_df = lookup_join(earlier, later.toDF("target", "onward"), "target")
    return materialize(
        joined_df.selectExpr("node", "coalesce(onward, target) AS target")
    )


def _make_edge_merger(
    limit: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that merges a partition's edges.

    The function is self-contained, so executors do not need to import this module.
    """

    def merge_edges(edges: pa.Table) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (column.to_numpy() for column in edges.columns)
        nodes, first_idx, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        priorities = np.append(priority_a, priority_b)[first_idx]
        by_priority = np.argsort(priorities)
        nodes = nodes[by_priority]
        priorities = priorities[by_priority]
        endpoints = np.argsort(by_priority)[endpoints].reshape(2, -1)

        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        mapping = {
            "node": nodes,
            "target": nodes[parent],
            "priority": priorities[parent],
        }
        return pa.record_batch(mapping)

    def merge_partition(batches):
        buffer, row_count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, limit):
                buffer.append(batch.slice(start, limit))
                row_count += buffer[-1].num_rows
                if row_count >= limit:
                    yield merge_edges(pa.Table.from_batches(buffer))
                    buffer, row_count = [], 0
        if buffer:
            yield merge_edges(pa.Table.from_batches(buffer))

    return merge_partition
