"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from riskloom.operators.joins import lookup_join
from riskloom.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
_BATCHES_PER_CONTRACTION = 100


class UnionFind:
    """Vectorised union-find over the indices of ``nodes``."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self.roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each index in ``left`` with the corresponding index in ``right``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each node to its component's minimum node, excluding self-loops."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self.roots, self._nodes)
        parents = min_nodes[self.roots]
        has_parent = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[has_parent], "parent": parents[has_parent]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, returned as ``parent``.

    ``edges`` has the same two columns, which must be non-null. Edges may point in either direction
    and may be duplicated. The minimum node of a component has no output row.

    Large-star and small-star steps (Kiveris et al., 2014) flatten the graph in a number of passes
    that is logarithmic in practice. Between passes, tasks contract bounded groups of edges.
    Minima are computed by aggregation and joins are salted, so no task holds a whole component.
    """
    while True:
        edges = materialize(
            edges.hint("rebalance", "node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(nodes)
        union_find.link(*indices.reshape(2, -1))
        yield union_find.stars()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, as_child)")
    node_status = endpoints.groupBy("id").agg(
        expr("max(as_child) = 1 AND count(1) > 1 AS open")
    )
    return node_status.filter("open").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return lookup_join(edges, min_parents, ["node"]).selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
