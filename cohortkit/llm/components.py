"""Distributed connected components over an edge DataFrame.

Edges point from a `node` to a smaller `parent`. Two steps alternate until every component is a star rooted at its
smallest node: each edge is redirected to its parent's smallest parent (pointer jumping), and then each bounded
batch of edges is contracted into stars. These are the large-star and a stronger small-star step of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Neither step increases the number of edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.buckets import map_groups
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime.workspace import materialize

EDGE_SCHEMA = "node long, parent long"


class LocalUnionFind:
    """Union-find over the nodes of one batch. Reduces any number of links to fewer edges than nodes."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._place_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the nodes at each pair of row indices in the batch."""
        left = self._roots[self._place_of_row[left_rows]]
        right = self._roots[self._place_of_row[right_rows]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def edges(self) -> dict[str, np.ndarray]:
        """Return an edge from each node to the smallest node in its component, excluding self-loops."""
        parents = self._nodes[self._roots]
        has_parent = parents != self._nodes
        return {"node": self._nodes[has_parent], "parent": parents[has_parent]}

    def parent_of_rows(self) -> np.ndarray:
        """Return the smallest node in the component of each row in the batch."""
        return self._nodes[self._roots[self._place_of_row]]


def find_connected_components(edges: DataFrame, batch_rows: int = 250_000) -> DataFrame:
    """Return each non-root `node` with its root, the smallest node in its component, as `parent`."""
    edges = _contract_edges(edges.select("node", "parent"), batch_rows)
    while not _is_star_forest(edges):
        min_parents = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("parent").alias("above")
        )
        joined = lookup_join(
            edges.withColumnRenamed("parent", "via"), min_parents, "via"
        )
        edges = _contract_edges(
            joined.select("node", F.coalesce("above", "via").alias("parent")),
            batch_rows,
        )
    return edges


def with_component_minimum(
    nodes: DataFrame, edges: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the per-component minimum of `value_col` as `output_col`. `nodes` must have one row per `node`."""
    labeled = nodes.join(find_connected_components(edges), "node", "left").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    labeled = materialize(labeled)
    return lookup_join(
        labeled,
        labeled.groupBy("parent").agg(F.min(value_col).alias(output_col)),
        "parent",
    ).drop("parent")


def _contract_edges(edges: DataFrame, batch_rows: int) -> DataFrame:
    def contract_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row_indices = np.arange(batch.num_rows)
        union_find = LocalUnionFind(
            np.concatenate([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        )
        union_find.link(row_indices, row_indices + batch.num_rows)
        yield pa.record_batch(union_find.edges())

    # Group by node to avoid skew: grouping by parent would send all edges of a large star to one task.
    return materialize(
        map_groups(edges, ["node"], contract_batch, EDGE_SCHEMA, batch_rows)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("has_parent")).union(
        edges.select("parent", F.lit(False))
    )
    not_converged = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unfinished"))
        .filter("unfinished")
        .count()
        == 0
    )
