"""Detect near-duplicate vectors with E8 lattice hashing, verifying each candidate pair by cosine similarity.

Identical vectors are deduplicated into one weighted node. Cell keys are shuffled without the vectors, which are
sent only to cells with distinct sets of nodes. Links are counted and merged into components within the task that
finds them, so a dense cluster produces rows per vector rather than per pair.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.arrays import slices_by_weight
from cohortkit.llm.buckets import Pairs, verify_unique_pairs
from cohortkit.llm.components import LocalUnionFind, with_component_minimum
from cohortkit.llm.e8 import LatticeHash
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime.workspace import materialize

_VECTORS_PER_BATCH = 256
_COMPONENTS_PER_BATCH = 1 << 18


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    hashing: LatticeHash = LatticeHash(),
    block_size: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `threshold`, with no false positives.

    Returns one row per input row: its id, the number of other rows directly linked to it (`n_links`), the smallest
    id in its connected component (`component_id`), and whether that is the row's own id (`kept`).

    If `within` is set, only rows with equal, non-null values in that column are compared. Vectors of different
    dimensions are never linked, nor are vectors that are null, empty or zero, or contain a null or non-finite
    element. Duplicate rows are linked like any identical vectors. A component's id is null only if it has no
    non-null id. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    vector = column(vector_col)
    scope = column(within) if within else F.lit(0)
    content_hash = F.concat_ws(
        " ", *(F.hex(F.xxhash64(F.lit(salt), scope, vector)) for salt in range(2))
    )
    hashed = vectors.select(
        column(id_col).alias("id"),
        F.when(scope.isNotNull() & _is_finite_nonzero(vector), content_hash).alias(
            "content"
        ),
        F.xxhash64(scope, F.size(vector)).alias("scope"),
        vector.alias("vector"),
    )
    by_content = hashed.filter(F.col("content").isNotNull()).groupBy(
        "content", "scope", "vector"
    )
    nodes = materialize(
        by_content.agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn(
            "cells",
            _hash_to_cells(
                F.col("vector"), hashing, radius=math.sqrt(2 - 2 * threshold)
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    entries = nodes.select("node", "scope", F.explode("cells").alias("cell"))
    entries = entries.select(F.xxhash64("scope", "cell").alias("bucket"), "node")
    payloads = nodes.select("node", "scope", "vector", "copies")
    verify = functools.partial(_verify_cosine_pairs, threshold=threshold)
    matches = verify_unique_pairs(
        entries, payloads, verify, "node long, parent long, n_links long", block_size
    )
    matches = materialize(
        matches.groupBy("node", "parent").agg(F.sum("n_links").alias("n_links"))
    )

    node_stats = nodes.select("node", "content", "copies", "first_id").join(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    edges = matches.filter(F.col("node") != F.col("parent"))
    components = with_component_minimum(node_stats, edges, "first_id", "component_id")
    component_id = F.coalesce("component_id", "id")
    return lookup_join(hashed.select("id", "content"), components, "content").select(
        F.col("id").alias(id_col),
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _pad_and_scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix and its row norms. Rows are scaled by powers of two so squares cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _hash_to_cells(vector: Column, hashing: LatticeHash, radius: float) -> Column:
    n_cells = hashing.tables * hashing.probes

    def batch_rows_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            yield from np.split(
                row_indices,
                range(_VECTORS_PER_BATCH, len(row_indices), _VECTORS_PER_BATCH),
            )

    @F.arrow_udf("array<long>")
    def compute_cell_keys(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), n_cells), np.int64)
        for row_indices in batch_rows_by_length(vectors.value_lengths().to_numpy()):
            matrix, norms = _pad_and_scale_vectors(vectors.take(row_indices))
            keys[row_indices] = hashing.keys(matrix / norms[:, None], radius).reshape(
                len(row_indices), n_cells
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * n_cells, keys.ravel()
        )

    return compute_cell_keys(vector)


def _verify_cosine_pairs(
    entries: pa.RecordBatch, pairs: Pairs, threshold: float
) -> pa.RecordBatch:
    nodes, scope, copies = (
        entries[name].to_numpy() for name in ("node", "scope", "copies")
    )
    matrix, norms = _pad_and_scale_vectors(entries["vector"])
    union_find = LocalUnionFind(nodes)
    n_links = np.zeros(len(nodes), np.int64)
    for left_rows, right_rows in pairs:
        for chunk in slices_by_weight(
            np.full(len(left_rows), matrix.shape[1]), _COMPONENTS_PER_BATCH
        ):
            left, right = left_rows[chunk], right_rows[chunk]
            similarity = np.einsum("ij,ij->i", matrix[left], matrix[right]) / (
                norms[left] * norms[right]
            )
            is_match = (similarity >= threshold) & (scope[left] == scope[right])
            left, right = left[is_match], right[is_match]
            union_find.link(left, right)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
    result = pa.record_batch(
        {"node": nodes, "parent": union_find.parent_of_rows(), "n_links": n_links}
    )
    return result.filter(n_links > 0)
