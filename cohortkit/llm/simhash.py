"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Documents are first grouped by fingerprint, so a large set of duplicates becomes one node. Each distinct
fingerprint gets about 70 fuzzy keys, fingerprints that share a key are compared by Hamming distance, and matching
pairs are merged into connected components. No pair within the distance threshold is missed.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import column
from cohortkit.llm.buckets import Pairs, join_within_buckets
from cohortkit.llm.components import EDGE_SCHEMA, LocalUnionFind, with_component_minimum
from cohortkit.llm.golay import MAX_DISTANCE, NO_KEY, compute_fuzzy_keys
from cohortkit.llm.rows import row_key, make_unique_column_name
from cohortkit.operators.joins import lookup_join
from cohortkit.runtime.workspace import materialize

_SEED = 42
# Small enough that the per-bit counts of a batch fit in a uint16.
_SHINGLES_PER_BATCH = 50_000


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of `shingle_words` words, or
    the whole text if shorter, is space-joined and hashed with XXH64. A bit is set if it is set in more than half
    of the hashes. Null text and text without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        packed_bits = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed_bits, np.int64))

    return fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(shingle_size))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        hash_batch := np.fromiter(
            itertools.islice(hashes, _SHINGLES_PER_BATCH), np.uint64
        )
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 2048
) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints in `node` that differ by at most `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            keys = compute_fuzzy_keys(nodes, max_distance)
            has_key = keys != NO_KEY
            yield pa.record_batch(
                {"bucket": keys[has_key], "node": np.repeat(nodes, has_key.sum(axis=1))}
            )

    def verify_candidates(entries: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        nodes = entries["node"].to_numpy()
        bits = nodes.view(np.uint64)
        union_find = LocalUnionFind(nodes)
        for left, right in pairs:
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            union_find.link(left[is_match], right[is_match])
        return pa.record_batch(union_find.edges())

    entries = fingerprints.select("node").mapInArrow(
        assign_buckets, "bucket long, node long"
    )
    return join_within_buckets(entries, verify_candidates, EDGE_SCHEMA, block_size)


def _assign_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's key (`row`), fingerprint (`node`) and the smallest key in its component (`leader`)."""
    fingerprint = simhash(column(text_col), shingle_words)
    rows = materialize(
        docs.select(row_key(id_col, text_col).alias("row"), fingerprint.alias("node"))
    )
    nodes = materialize(rows.groupBy("node").agg(F.min("row").alias("first_row")))
    canonical_keys = with_component_minimum(
        nodes, link_fingerprints(nodes, max_distance), "first_row", "leader"
    )
    return lookup_join(rows, canonical_keys.select("node", "leader"), "node")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and empty texts have fingerprint zero and are matched like any other. Long texts are not truncated.
    Duplicate rows are preserved. `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns no rows.
    """
    return _assign_canonical_keys(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        F.col("row.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one document, with all its columns, from each group found by `group_near_duplicates`.

    The document with the smallest id is kept. A hash of the text breaks ties, and duplicate rows are kept only once.
    """
    key_col = make_unique_column_name(docs, "row")
    rows = _assign_canonical_keys(docs, shingle_words, max_distance, id_col, text_col)
    canonical_keys = rows.filter(F.col("row") == F.col("leader")).select(
        F.col("row").alias(key_col)
    )
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    return (
        keyed_docs.join(canonical_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )
