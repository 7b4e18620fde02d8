"""Tests for bucket joins, connected components and text expressions."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortkit.llm.buckets import join_within_buckets, verify_unique_pairs
from cohortkit.llm.components import find_connected_components
from cohortkit.llm.expressions import (
    find_matches_with_offsets,
    replace_spans,
    prefix_scan,
    word_count,
)
from cohortkit.operators.columns import create_small_dataframe
from tests.llm.corpus import connected_components
from tests.support import with_many_partitions, disable_broadcast_joins


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    entries = [(0, node) for node in range(60)] + [(1, 0), (1, 100), (2, 7)]

    def list_pairs(batch, pairs):
        nodes, (left, right) = batch["node"].to_numpy(), map(
            np.concatenate, zip(*pairs)
        )
        max_tile_size = max(
            Counter(
                zip(batch["bucket"].to_pylist(), batch["tile"].to_pylist())
            ).values()
        )
        return pa.record_batch(
            {
                "a": nodes[left],
                "b": nodes[right],
                "largest": np.full(len(left), max_tile_size),
            }
        )

    with disable_broadcast_joins(spark):
        df = create_small_dataframe(spark, entries, "bucket long, node long")
        actual = join_within_buckets(
            df, list_pairs, "a long, b long, largest long", block_size=8
        ).collect()
    assert sorted(tuple(sorted(row[:2])) for row in actual) == sorted(
        [*itertools.combinations(range(60), 2), (0, 100)]
    )
    assert max(row.largest for row in actual) < 30


def test_connected_components_of_path_star_and_random_graphs_with_small_batches(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1060), 60)
    edges = [*itertools.pairwise(range(-30, 30)), *itertools.pairwise(shuffled_nodes)]
    edges += [(2999, leaf) for leaf in range(2000, 2100)] + [(5, 5), (4, 5)]
    edges += [tuple(rng.sample(range(3000, 3100), 2)) for _ in range(60)]
    with with_many_partitions(spark):
        actual = find_connected_components(
            create_small_dataframe(spark, edges, "node long, parent long"),
            batch_rows=16,
        ).collect()
    expected = connected_components(set(itertools.chain(*edges)), edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    arrays = [[], [5], list(range(256)), list(range(700, 0, -1))]
    df = create_small_dataframe(spark, [(values,) for values in arrays], "x array<int>")
    actual = [
        row[0]
        for row in df.select(prefix_scan(F.col("x"), lambda a, b: a + b)).collect()
    ]
    assert actual == [
        list(itertools.accumulate(values, initial=0)) for values in arrays
    ]


def test_match_offsets_are_in_code_points(spark):
    texts = ["", "none", "12", "😀 1 é22😀333", "7 " * 600]
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    actual = [
        list(map(tuple, row[0]))
        for row in df.select(
            find_matches_with_offsets(F.col("text"), "[0-9]+")
        ).collect()
    ]
    assert actual == [
        [(match[0], match.end()) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]


def test_overlapping_spans_are_replaced_by_one_marker(spark):
    rows = [
        ("😀abcdef\ufeffg", [(1, 5), (2, 3), (4, 7)]),
        ("abc", [(0, 1), (2, 3)]),
        ("abc", []),
        (None, []),
    ]
    df = create_small_dataframe(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    actual = df.select(replace_spans(F.col("text"), F.col("spans"), "#")).collect()
    assert [row[0] for row in actual] == ["😀#\ufeffg", "#b#", "abc", None]


def test_word_count_splits_on_ascii_whitespace_only(spark):
    df = create_small_dataframe(
        spark,
        [(" a\tb\x0bc\x0cd\r\ne ",), ("a\xa0b\u2003c\x1cd",), ("",), (None,)],
        "text string",
    )
    assert [row[0] for row in df.select(word_count(F.col("text"))).collect()] == [
        5,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("block_size", [8, 1000])
def test_candidate_pairs_are_deduplicated_across_buckets(spark, block_size):
    rng = np.random.default_rng(3)
    buckets = [
        rng.choice(60, size, replace=False).tolist()
        for size in [1, 2, 3] * 100 + [40, 50]
    ]
    buckets += [[70, 71, 72]] * 3 + [[71, 72], [80]]
    expected = {
        pair for nodes in buckets for pair in itertools.combinations(sorted(nodes), 2)
    }

    def list_pairs(batch, pairs):
        pair_indices = np.hstack([np.zeros((2, 0), int), *map(np.stack, pairs)])
        low, high = np.sort(batch["tenfold"].to_numpy()[pair_indices] // 10, axis=0)
        return pa.record_batch({"a": low, "b": high})

    rows = [(bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes]
    entries_df = spark.createDataFrame(rows, "bucket long, node long")
    attributes_df = spark.range(100).selectExpr("id as node", "10 * id as tenfold")
    actual_df = verify_unique_pairs(
        entries_df, attributes_df, list_pairs, "a long, b long", block_size
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
