"""Check embedding deduplication with E8 lattice hashing against a brute-force pairwise comparison."""

import math

import numpy as np

from cohortkit.llm.e8 import NEIGHBOUR_STEPS, LatticeHash, find_nearest_lattice_points
from cohortkit.llm.embedding_dedup import group_similar_vectors
from tests.llm.corpus import documents, connected_components
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(5000, 8))
    nearest = find_nearest_lattice_points(points)
    assert NEIGHBOUR_STEPS.shape == (240, 8)
    assert (
        (nearest.sum(axis=1) % 2 == 0).all()
        and set(np.ptp(nearest % 1, axis=1)) == {0}
        and (2 * nearest % 1 == 0).all()
    )
    assert ((points - nearest) @ NEIGHBOUR_STEPS.T).max() <= 1


def test_hash_keys_collide_at_similarity_threshold_but_rarely_for_unrelated_vectors():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    keys, neighbour_keys = (
        LatticeHash().keys(x, 0.2)
        for x in (vectors, 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal)
    )
    assert (keys[..., None] == neighbour_keys[:, :, None, :]).any(
        axis=(1, 2, 3)
    ).mean() >= 0.995
    _, bucket_sizes = np.unique(keys, return_counts=True)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / 2000**2 < 1e-5


def test_neighbour_counts_and_groups_match_brute_force_with_skewed_bucket(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.normal(size=(100, 48)))[
        np.append(np.zeros(200, int), rng.integers(100, size=400))
    ]
    vectors = (centres + rng.normal(scale=0.02, size=centres.shape)) * rng.uniform(
        0.1, 10, (600, 1)
    )
    vectors[100:150], labels = vectors[0], rng.integers(2, size=600)
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    groups = connected_components(range(600), np.argwhere(adjacency).tolist())

    embeddings_df = documents(
        spark, list(zip(range(600), vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual_df = group_similar_vectors(
        embeddings_df, within="label", hashing=LatticeHash(tables=16), block_size=32
    )
    assert collect_sorted_rows(actual_df) == [
        (n, adjacency[n].sum(), groups[n], groups[n] == n) for n in range(600)
    ]


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e200, 2e200], 0),
        (31, [1e-200, 2e-200], 0),
        (31, [1e-200, 2e-200], 0),
        (None, [1.0, 2.0], 0),
    ]
    actual = collect_sorted_rows(
        group_similar_vectors(documents(spark, rows, SCHEMA), within="label")
    )
    assert actual == [
        (None, 3, 30, False),
        *singletons,
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(documents(spark, [], SCHEMA)).collect() == []
