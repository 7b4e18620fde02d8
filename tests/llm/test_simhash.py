"""Check SimHash near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from cohortkit.llm.components import find_connected_components
from cohortkit.llm.golay import NO_KEY, decode, compute_fuzzy_keys
from cohortkit.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from cohortkit.operators.columns import create_small_dataframe
from tests.llm.corpus import documents, random_text, connected_components
from tests.support import collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_golay_code_is_perfect():
    indices = np.concatenate(
        [decode(words)[0] for words in np.split(np.arange(1 << 23), 256)]
    )
    assert np.bincount(indices).tolist() == [2048] * 4096
    assert np.array(decode(np.array([0, 1 << 22, 0b10101 << 15]))).tolist() == [
        [0, 0, 0],
        [0, 23, 16],
    ]


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_hamming_distance_always_share_a_key(distance):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for bits in itertools.combinations(range(64), distance)
    ]
    for mask_batch in np.array_split(
        np.array(flip_masks, np.uint64).view(np.int64), 1 + len(flip_masks) // 20_000
    ):
        originals = np.random.default_rng(len(mask_batch)).integers(
            -(1 << 63), 1 << 63, len(mask_batch)
        )
        keys = np.sort(
            np.hstack(
                [
                    compute_fuzzy_keys(fingerprints, distance)
                    for fingerprints in (originals, originals ^ mask_batch)
                ]
            )
        )
        assert (
            ((keys[:, 1:] == keys[:, :-1]) & (keys[:, 1:] != NO_KEY)).any(axis=1).all()
        )


def test_unrelated_fingerprints_rarely_share_a_key():
    keys = compute_fuzzy_keys(
        np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 5000), 4
    )
    _, bucket_sizes = np.unique(keys[keys != NO_KEY], return_counts=True)
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / 5000**2 < 1e-5


def test_small_block_size_preserves_components_of_clustered_fingerprints(spark):
    rng = random.Random(0)
    nodes = {
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 7)))
        for _ in range(400)
    }
    edges_df = link_fingerprints(
        create_small_dataframe(spark, [(node,) for node in nodes], "node long"),
        4,
        block_size=64,
    )
    reference_edges = [
        (a, b) for a, b in itertools.combinations(nodes, 2) if (a ^ b).bit_count() <= 4
    ]
    expected = {
        node: root
        for node, root in connected_components(nodes, reference_edges).items()
        if node != root
    }
    assert (
        dict(find_connected_components(edges_df).collect()) == expected
        and 50 < len(expected) < 350
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \t", "One two", "ONE\x0btwo ", "É x", "é x", "a\xa0b c d e"]
    for seed in range(8):
        words = random_text(400, seed).split()
        for _ in range(8):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    reference_edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = connected_components(fingerprints, reference_edges)
    actual = collect_sorted_rows(
        group_near_duplicates(documents(spark, list(enumerate(texts))))
    )
    assert [(n, bits % (1 << 64), group) for n, bits, group in actual] == [
        (n, fingerprints[n], expected[n]) for n in fingerprints
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = random_text(60_000, 1)
    rows = [
        (5, long_text),
        (4, long_text + " end"),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
        (None, "no id"),
        (None, "NO ID"),
    ]
    docs = documents(spark, [*rows, (None, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = collect_sorted_rows(deduplicated_df.selectExpr("doc_id", "lower(text)"))
    assert actual == [
        (None, "no id"),
        (4, long_text + " end"),
        (7, "same id"),
        (7, "twice"),
        (9, ""),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_max_distance_beyond_recall_guarantee(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(create_small_dataframe(spark, [], "node long"), 5)
