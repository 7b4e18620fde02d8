"""Check suffix sorting against Python's sort, and substring deduplication against brute-force window counts."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import suffix_sort
from cohortkit.llm.anchors import split_by_anchors
from cohortkit.llm.repeats import remove_duplicate_substrings
from cohortkit.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import documents, random_text


def remove_repeats_brute_force(texts: list[str | None], window: int) -> list[tuple]:
    """Return the byte length, maximal removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                len(data),
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, "u1")[~duplicate_mask].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(
    spark, texts: list[str | None], window: int, **options
) -> None:
    actual = sorted(
        remove_duplicate_substrings(
            documents(spark, list(enumerate(texts))), window, **options
        ).collect()
    )
    assert [
        (row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in actual
    ] == remove_repeats_brute_force(texts, window)


def assert_sorted(data: bytes, groups: np.ndarray, **options) -> None:
    starts = np.arange(len(groups))
    lengths = np.minimum(len(data) - starts, 40)
    order, lcp_lengths = sort_suffixes(
        np.frombuffer(data, "u1"), starts, lengths, groups, **options
    )
    suffixes = [data[start : start + 40] for start in starts]
    assert order.tolist() == sorted(starts, key=lambda n: (groups[n], suffixes[n]))
    pairs = itertools.pairwise(order)
    expected = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]])) * (groups[a] == groups[b])
        for a, b in pairs
    ]
    assert lcp_lengths.tolist() == [0, *expected]


def test_suffixes_are_sorted_within_their_groups():
    data = bytes(random.Random(0).choices([0, 0, 0, 255], k=500)) + b"ab" * 100
    assert_sorted(data, np.repeat([1, 2, 3, 4], [1, 2, 297, 401]))


def test_suffix_sort_retries_after_hash_collisions(monkeypatch):
    attempts = []
    original_mergesort = suffix_sort._mergesort
    monkeypatch.setattr(
        suffix_sort,
        "_mergesort",
        lambda *args: attempts.append(1) or original_mergesort(*args),
    )
    for seed in range(20):
        assert_sorted(
            bytes(random.Random(seed).choices(b"abc", k=40)),
            np.zeros(20, int),
            modulus=257,
        )
    assert len(attempts) > 20


def test_periodic_run_splits_into_few_chunks():
    data = np.frombuffer(b"start" + b"-" * 1_000_000 + b"end", "u1")
    chunks = split_by_anchors(data, np.array([0, len(data)]), window=400, span=256)
    assert len(chunks["start"]) < 20 and chunks["periodic_end"].max() > 999_000


def test_removes_exactly_the_duplicate_substrings_of_at_least_400_bytes(spark):
    passage = random_text(300, 1)
    long_text = random_text(30_000, 2)
    texts = [None, "", "short", "short", passage[:400], f"1{passage[:400]}2"]
    texts += [f"3{passage[500:899]}4", f"5{passage[500:899]}6"]
    texts += [passage[1000:1200], passage[1200:1400], passage[1000:1400]]
    texts += [f"{long_text} é{passage[1450:]}", f"è{passage[1450:]}"]
    texts += [
        "x" * 400,
        "y" * 401,
        "<" + "ab" * 5000 + ">",
        long_text[9000:9700] + long_text[70_000:70_401],
        "ab" * 200 + ">",
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("window", [1, 9, 25])
def test_short_windows_in_repetitive_text(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(
            rng.choices(["a", "b", "é", "abab" * 4, "a" * 30], k=rng.randint(0, 40))
        )
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, window)


def test_finds_all_duplicates_in_skewed_buckets_with_small_block_size(spark):
    rng = random.Random(3)
    passage = random_text(14, 3)[:80]
    contexts = [random_text(12, seed) for seed in range(100, 190)]
    texts = [
        rng.choice(contexts) + passage + rng.choice(contexts) for _ in range(120)
    ] + [random_text(40, 4)] * 40
    assert_matches_brute_force(spark, texts, 100, block_size=16)


def test_handles_null_or_duplicate_ids_and_split_multibyte_characters(spark):
    rows = [(1, "repeated row"), (1, "repeated row"), (1, "shares the id")]
    rows += [(None, "0123456789é"), (None, "0123456789è")]
    actual = (
        remove_duplicate_substrings(documents(spark, rows), min_bytes=10)
        .select("doc_id", "kept", "kept_text")
        .collect()
    )
    expected = [(1, b"", "")] * 2 + [(1, b"shares the id", "shares the id")]
    expected += [
        (None, letter.encode()[1:], "\N{REPLACEMENT CHARACTER}") for letter in "éè"
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
