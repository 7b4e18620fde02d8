"""Mergesort for selected suffixes of a byte array, with logarithmic-time comparisons.

Polynomial prefix hashes test substring equality in constant time. A binary search then finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can collide, so the result is verified
against the raw bytes, and the sort is retried with another base if verification fails.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortkit.llm.arrays import get_run_bounds, flag_run_starts

MERSENNE_PRIME = (1 << 31) - 1
_MAX_ATTEMPTS = 100


class HashedSuffixes:
    """Truncated suffixes of `data`, each defined by a start offset and a length."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._modulus = modulus
        self._powers = np.ones(1, np.int64)
        while len(self._powers) < len(data):
            next_powers = self._powers[: len(data) - len(self._powers)] * pow(
                base, len(self._powers), modulus
            )
            self._powers = np.append(self._powers, self._reduced(next_powers))
        # The prefix sums may overflow, but wraparound does not affect the difference over a substring.
        self._sums = np.append(0, np.cumsum(self._powers * data))

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        return values - values // self._modulus * self._modulus

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP length for each pair of suffix indices."""
        a, b = self._starts[left], self._starts[right]
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        prefix_a = self._sums[a]
        prefix_b = self._sums[b]
        power_a = self._powers[a]
        power_b = self._powers[b]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            hash_a = self._reduced(self._sums[a + candidate_lcp] - prefix_a) * power_b
            hash_b = self._reduced(self._sums[b + candidate_lcp] - prefix_b) * power_a
            lcp = np.where(self._reduced(hash_a - hash_b) == 0, candidate_lcp, lcp)
        return lcp

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether left <= right for each pair of suffixes, given their LCP length."""
        return self._byte_at(left, lcp) <= self._byte_at(right, lcp)

    def _byte_at(self, suffixes: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return np.where(
            depth < self._lengths[suffixes],
            self._data[self._starts[suffixes] + depth].astype(int),
            -1,
        )

    def true_common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length for each pair by comparing bytes instead of hashes."""
        windows = sliding_window_view(self._data, self._lengths.max() + 1)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self._lengths[left], self._lengths[right]),
        )


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    modulus: int = MERSENNE_PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array for each run of equal values in `groups`.

    Returns the suffix indices in sorted order, and each suffix's LCP length with its predecessor in the same
    group. The sort is stable.
    """
    padded = np.append(data, np.zeros(lengths.max() + 1, np.uint8))
    is_group_start = flag_run_starts(groups)
    non_first_idx = np.flatnonzero(~is_group_start)
    for base in np.random.default_rng(0).integers(2, modulus, _MAX_ATTEMPTS).tolist():
        suffixes = HashedSuffixes(padded, starts, lengths, base, modulus)
        order = _mergesort(suffixes, *get_run_bounds(is_group_start))
        left = order[non_first_idx - 1]
        right = order[non_first_idx]
        lcp = suffixes.common_length(left, right)
        if (
            lcp == suffixes.true_common_length(left, right)
        ).all() and suffixes.in_order(left, right, lcp).all():
            lcp_array = np.zeros(len(order), np.int64)
            lcp_array[non_first_idx] = lcp
            return order, lcp_array
    raise RuntimeError(
        f"hashes modulo {modulus} collided for {_MAX_ATTEMPTS} bases in a row"
    )


def _mergesort(
    suffixes: HashedSuffixes, group_start: np.ndarray, group_end: np.ndarray
) -> np.ndarray:
    """Run bottom-up mergesort on all groups at once, merging each right run into its left run by binary search."""
    positions = np.arange(len(group_start))
    order, run_length = positions, 1
    while run_length < (group_end - group_start).max():
        offset = (positions - group_start) % (2 * run_length)
        right_positions = np.flatnonzero(offset >= run_length)
        low = right_positions - offset[right_positions]
        high = low + run_length
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            left = order[middle]
            right = order[right_positions[pending]]
            is_ordered = suffixes.in_order(
                left, right, suffixes.common_length(left, right)
            )
            low[pending[is_ordered]] = middle[is_ordered] + 1
            high[pending[~is_ordered]] = middle[~is_ordered]
        # Odd ranks are the current positions, and even ranks are the insertion points before them.
        ranks = 2 * positions + 1
        ranks[right_positions] = 2 * low
        order = order[np.argsort(ranks, kind="stable")]
        run_length = 2 * run_length
    return order
