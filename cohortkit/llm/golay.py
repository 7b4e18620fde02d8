"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A word's home cell combines the index of
that codeword with the position of the first corrected bit. Its 23 neighbours at distance 1 decode to at most six
codewords and about a dozen cells on average. If two words differ in at most one bit, the home cell of each is
therefore in the other's small set of nearby cells.
"""

import itertools

import numpy as np

MAX_DISTANCE = 4
NO_KEY = -1

_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_CELL_BITS = 17
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each fingerprint segment. Segments are zero-padded to 23 bits.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    bit_positions = itertools.chain.from_iterable(
        itertools.combinations(range(_WORD_BITS), n) for n in range(4)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    return patterns[np.argsort(_compute_syndromes(patterns))]


_ERROR_PATTERNS = _build_error_patterns()


def decode(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's codeword index and the 1-based position of its first corrected bit (0 if none)."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return (words ^ errors) >> _CHECK_BITS, np.frexp(errors & -errors)[1]


def _build_nearby_cell_table(width: int) -> np.ndarray:
    """Precompute `nearby_cells` for each syndrome. Every word is the XOR of its syndrome and a codeword."""
    index, first_error = decode(
        np.arange(1 << _CHECK_BITS)[:, None] ^ np.append(0, 1 << np.arange(width))
    )
    cells = first_error << _INDEX_BITS | index
    return np.where(
        np.tril(cells[:, :, None] == cells[:, None, :], -1).any(axis=2), NO_KEY, cells
    )


_NEARBY_CELLS = {
    width: _build_nearby_cell_table(width).astype(np.int32) for _, width in _SEGMENTS
}


def nearby_cells(words: np.ndarray, width: int) -> np.ndarray:
    """Return the home cell of each `width`-bit word, followed by the cells of its neighbours at distance 1.

    Duplicate cells within a row are replaced with `NO_KEY`.
    """
    cells = _NEARBY_CELLS[width][_compute_syndromes(words)]
    return np.where(cells == NO_KEY, NO_KEY, cells ^ words[:, None] >> _CHECK_BITS)


def compute_fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return one row of keys per fingerprint, with `NO_KEY` in unused slots.

    Fingerprints within Hamming distance `max_distance` share at least one key. By the pigeonhole principle, with
    up to four differing bits, two of the three segments differ by at most one bit each, unless the split is (0, 2, 2).

    - For two such segments a and b, a key concatenates a nearby cell of one with the home cell of the other.
      Fingerprints x and y then share the key (home cell of y's a, home cell of x's b). This requires about 22 keys
      instead of 140 for the full cross product.
    - For the (0, 2, 2) split, the key combines the identical segment with the parities of the other two.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    tables = []
    for first, second in itertools.combinations(
        map(nearby_cells, segments, (width for _, width in _SEGMENTS)), 2
    ):
        pair_keys = np.hstack(
            [
                first << _CELL_BITS | second[:, :1],
                first[:, :1] << _CELL_BITS | second[:, 1:],
            ]
        )
        tables.append(
            np.where(np.hstack([first, second[:, 1:]]) == NO_KEY, NO_KEY, pair_keys)
        )
    if max_distance == MAX_DISTANCE:
        parities = sum(
            (np.bitwise_count(segment) & 1) << i for i, segment in enumerate(segments)
        )
        tables += [
            (segment << len(segments) | parities)[:, None] for segment in segments
        ]
    return np.hstack(
        [
            np.where(keys == NO_KEY, NO_KEY, table_id << 40 | keys)
            for table_id, keys in enumerate(tables)
        ]
    )
