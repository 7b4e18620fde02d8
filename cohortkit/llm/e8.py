"""Locality-sensitive hashing (LSH) on the E8 lattice, the best known lattice quantizer in eight dimensions.

See Jégou et al., "Query-adaptive locality sensitive hashing" (2008), and Conway and Sloane, "Fast quantizing
and decoding algorithms for lattice quantizers and codes" (1982).
"""

import itertools
from dataclasses import dataclass

import numpy as np


def _build_shortest_vectors() -> np.ndarray:
    integer_vectors = [
        v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2
    ]
    half_integer_vectors = [
        v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0
    ]
    return np.array(integer_vectors + half_integer_vectors)


# Offsets from a lattice point to the 240 neighbours whose Voronoi cells share a facet with its own.
NEIGHBOUR_STEPS = _build_shortest_vectors()


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + np.copysign(is_max_error * parity, error)


def find_nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice points. The last axis must have size 8.

    E8 consists of the integer and half-integer points whose coordinates have an even sum.
    """
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = (
        (points - integer_points) ** 2 - (points - half_integer_points) ** 2
    ).sum(axis=-1, keepdims=True) <= 0
    return np.where(integer_is_nearer, integer_points, half_integer_points)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH tables whose cells are products of `blocks` E8 cells, each with its own random projection.

    Each vector is assigned to `probes` cells per table: its own and the neighbours across the nearest facets. `width`
    is the cell size in units of the search radius. Increasing tables, probes or width improves recall; each
    additional block makes random collisions over 100 times rarer, which is necessary for very large datasets.
    """

    tables: int = 8
    blocks: int = 3
    probes: int = 4
    width: float = 9.0
    seed: int = 0

    def keys(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return 64-bit cell keys indexed by (vector, table, probe). Vectors within `radius` very likely share one."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        shape = (self.tables, self.blocks, 8)
        projections = rng.standard_normal((vectors.shape[1], *shape)) / (
            self.width * radius
        )
        points = np.tensordot(vectors, projections, 1) + rng.uniform(0, 2, shape)
        lattice_points = find_nearest_lattice_points(points)

        # Keys are linear in the doubled coordinates modulo 2^64, so each neighbour offset adds a constant delta.
        coefficients = rng.integers(1 << 63, size=shape)
        table_salts = rng.integers(1 << 63, size=self.tables)
        base_keys = ((2 * lattice_points).astype(np.int64) * coefficients).sum(
            axis=(2, 3)
        ) + table_salts
        key_deltas = (coefficients @ (2 * NEIGHBOUR_STEPS.T).astype(np.int64)).reshape(
            self.tables, -1
        )

        # Residuals within a cell are small, so single precision is enough to rank its facets.
        residuals = (points - lattice_points).astype(np.float32).reshape(-1, 8)
        facet_scores = (residuals @ NEIGHBOUR_STEPS.T.astype(np.float32)).reshape(
            len(vectors), self.tables, -1
        )
        keys = [base_keys]
        for _ in range(1, self.probes):
            nearest_facet = facet_scores.argmax(axis=2)
            keys.append(base_keys + key_deltas[np.arange(self.tables), nearest_facet])
            np.put_along_axis(facet_scores, nearest_facet[..., None], -np.inf, axis=2)
        return np.stack(keys, axis=2)
