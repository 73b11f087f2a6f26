"""Multi-probe locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table projects a unit vector onto one or more random blocks of eight coordinates and decodes
each block to the nearest E8 point. Those points identify the vector's cell. The vector also probes the
neighbouring cells with the closest boundaries. Two vectors collide if they probe the same cell in any table.
"""

from dataclasses import dataclass
from itertools import combinations, product
from math import ceil, log, sqrt

import numpy as np

# Standard deviation of the difference per projected coordinate for a pair at the threshold, in lattice units.
_SPREAD = 0.2
# At that spread, each block reduces the number of unrelated vectors in a cell by roughly this factor.
_BLOCK_SELECTIVITY = 400
_CALIBRATION_PAIRS = 4000
# Unit vectors and projections are rounded to multiples of this so that their dot products are exact.
# Every task then computes the same cells for a vector, regardless of floating-point summation order.
_QUANTIZATION_STEP = 2.0**-18
_ROWS_PER_BATCH = 2048


def _shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from an E8 point to its nearest neighbours."""
    axes = np.eye(8)
    integral = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    return np.array(
        integral
        + [signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0]
    )


NEIGHBOUR_STEPS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row (Conway and Sloane, 1982).

    E8 is the union of the integer points with an even sum and those points shifted by 0.5 on every axis.
    """
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(1) <= np.square(
        points - half_integer
    ).sum(1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(1) % 2)
    worst_axes = np.abs(points - rounded)[odd_rows].argmax(1)
    rounded[odd_rows, worst_axes] += np.where(
        points[odd_rows, worst_axes] >= rounded[odd_rows, worst_axes], 1, -1
    )
    return rounded


@dataclass
class LatticeIndex:
    """An LSH index. Each table has a random projection, a random shift and multipliers that hash a cell to a long."""

    projections: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: int

    @classmethod
    def design(
        cls,
        n_vectors: int,
        width: int,
        threshold: float,
        recall: float,
        rows_per_cell: int,
        probes: int,
        seed: int,
    ) -> "LatticeIndex":
        """Build an index for ``n_vectors`` where a pair exactly at ``threshold`` collides with probability ``recall``.

        Blocks are added until a cell holds at most about ``rows_per_cell`` unrelated vectors. The per-table
        collision probability is independent of the data, so the table count is calibrated on simulated pairs.
        """
        rng = np.random.default_rng(seed)
        n_dims = 8 * max(
            ceil(log(max(n_vectors / rows_per_cell, 1), _BLOCK_SELECTIVITY)), 1
        )

        def generate_multipliers(n_tables: int) -> np.ndarray:
            return rng.integers(-(2**63), 2**63, (n_tables, n_dims + 1)) | 1

        left = rng.uniform(0, 2, (_CALIBRATION_PAIRS, n_dims))
        coeffs = generate_multipliers(1)[0]
        right = left + rng.normal(0, _SPREAD, left.shape)
        collided = (
            _get_probe_keys(left, coeffs, probes)[:, :, None]
            == _get_probe_keys(right, coeffs, probes)[:, None, :]
        ).any((1, 2))
        n_tables = ceil(
            log(1 - recall) / log(1 - (collided.sum() + 1) / (len(collided) + 2))
        )

        scale = _SPREAD / sqrt(2 * max(1 - threshold, 1e-6))
        projections = _quantize(rng.normal(0, scale, (n_tables, width, n_dims)))
        return cls(
            projections,
            rng.uniform(0, 2, (n_tables, n_dims)),
            generate_multipliers(n_tables),
            probes,
        )

    @property
    def width(self) -> int:
        return self.projections.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the keys of the cells probed by each non-zero vector across all tables."""
        unit_vectors = _quantize(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        keys = np.empty((len(vectors), len(self.shifts) * self.probes), np.int64)
        tables = list(zip(self.projections, self.shifts, self.multipliers, strict=True))
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            batch = unit_vectors[start : start + _ROWS_PER_BATCH]
            probed = [
                _get_probe_keys(batch @ matrix + shift, coeffs, self.probes)
                for matrix, shift, coeffs in tables
            ]
            keys[start : start + _ROWS_PER_BATCH] = np.hstack(probed)
        return keys


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _get_probe_keys(
    points: np.ndarray, multipliers: np.ndarray, probes: int
) -> np.ndarray:
    """Return the keys of each point's cell and the ``probes - 1`` nearest cells one step away in a single block."""
    blocks = _quantize(points).reshape(-1, 8)
    centres = nearest_points(blocks)
    # The hash is linear in the doubled coordinates, so a neighbour's key is the base key plus the step's key.
    base_keys = (2 * centres).astype(np.int64).reshape(points.shape) @ multipliers[
        1:
    ] + multipliers[0]
    step_keys = (
        multipliers[1:].reshape(-1, 8) @ (2 * NEIGHBOUR_STEPS).astype(np.int64).T
    ).ravel()
    probe_scores = ((blocks - centres) @ NEIGHBOUR_STEPS.T).reshape(len(points), -1)
    keys = [base_keys]
    for _ in range(probes - 1):
        nearest = probe_scores.argmax(1)
        probe_scores[np.arange(len(points)), nearest] = -np.inf
        keys.append(base_keys + step_keys[nearest])
    return np.column_stack(keys)
