"""Locality-sensitive hashing (LSH) on the E8 lattice, the densest sphere packing in eight dimensions."""

import functools
from dataclasses import dataclass
from itertools import product

import numpy as np


@functools.cache
def neighbour_steps() -> np.ndarray:
    """Return the 240 shortest vectors of E8: the offsets from a cell to the cells that share a face with it."""
    integers = np.array(list(product((-1, 0, 1), repeat=8)))
    half_integers = np.array(list(product((-0.5, 0.5), repeat=8)))
    return np.vstack(
        [
            integers[np.abs(integers).sum(axis=1) == 2],
            half_integers[half_integers.sum(axis=1) % 2 == 0],
        ]
    )


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row, using the decoder of Conway and Sloane (1982)."""
    integers = _nearest_with_even_sum(points)
    half_integers = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_closer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(integer_is_closer[:, None], integers, half_integers)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dim = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dim] += np.where(
        points[odd_rows, max_error_dim] > rounded[odd_rows, max_error_dim], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` hash tables, each quantizing ``blocks`` random 8-dimensional projections to E8.

    A vector hashes to one cell per table and also probes the ``probes`` nearest neighbouring cells.
    ``spread`` is the per-coordinate separation, in lattice units, of a pair at the target distance; smaller values
    give larger cells. Each additional block greatly reduces random collisions but requires more tables.
    """

    tables: int = 10
    blocks: int = 3
    probes: int = 3
    spread: float = 0.085
    seed: int = 8

    def cells(self, vectors: np.ndarray, distance: float) -> np.ndarray:
        """Return 64-bit cell keys per vector and table: the vector's own cell first, then the probed cells."""
        directions, shifts, weights = _draw_hash_parameters(self, vectors.shape[1])
        points = (vectors @ directions * (self.spread / distance) + shifts).reshape(
            -1, 8
        )
        centres = nearest_points(points)
        # Keys are linear in the doubled coordinates, so each neighbour's key differs by a fixed offset.
        doubled_coords = (
            (2 * centres).astype(np.int64).reshape(len(vectors), *weights.shape)
        )
        keys = [(doubled_coords * weights).sum(axis=(2, 3)) + np.arange(self.tables)]
        key_offsets = (weights @ (2 * neighbour_steps()).astype(np.int64).T).reshape(
            self.tables, -1
        )

        probe_scores = (points - centres).astype(
            np.float32
        ) @ neighbour_steps().T.astype(np.float32)
        probe_scores = probe_scores.reshape(len(vectors), self.tables, -1)
        for _ in range(self.probes):
            probe_idx = probe_scores.argmax(axis=2)
            np.put_along_axis(probe_scores, probe_idx[:, :, None], -np.inf, axis=2)
            keys.append(keys[0] + key_offsets[np.arange(self.tables), probe_idx])
        return np.stack(keys, axis=2)


@functools.lru_cache(maxsize=8)
def _draw_hash_parameters(
    index: LatticeHash, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([index.seed, dimensions])
    directions = rng.standard_normal((dimensions, index.tables * index.blocks * 8))
    # Without a shift, the cell at the origin would lie where the projections are densest.
    shifts = rng.uniform(0, 2, directions.shape[1])
    return (
        directions,
        shifts,
        rng.integers(-(2**63), 2**63, (index.tables, index.blocks, 8)),
    )
