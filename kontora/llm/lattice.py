"""The lattice E8, the densest packing of balls in eight dimensions, as cells for nearby points."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def _steps() -> np.ndarray:
    """The 240 shortest vectors of the lattice: two components of +-1, or all +-1/2 with an even number of minus signs."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            found.append([a if k == i else b if k == j else 0 for k in range(8)])
    found += [[x / 2 for x in signs] for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(found, float)


STEPS = _steps()


def _even_sum(points: np.ndarray) -> np.ndarray:
    """The nearest integer points whose components have an even sum."""
    near = np.rint(points)
    miss = points - near
    worst = np.abs(miss).argmax(axis=-1)[..., None]
    turn = np.where(np.take_along_axis(miss, worst, -1) >= 0, 1, -1) * (near.sum(axis=-1, keepdims=True) % 2 != 0)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + turn, -1)
    return near


def nearest_points(points: np.ndarray) -> np.ndarray:
    """The nearest lattice point to each point (last axis: 8 coordinates)."""
    whole, half = _even_sum(points), _even_sum(points - 0.5) + 0.5
    nearer = ((points - half) ** 2).sum(axis=-1) < ((points - whole) ** 2).sum(axis=-1)
    return np.where(nearer[..., None], half, whole)


def next_points(points: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """The neighbour of the nearest lattice point that lies most in the direction of each point."""
    return nearest + STEPS[((points - nearest) @ STEPS.T).argmax(axis=-1)]
