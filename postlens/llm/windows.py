"""Hashes and minima of every run of neighbouring values, with NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` values, whatever stands around them."""
    n = len(values)
    # Tables of a few lengths serve all inputs.
    table = 1 << max(12, (n - 1).bit_length())
    up, down = _powers(_BASE, table)[:n], _powers(pow(_BASE, -1, 1 << 64), table)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up, dtype=np.uint64, out=sums[1:])
    mixed = (sums[size:] - sums[:-size]) * down[: n - size + 1]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` values, by doubling."""
    done = 1
    while 2 * done <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = size - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
