"""Hashes of many substrings at once: a polynomial over the bytes, modulo 2^64."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
_LETTERS = np.random.default_rng(97).integers(0, 1 << 64, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & (1 << 64) - 1, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _sums(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    powers, inverses = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[np.frombuffer(data, np.uint8)] * powers[:-1], out=sums[1:], dtype=np.uint64)
    return sums, inverses


def substring_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each substring from start to end (exclusive)."""
    sums, inverses = _sums(data)
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(data: bytes, size: int) -> np.ndarray:
    """One 64-bit hash for each substring of ``size`` bytes."""
    sums, inverses = _sums(data)
    return mixed((sums[size:] - sums[:-size]) * inverses[: len(data) - size + 1])
