"""Fingerprints of byte strings at every position of a text, computed with NumPy.

A buffer's prefix sums of ``code(byte) * BASE**i`` (modulo 2**64) give the fingerprint of any
substring with one subtraction and one multiplication.  Equal strings always get equal fingerprints,
wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
PLACE_BITS = 20
_INVERSE = pow(BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240117)).integers(1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; the table is kept and doubled when it is too short."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Fingerprints:
    """Substring fingerprints of one buffer of bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers(BASE, len(data)), out=self.sums[1:])

    def fixed(self, length: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Fingerprints of the strings of ``length`` bytes that start at ``start .. stop - 1``."""
        stop = len(self.sums) - length if stop is None else stop
        return mix((self.sums[start + length:stop + length] - self.sums[start:stop]) * powers(_INVERSE, stop)[start:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the strings ``[start, end)``; the lengths may differ and are part of the result."""
        inverse = powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For each window ``[i, i + width)`` the position of its smallest value, the leftmost of equal ones.

    A window is the tail of one run of ``width`` values and the head of the next, so two running
    minima give every window's minimum.  Value and position share one word: the position takes the
    low ``PLACE_BITS`` bits, and values count as equal when their remaining high bits are.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    if len(values) >> PLACE_BITS:
        raise ValueError("too many values for one call")
    low = np.uint64((1 << PLACE_BITS) - 1)
    packed = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    packed[:len(values)] = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    runs = packed.reshape(-1, width)
    head = np.minimum.accumulate(runs, axis=1).ravel()
    tail = np.minimum.accumulate(runs[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(tail[:n], head[width - 1:width - 1 + n]) & low).astype(np.int64)
