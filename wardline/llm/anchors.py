"""Content-defined anchors: which places of a text to compare when looking for repeated strings.

Every string of ``length`` bytes has one anchor, the smallest hash among its
``GRAM_BYTES``-byte substrings. Equal strings have equal anchors at equal distance,
so a string can only be repeated if its anchor's hash is.
"""

from __future__ import annotations

import numpy as np

GRAM_BYTES = 100

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """Hashes of any substrings of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray):
        digits = _scrambled(data.astype(np.uint64) + np.uint64(1))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(digits * _powers(_BASE, len(data)), out=self.sums[1:])
        self.inverses = _powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _scrambled((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, from minima towards block borders."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchor_of_each(rolling: RollingHash, n_bytes: int, length: int) -> np.ndarray:
    """Position of the anchor of the string of ``length`` bytes at every start."""
    grams = rolling(slice(0, n_bytes - GRAM_BYTES + 1), slice(GRAM_BYTES, n_bytes + 1))
    position_bits = np.uint64(max(1, int(n_bytes).bit_length()))
    ranked = (grams >> position_bits << position_bits) | np.arange(len(grams), dtype=np.uint64)
    smallest = _sliding_minimum(ranked, length - GRAM_BYTES + 1)
    return (smallest & ((np.uint64(1) << position_bits) - np.uint64(1))).astype(np.int64)
