"""Hashes of all words of many texts at once, without a table of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of text that are hashed at once; a longer text is taken alone.
CHUNK_BYTES = 2 << 20

ODD = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[[9, 10, 11, 12, 13, 32]] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(ODD)
    return x ^ (x >> np.uint64(29))


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2^64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)])) for base in (ODD, pow(ODD, -1, 1 << 64)))
        return self.up[:n], self.down[:n]


powers = _Powers()


def chunks(texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Neighbouring texts that are worked on together, about ``size`` bytes each time."""
    chunk = np.cumsum([len(t) for t in texts]) // size
    edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if b > a)


def word_hashes(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one, the place and hash of each word there, and the number of each text's first word.

    Words end at the space and the control characters 9 to 13. The numbers end with that of all words.
    """
    data = b" " + b" ".join(texts) + b" "
    values = _VALUES[np.frombuffer(data, np.uint8)]
    inside = values != 0
    at = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    bounds = np.searchsorted(at, np.cumsum([1] + [len(t) + 1 for t in texts]))
    up, down = powers(len(values))
    hashes = mixed(np.add.reduceat(values * up, at) * down[at]) if len(at) else np.zeros(0, np.uint64)
    return data, at, hashes, bounds
