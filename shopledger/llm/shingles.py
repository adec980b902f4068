"""Hashes of the five-word shingles of a text, computed for all words at once."""

from __future__ import annotations

import numpy as np

SPAN = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
CODES = np.random.default_rng(5).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2**64, extended as texts get longer."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 4096)
            grow = lambda b: np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
            self.up, self.down = grow(BASE), grow(INVERSE)
        return self.up, self.down


POWERS = Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def normal(text: bytes) -> list[bytes]:
    """Words of the text with A-Z lower-cased."""
    return text.lower().split()


def shingle_set(words: list[bytes]) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run, an empty one has none."""
    if not words:
        return np.zeros(0, np.uint64)
    text = np.frombuffer(b" ".join(words), np.uint8)
    up, down = POWERS.upto(len(text))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[text] * up[:len(text)], dtype=np.uint64)])
    gaps = np.flatnonzero(text == 32)
    first, last = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(text)]])
    span = min(SPAN, len(first))
    first, last = first[:len(first) - span + 1], last[span - 1:]
    return np.unique(mixed((sums[last] - sums[first]) * down[first]))
