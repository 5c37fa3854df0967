"""64-bit hashes of word shingles and byte strings, computed with numpy over many texts at once.

Words are runs without ASCII white space, A-Z counting as a-z. A text with fewer words than a
shingle has one shingle, its whole sequence; a text without words has none.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
# Bytes hashed in one vectorised step; a longer text is a step of its own.
STEP = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
VALUES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64)
VALUES[65:91] = VALUES[97:123]
PLACES = np.random.default_rng(8).integers(1, 2**64, SHINGLE_WORDS, np.uint64) | np.uint64(1)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base)]), dtype=np.uint64) for base in (BASE, INVERSE))


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums whose differences, times the second array, hash any stretch of the data."""
    up, down = _powers(max(STEP * 2, 1 << len(data).bit_length()))
    return np.cumsum(VALUES[data] * up[:len(data)], dtype=np.uint64), down


def byte_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each position on."""
    sums, down = _sums(data)
    ends = sums[length - 1:].copy()
    ends[1:] -= sums[:-length]
    return mixed(ends * down[:len(ends)])


def _hash_step(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    sums, down = _sums(data)
    edges = np.flatnonzero(np.diff(WHITE[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    words = mixed((sums[ends - 1] - sums[starts - 1]) * down[starts] + (ends - starts).astype(np.uint64))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = mixed(sum((words[k:k + n] * PLACES[k] for k in range(SHINGLE_WORDS)), np.zeros(n, np.uint64)))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
        else:
            yield mixed((words[a:b] * PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))[:b - a]


def shingle_sets(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > STEP:
            yield from _hash_step(texts[start:i])
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield from _hash_step(texts[start:])
