"""Vectorised words of one text: bounds and 64-bit keys, computed on its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd 64-bit base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(2 * n, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: maximal runs of anything but ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key per word; equal words have equal keys."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = (data[starts[0]:].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[within]
    values[SPACE[data[starts[0]:]]] = 0
    sums = np.add.reduceat(values, starts - starts[0])
    return mix(sums + (ends - starts).astype(np.uint64))


def text_words(text: str | None, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the text and the keys of its words, in order; ``lower`` folds A-Z."""
    raw = (text or "").encode()
    data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
    return data, keys(data, *bounds(data))


def windows(values: np.ndarray, n: int) -> np.ndarray:
    """A key for every window of ``n`` consecutive words; fewer words give none."""
    count = max(0, len(values) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = mix(out * _BASE + values[i:i + count])
    return out
