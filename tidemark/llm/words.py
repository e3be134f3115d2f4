"""Word hashes, shingle sets and minwise sketches of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np

_OFFSETS = 4096


class Memo(dict):
    """A function's results by argument, emptied whenever it holds ``size`` of them.

    Words repeat, so a task computes most of them once; the bound keeps a
    worker's memory level over any number of texts.
    """

    def __init__(self, function: Callable[[Any], Any], size: int = 500_000):
        super().__init__()
        self.function = function
        self.size = size

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.function(key)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values so that nearby inputs order at random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _random(start: int, n: int) -> np.ndarray:
    return mix((np.arange(start, start + n, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE = _random(0, 256)
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_PLACE = _random(1000, _OFFSETS) | np.uint64(1)
_SHIFT = _random(9000, 64) | np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word: A-Z lower-cased, cut at ASCII white space."""
    codes = np.frombuffer(text.lower(), np.uint8)
    space = (codes == 32) | (codes - np.uint8(9) < 5)
    begins = ~space
    begins[1:] &= space[:-1]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    codes = codes[starts[0] :]
    starts -= starts[0]
    lengths = np.diff(starts, append=len(codes))
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    if lengths.max() <= _OFFSETS:
        weight = _PLACE[place]
    else:
        weight = _PLACE[place % _OFFSETS] + np.uint64(2) * (place // _OFFSETS).astype(np.uint64)
    return mix(np.add.reduceat(_BYTE[codes] * weight, starts))


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """The distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h = word_hashes(text)
    if len(h) == 0:
        return h
    n = min(width, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for i in range(n):
        out += h[i : len(h) - n + 1 + i] * _SHIFT[i]
    out = np.sort(mix(out))
    return out[np.diff(out, prepend=~out[:1]) != 0]


def minwise(values: np.ndarray, coordinates: int) -> np.ndarray:
    """For each coordinate, the value that a random order of its own puts first.

    Two sets agree in a coordinate with a probability equal to their Jaccard
    similarity. ``values`` must not be empty.
    """
    high = (values >> np.uint64(32)).astype(np.uint32)
    factor = (_random(20_000, coordinates) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    best = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    first = np.zeros(coordinates, np.int64)
    rows = np.arange(coordinates)
    for start in range(0, len(high), 2048):
        order = high[None, start : start + 2048] * factor[:, None]
        at = order.argmin(axis=1)
        low = order[rows, at]
        better = low < best
        best[better] = low[better]
        first[better] = at[better] + start
    return values[first]
