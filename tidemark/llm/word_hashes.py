"""64-bit hashes of the words of many texts at once, and of runs of words, with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text makes a slice of its own.
SLICE = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def hash_words(data: np.ndarray, starts_text: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in UTF-8 ``data``; ``starts_text`` are offsets where texts begin.

    A word's hash is a polynomial in its bytes, taken from one running sum over the data,
    so it doesn't depend on where the word stands. ``lower`` folds A-Z.
    """
    inside = ~BLANK[data]
    begins, ends = inside.copy(), np.ones(len(data), bool)
    begins[1:] &= ~inside[:-1]
    cuts = starts_text[starts_text < len(data)]
    begins[cuts] = inside[cuts]
    ends[:-1] = ~inside[1:]
    ends[cuts[cuts > 0] - 1] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends & inside) + 1
    n = 1 << max(20, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * _powers(_MULTIPLIER, n)[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * _powers(_INVERSE, n)[start]), start, end


def texts_of_words(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """(row, hashes of its words) for every row of a string array; null texts have none."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        last = min(last, len(texts))
        begin = offsets[row: last + 1] - offsets[row]
        hashes, start, _ = hash_words(data[offsets[row]: offsets[last]], begin[:-1], lower)
        at = np.searchsorted(start, begin)
        for i in range(row, last):
            yield i, hashes[at[i - row]: at[i - row + 1]]
        row = last


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_MULTIPLIER) + words[i: i + n]
    return mixed(total)
