"""Rolling hashes of bytes and words for whole batches of texts.

A run of units hashes to a polynomial over their values, modulo 2**64. With
running sums, the hash of any run follows from two sums, whatever its length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, doublings: int) -> np.ndarray:
    powers = np.full(1 << doublings, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class RunHashes:
    """Hashes of runs of ``values``, by start and length."""

    def __init__(self, values: np.ndarray):
        doublings = max(20, len(values).bit_length())
        self._back = _powers(_INVERSE, doublings)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, doublings)[: len(values)], dtype=np.uint64, out=self._sums[1:])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mixed((self._sums[starts + lengths] - self._sums[starts]) * self._back[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all runs of one length, by start."""
        count = max(len(self._sums) - length, 0)
        return mixed((self._sums[length:] - self._sums[:count]) * self._back[:count])


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large string array, and the bounds of its texts in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_values(raw: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[raw]


def word_values(raw: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash per word, the words' first bytes, and the bounds of the texts in words.

    ``lower`` folds the letters A to Z. A word never reaches past its text.
    """
    if lower:
        raw = _LOWERED[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_BLANK[raw]
    begins = inside[1:-1] & ~inside[:-2]
    cuts = bounds[(bounds > 0) & (bounds < len(raw))]
    begins[cuts] = inside[cuts + 1]
    finishes = inside[1:-1] & ~inside[2:]
    finishes[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    values = RunHashes(_BYTE_VALUES[raw]).at(starts, ends - starts)
    return values, starts, np.searchsorted(starts, bounds)
