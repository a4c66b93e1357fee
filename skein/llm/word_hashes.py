"""64-bit hashes of every word of a batch of texts, computed on whole byte buffers.

Splitting into Python strings costs more than most work done with the words.
Here one running polynomial sum over a slice of the batch gives the hash of any
span as a difference, so words and their beginnings cost a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A value for each byte; A-Z count as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        values = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        values[0] = 1
        _powers[base] = np.cumprod(values, dtype=np.uint64)
    return _powers[base][:n]


class Words:
    """The words of rows ``first`` to ``first + len(counts)``; ``counts`` per row."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray):
        inside = ~separators[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        padded = np.concatenate([[False], inside, [False]])
        self.first = first
        self.start = np.flatnonzero(inside & (~padded[:-2] | edge[:-1]))
        self.end = np.flatnonzero(inside & (~padded[2:] | edge[1:])) + 1
        self.counts = np.diff(np.searchsorted(self.start, bounds))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _power(BASE, len(data)), out=sums[1:])
        self._sums = sums

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        spans = self._sums[end] - self._sums[self.start]
        return mix(spans * _power(INVERSE, len(self._sums))[self.start])


def words_of(texts: pa.Array, separators: np.ndarray) -> Iterator[Words]:
    """The words of all rows, in slices of whole rows; null rows have none."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + SLICE_BYTES, "right")) - 1)
        yield Words(lo, data[at[lo]:at[hi]], at[lo:hi + 1] - at[lo], separators)
        lo = hi
