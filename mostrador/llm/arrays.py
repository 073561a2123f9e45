"""Words, lines and their hashes for many texts at once, as numpy arrays over Arrow's text buffers.

A polynomial prefix hash over the bytes gives the hash of any span (a word, a
word's beginning, a line) in constant time, so no text is handled character by
character in Python.  Texts are processed in slices of about a megabyte; a
longer text is a slice of its own.  White space is the space and the
characters 9 to 13; letter case is folded for A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
NOT_LETTERS = np.ones(256, bool)  # every ASCII character but letters; other scripts' bytes count as letters
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = NOT_LETTERS[128:] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, kept for the next slice."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Texts:
    """Consecutive texts: their bytes, and where each begins (one more entry ends the last)."""

    data: np.ndarray
    bounds: np.ndarray
    fold: bool = True
    gaps: np.ndarray = field(default_factory=lambda: _SPACE)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def folded(self) -> np.ndarray:
        return _FOLD[self.data] if self.fold else self.data

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.folded] * _power(len(self.data))[0], out=out[1:])
        return out

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each byte span, letter case folded if asked for; equal spans have equal hashes."""
        if not len(start):
            return np.zeros(0, np.uint64)
        inverse = _power(len(self.data) + 1)[1]
        return mix((self._prefix[end] - self._prefix[start]) * inverse[start] + (end - start).astype(np.uint64))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word (what ``gaps`` separate), and the first word of each text (one more entry ends the last)."""
        filled = ~self.gaps[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        start, end = filled.copy(), filled.copy()
        start[1:] &= ~filled[:-1] | edge[1:-1]
        end[:-1] &= ~filled[1:] | edge[1:-1]
        start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
        return start, end, np.searchsorted(start, self.bounds)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each line without white space at its ends, and the first line of each text.

        A line is what ``\\n`` separates: every text has one line more than
        newlines.  A line of white space alone has equal start and end.
        """
        breaks = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        first = np.arange(len(self)) + np.searchsorted(breaks, self.bounds[:-1])
        first = np.append(first, len(start))
        end = np.empty_like(start)
        end[:-1] = start[1:] - 1
        end[first[1:] - 1] = self.bounds[1:]
        filled = np.flatnonzero(~_SPACE[self.data])
        lo, hi = np.searchsorted(filled, start), np.searchsorted(filled, end)
        some = hi > lo
        start = np.where(some, np.append(filled, 0)[np.minimum(lo, len(filled))], start)
        end = np.where(some, np.append(filled, 0)[hi - 1] + 1, start)
        return start, end, first


def slices(column: pa.Array, fold: bool = True, gaps: np.ndarray = _SPACE) -> Iterator[tuple[int, Texts]]:
    """Cut a text column into ``Texts`` of bounded size, each with its first row; nulls are empty texts."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    bounds = np.frombuffer(column.buffers()[1], np.int64, n + 1, 8 * column.offset) if n else np.zeros(1, np.int64)
    raw = column.buffers()[2] if n else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + SLICE_BYTES, "right")) - 1)
        high = min(high, n)
        yield low, Texts(data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low], fold, gaps)
        low = high
