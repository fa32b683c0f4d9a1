"""Words, lines and n-grams of Arrow text columns as numpy arrays.

Operators that look at every word of every text work on these arrays instead of
Python strings: a batch of texts is one byte buffer, and a word, a line or a run
of words is a pair of positions with a 64-bit hash. Two different words share a
hash with a chance of about 1 in 2**64, so hashes stand for the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_set(chars: bytes) -> np.ndarray:
    """A table of 256 booleans, true for the bytes of ``chars``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


#: White space is the space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_set(b" \t\n\v\f\r")
#: Letters a to z, digits, and every character beyond ASCII.
ALPHANUMERIC = byte_set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_POWERS[0]) < n:
        size = max(n + n // 4, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


class Runs:
    """Hashes of runs of a sequence of codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _powers(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Texts:
    """A batch of texts. Nulls count as empty texts.

    ``word_bytes`` says which bytes make up words; ``fold`` lower-cases A to Z. A word also
    ends between two bytes whose ``kinds`` are 1 and 2, or 2 and 1.
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: bool = False,
                 kinds: np.ndarray | None = None):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.bytes = data[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self._inside = word_bytes[self.bytes]
        self._codes = _FOLDED if fold else _CODES
        self._kinds = kinds

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _runs(self) -> Runs:
        return Runs(self._codes[self.bytes])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end positions of all words."""
        n = len(self.bytes)
        first, last = self._inside.copy(), self._inside.copy()
        first[1:] &= ~self._inside[:-1]
        last[:-1] &= ~self._inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        first[cuts] = self._inside[cuts]  # a word never spans two texts
        last[cuts - 1] = self._inside[cuts - 1]
        if self._kinds is not None:
            kinds = self._kinds[self.bytes]
            change = kinds[1:] * kinds[:-1] == 2
            first[1:] |= change
            last[:-1] |= change
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        return self._runs(*self.words)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Index of each text's first word, and at the end the number of words."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end positions of all lines; a text without a line feed is one line."""
        feeds = np.flatnonzero(self.bytes == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], feeds]), kind="stable")
        return starts, ends

    def count(self, where: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes ``where`` marks."""
        return np.diff(np.concatenate([[0], np.cumsum(where)])[self.offsets])

    def line_hashes(self) -> np.ndarray:
        return self._runs(*self.lines)

    @cached_property
    def word_text(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    @cached_property
    def words_left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return self.word_offsets[1:][self.word_text] - np.arange(len(self.word_text))

    def word_runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each run of ``n`` words inside one text: index of its first word, and its hash."""
        at = np.flatnonzero(self.words_left >= n)
        return at, Runs(self.hashes)(at, at + n)


def chunks(batch: pa.RecordBatch, text: str, most: int = CHUNK_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` that hold at most ``most`` bytes of text, or one row, and at most ``rows`` rows."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        if rows:
            stop = min(stop, start + rows)
        yield batch.slice(start, stop - start)
        start = stop


def lists(owners: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """One list for each of ``n`` rows, of the ``values`` that belong to it; ``owners`` ascends."""
    return pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32), values)
