"""Words and rolling hashes of whole Arrow text columns, computed with numpy.

A text column holds the UTF-8 bytes of all its rows back to back.  The helpers
here work on that one buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the arrays derived from them take some 60 times as much.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def byte_classes(separators: bytes, lower: bool = False) -> np.ndarray:
    """A table from byte to byte: 0 for separators, A-Z lower-cased on request."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = separators[0]  # NUL can be part of a word, and no other byte of a word has a separator's code
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of bytes other than ASCII white space.
SPACED = byte_classes(b" \t\n\x0b\x0c\r")
#: The same words with A-Z lower-cased.
SPACED_LOWER = byte_classes(b" \t\n\x0b\x0c\r", lower=True)
#: Words are runs of letters, digits and bytes beyond ASCII, A-Z lower-cased.
WORDS_LOWER = byte_classes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most ``limit`` bytes of text, one row at least."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row offsets into them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class RollingHash:
    """64-bit hashes of any stretch of a sequence of 64-bit values.

    Unequal stretches can share a hash, and some are built to; so it files stretches, but never settles that two are equal.
    """

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values) + 1).bit_length())
        self._up, self._down = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._up[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, k: int) -> np.ndarray:
        """The hash of every ``k`` consecutive values."""
        n = len(self._sums) - k
        return _mix((self._sums[k:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed 64-bit value for every byte, so that neighbouring bytes don't cancel out."""
    return _mix(_mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)))


_PRIME = (1 << 31) - 1
#: Two bases and their inverses modulo the prime.
_POINTS = [(b, pow(b, -1, _PRIME)) for b in (1_290_466_187, 843_901_951)]


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, up to one prime too many, for ``x`` below 2**62."""
    x = (x & _PRIME) + (x >> 31)
    return (x & _PRIME) + (x >> 31)


@lru_cache(maxsize=8)
def _prime_powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.int64)
    done = 1
    while done < n:
        out[done:2 * done] = out[:min(done, n - done)] * pow(base, done, _PRIME) % _PRIME
        done *= 2
    return out


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of bytes, as values of their polynomial at two points of a prime field.

    Two unequal stretches of n bytes share one with a chance of (n / 2**31)**2 at most.
    """
    size = 1 << max(16, len(data).bit_length())
    halves = []
    for base, inverse in _POINTS:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(_reduced((data.astype(np.int64) + 1) * _prime_powers(base, size)[:len(data)]), out=sums[1:])
        halves.append((sums[ends] - sums[starts]) % _PRIME * _prime_powers(inverse, size)[starts] % _PRIME)
    return _mix((halves[0] << 31 | halves[1]).view(np.uint64))


class Words:
    """The words of a text column: where they lie, their hashes and each row's range of words."""

    def __init__(self, column: pa.Array, classes: np.ndarray):
        data, rows = text_buffer(column)
        self.data = classes[data]
        word = np.zeros(len(data) + 2, bool)
        np.not_equal(self.data, 0, out=word[1:-1])
        first = word[1:-1] & ~word[:-2]
        last = word[1:-1] & ~word[2:]
        edges = rows[(rows > 0) & (rows < len(data))]  # a word ends where its row ends
        first[edges] = word[1:-1][edges]
        last[edges - 1] = word[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Row r has the words from rows[r] up to rows[r + 1].
        self.rows = np.searchsorted(self.starts, rows)

    def hashes(self) -> np.ndarray:
        return stretch_hashes(self.data, self.starts, self.ends)
