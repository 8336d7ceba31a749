"""Vectorised word and shingle hashing of whole texts in Arrow batches.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Words are hashed straight from the batch's UTF-8
buffer, so no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes, which bounds the scratch
# memory. A longer text is a run of its own.
RUN_BYTES = 1 << 18

_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        _powers[base] = table
    return table[:n]


class Words:
    """The words of some consecutive texts: 64-bit hashes in ``hashes``; text
    ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``. ``starts`` and
    ``lengths`` place each word in the texts' bytes."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, lower: bool = False):
        inside = ~_IS_SPACE[data]
        after = np.empty_like(inside)
        after[:1] = True
        np.logical_not(inside[:-1], out=after[1:])
        after[text_offsets[:-1][text_offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(inside & after)
        self.offsets = np.searchsorted(starts, text_offsets)
        letters = data[inside]
        first = np.flatnonzero(after[inside])
        lengths = np.diff(first, append=len(letters))
        if len(first):
            if lower:
                letters = _LOWER[letters]
            place = np.arange(len(letters)) - np.repeat(first, lengths)
            codes = _BYTE_CODES[letters] * _powers_of(_BASE, int(lengths.max()))[place]
            self.hashes = mix64(np.add.reduceat(codes, first) + lengths.astype(np.uint64))
            self._letters = codes, place, first
        else:
            self.hashes = np.zeros(0, np.uint64)
            self._letters = None
        self.starts, self.lengths = starts, lengths
        self._sums: np.ndarray | None = None

    def prefix_hashes(self, n: int) -> np.ndarray:
        """A hash of each word's first ``n`` bytes (of the whole word, if it
        has fewer), apart from that of equal words."""
        if self._letters is None:
            return self.hashes
        codes, place, first = self._letters
        return mix64(np.add.reduceat(np.where(place < n, codes, np.uint64(0)), first) + np.uint64(n << 32))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each word sequence from ``starts[i]`` up to ``ends[i]``
        (not included); equal sequences have equal hashes wherever they are."""
        if self._sums is None:
            n = len(self.hashes)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self.hashes * _powers_of(_BASE, n), out=self._sums[1:])
        total = self._sums[ends] - self._sums[starts]
        total *= _powers_of(_BASE_INVERSE, len(self.hashes) + 1)[starts]
        return mix64(total + (ends - starts).astype(np.uint64))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def text_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts in runs of bounded size: first and last row (not
    included), their bytes, and each text's offset in them. NULL is empty."""
    data, offsets = _buffers(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + RUN_BYTES, side="right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_runs(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """As ``text_runs``, with the words hashed; ``lower`` folds A-Z first."""
    for i, j, data, offsets in text_runs(texts):
        yield i, j, Words(data, offsets, lower)


def signed(hashes: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed long."""
    return hashes.view(np.int64)
