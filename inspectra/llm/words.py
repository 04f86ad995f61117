"""Vectorised word splitting and hashing of Arrow string columns.

Texts are read as UTF-8 bytes.  A word is a longest run of bytes that are not
separators, and never crosses two texts; A-Z count as a-z.  Each word is named
by a 64-bit hash, so counting and comparing words needs no Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer single text is still handled whole.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def white_space() -> np.ndarray:
    """Separator table for words ``[^\\x20\\x09-\\x0D]+``."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def non_alphanumeric() -> np.ndarray:
    """Separator table for words ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` of lower-cased text."""
    table = np.zeros(256, bool)
    table[:128] = True
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)):
        table[first : last + 1] = False
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWERED = _BYTES[_LOWER]


class _Powers:
    """Powers of an odd number modulo 2**64, kept for the longest chunk so far."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            factors = np.full(max(n, CHUNK_BYTES + 1), self.base, np.uint64)
            factors[0] = 1
            self.values = np.cumprod(factors)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Words:
    """Words of some texts: text ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def grams(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words, and where each text's runs begin (one more entry than texts).

        With ``short``, a text of fewer words, but not none, has one run: all of them.
        """
        words = np.diff(self.first)
        counts = np.maximum(words - (n - 1), 0)
        if short:
            counts = np.where((words > 0) & (words < n), 1, counts)
        first = np.concatenate(([0], np.cumsum(counts)))
        starts = np.repeat(self.first[:-1] - first[:-1], counts) + np.arange(first[-1])
        padded = np.concatenate((self.hashes, np.zeros(n, np.uint64)))
        value = np.full(len(starts), np.uint64(n))
        for j in range(n):
            value = value * _BASE + padded[starts + j]
        if short:
            for i in np.flatnonzero((words > 0) & (words < n)):
                whole = int(words[i])
                for h in self.hashes[self.first[i] : self.first[i + 1]].tolist():
                    whole = (whole * int(_BASE) + h) & 0xFFFFFFFFFFFFFFFF
                value[first[i]] = whole
        return mix(value), first


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offset of each text; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at.astype(np.int64)


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes, at least one text each."""
    low, count = 0, len(offsets) - 1
    while low < count:
        high = int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1
        high = min(max(high, low + 1), count)
        yield low, high
        low = high


def spans(part: np.ndarray, begin: np.ndarray, stop: np.ndarray, codes: np.ndarray = _BYTES) -> np.ndarray:
    """Hash the byte ranges ``part[begin[i]:stop[i]]``, each in constant time from running sums."""
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(codes[part] * _UP.upto(len(part)), out=sums[1:])
    return mix((sums[stop] - sums[begin]) * _DOWN.upto(len(part) + 1)[begin] + (stop - begin).astype(np.uint64))


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Hash the words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    start, end = int(offsets[0]), int(offsets[-1])
    part, at = data[start:end], offsets - start
    inside = np.zeros(len(part) + 1, bool)
    inside[:-1] = ~separators[part]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = inside[heads]
    ends = inside[:-1] & ~inside[1:]
    tails = at[1:][at[:-1] < at[1:]] - 1
    ends[tails] = inside[tails]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = spans(part, begin, stop, _LOWERED)
    return Words(hashes, np.searchsorted(begin, at))


def split_column(column: pa.Array, separators: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Words of a column in chunks of whole texts: first row, row after the last, words."""
    data, offsets = buffers(column)
    for low, high in chunks(offsets):
        yield low, high, split(data, offsets[low : high + 1], separators)
