"""Splits Arrow text arrays into words and hashes them without a Python object per word.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Each word and each window of consecutive words
gets a 64-bit hash that depends only on its bytes, so hashes made in different
tasks can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    counter = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)
    return _scramble(counter * np.uint64(_BASE)) | np.uint64(1)


_BYTE_VALUES = constants(256, seed=1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_STEP = 0x5851F42D4C957F2D
_POWERS = _powers(_STEP, SLICE_BYTES)
_INVERSES = _powers(pow(_STEP, -1, 1 << 64), SLICE_BYTES)


@dataclass
class Words:
    """The words of a text array in order; ``first[r]:first[r + 1]`` are those of row r."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of at most ``max_bytes`` (or one row), with their first row."""
    offsets = text_offsets(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, texts.slice(row, end - row)
        row = end


def text_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(texts.buffers()[1], kind)
    return raw[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each row starts. Nulls have no bytes."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]: offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of ``texts``; ``lower`` makes A-Z hash like a-z."""
    data, offsets = text_bytes(texts)
    return split_bytes(data, offsets, lower)


def split_bytes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = hash_spans(data, starts, ends, _LOWER_VALUES if lower else _BYTE_VALUES)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Polynomial hash of each span, from prefix sums over parts of at most SLICE_BYTES."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(int(np.searchsorted(ends, base + SLICE_BYTES, side="right")), at + 1)
        stop = ends[to - 1]
        if stop - base > SLICE_BYTES:
            out[at] = _hash_long(data[base:stop], values)
        else:
            sums = np.zeros(stop - base + 1, np.uint64)
            np.cumsum(values[data[base:stop]] * _POWERS[: stop - base], out=sums[1:])
            s, e = starts[at:to] - base, ends[at:to] - base
            out[at:to] = (sums[e] - sums[s]) * _INVERSES[s]
        at = to
    return _scramble(out)


def _hash_long(word: np.ndarray, values: np.ndarray) -> np.uint64:
    """The same sum for one word longer than SLICE_BYTES."""
    total = 0
    for i in range(0, len(word), SLICE_BYTES):
        part = word[i: i + SLICE_BYTES]
        total += int((values[part] * _POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(_STEP, i, 1 << 64)
    return np.uint64(total % (1 << 64))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words that lies in one row, and its first word's index."""
    total = len(words.hashes)
    if total < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(total - size + 1, np.uint64)
    for k, factor in enumerate(constants(size, seed=2)):
        sums += words.hashes[k: total - size + 1 + k] * factor
    rows = words.rows
    at = np.flatnonzero(rows[: total - size + 1] == rows[size - 1:])
    return _scramble(sums[at]), at


def combined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hash of each pair of hashes, in this order."""
    first, second = constants(2, seed=5)
    return _scramble(before * first + after * second)


def hash_ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins in the sorted ``hashes``, and their end."""
    starts = np.array([(k << 64) // parts for k in range(parts)], np.uint64)
    return np.append(np.searchsorted(hashes, starts), len(hashes))
