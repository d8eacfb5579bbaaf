"""Hashes of words and word sequences, computed over whole Arrow text columns with NumPy.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D). Texts are
handled in slices of bounded size, in bytes and in texts, so memory does not grow with the batch;
a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SLICE_TEXTS = 1 << 10
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93 | 1
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE ** i`` and its inverse modulo 2**64, for i below ``size``."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


@dataclass
class Words:
    """The words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` belong to text ``i``."""

    row: int
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``size`` bytes and at most :data:`SLICE_TEXTS` texts, with
    the row each one starts at."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + SLICE_TEXTS, int(np.searchsorted(ends, before + size, side="right"))))
        yield start, texts.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array | pa.ChunkedArray, lower: bool) -> Iterator[Words]:
    """Word hashes of all texts (null: none), slice by slice. ``lower`` folds A-Z to a-z."""
    table = _BYTE_LOWER if lower else _BYTE
    for row, part in text_slices(texts):
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
        size = int(bounds[-1] - bounds[0])
        if not size:
            yield Words(row, np.empty(0, np.uint64), np.zeros(len(part) + 1, np.int64))
            continue
        data = np.frombuffer(part.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        edges = bounds - bounds[0]
        inside = ~_SPACE[data]
        opens, closes = inside.copy(), inside.copy()
        cuts = edges[(edges > 0) & (edges < size)]
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        power, inverse = _powers(1 << max(SLICE_BYTES.bit_length(), size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data] * power[:size], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(row, hashes, np.searchsorted(starts, edges))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, wherever texts begin or end."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    done, out = 0, None
    power, width = hashes, 1
    while width <= length:
        if length & width:
            if out is None:
                out, done = power, width
            else:
                count = len(hashes) - done - width + 1
                out = out[:count] * np.uint64(pow(_STEP, width, 1 << 64)) + power[done:done + count]
                done += width
        if width * 2 <= length:
            power = power[:-width] * np.uint64(pow(_STEP, width, 1 << 64)) + power[width:]
        width *= 2
    return mix(out + np.uint64(length))


def fits(words: Words, length: int) -> np.ndarray:
    """Whether the run of ``length`` words from each position stays inside its text."""
    ends = np.repeat(words.first[1:], words.counts)
    return np.arange(len(words.hashes)) + length <= ends
