"""Words and their hashes for whole Arrow batches of text, in numpy.

Jobs that compare word sequences only need equal words to get equal 64-bit
hashes.  These helpers find and hash the words of every text of a batch at
once, so that no Python code runs per word.  A word is a run of characters
other than space and U+0009 to U+000D.

Two different words of one corpus share a hash with probability 2**-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one go; bounds the working memory, not the text length.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values: a bijection whose output bits depend on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWER, _UNPOWER = _powers(_BASE, BLOCK + 1), _powers(_UNBASE, BLOCK + 1)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span.

    ``starts`` ascends.  Spans are hashed as polynomials from running sums,
    block by block.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        size = int(ends[first:last].max()) - base
        power, unpower = ((_POWER, _UNPOWER) if size <= BLOCK else
                          (_powers(_BASE, size + 1), _powers(_UNBASE, size + 1)))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[base:base + size] * power[:size], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * unpower[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class Words(NamedTuple):
    """The words of a batch: text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a NULL text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find and hash the words of each text; ``lower`` folds A-Z first."""
    data, offsets = utf8(column)
    begin, end = int(offsets[0]), int(offsets[-1])
    data, offsets = data[begin:end], offsets - begin
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(starts, offsets), span_hashes(_BYTE_VALUE[data], starts, ends),
                 starts, ends, data)


def slices(batch: pa.RecordBatch, column: str, size: int = 2 * BLOCK):
    """Cut a batch into row ranges whose text is about ``size`` bytes, at least one row each."""
    offsets = utf8(batch.column(column))[1]
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
