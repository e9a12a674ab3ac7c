"""A compressed full-text index (FM-index) over sequences of words.

The Burrows-Wheeler transform of the text is held in a wavelet matrix: one bit
vector for each bit of the symbols, with a running count for every 64 bits.
Backward search extends many matches by one word at a time.
"""

from __future__ import annotations

import numpy as np

_64 = np.uint64(64)


class _Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = (np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)).astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` ordered by the ``depth`` symbols that start there."""
    rank, step = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank << 32 | after
        order = np.argsort(key)
        new = np.append(False, np.diff(key[order]) != 0)
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(new)
        step *= 2
        if step >= depth or step >= len(text) or new[1:].all():
            return order


class FMIndex:
    """Index of ``text``: symbols from 0 on; matches of up to ``depth`` symbols can be searched."""

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        symbols = text[_suffix_order(text, depth) - 1]
        counts = np.bincount(text)
        self.first = np.cumsum(counts) - counts
        self.levels: list[_Bits] = []
        for level in range(int(text.max()).bit_length() - 1, -1, -1):
            bits = (symbols >> level & 1).astype(np.uint8)
            self.levels.append(_Bits(bits))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))
        every = np.arange(len(counts))
        self.base = self._descend(every, np.zeros(len(counts), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in zip(range(len(self.levels) - 1, -1, -1), self.levels):
            ones = bits.ones(at)
            at = np.where(symbols >> level & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of matches with one more symbol in front; a range's width is the number of matches."""
        both = self._descend(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        start = self.first[symbols] - self.base[symbols]
        return start + both[:len(symbols)], start + both[len(symbols):]


def repeated_since(index: FMIndex, text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each end, the least start from ``begins`` on where ``text[start:end]`` occurs at least twice."""
    starts = ends.copy()
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), index.size)
    going = np.flatnonzero(starts > begins)
    while len(going):
        low_, high_ = index.extend(text[starts[going] - 1], low[going], high[going])
        twice = high_ - low_ >= 2
        going = going[twice]
        low[going], high[going] = low_[twice], high_[twice]
        starts[going] -= 1
        going = going[starts[going] > begins[going]]
    return starts
