"""Fingerprints of documents by locally consistent parsing.

A text is cut into short phrases, the sequence of phrases into longer ones,
and so on until one is left.  Where a phrase ends depends only on a few
neighbours: runs of equal symbols are joined, deterministic coin tossing then
gives neighbours different small labels, and phrases start where a label is
larger than both its neighbours.  So equal passages have the same phrases, apart
from a few at their edges, wherever they stand in a document.

A phrase is named by a hash of the names it is made of.  The fingerprint keeps
a sample of all phrases of all levels, in which a phrase's chance grows with its
length.  Every level thus has the same weight, and the likeness of two
fingerprints estimates the share of text in common phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.text import mix, slices, span_hashes, utf8

#: Phrases in a fingerprint, each named by eight hex digits.
SAMPLE = 64
#: Levels at the bottom whose phrases are too short to tell texts apart.
SKIPPED = 1
#: Rounds of coin tossing: 64-bit names get labels below 128, then 14, 8 and 6.
TOSSES = 4


def _starts(texts: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` places is the first of its text."""
    first = np.zeros(n, bool)
    first[texts[:-1][np.diff(texts) > 0]] = True
    return first


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A small label for each symbol that differs from its neighbours' labels.

    Each toss names the lowest bit in which a symbol differs from the one
    before it, and that bit's value.  A text's first symbol has no symbol
    before it and counts as different in the lowest bit.
    """
    labels = names
    for _ in range(TOSSES):
        before = np.roll(labels, 1)
        before[first] = labels[first] ^ labels.dtype.type(1)
        differ = labels ^ before
        lowest = differ & (~differ + labels.dtype.type(1))
        place = np.bitwise_count(lowest - labels.dtype.type(1))
        labels = (place << 1 | ((labels & lowest) != 0)).astype(np.uint8)
    return labels


def _grouped(names: np.ndarray, sizes: np.ndarray, texts: np.ndarray, head: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the symbols from each head to the next into one: its name, its length and the new text bounds."""
    at = np.flatnonzero(head)
    ends = np.append(at[1:], len(names))
    bounds = np.append(0, np.cumsum(head))[texts]
    return span_hashes(names, at, ends), np.add.reduceat(sizes, at) if len(at) else sizes[:0], bounds


def parse(names: np.ndarray, texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(names, lengths, bounds)`` of the phrases of each level, the shortest first.

    ``texts`` are the bounds of the texts in ``names``.  The last level has one
    phrase for each text that is not empty; a text that is down to one phrase
    stays as it is.
    """
    sizes = np.ones(len(names), np.int64)
    while len(names):
        done = np.repeat(np.diff(texts) == 1, np.diff(texts))
        first = _starts(texts, len(names))
        run = first | np.append(True, names[1:] != names[:-1])
        grouped, sizes, texts = _grouped(names, sizes, texts, run)
        names = np.where(done[run], names[run], grouped)
        first, done = first[run], done[run]
        labels = _labels(names, first).astype(np.int16)
        # Two places before a text's end and beyond it no phrase starts, so none is a single symbol at the edge.
        last = np.append(first[1:], True)
        before, after = np.roll(labels, 1), np.roll(labels, -1)
        peak = (labels > before) & (labels > after) & ~np.roll(first, 1) & ~last
        grouped, sizes, texts = _grouped(names, sizes, texts, first | peak)
        names = np.where(done[first | peak], names[first | peak], grouped)
        yield names, sizes, texts
        if (np.diff(texts) <= 1).all():
            return


def _sample(names: np.ndarray, sizes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The fingerprint of each text from its phrases: the smallest ranks, in order.

    A rank is a random number drawn from the phrase's name, divided by the
    phrase's length; equal phrases have equal ranks everywhere.
    """
    uniform = ((mix(names) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
    ranks = (-np.log(uniform) / sizes).astype(np.float32).view(np.uint32)
    return [np.unique(ranks[a:b])[:SAMPLE].astype(">u4").tobytes()
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _fingerprints(column: pa.Array) -> list[bytes]:
    data, offsets = utf8(column)
    texts = offsets - offsets[0]
    names = mix(data[offsets[0]:offsets[-1]].astype(np.uint64) + np.uint64(1))
    levels = list(parse(names, texts))
    # A short text's longest phrase stands for it on all higher levels.
    levels = levels[SKIPPED:] or levels[-1:]
    if not levels:
        return [b""] * (len(texts) - 1)
    text = np.concatenate([np.repeat(np.arange(len(texts) - 1), np.diff(bounds)) for _, _, bounds in levels])
    order = np.argsort(text, kind="stable")
    names, sizes = (np.concatenate([level[i] for level in levels])[order] for i in (0, 1))
    return _sample(names, sizes, np.searchsorted(text[order], np.arange(len(texts))))


def add_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add ``out``, the fingerprint of each whole ``text``, as binary; all columns and rows stay.

    Equal texts have equal fingerprints.  That of an empty or NULL text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(_fingerprints(part.column(text)), pa.binary())],
                                                 [*part.schema.names, out])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}`{out}` binary")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of text in phrases common to both texts, 0 to 1, from their fingerprints.

    Of the smallest ranks of both fingerprints together, the share that is in
    both.  Two empty texts are alike.
    """
    phrases = lambda x: F.filter(F.regexp_extract_all(F.hex(x), F.lit("(.{8})")), lambda p: p != "")
    both = F.slice(F.array_sort(F.array_union(phrases(a), phrases(b))), 1, SAMPLE)
    shared = F.size(F.array_intersect(F.array_intersect(phrases(a), phrases(b)), both))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(F.try_divide(shared, F.size(both)), F.lit(0.0)))
