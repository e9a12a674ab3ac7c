"""Byte-level BPE encoding of whole texts, in numpy batches.

The texts of a batch are cut into overlapping chunks.  Each chunk is split
into pre-tokens on its own; neighbours are stitched at the first pre-token
boundary that both found in their overlap, since the split after a boundary
depends only on what follows it.  Equal pre-tokens have equal ids, so the
tokenizer library encodes each distinct one once and a cache serves the rest.
Decoding joins the bytes of the ids.

Pre-tokens are looked up by a 64-bit hash; a false match has a probability of
about 2**-44 for each new pre-token.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.common import read
from rowkeeper.llm.text import mix, slices, span_hashes, utf8

#: The split pattern that both vocabularies were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Code points of a chunk, and of the overlap of two chunks.
CHUNK, OVERLAP = 1 << 19, 1 << 12
#: Code points at a chunk's end where its boundaries may still change.
MARGIN = 4

OTHER, LETTER, NUMBER, SPACE = range(4)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash value of every code point."""
    import regex

    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            first, last = ord(m[0][0]), ord(m[0][-1])
            kinds[first:last + 1] = kind
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64))


def _boundaries(points: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where a pre-token starts, if ``points`` were all there is; ``edge`` marks starts of texts."""
    kind = _tables()[0][points]
    space = kind == SPACE
    first = edge.copy()
    first[0] = True
    last = np.append(first[1:], True)
    before = np.concatenate(([OTHER], kind[:-1]))
    starts = first | (kind != before)
    # A run of white space leaves its last character to the text that follows: a blank joins
    # the next pre-token, anything else stands alone.
    lone = space & ~last & np.append(~space[1:], False)
    starts |= lone
    blank_before = np.concatenate(([False], (points == 32)[:-1])) & ~first
    starts &= ~(blank_before & ~space)
    # Contractions: an apostrophe that starts a pre-token takes the letters after it.
    at = np.flatnonzero((points == 39) & starts)
    if len(at):
        ahead = np.concatenate((points, np.zeros(3, points.dtype)))
        ends = np.flatnonzero(np.concatenate((first, [True, True, True, True])))
        room = ends[np.searchsorted(ends, at, "right")] - at
        one, two = ahead[at + 1], ahead[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & (room > 1)
        pair = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b)) & (room > 2)
        taken = at[short | pair]
        after = taken + np.where(short, 2, 3)[short | pair]
        starts[taken + 1] = False
        starts[after[after < len(points)]] = True
    return starts


def pretoken_starts(points: np.ndarray, edge: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """Start of each pre-token, from overlapping chunks.

    Where two chunks find no common boundary in their overlap (a single run
    that is longer), the earlier chunk is extended.
    """
    done, begin, end = [], 0, chunk
    sure = 0
    while True:
        stop = min(len(points), end + overlap)
        left = np.flatnonzero(_boundaries(points[begin:stop], edge[begin:stop])) + begin if stop > begin else np.zeros(0, np.int64)
        left = left[left >= sure]
        if stop == len(points):
            return np.concatenate([*done, left])
        right = np.flatnonzero(_boundaries(points[end:stop], edge[end:stop])) + end
        common = np.intersect1d(left, right, assume_unique=True)
        common = common[(common > end) & (common < stop - MARGIN)]
        if len(common):
            sure = int(common[0])
            done.append(left[left < sure])
            begin = end
        end += chunk


class Pieces(NamedTuple):
    """Token ids of a batch: text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    ids: np.ndarray


class Encoder:
    """Encodes batches; ``encode`` gives the ids of each of some pre-tokens."""

    SLOTS_LOG, WIDTH = 20, 6

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._keys = np.zeros(1 << self.SLOTS_LOG, np.uint64)
        self._counts = np.zeros(1 << self.SLOTS_LOG, np.int64)
        self._ids = np.zeros((1 << self.SLOTS_LOG, self.WIDTH), np.uint32)

    def __call__(self, column: pa.Array) -> Pieces:
        data, offsets = utf8(column)
        data = data[offsets[0]:offsets[-1]]
        text = data.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        texts = heads[offsets - offsets[0]]
        edge = np.zeros(len(points) + 1, bool)
        edge[texts] = True
        starts = pretoken_starts(points, edge[:-1])
        ends = np.append(starts[1:], len(points)).astype(np.int64)[:len(starts)]
        counts, ids = self._lookup(text, span_hashes(_tables()[1][points], starts, ends), starts, ends)
        return Pieces(np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, texts)], ids)

    def _lookup(self, text: str, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        slots = (keys >> np.uint64(64 - self.SLOTS_LOG)).astype(np.int64)
        known = self._keys[slots] == keys
        counts = np.where(known, self._counts[slots], 0)
        missing = np.flatnonzero(~known)
        new, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        found = self._encode([text[starts[i]:ends[i]] for i in missing[first]]) if len(new) else []
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        pool = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        heads = np.cumsum(sizes) - sizes
        counts[missing] = sizes[which]
        out = np.empty(int(counts.sum()), np.uint32)
        at = np.cumsum(counts) - counts
        rows = np.flatnonzero(known)
        for k in range(self.WIDTH):
            rows = rows[counts[rows] > k]
            out[at[rows] + k] = self._ids[slots[rows], k]
        rows = missing
        steps = np.arange(int(counts[rows].sum())) - np.repeat(np.cumsum(counts[rows]) - counts[rows], counts[rows])
        out[np.repeat(at[rows], counts[rows]) + steps] = pool[np.repeat(heads[which], counts[rows]) + steps]
        self._keep(new, sizes, heads, pool)
        return counts, out

    def _keep(self, new, sizes, heads, pool) -> None:
        fit = np.flatnonzero(sizes <= self.WIDTH)
        slots = (new[fit] >> np.uint64(64 - self.SLOTS_LOG)).astype(np.int64)
        slots, last = np.unique(slots, return_index=True)
        fit = fit[last]
        self._keys[slots], self._counts[slots] = new[fit], sizes[fit]
        for k in range(self.WIDTH):
            has = sizes[fit] > k
            self._ids[slots[has], k] = pool[heads[fit[has]] + k]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file, or of a byte-level BPE ``.json`` tokenizer."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()
                if not token.startswith("<|endoftext")}
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(4)
def load(path: str) -> tuple[Encoder, list[bytes]]:
    """The encoder of a vocabulary file and the bytes of each id, once per worker."""
    import tiktoken

    ranks = read_ranks(path)
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return Encoder(lambda pieces: list(map(encoding.encode_ordinary, pieces))), table


def decode(ids: np.ndarray, table: list[bytes]) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(map(table.__getitem__, ids.tolist()))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """``key, ids`` for every row: the token ids of the whole text as ``array<int>``.

    A NULL or empty text has no ids; no special tokens are added and their
    strings are ordinary text.  Repeated rows are encoded like any others.
    The vocabulary file must be at the same path on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = load(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                found = encoder(part.column("text"))
                ids = pa.ListArray.from_arrays(pa.array(found.bounds, pa.int32()), pa.array(found.ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(key), ids], [key, "ids"])

    schema = f"{key} {docs.schema[key].dataType.simpleString()}, ids array<int>"
    return docs.select(key, "text").mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``: the bytes of the ids in column ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = load(vocabulary)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                ids = part.column(at)
                flat, bounds = ids.flatten().to_numpy(zero_copy_only=False), np.concatenate(
                    ([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
                texts = [decode(flat[a:b], table) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, decoded binary")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the text decoded from them, for every document."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    return (decode_ids(encode_texts(read(spark, root, "documents"), path), path)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))
