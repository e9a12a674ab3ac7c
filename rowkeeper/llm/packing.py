"""Pack tokenised documents into fixed-length training sequences.

How well lengths fit together depends only on how many pieces there are of
each length, and there are at most ``capacity`` lengths.  So the plan is made
from that histogram on the driver, whatever the size of the corpus:

1. Large lengths are dealt into groups with equal numbers of pieces, and each
   is rounded up to the largest of its group.
2. For these few sizes, the best configurations of a sequence are chosen.
3. The actual pieces take the places of the rounded ones, which frees room.
4. Small pieces go where they fit best.

The plan consists of runs: "the pieces of length L from rank r on go to the
sequences from s on, at offset o".  Spark ranks the pieces within their length
and looks up each one's run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.bpe import load, tokenizer_file
from rowkeeper.llm.common import number_within, read
from rowkeeper.llm.text import slices
from rowkeeper.session import cut

CAPACITY = 2048
#: The id that ends each document.
END = 0
#: Groups of equal cardinality that large lengths are rounded up in.
GROUPS = 256
#: Lengths up to this share of a sequence are small.
SMALL = 1 / 8


class Run(NamedTuple):
    """Pieces ``rank``, ``rank + 1``, ... of ``length`` go to ``sequence``, ``sequence + 1``, ..."""

    length: int
    rank: int
    sequence: int
    offset: int


def _groups(counts: dict[int, int], n_groups: int) -> list[tuple[int, list[list[int]]]]:
    """(rounded size, [[length, first rank, count], ...]), largest size first."""
    share = max(1, -(-sum(counts.values()) // n_groups))
    out: list[tuple[int, list[list[int]]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if not room:
                out.append((length, []))
                room = share
            take = min(left, room)
            out[-1][1].append([length, rank, take])
            rank, left, room = rank + take, left - take, room - take
    return out


def _configuration(sizes: list[int], demand: list[int], capacity: int) -> Counter:
    """The largest size that is left and the sizes that fill the rest best; index -> uses."""
    first = next(i for i, d in enumerate(demand) if d)
    rest = capacity - sizes[first]
    fits, reached, steps = (1 << (rest + 1)) - 1, 1, []
    for i in range(first, len(sizes)):
        for _ in range(min(demand[i] - (i == first), rest // sizes[i])):
            steps.append((i, reached))
            reached |= (reached << sizes[i]) & fits
        if reached >> rest:
            break
    uses, total = Counter([first]), reached.bit_length() - 1
    for i, before in reversed(steps):
        if not before >> total & 1:
            uses[i] += 1
            total -= sizes[i]
    return uses


def plan(counts: dict[int, int], capacity: int = CAPACITY, n_groups: int = GROUPS) -> tuple[list[Run], int]:
    """The runs for a histogram of lengths, and the number of sequences."""
    small = int(capacity * SMALL)
    groups = _groups({n: c for n, c in counts.items() if c and n > small}, n_groups)
    sizes, demand = [size for size, _ in groups], [sum(part[2] for part in parts) for _, parts in groups]
    runs: list[Run] = []
    room: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> [(first sequence, sequences)]
    next_sequence = 0
    while any(demand):
        uses = _configuration(sizes, demand, capacity)
        times = min(demand[i] // n for i, n in uses.items())
        offsets = [(next_sequence, times, 0)]
        for i, n in uses.items():
            demand[i] -= n * times
            for _ in range(n):
                offsets = _substitute(groups[i][1], offsets, runs)
        for sequence, n, used in offsets:
            room[capacity - used].append((sequence, n))
        next_sequence += times
    free = sorted(room)
    for length in sorted((n for n, c in counts.items() if c and n <= small), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                fresh = -(-left // (capacity // length))
                insort(free, capacity)
                room[capacity].append((next_sequence, fresh))
                next_sequence += fresh
            tokens = free[at]
            sequence, n = room[tokens].pop()
            take = min(n, left)
            runs.append(Run(length, rank, sequence, capacity - tokens))
            if n > take:
                room[tokens].append((sequence + take, n - take))
            if not room[tokens]:
                free.pop(at)
            if tokens > length:
                if not room[tokens - length]:
                    insort(free, tokens - length)
                room[tokens - length].append((sequence, take))
            rank, left = rank + take, left - take
    return sorted(runs), next_sequence


def _substitute(parts: list[list[int]], blocks: list[tuple[int, int, int]], runs: list[Run]) -> list[tuple[int, int, int]]:
    """Put one actual piece of a group into every sequence of the blocks (first sequence, sequences, used)."""
    out = []
    for sequence, n, used in blocks:
        while n:
            length, rank, left = parts[-1]
            take = min(n, left)
            runs.append(Run(length, rank, sequence, used))
            out.append((sequence, take, used + length))
            sequence, n = sequence + take, n - take
            parts[-1] = [length, rank + take, left - take]
            if left == take:
                parts.pop()
    return out


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's tokens in pieces of at most ``capacity``.

    The ids of the whole text and a final 0; ``ids`` holds them as
    little-endian unsigned 32-bit numbers.  Only documents that are longer than
    a sequence are cut, so that all pieces but the first are full.  A NULL or
    empty text is the final 0 alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = load(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                found = encoder(part.column("text"))
                ends = found.bounds[1:]
                ids = np.insert(found.ids, ends, END)
                totals = np.diff(found.bounds) + 1
                n_pieces = -(-totals // capacity)
                row = np.repeat(np.arange(len(part)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                first = totals - (n_pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                offsets = np.append(0, np.cumsum(length)) * 4
                packed = pa.Array.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), packed], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, order_by: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps.  Give only the
    columns needed to identify a piece: its row is stored and sorted by
    ``order_by``, which settles which of several equally long pieces goes where.
    """
    pieces = cut(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs, _ = plan(counts, capacity)
    lengths, ranks, sequences, offsets = (np.array([r[i] for r in runs], np.int64) for i in range(4))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = lengths << 44 | ranks
        for batch in batches:
            rank = batch.column(batch.schema.get_field_index("_rank")).to_numpy()
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, "right") - 1
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != "_rank"}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": pa.array(sequences[at] + rank - ranks[at]), "offset": pa.array(offsets[at])})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (number_within(pieces, "length", order_by, "_rank")
            .mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint"))


def training_rows(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each packed sequence, from the pieces and their places."""
    parts = pieces.select("doc_id", "piece", "ids").join(
        placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    joined = F.aggregate(F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"]),
                         F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids))
    return parts.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = (token_pieces(docs, vocabulary, capacity)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into as few sequences of at most 2048 tokens as the method finds."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
