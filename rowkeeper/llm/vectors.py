"""Compression of vectors to short codes by product quantisation.

Each vector becomes integers and is cut into parts.  Each part position has a
small codebook, which rounds of assignment and averaging improve; a vector's
code names the nearest entry for each part.

Equal parts are settled once: the distinct parts of all vectors, with their
counts, are kept in lexicographic order, the order of a depth-first walk
through their trie.  Two parts that begin with the same components share a
path of it, so the distances of that beginning to all entries are computed
once and passed down.  A leaf takes the nearest entry and adds its components
to the entry's sums as often as it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.common import read
from rowkeeper.session import cut

#: Components are multiplied by this and rounded down.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Rounded components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Trie leaves walked at a time.
BLOCK = 1 << 15


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has ``width`` components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == width) & F.forall(vector, finite), F.lit(False))


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as rows of integers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST // SCALE} in size")
    return scaled.astype(np.int64).reshape(-1, width)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry and its squared distance for each row of ``parts``, which are in lexicographic order.

    Ties go to the lower entry.  Level by level, ``total`` holds the distance
    vector of each distinct beginning.
    """
    entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for first in range(0, len(parts), BLOCK):
        rows = parts[first:first + BLOCK]
        total = np.zeros((1, len(codebook)), np.int64)
        above = np.zeros(len(rows), np.int64)
        fresh = np.arange(len(rows)) == 0
        for level in range(rows.shape[1]):
            fresh[1:] |= rows[1:, level] != rows[:-1, level]
            heads = np.flatnonzero(fresh)
            total = total[above[heads]] + (rows[heads, level, None] - codebook[None, :, level]) ** 2
            above = np.cumsum(fresh) - 1
        best = total.argmin(1)
        entry[first:first + BLOCK] = best[above]
        distance[first:first + BLOCK] = total[np.arange(len(best)), best][above]
    return entry, distance


def _sortable(parts: np.ndarray) -> pa.Array:
    """Rows of integers as binary values that sort like the rows."""
    flipped = np.ascontiguousarray((parts + (1 << 31)).astype(">u4"))
    kind = pa.binary(4 * parts.shape[1])
    return pa.FixedSizeBinaryArray.from_buffers(kind, len(parts), [None, pa.py_buffer(flipped)]).cast(pa.binary())


def _from_sortable(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").astype(np.int64).reshape(-1, width) - (1 << 31)


def distinct_parts(vectors: DataFrame, width: int) -> DataFrame:
    """``position, part, n``: how often each part occurs at each position, in lexicographic order within tasks.

    Equal parts of a batch are counted before they are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column(0), width).reshape(-1, PARTS, width // PARTS)
            for position in range(PARTS if len(whole) else 0):
                rows = whole[:, position]
                rows = rows[np.lexsort(rows.T[::-1])]
                heads = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(heads), position), pa.int32()), _sortable(rows[heads]),
                     pa.array(np.diff(np.append(heads, len(rows))), pa.int64())], ["position", "part", "n"])

    counted = vectors.select("embedding").mapInArrow(run, "position int, part binary, n bigint")
    return cut(counted.repartitionByRange("position", "part").groupBy("position", "part").agg(F.sum("n").alias("n"))
               .sortWithinPartitions("position", "part"))


def _sums(parts: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``position, entry, n, s0...``: the number and the component sums of the parts nearest to each entry."""
    size = codebooks.shape[2]
    names = [f"s{i}" for i in range(size)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, n = batch.column("position").to_numpy(), batch.column("n").to_numpy()
            rows = _from_sortable(batch.column("part"), size)
            for position in np.unique(positions):
                here = positions == position
                entry, _ = nearest(rows[here], codebooks[position])
                sums = np.zeros((codebooks.shape[1], size + 1), np.int64)
                np.add.at(sums, entry, np.column_stack([n[here], rows[here] * n[here, None]]))
                used = np.flatnonzero(sums[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), position), pa.int32()), pa.array(used, pa.int32()),
                     *(pa.array(column) for column in sums[used].T.copy())], ["position", "entry", "n", *names])

    fields = "".join(f", {name} bigint" for name in names)
    return (parts.mapInArrow(run, f"position int, entry int, n bigint{fields}")
            .groupBy("position", "entry").agg(*(F.sum(c).alias(c) for c in ["n", *names])))


def learn_codebooks(vectors: DataFrame, width: int, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of position, entry and component.

    They start as the parts of the vectors with the smallest ids.  Each round
    moves every entry to the mean, rounded down, of the parts nearest to it.
    Only the codebooks and their sums, a fixed number of values, reach the
    driver.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(ENTRIES).collect()
    start = np.floor(np.array([row["embedding"] for row in first], np.float64) * SCALE).astype(np.int64)
    codebooks = start.reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2).copy()
    parts = distinct_parts(vectors, width)
    for _ in range(rounds):
        for row in _sums(parts, codebooks).collect():
            codebooks[row["position"], row["entry"]] = [s // row["n"] for s in row[3:]]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code``, two hex digits for each part, and ``error``, the summed squared distances."""
    width = codebooks.shape[0] * codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column("embedding"), width).reshape(-1, *codebooks.shape[::2])
            codes = np.zeros((len(whole), len(codebooks)), np.uint8)
            error = np.zeros(len(whole), np.int64)
            for position, codebook in enumerate(codebooks):
                rows = whole[:, position]
                order = np.lexsort(rows.T[::-1])
                entry, distance = nearest(rows[order], codebook)
                codes[order, position] = entry
                error[order] += distance
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)],
                [*batch.schema.names, "code", "error"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in vectors.schema)
    return vectors.mapInArrow(run, f"{fields}code string, error bigint")


def compress(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for each usable row of ``vec_id, embedding, label``.

    Vectors that are NULL, hold a NULL or non-finite component, or differ in
    length from the longest one are left out.  ``label_error`` sums the errors
    of all rows with the same label; rows without one count together.
    ``codebooks_sha256`` is the same for all rows and names the codebooks.
    Rows that repeat a vec_id are all encoded.  A length that :data:`PARTS`
    does not divide is refused.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    if width > 0 and width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    kept = vectors.filter(usable(F.col("embedding"), max(width, 1))).select("vec_id", "embedding", "label")
    if kept.isEmpty():
        return kept.select("vec_id", F.lit("").alias("code"), *(F.lit(0).cast("bigint").alias(c) for c in ("error", "label_error")),
                           F.lit("").alias("codebooks_sha256"))
    codebooks = learn_codebooks(kept, width)
    name = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = cut(encode(kept, codebooks).drop("embedding"))
    # Grouped on one column more than the join uses, so that the join can split a label that most rows share.
    labels = (coded.groupBy(F.col("label").alias("_label"), F.pmod(F.hash("label"), F.lit(2)).alias("_h"))
              .agg(F.sum("error").alias("label_error")))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding compressed to eight bytes, with what the codes lose."""
    return compress(read(spark, root, "embeddings"))
