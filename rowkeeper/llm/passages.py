"""Remove passages that occur anywhere else in the corpus.

A passage is a window of consecutive words.  Equal windows contain the same
rarest-looking word group (the one with the smallest hash), so windows are
bundled by it into segments, and equal windows end up under the same key.
Keys that occur once are done.  A word group that very many different segments
share, such as a common line, would fill a shard beyond its size: their windows
are keyed one by one instead.  The distinct segments are dealt to shards of
bounded size.  Each shard is held as a compressed full-text
index, and backward search finds how far each segment's text occurs twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.common import read
from rowkeeper.llm.fmindex import FMIndex, repeated_since
from rowkeeper.llm.text import slices, span_hashes, utf8, words
from rowkeeper.session import cut

#: Words of a window.
WINDOW = 35
#: Words of the groups that windows are bundled by.
GROUP = 5
#: Bytes of a word's hash that tell words apart in a shard.  Two windows that differ in one word
#: only are taken for equal with a probability of 2**-40.
WORD_BYTES = 5
#: Words that one index holds, and words of distinct segments that one key may have.
SHARD_WORDS = 1 << 20


def _segments(bounds: np.ndarray, hashes: np.ndarray, window: int):
    """Segments of each text: (text, key, digest, first word, words).

    A segment is a run of windows whose least word group is the same one.
    """
    group = min(GROUP, window)
    n_words = np.diff(bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    at = np.arange(len(hashes))
    keys = span_hashes(hashes, at, np.minimum(at + group, len(hashes)))
    # The first least group among the window's groups: double the reach until it covers them.
    reach, least = 1, at.copy()
    span = window - group + 1
    while reach < span:
        step = min(reach, span - reach)
        other = least[np.minimum(at + step, len(at) - 1)]
        least = np.where(keys[other] < keys[least], other, least)
        reach += step
    start = np.flatnonzero(at + window <= bounds[text + 1])
    new = np.flatnonzero(np.append(True, (np.diff(least[start]) != 0) | (np.diff(start) != 1))[:len(start)])
    first = start[new]
    size = np.diff(np.append(new, len(start))) + window - 1
    return text[first], keys[least[first]], span_hashes(hashes, first, first + size), first - bounds[text[first]], size


def _describe(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"))
                text, key, digest, first, size = _segments(found.bounds, found.hashes, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)), part.column("row").take(pa.array(text)),
                     pa.array(first, pa.int32()), pa.array(size, pa.int32())], ["key", "digest", "row", "first", "size"])

    return docs.mapInArrow(run, "key bigint, digest bigint, row bigint, first int, size int")


def _recurring(segments: DataFrame) -> DataFrame:
    """The segments whose key occurs more than once."""
    repeated = (segments.groupBy("key", F.pmod("key", F.lit(2)).alias("_h")).agg(F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select("key"))
    return segments.join(repeated, "key")


def _windows(listed: DataFrame, window: int) -> DataFrame:
    """Each window of the segments that are listed with each text, as a segment with a key of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"))
                segments = part.column("segments")
                text = np.repeat(np.arange(len(part)), segments.value_lengths().to_numpy())
                first, size = (segments.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
                n = size - window + 1
                text, at = np.repeat(text, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
                start = found.bounds[text] + at
                order = np.argsort(start, kind="stable")
                text, at, start = text[order], at[order], start[order]
                digest = pa.array(span_hashes(found.hashes, start, start + window).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [digest, digest, part.column("row").take(pa.array(text)), pa.array(at, pa.int32()),
                     pa.array(np.full(len(at), window), pa.int32())], ["key", "digest", "row", "first", "size"])

    return listed.select("row", "text", "segments").mapInArrow(run, "key bigint, digest bigint, row bigint, first int, size int")


def _split_long_keys(found: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """``found`` with single windows for the segments of each key that has more than SHARD_WORDS distinct words."""
    def long(segments: DataFrame) -> DataFrame:
        return (segments.groupBy("key", F.pmod("key", F.lit(2)).alias("_h")).agg(F.sum("size").alias("n"))
                .filter(F.col("n") > SHARD_WORDS).select("key"))

    keys = cut(long(found))  # copies count here, so that few keys are left to tell distinct segments apart
    if keys.isEmpty():
        return found
    # Grouped by digest, not by key as the join is, so that the join can split a hot key.
    distinct = (found.join(keys, "key", "left_semi").groupBy("digest")
                .agg(F.min("key").alias("key"), F.min("size").alias("size")))
    keys = cut(long(distinct))
    if keys.isEmpty():
        return found
    # Equal texts have one row hash; their segments are listed once for each of them.
    listed = (found.join(keys, "key", "left_semi").groupBy("row")
              .agg(F.collect_list(F.struct("first", "size")).alias("segments")))
    windows = _windows(texts.dropDuplicates(["row"]).join(listed, "row"), window)
    return cut(found.join(keys, "key", "left_anti").unionByName(_recurring(windows)))


def _texts(examples: DataFrame) -> DataFrame:
    """The word hashes of the segments that are listed with each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"))
                listed = part.column("segments")
                segment = listed.flatten()
                key, digest, first, size, n = (segment.field(i).to_numpy() for i in range(5))
                start = found.bounds[np.repeat(np.arange(len(part)), listed.value_lengths().to_numpy())] + first
                heads = np.append(0, np.cumsum(size))
                at = np.repeat(start - heads[:-1], size) + np.arange(heads[-1])
                packed = np.ascontiguousarray(found.hashes[at].view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])
                texts = pa.Array.from_buffers(pa.binary(), len(size), [
                    None, pa.py_buffer((heads * WORD_BYTES).astype(np.int32)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(digest), pa.array(n), texts],
                                                 ["key", "digest", "copies", "words"])

    return examples.mapInArrow(run, "key bigint, digest bigint, copies bigint, words binary")


def repeated_windows(texts: np.ndarray, heads: np.ndarray, copies: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, window) of every window that occurs at least twice in a shard.

    Segment ``i`` is ``texts[heads[i]:heads[i + 1]]``; one with several copies
    is indexed twice.  With a later end, a repeated text cannot start earlier.
    So only ends between two others are searched whose outcome is still open.
    """
    symbols = np.unique(texts, return_inverse=True)[1] + 1
    size = np.diff(heads)
    lay = np.concatenate((np.arange(len(size)), np.flatnonzero(copies > 1)))
    laid = np.cumsum(size[lay] + 1) - size[lay] - 1
    text = np.zeros(int((size[lay] + 1).sum()), np.int64)  # 0 ends each segment
    steps = np.arange(int(size[lay].sum())) - np.repeat(np.cumsum(size[lay]) - size[lay], size[lay])
    text[np.repeat(laid, size[lay]) + steps] = symbols[np.repeat(heads[lay], size[lay]) + steps]
    index = FMIndex(text, int(size.max()) + 1)
    begin = laid[:len(size)]
    since = lambda segment, end: repeated_since(index, text, begin[segment], begin[segment] + end) - begin[segment]

    every = np.arange(len(size))
    high = size.copy()
    high_start = since(every, high)
    low = np.full(len(size), window)
    low_start = np.where(high_start == 0, 0, high_start)
    ask = np.flatnonzero((high_start > 0) & (high > low))
    low_start[ask] = since(ask, low[ask])
    found = [(every, low, low_start), (every, high, high_start)]
    segment = every
    while len(segment):
        # Ends between low and high: settled if both have the same start, or if none can be early enough.
        wide = (high - low > 1) & (low_start <= high - 1 - window)
        same = wide & (low_start == high_start)
        n = np.where(same, high - low - 1, 0)
        inner = np.repeat(low + 1, n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        found.append((np.repeat(segment, n), inner, np.repeat(low_start, n)))
        open_ = wide & ~same
        segment, low, high, low_start, high_start = (x[open_] for x in (segment, low, high, low_start, high_start))
        middle = (low + high) // 2
        middle_start = since(segment, middle)
        found.append((segment, middle, middle_start))
        segment = np.concatenate((segment, segment))
        low, high = np.concatenate((low, middle)), np.concatenate((middle, high))
        low_start, high_start = np.concatenate((low_start, middle_start)), np.concatenate((middle_start, high_start))
    segment, end, start = (np.concatenate(x) for x in zip(*found))
    twice = start <= end - window
    pairs = np.unique(segment[twice] << 32 | end[twice] - window)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _search(window: int):
    def judge(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        data, offsets = utf8(table.column("words"))
        texts = np.zeros((int(offsets[-1] - offsets[0]) // WORD_BYTES, 8), np.uint8)
        texts[:, :WORD_BYTES] = data[offsets[0]:offsets[-1]].reshape(-1, WORD_BYTES)
        segment, at = repeated_windows(texts.view(np.int64).ravel(), (offsets - offsets[0]) // WORD_BYTES,
                                       table.column("copies").to_numpy(), window)
        run = np.flatnonzero(np.append(True, (np.diff(segment) != 0) | (np.diff(at) != 1))[:len(at)])
        last = np.append(run[1:], len(at))[:len(run)] - 1
        digest = table.column("digest").to_numpy()[segment[run]]
        return pa.RecordBatch.from_arrays(
            [pa.array(digest), pa.array(at[run], pa.int32()), pa.array(at[last] + window, pa.int32())], ["digest", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_words = [], 0
        for batch in batches:
            keys = batch.column("key").to_numpy()
            first = 0
            for last in [*(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]:
                if n_words >= SHARD_WORDS and (first or held[-1].column("key")[-1].as_py() != keys[0]):
                    yield judge(held)
                    held, n_words = [], 0
                part = batch.slice(first, last - first)
                offsets = utf8(part.column("words"))[1]
                n_words += int(offsets[-1] - offsets[0]) // WORD_BYTES
                held.append(part)
                first = last
        if held:
            yield judge(held)

    return run


def _remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by what is left of it, and count its words and those removed."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = words(part.column("text"))
            n_words = np.diff(found.bounds)
            listed = part.column("_spans")
            counts, spans = listed.value_lengths().fill_null(0).to_numpy(), listed.flatten().to_numpy()
            head = np.repeat(found.bounds[:-1], counts)
            depth = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(depth, head + (spans >> 32), 1)
            np.add.at(depth, head + (spans & 0xFFFFFFFF), -1)
            removed = np.cumsum(depth[:-1]) > 0
            gone = np.add.reduceat(np.append(removed, False), found.bounds[:-1]) * (n_words > 0)
            column = part.column("text")
            if len(spans):
                texts = column.to_pylist()
                offsets = np.append(found.starts, len(found.data))
                for i in np.flatnonzero(gone).tolist():
                    a, b = int(found.bounds[i]), int(found.bounds[i + 1])
                    turn = np.flatnonzero(np.diff(np.concatenate(([True], removed[a:b], [True])))) + a
                    texts[i] = b"".join(
                        found.data[offsets[x]:(offsets[y] if y < b else found.ends[b - 1])].tobytes()
                        for x, y in zip(turn[::2], turn[1::2])).decode()
                column = pa.array(texts, pa.string())
            columns = dict(zip(part.schema.names, part.columns)) | {
                "text": column, "_n_words": pa.array(n_words, pa.int64()), "_n_removed": pa.array(gone, pa.int64())}
            del columns["_spans"], columns["_row"]
            yield pa.RecordBatch.from_pydict(columns)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without the words of repeated windows, plus ``_n_words`` and ``_n_removed``.

    A word goes if it lies in ``window`` consecutive words that also start
    anywhere else, in the same document or another; all occurrences go.  A text
    without such words stays as it is, NULL included; in others the white space
    before each removed run stays.  Rows that are equal repeat each other.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = keyed.filter("text IS NOT NULL").select(F.col("_row").alias("row"), "text")
    segments = _describe(texts, window)
    found = _split_long_keys(cut(_recurring(segments)), texts, window)
    examples = (found.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("copies"),
                                                   F.min(F.struct("row", "first", "size")).alias("at"))
                .groupBy("at.row").agg(F.collect_list(F.struct("key", "digest", "at.first", "at.size", "copies")).alias("segments")))
    listed = texts.join(examples, "row").dropDuplicates(["row"])
    shards = (_texts(listed.select("text", "segments"))
              .repartition("key").sortWithinPartitions("key"))
    spans = shards.mapInArrow(_search(window), "digest bigint, begin int, end int")
    per_row = (found.join(spans, "digest")
               .groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.shiftleft((F.col("first") + F.col("begin")).cast("bigint"), 32)
                                                 + F.col("first") + F.col("end")).alias("_spans")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (keyed.join(per_row, "_row", "left")
            .mapInArrow(_remainders, f"{fields}, _n_words bigint, _n_removed bigint"))


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without repeated passages, with their own columns."""
    return remove_repeats(docs, window).select(docs.columns)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the others."""
    left = remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    words_left = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed"),
                       F.sha2(words_left.cast("binary"), 256).alias("kept_sha256"))
