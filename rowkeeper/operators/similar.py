"""Find texts that are nearly equal, without comparing every two of them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.session import cut


#: Keys made at a time.
BLOCK = 1 << 20
#: Places are dealt to so many classes in turn: one replaced character spoils one class, two spoil two.
ONE, TWO = 3, 6
_BASE, _LENGTH, _CLASS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9


def edit_keys(texts: list[str]) -> np.ndarray:
    """A row of hashes for each of ``texts``, which have one length; any two texts within two edits share a hash.

    There are about four for each character.  A key covers the characters of
    some classes of places.  With equal lengths, two replaced characters are in
    two of the ``TWO`` classes that a key leaves out, and a character that moved is
    left out of both texts.  A text that is one longer equals the other,
    but for one of ``ONE`` classes, once a character is taken out.  A text that is two longer
    does so too if the other gets a gap, whose class the key leaves out.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(len(texts), -1).astype(np.uint64) + np.uint64(1)
    codes *= codes
    n = codes.shape[1]
    power = np.full(n + 2, _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)

    def sums(shift: int) -> np.ndarray:
        """For each class left out, running sums of the characters when they are moved by ``shift`` places."""
        place = np.arange(n) + shift
        weight = power[place] * (place % ONE != np.arange(ONE)[:, None])
        running = np.zeros((len(texts), ONE, n + 1), np.uint64)
        np.cumsum(codes[:, None] * weight, axis=2, out=running[:, :, 1:])
        return running

    def tagged(hashes: np.ndarray, length: int, left_out: np.ndarray) -> np.ndarray:
        tag = left_out.astype(np.uint64) * np.uint64(_CLASS) + np.uint64(length * _LENGTH % (1 << 64))
        return (hashes + tag).reshape(len(texts), -1)

    here, back, ahead = sums(0), sums(-1), sums(1)
    one, gap = np.arange(ONE)[:, None], np.arange(n + 1)
    spoilt = np.stack([(codes * power[:n])[:, c::TWO].sum(axis=1) for c in range(TWO)], axis=1)
    i, j = np.triu_indices(TWO, 1)
    return np.concatenate([
        tagged(spoilt.sum(axis=1, keepdims=True) - spoilt[:, i] - spoilt[:, j], n, ONE + i * TWO + j),
        tagged(here[:, :, n:], n, one),
        tagged(here[:, :, :n] + back[:, :, n:] - back[:, :, 1:], n - 1, one),
        tagged((here + ahead[:, :, n:] - ahead)[:, gap % ONE, gap], n + 1, gap % ONE)], axis=1)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_length = defaultdict(list)
        for name, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            by_length[len(text)].append((name, text))
        for length, rows in by_length.items():
            step = max(1, BLOCK // (4 * length + 22))
            for first in range(0, len(rows), step):
                names, texts = zip(*rows[first:first + step])
                keys = np.sort(edit_keys(texts), axis=1)
                new = np.ones(keys.shape, bool)
                np.not_equal(keys[:, 1:], keys[:, :-1], out=new[:, 1:])
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(names, np.int64), new.sum(axis=1))),
                                                  pa.array(keys[new].view(np.int64))], ["id", "key"])


def within_two_edits(texts: DataFrame) -> DataFrame:
    """``a, b, distance`` for every two different values of ``text`` that one or two edits turn into each other.

    An edit inserts, deletes or replaces one character.  Texts are joined on
    the keys of :func:`edit_keys`.  Each key covers at least half of a text, spread over all of
    it, so unlike texts hardly ever share one, whatever names or domains
    are common.  The distance of those that do is then computed.  Texts are
    told apart by 64-bit hashes until then.
    """
    named = texts.select("text").filter("text IS NOT NULL").distinct().select(F.xxhash64("text").alias("id"), "text")
    # Few texts make many rows here, so they are spread over all tasks first.
    n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = cut(named.repartition(n_tasks, "id").mapInArrow(_keyed, "id bigint, key bigint"))
    # Never broadcast: there are a hundred keys for each text, but Spark expects no more data than the texts had.
    pairs = (keyed.select("key", F.col("id").alias("i")).join(keyed.select("key", F.col("id").alias("j")).hint("merge"), "key")
             .filter("i < j").select("i", "j").distinct())
    for one, text in (("i", "x"), ("j", "y")):
        pairs = pairs.join(named.select(F.col("id").alias(one), F.col("text").alias(text)).hint("shuffle_hash"), one)
    return (pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.levenshtein("x", "y", 2).alias("distance"))
            .filter("distance BETWEEN 1 AND 2"))


def trigrams(text: Column) -> Column:
    """The distinct runs of three characters of a text in lower case, with two blanks before it and one after."""
    padded = F.concat(F.lit("  "), F.lower(text), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3))))


def most_similar(searches: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """``text, rank, name, similarity``: the ``k`` values of ``name`` most like each value of ``text``.

    The similarity is the share of trigrams that both have among those that
    either has.  Names that share none are left out; ties go to the lower name.
    An index from trigrams to names finds the candidates; each distinct text is
    searched once.
    """
    index = (names.filter("name IS NOT NULL").distinct().select("name", trigrams(F.col("name")).alias("grams"))
             .select("name", F.size("grams").alias("n_name"), F.explode("grams").alias("gram")))
    wanted = (searches.filter("text IS NOT NULL").select(F.lower("text").alias("lowered")).distinct()
              .select("lowered", trigrams(F.col("lowered")).alias("grams"))
              .select("lowered", F.size("grams").alias("n_text"), F.explode("grams").alias("gram")))
    found = wanted.join(index, "gram").groupBy("lowered", "n_text", "name", "n_name").agg(F.count(F.lit(1)).alias("both"))
    similarity = F.col("both") / (F.col("n_text") + F.col("n_name") - F.col("both"))
    order = Window.partitionBy("lowered").orderBy(F.desc("similarity"), "name")
    best = (found.select("lowered", "name", similarity.alias("similarity"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
    texts = searches.select("text").distinct().withColumn("lowered", F.lower("text"))
    return texts.join(best, "lowered").select("text", "rank", "name", "similarity")
