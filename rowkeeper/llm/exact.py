"""Exact duplicates, with very frequent texts taken out of the shuffle.

A Misra-Gries pass over the text digests finds every digest that holds more
than a set share of the rows.  Those few are counted exactly, and their
winners are broadcast, so that copies of a text that makes up a third of the
corpus are settled where they are read.  All other digests are shuffled; none
of them is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.common import read
from rowkeeper.session import cut

#: A digest that holds more than this share of the rows is frequent.  At most
#: 1 / FREQUENT digests are broadcast.
FREQUENT = 0.001


def _digest() -> Column:
    return F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)


def duplicate_groups(docs: DataFrame, frequent: float = FREQUENT) -> DataFrame:
    """The group of equal texts of every document, and the one that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    row of ``docs``.  Texts are equal when identical; a NULL text counts as
    empty.  The row with the largest doc_id stays; rows that repeat that doc_id
    and text stay with it.  A NULL doc_id stays only if its group has no other.
    """
    digests = cut(docs.select("doc_id", _digest().alias("text_sha256")))
    candidates = (digests.stat.freqItems(["text_sha256"], frequent)
                  .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    winners = cut(digests.join(F.broadcast(candidates), "text_sha256")
                  .groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    settled = digests.join(F.broadcast(winners), "text_sha256")
    others = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    # Grouped on one column more than the join uses, so that the join can split a digest just below the share.
    groups = (others.groupBy("text_sha256", F.pmod(F.hash("text_sha256"), F.lit(2)).alias("_h"))
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).drop("_h"))
    others = others.join(groups, "text_sha256")
    return (settled.unionByName(others)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each text, with all its columns: the one that stays, or one of them if that row is repeated.

    Rows are told apart by doc_id and text, so neither a missing doc_id nor
    one that other texts share takes a text away or leaves a copy.
    """
    rows = (duplicate_groups(docs).groupBy(F.col("text_sha256").alias("_text"), F.col("doc_id").alias("_id"), "kept")
            .agg(F.count(F.lit(1)).alias("n")))
    several = cut(rows.filter("NOT kept OR n > 1"))
    keyed = docs.withColumn("_digest", _digest())
    same = (F.col("_digest") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    left = keyed.join(several, same, "left_anti")
    repeated = several.filter("kept")
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, same, "left_semi").dropDuplicates(["_digest"]))
    return left.select(docs.columns)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of identical texts and the copy that stays."""
    return duplicate_groups(read(spark, root, "documents"))


#: The same result by one window over all digests.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
