"""Collapse logged snapshots of growing conversations, then render chats.

Chat services often log a conversation again after each reply, so the log
holds every prefix of it.  Each turn gets a hash of the conversation up to
it.  A conversation whose last hash is an inner hash of another one is a
prefix of that one and goes (an anti-join); of equal conversations the one
with the smallest id stays.  The maximal ones are rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowkeeper.llm.common import read
from rowkeeper.session import cut

#: A turn's text, with ``<|`` broken up so that no text can pose as a marker.
TURN = "<|{role}|>\n{text}<|end|>\n"


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their position ``pos`` from 1 in the conversation."""
    distinct = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return distinct.withColumn("pos", F.row_number().over(order))


def maximal_conversations(ordered: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the conversations that no other one continues."""
    so_far = Window.partitionBy("conv_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = Window.partitionBy("conv_id").orderBy("pos")
    prefixes = cut(ordered.select(
        "conv_id", "pos", F.lead("pos").over(following).isNull().alias("last"),
        *(F.bit_xor(F.xxhash64(F.lit(salt), "pos", "role", "text")).over(so_far).alias(name)
          for salt, name in ((1, "hash_a"), (2, "hash_b")))))
    whole = (prefixes.filter("last").groupBy("pos", "hash_a", "hash_b")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")))
    inner = prefixes.filter("NOT last").select("pos", "hash_a", "hash_b").distinct()
    return (whole.join(inner, ["pos", "hash_a", "hash_b"], "left_anti")
            .select("conv_id", F.col("pos").alias("n_turns"), "n_copies"))


def _render(turns: Column) -> Column:
    before, middle, after = TURN.replace("{text}", "{role}").split("{role}")
    clean = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(before), clean(t["role"]), F.lit(middle), clean(t["text"]), F.lit(after))), "")


def render_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies, text`` for every maximal conversation.

    Turns follow each other by ``turn``, then role and text; a NULL turn comes
    first, a NULL role or text is empty, and an exact repeat of a turn counts
    once.  ``n_copies`` counts the equal conversations that were logged.
    """
    ordered = _ordered_turns(turns)
    kept = maximal_conversations(ordered)
    texts = (ordered.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "role", "text"))).alias("turns")))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "n_copies", _render(F.col("turns")).alias("text"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training text of every logged conversation that no longer log continues."""
    return render_chats(read(spark, root, "conversations"))
