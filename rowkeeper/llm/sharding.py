"""Stable placement of rows in shards by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions.  A row descends the tree: at each
level every child draws a pseudo-random lot from the row's key and the
child's name, weighted by the child's total weight, and the best lot wins.
Placement needs no stored map and no shuffle.  When a weight changes, rows
move only towards subtrees that gained weight or out of those that lost it.
:func:`add_shard` hangs a new shard in a region of its own, so that adding it
moves rows into the new shard only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.llm.common import number_within, read


class Shard(NamedTuple):
    region: str
    rack: str
    shard: int
    weight: float = 1.0


#: Eight equal shards: two regions of two racks of two shards.
LAYOUT = tuple(Shard(f"region{i // 4}", f"rack{i // 2}", i) for i in range(8))


def add_shard(layout: tuple[Shard, ...], weight: float = 1.0) -> tuple[Shard, ...]:
    """The layout with one more shard, alone in a new region."""
    new = max(s.shard for s in layout) + 1
    return (*layout, Shard(f"region-of-{new}", f"rack-of-{new}", new, weight))


def _winner(children: Column, key: Column) -> Column:
    """Name of the child with the smallest exponential lot, -ln(u) / weight."""
    def lot(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / child["weight"]).alias("lot"), child["name"].alias("name"))
    return F.array_min(F.transform(children, lot))["name"]


def place(layout: tuple[Shard, ...], key: Column) -> Column:
    """The shard (int) of ``key``; a NULL key is a key like any other."""
    levels: list[dict[str, dict[str, float]]] = [{}, {}, {}]
    for s in layout:
        if s.weight > 0:
            path = ("", s.region, f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.shard}")
            for level in range(3):
                children = levels[level].setdefault(path[level], {})
                children[path[level + 1]] = children.get(path[level + 1], 0.0) + s.weight
    node = F.lit("")
    for level in levels:
        entries = []
        for parent, children in sorted(level.items()):
            entries += [F.lit(parent), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight"))
                                                 for n, w in sorted(children.items())))]
        node = _winner(F.element_at(F.create_map(*entries), node), key)
    return F.substring_index(node, "/", -1).cast("int")


def shard_documents(docs: DataFrame, layout: tuple[Shard, ...] = LAYOUT) -> DataFrame:
    """Place every document by ``doc_id`` and number the rows of each shard.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: the text's
    UTF-8 bytes plus 1 (a NULL text has none), its CRC-32, the shard, the
    gapless position in it from 0 (by doc_id, then size and CRC) and the shard
    after :func:`add_shard`.  Repeated rows share a shard and get slots of
    their own.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        place(layout, F.col("doc_id")).alias("shard"),
        place(add_shard(layout), F.col("doc_id")).alias("grown_shard"))
    return (number_within(rows, "shard", ["doc_id", "size", "text_crc32"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of eight, its slot there, and its shard of nine."""
    return (shard_documents(read(spark, root, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
