"""Ordered scans per key that stay parallel when one key is hot.

A window ``partitionBy(key).orderBy(order)`` puts every row of a key in
one task: a key holding a third of the rows would run a third of the job
in a single task.  These helpers split each key's rows into chunks of a
bounded width of the (unique) order column, scan each chunk in its own
task, and carry the effect of earlier chunks in through a small per-chunk
summary (a two-level prefix scan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

#: Default chunk width, in units of the order column.  A chunk of a key
#: holds at most this many rows when the order column is unique.
CHUNK_WIDTH = 1 << 20


def _chunk(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("bigint")


def running_sum(df: DataFrame, key: str, order: str, value: Column, out: str,
                width: int = CHUNK_WIDTH, base: DataFrame | None = None, kind: str | DataType = "bigint") -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same ``key`` up to
    and including this row in ``order`` (unique within a key), as type ``kind``.

    With ``base`` (``key, _base``, one row per key) the sum starts from
    ``_base`` and rows whose key has no base row are dropped.  The base is
    joined to the per-chunk summary, never to the rows, so the rows are only
    ever partitioned by (key, chunk).
    """
    v = value.cast(kind)
    tagged = df.withColumn("_chunk", _chunk(order, width)).withColumn("_v", v)
    per_chunk = (tagged.groupBy(key, "_chunk").agg(F.sum("_v").alias("_chunk_sum")))
    start = F.lit(0).cast(kind)
    if base is not None:
        per_chunk = per_chunk.join(base, key)
        start = F.col("_base")
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(key, "_chunk",
                               (start + F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0)))
                               .alias("_offset"))
    upto = (Window.partitionBy(key, "_chunk").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.join(offsets, [key, "_chunk"])
            .withColumn(out, (F.col("_offset") + F.sum("_v").over(upto)).cast(kind))
            .drop("_chunk", "_v", "_offset"))


def last_before(df: DataFrame, key: str, order: str, value: Column, out: str,
                width: int = CHUNK_WIDTH) -> DataFrame:
    """Add ``out`` = the last non-NULL ``value`` among earlier rows of the same
    ``key`` in ``order`` (strictly before this row), or NULL if there is none."""
    tagged = (df.withColumn("_chunk", _chunk(order, width))
              .withColumn("_val", value))
    # One row per (key, chunk) present, with the chunk's last non-NULL value
    # (NULL when it has none), so every chunk gets a carried value.
    per_chunk = (tagged.groupBy(key, "_chunk")
                 .agg(F.max_by("_val", F.when(F.col("_val").isNotNull(), F.col(order)))
                      .alias("_chunk_last")))
    before_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(key, "_chunk",
                               F.last("_chunk_last", ignorenulls=True).over(before_chunks).alias("_carried"))
    earlier = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(carried, [key, "_chunk"], "left")
            .withColumn(out, F.coalesce(F.last("_val", ignorenulls=True).over(earlier),
                                        F.col("_carried")))
            .drop("_chunk", "_val", "_carried"))
