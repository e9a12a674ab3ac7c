"""Change sets: reduce, preview, apply once, detect content changes.

All of these are joins and grouped aggregations on the change key --
never a per-key loop -- so they scale with the feed, and a hot key's
changes are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.feeds import image_key
from rowkeeper.operators.mutations import any_differs


def latest_change(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The final state of each key a feed touches.

    ``key, change_id, op, deleted, changes`` and the after image's
    ``columns`` of the key's highest change (NULL when it is a delete).
    ``changes`` counts the key's distinct changes (feed already deduplicated).
    """
    return (changes.withColumn("_k", image_key(key))
            .groupBy("_k")
            .agg(F.max_by(F.struct("change_id", "op", "after"), "change_id").alias("_last"),
                 F.count(F.lit(1)).alias("changes"))
            .select(F.col("_k").alias(key), "_last.change_id", "_last.op",
                    (F.col("_last.op") == "D").alias("deleted"), "changes",
                    *[F.col(f"_last.after.{c}").alias(c) for c in columns if c != key]))


def pending_changes(feeds: dict[str, DataFrame], applied: DataFrame) -> DataFrame:
    """``change_id, feed`` of every change the ledger does not hold (one row per change)."""
    ids = None
    for name, feed in feeds.items():
        part = feed.select("change_id", F.lit(name).alias("feed"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct().join(applied.select("change_id"), "change_id", "left_anti")


def changed_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``change_id, key, status`` for incoming rows that are 'new' or 'changed'.

    ``incoming`` holds ``change_id`` and a struct ``row`` with the table's
    columns; each is compared with the stored row of the same key over all
    columns (NULL equals NULL).  Identical rows give nothing.
    """
    columns = [c for c in stored.columns]
    current = stored.select(F.col(key).alias("_k"), F.struct(*columns).alias("cur"))
    joined = incoming.join(current, F.col(f"row.{key}") == F.col("_k"), "left")
    status = (F.when(F.col("_k").isNull(), F.lit("new"))
              .when(any_differs("row", "cur", columns), F.lit("changed")))
    return (joined.select("change_id", F.col(f"row.{key}").alias(key), status.alias("status"))
            .filter(F.col("status").isNotNull()))


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` (``change_id`` plus the table's columns) whose key is new.

    Among rows sharing a new key the lowest change_id wins.  Re-applying to
    the result adds nothing.
    """
    columns = [c for c in rows.columns if c != "change_id"]
    fresh = rows.filter(F.col(key).isNotNull()).join(target.select(key), key, "left_anti")
    return (fresh.groupBy(key)
            .agg(F.min_by(F.struct("change_id", *[c for c in columns if c != key]), "change_id")
                 .alias("_w"))
            .select(key, "_w.*"))


def preview_changes(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Dry run: the net insert, update or delete per key that applying ``changes`` makes.

    ``key, op, change_id, before, after``: ``before`` is the current row,
    ``after`` the after image of the key's last change (NULL for a delete).
    Keys whose row would not change give nothing.
    """
    columns = current.columns
    last = (changes.withColumn("_k", image_key(key))
            .groupBy("_k")
            .agg(F.max_by(F.struct("change_id", "op", "after"), "change_id").alias("_l"))
            .select("_k", "_l.change_id",
                    F.when(F.col("_l.op") != "D", F.col("_l.after")).alias("after")))
    now = current.select(F.col(key).alias("_k"), F.struct(*columns).alias("before"))
    joined = last.join(now, "_k", "left")
    has_before, has_after = F.col("before").isNotNull(), F.col("after").isNotNull()
    op = (F.when(~has_before & has_after, "I")
          .when(has_before & ~has_after, "D")
          .when(has_before & has_after & any_differs("before", "after", columns), "U"))
    return (joined.select(F.col("_k").alias(key), op.alias("op"), "change_id", "before", "after")
            .filter(F.col("op").isNotNull()))


def content_hash(columns: list[str]) -> F.Column:
    """SHA-256 of a row's columns, NULL-aware and exact for text (via JSON with NULLs kept)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]),
                            {"ignoreNullFields": "false"}), 256)


def seen_hashes(stored: DataFrame, key: str) -> DataFrame:
    """``key, row_hash`` of stored rows: all a later change check needs to keep."""
    return stored.select(key, content_hash(stored.columns).alias("row_hash"))


def changed_rows_by_hash(incoming: DataFrame, seen: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """As :func:`changed_rows`, against ``key, row_hash`` pairs instead of stored rows.

    Only keys and 64-character hashes are joined, so wide rows (long
    descriptions) are never shuffled; new keys are 'new', others whose hash
    differs are 'changed'.
    """
    hashed = incoming.select("change_id", F.col(f"row.{key}").alias(key),
                             content_hash([f"row.{c}" for c in columns]).alias("_h"))
    known = seen.select(key, F.lit(True).alias("_known"))
    same = seen.select(key, F.col("row_hash").alias("_h"), F.lit(True).alias("_same"))
    status = F.when(F.col("_known").isNull(), "new").when(F.col("_same").isNull(), "changed")
    return (hashed.join(known.distinct(), key, "left").join(same.distinct(), [key, "_h"], "left")
            .select("change_id", key, status.alias("status")).filter(F.col("status").isNotNull()))
