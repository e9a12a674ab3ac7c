"""Key sets that join well against tables with hot keys.

A join of a big table to a set of distinct keys shuffles the big table by
key, so a key holding a large share of the rows lands in one task unless AQE
splits that partition.  AQE splits only when both sides reach the join
through a shuffle of their own; a key set built by ``distinct()`` on the
join key already has the join's partitioning and hides its shuffle.
Grouping on the key *and its hash* -- the same groups -- gives the key set a
different partitioning, so the join gets its own shuffle and stays
splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.session import cut

#: Key sets of up to this many rows are broadcast.
SMALL = 500_000


def key_set(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column`` (named ``alias``), one row each."""
    name = alias or column
    return (df.select(F.col(column).alias(name)).filter(F.col(name).isNotNull())
            .select(name, F.hash(name).alias("_key_hash")).distinct().drop("_key_hash"))


def grouped_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """``df.groupBy(key).agg(*aggregates)`` planned the same way as :func:`key_set`."""
    return (df.groupBy(key, F.hash(key).alias("_key_hash")).agg(*aggregates).drop("_key_hash"))


def among(rows: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The ``rows`` of a large table whose ``column`` is among (``left_anti``: not among) the ``keys``.

    The keys of each partition are hashed and the rows stream past them, so that a task sorts and holds no rows.
    """
    return rows.join(keys.select(column).hint("shuffle_hash"), column, how)


def mark_keys(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: true where ``column`` is among ``keys``, else NULL.

    Meant for exceptions, such as repeated or missing keys, which are few in
    most tables.  The set is counted first: a small one is broadcast, so that the
    rows of ``df`` stay where they are; a larger one is joined by shuffle.
    """
    keys = cut(keys.select(column, F.lit(True).alias(flag)))
    return df.join(F.broadcast(keys) if keys.count() <= SMALL else keys, column, "left")
