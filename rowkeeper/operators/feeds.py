"""Helpers for row-change feeds.

A feed row is ``change_id, op, ts, before, after``: ``before`` is NULL for
an insert ('I'), ``after`` for a delete ('D'), both are set for an update
('U').  ``change_id`` is unique per change and gives the order of
application; a feed may deliver a change more than once, always as an
exact copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_change(feed: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """Drop redelivered copies, keeping ``columns`` (default: all).

    Copies are identical rows, so a ``distinct`` over the kept columns
    suffices: it is a hash aggregate with map-side combine, so even a change
    delivered very many times is collapsed before the shuffle, and only the
    kept columns are read.
    """
    return (feed.select(*columns) if columns else feed).distinct()


def image_key(key: str) -> Column:
    """The key a change belongs to: the after image's, else the before image's."""
    return F.coalesce(F.col(f"after.{key}"), F.col(f"before.{key}"))


def of_op(feed: DataFrame, *ops: str) -> DataFrame:
    return feed.filter(F.col("op").isin(*ops))


def images(feed: DataFrame, side: str, columns: list[str]) -> DataFrame:
    """The ``side`` ('before' or 'after') image flattened to ``columns``, with change_id."""
    return feed.select("change_id", *[F.col(f"{side}.{c}").alias(c) for c in columns])


def well_formed(feed: DataFrame) -> DataFrame:
    """Drop changes lacking the image their op needs: an insert or update
    without an after image cannot set a row, so it has no effect."""
    return feed.filter(~(F.col("op").isin("I", "U") & F.col("after").isNull()))
