"""Casting extracts to their declared types, and per-row derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions.time import ts_literal
from rowkeeper.spec import TableSpec


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every spec column cast to its declared type with ``try_cast``.

    Values are never rounded or clipped: money with 2 places keeps its value
    or, when it does not fit, becomes NULL (count those with
    :func:`overflowed`).  Integer-coded booleans (BIT) become booleans.
    """
    return df.select(*[F.col(c.name).try_cast(c.dtype).alias(c.name)
                       if c.name in df.columns else F.lit(None).cast(c.dtype).alias(c.name)
                       for c in spec.columns])


def overflowed(before: DataFrame, spec: TableSpec) -> Column:
    """Aggregate over ``before``: values that become NULL when cast to the declared types."""
    lost = F.lit(0)
    for c in spec.money:
        lost = lost + F.count_if(F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.dtype).isNull())
    return lost.cast("bigint")


def derive_active_flag(sessions: DataFrame, now: str) -> DataFrame:
    """``is_active = expires_at > now`` (NULL when the expiry is NULL), and ``stale``:
    the stored flag is set and differs from the new one."""
    fresh = F.col("expires_at") > ts_literal(now)
    return (sessions.withColumn("_stored", F.col("is_active"))
            .withColumn("is_active", fresh)
            .withColumn("stale", F.col("_stored").isNotNull()
                        & ~F.col("_stored").eqNullSafe(F.col("is_active")))
            .drop("_stored"))
