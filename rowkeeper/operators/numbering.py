"""Dense, deterministic numbering of a whole table without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task.  Instead the rows are range-partitioned on the sort key (Spark samples
the key to pick balanced boundaries, also for composite keys and skewed
leading columns), sorted within each partition, tagged with their position
in the partition, and materialised with a reliable checkpoint so that the
tags cannot change if a task is re-run.  Per-partition row counts -- at most
one row per partition -- give each partition its starting offset.

With a unique sort key the numbers depend only on the data, never on how it
was split or stored.  Gaps never occur: numbering is dense from ``start``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order_by: list[str | Column], out: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` (bigint): ``start`` for the first row in ``order_by`` order, step 1."""
    shared_dir(df.sparkSession)
    ordered = (df.repartitionByRange(partitions, *order_by) if partitions
               else df.repartitionByRange(*order_by)).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_tag"), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: this window and the broadcast are bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.lit(start) + F.col("_offset") + local).cast("bigint"))
            .drop("_tag", "_part", "_offset"))


def position_in_order(df: DataFrame, order_by: list[str | Column], out: str = "position") -> DataFrame:
    """1-based position of each row in ``order_by`` order, as int."""
    return number_rows(df, order_by, out).withColumn(out, F.col(out).cast("int"))
