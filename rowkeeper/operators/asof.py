"""Order totals as of given moments, from the history of the lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions.money import WIDE, line_amount
from rowkeeper.operators.lines import KEY, effective_changes
from rowkeeper.operators.scan import CHUNK_WIDTH, last_before, running_sum
from rowkeeper.session import cut


def _worth(prefix: str = "") -> Column:
    """``order_id, amount`` of a line; a NULL factor adds nothing."""
    amount = F.coalesce(line_amount(f"{prefix}quantity", f"{prefix}unit_price"), F.lit(0)).cast(WIDE)
    return F.struct(F.col(f"{prefix}order_id").alias("order_id"), amount.alias("amount"))


def amount_changes(items: DataFrame, changes: DataFrame, width: int = CHUNK_WIDTH) -> DataFrame:
    """``order_id, change_id, amount``: by how much each line change alters an order's total.

    The lines of ``items`` enter with change 0.  An effective change takes off
    what the line was worth before it and adds what it is worth after it.
    """
    effective = cut(effective_changes(items, changes, width).filter("_effective"))
    after = F.when(F.col("op") != "D", _worth("after."))
    # A deleted line is worth nothing, which is not the same as having no change before.
    state = F.coalesce(after, F.struct(F.lit(None).cast("bigint").alias("order_id"), F.lit(0).cast(WIDE).alias("amount")))
    scanned = last_before(effective.select("_k", "change_id", "_init", after.alias("new"), state.alias("state")),
                          "_k", "change_id", F.col("state"), "old", width)
    first = scanned.filter("old IS NULL AND _init").select(F.col("_k").alias(KEY), "change_id")
    stored = items.select(KEY, _worth().alias("line"))
    signed = lambda df, side, sign: df.select(f"{side}.order_id", "change_id", (F.col(f"{side}.amount") * sign).cast(WIDE).alias("amount"))
    return (signed(items.select(_worth().alias("line"), F.lit(0).cast("bigint").alias("change_id")), "line", 1)
            .unionByName(signed(stored.join(first, KEY), "line", -1))
            .unionByName(signed(scanned.filter("old IS NOT NULL"), "old", -1))
            .unionByName(signed(scanned.filter("new IS NOT NULL"), "new", 1))
            .filter("order_id IS NOT NULL").groupBy("order_id", "change_id").agg(F.sum("amount").cast(WIDE).alias("amount")))


def totals_as_of(moments: DataFrame, items: DataFrame, changes: DataFrame, width: int = CHUNK_WIDTH) -> DataFrame:
    """``change_id, order_id, total`` for each moment ``change_id, order_id``.

    The total is that of the order's lines after all line ``changes`` with a
    lower change_id.  Moments and amounts are merged into one sequence for each
    order and summed in chunks, so an order with very many changes is spread
    over tasks.
    """
    # A moment comes before the line change with the same id.
    at = lambda moment: (2 * F.col("change_id") + (0 if moment else 1)).alias("at")
    events = (amount_changes(items, changes, width).select("order_id", at(False), "amount", F.lit(None).cast("bigint").alias("change_id"))
              .unionByName(moments.select("order_id", at(True), F.lit(0).cast(WIDE).alias("amount"), "change_id")))
    summed = running_sum(events, "order_id", "at", F.col("amount"), "total", width, kind=WIDE)
    return summed.filter("change_id IS NOT NULL").select("change_id", "order_id", "total")
