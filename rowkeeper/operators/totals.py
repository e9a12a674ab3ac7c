"""Order totals: compute, reconcile, refresh.

The database's order-total function is ``COALESCE(SUM(quantity *
unit_price), 0.00)`` over an order's lines, as decimal(12,2).  Evaluated
for many orders at once it is one aggregation of the lines by ``order_id``
(partial sums are combined map-side, so an order with millions of lines
costs no more shuffle than one with a single line) joined to the set of
orders asked for.  Nothing is cached across snapshots: a total is always
computed from the lines it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions.money import WIDE, exact_sum, line_amount, narrow
from rowkeeper.functions.time import ts_literal
from rowkeeper.operators.keys import among, key_set
from rowkeeper.session import cut


def zero():
    return F.lit(0).cast(WIDE)


def line_totals(items: DataFrame) -> DataFrame:
    """``order_id, computed_total`` (decimal(38,2)) for each order_id that has lines.

    Every line counts, repeats included; a line with a NULL factor adds
    nothing, and an order whose lines all have NULL factors gets 0.00.
    """
    return (items.groupBy("order_id")
            .agg(F.coalesce(exact_sum(line_amount()), zero()).alias("computed_total")))


def order_totals(order_ids: DataFrame, items: DataFrame, few: bool = False) -> DataFrame:
    """The order-total function for every ``order_id`` in ``order_ids``.

    ``order_id, total`` with total as decimal(12,2): 0.00 for an order with
    no lines (known or not), NULL when the exact sum does not fit.

    With ``few=True`` (a small set of touched orders) the lines are first
    semi-joined to the wanted ids, so that only their lines reach the
    aggregation.  Otherwise the lines are
    aggregated first, so that map-side partial sums shrink the shuffle.
    """
    ids = key_set(order_ids, "order_id")
    wanted = among(items, ids, "order_id") if few else items
    return (ids.join(line_totals(wanted), "order_id", "left")
            .select("order_id",
                    narrow(F.coalesce("computed_total", zero()), 12).alias("total")))


def reconcile_totals(orders: DataFrame, items: DataFrame, *carried: str) -> DataFrame:
    """Stored total, computed total and their exact difference for each order.

    ``order_id, stored_total, computed_total, difference, matches``.  Lines
    of unknown orders are ignored; nothing is rounded.  Columns of the orders
    named in ``carried`` follow.
    """
    computed = F.coalesce(F.col("computed_total"), zero())
    return (orders.select("order_id", F.col("total_amount").alias("stored_total"), *carried)
            .join(line_totals(items), "order_id", "left")
            .select("order_id", "stored_total",
                    computed.alias("computed_total"),
                    (F.col("stored_total") - computed).cast(WIDE).alias("difference"),
                    ((F.col("stored_total") - computed).cast(WIDE) == 0).alias("matches"), *carried))


def drift_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per stored status: orders, drifted orders and the exact sum of differences."""
    return (reconcile_totals(orders, items, "status")
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("difference") != 0).alias("drifted"),
                 F.sum("difference").cast(WIDE).alias("total_difference")))


def refresh_totals(orders: DataFrame, items: DataFrame, now: str) -> DataFrame:
    """Recompute every order's total and stamp the orders whose total changed.

    Returns the orders with ``total_amount`` as decimal(12,2).  An order whose
    computed total does not fit keeps its row (:func:`unfit_totals` lists
    them).  A stored total that does not fit is NULL unless it is replaced.
    """
    computed = F.coalesce(F.col("computed_total"), zero())
    fitted = narrow(computed, 12)
    replace = (computed != F.col("total_amount")) & fitted.isNotNull()
    cols = [c for c in orders.columns]
    out = [
        F.when(replace, fitted).otherwise(narrow("total_amount", 12)).alias("total_amount")
        if c == "total_amount" else
        F.when(replace, ts_literal(now)).otherwise(F.col("updated_at")).alias("updated_at")
        if c == "updated_at" else F.col(c)
        for c in cols
    ]
    return (orders.join(line_totals(items), "order_id", "left")
            .select(*out))


def unfit_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``order_id`` of the orders whose computed total does not fit decimal(12,2)."""
    unfit = line_totals(items).filter(narrow("computed_total", 12).isNull())
    return orders.select("order_id").join(unfit, "order_id", "left_semi")


def recompute_touched(lines: DataFrame, touched: DataFrame, orders: DataFrame,
                      now: str) -> DataFrame:
    """Full recomputation of the touched orders that exist, stamped with ``now``.

    ``touched`` holds candidate ``order_id`` values (NULLs and repeats
    allowed).  Only lines of touched orders are aggregated.  Output:
    ``order_id, total_amount`` (decimal(12,2), NULL if it does not fit),
    ``updated_at``.
    """
    ids = cut(among(orders.select("order_id"), key_set(touched, "order_id"), "order_id"))
    return (order_totals(ids, lines, few=True)
            .select("order_id", F.col("total").alias("total_amount"),
                    ts_literal(now).alias("updated_at")))



def needing_refresh(reconciled: DataFrame, pending_line_changes: DataFrame) -> DataFrame:
    """``order_id, drifted, pending_changes`` for orders that drifted or that a
    pending line change names (in its before or after image); repeated
    deliveries of a change count once."""
    named = (pending_line_changes.select("change_id", F.col("before.order_id").alias("order_id"))
             .unionByName(pending_line_changes.select("change_id", F.col("after.order_id").alias("order_id")))
             .filter(F.col("order_id").isNotNull()).distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("pending_changes")))
    return (reconciled.select("order_id", (F.col("difference") != 0).alias("drifted"))
            .join(named, "order_id", "left")
            .select("order_id", "drifted",
                    F.coalesce("pending_changes", F.lit(0)).cast("bigint").alias("pending_changes"))
            .filter(F.col("drifted") | (F.col("pending_changes") > 0)))


def customer_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders, lines, the exact sum of computed order totals and
    how many orders drifted from their lines.

    Lines are aggregated per order first (one row per order reaches the
    customer aggregation), so a customer holding a large share of all orders
    still costs one partial row per task in each shuffle.
    """
    per_order = (items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"),
                      F.coalesce(exact_sum(line_amount()), zero()).alias("_computed")))
    return (orders.select("order_id", "customer_id", "total_amount")
            .join(per_order, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
                 F.sum(F.coalesce("_computed", zero())).cast(WIDE).alias("computed_total"),
                 F.count_if(F.col("total_amount") != F.coalesce("_computed", zero())).alias("drifted_orders")))
