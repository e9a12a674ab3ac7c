"""Jobs on order totals: the order-total function, reconciliation, refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.functions.money import exact_sum, line_amount
from rowkeeper.functions.sql_functions import register_order_total
from rowkeeper.operators import totals as T
from rowkeeper.operators.asof import totals_as_of
from rowkeeper.operators.feeds import image_key, one_per_change, well_formed
from rowkeeper.plans.common import DEFAULT_NOW, Tables, written
from rowkeeper.plans.constraints import consistent_order_tables
from rowkeeper.session import run_dir


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """The order-total function over every stored order and every order a line change names."""
    t = Tables(spark, root)
    changes = t.item_changes
    ids = (t.order_headers.select("order_id")
           .unionByName(changes.select(F.col("before.order_id").alias("order_id")))
           .unionByName(changes.select(F.col("after.order_id").alias("order_id"))))
    return T.order_totals(ids, t.order_items)


def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored total, computed total and difference for every order."""
    t = Tables(spark, root)
    return T.reconcile_totals(t.order_headers, t.order_items)


def drift_summary_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Per status: orders, drifted orders and the summed difference."""
    t = Tables(spark, root)
    orders = t.order_headers
    return T.drift_by_status(orders, t.order_items)


def orders_needing_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Orders that drifted from their lines or that a not-yet-applied line change names."""
    t = Tables(spark, root)
    pending = t.item_changes.join(t.applied_changes.select("change_id"), "change_id", "left_anti")
    return T.needing_refresh(T.reconcile_totals(t.order_headers, t.order_items), pending)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, lines, summed computed totals and drifted orders."""
    t = Tables(spark, root)
    return T.customer_summary(t.order_headers, t.order_items)


def refresh_order_totals(spark: SparkSession, root: str, now: str = DEFAULT_NOW,
                         out: str | None = None) -> DataFrame:
    """Refresh every stored total from its lines; write the orders and the overflow report."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "refresh_order_totals")
    T.refresh_totals(t.order_headers, t.order_items, now).write.parquet(f"{out}/orders")
    T.unfit_totals(t.order_headers, t.order_items).write.parquet(f"{out}/rejected_orders")
    return written(spark, f"{out}/orders")


def sql_order_total(spark: SparkSession, root: str) -> DataFrame:
    """The order-total function registered for SQL, applied to every stored order."""
    t = Tables(spark, root)
    fn = register_order_total(spark, t.order_items)
    t.order_headers.createOrReplaceTempView("order_headers_totals")
    return spark.sql(f"SELECT order_id, {fn}(order_id) AS total FROM order_headers_totals")


def order_totals_as_of(spark: SparkSession, root: str) -> DataFrame:
    """What each order's lines were worth at the moment of each change to the order."""
    t = Tables(spark, root)
    moments = (one_per_change(t.order_changes, ["change_id", image_key("order_id").alias("order_id")])
               .filter("order_id IS NOT NULL"))
    return totals_as_of(moments, t.order_items, well_formed(one_per_change(t.item_changes)))


def sales_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders, customers, units and revenue per month and product, with all subtotals, from cleaned tables.

    ``month`` or ``product_id`` is NULL where a row covers all of them.  The
    cleaned tables are written to ``out``.
    """
    out = out or run_dir(spark, "sales_report")
    consistent_order_tables(spark, root, out)
    orders, items = (written(spark, f"{out}/kept/{name}") for name in ("order_headers", "order_items"))
    # One row for each product of an order, and one for each order, so that orders are counted without being told apart again.
    (items.groupBy("order_id", "product_id")
     .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"), exact_sum(line_amount()).alias("revenue"))
     .join(orders.select("order_id", "customer_id", F.trunc("order_date", "month").alias("month")), "order_id")
     .write.parquet(f"{out}/sold"))
    by_product = written(spark, f"{out}/sold")
    by_order = by_product.groupBy("order_id", "customer_id", "month").agg(F.sum("units").alias("units"), exact_sum(F.col("revenue")).alias("revenue"))

    def summed(sold: DataFrame, *by: str) -> DataFrame:
        sums = sold.groupBy(*by).agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
                                     F.sum("units").alias("units"), exact_sum(F.col("revenue")).alias("revenue"))
        keys = [F.col(c) if c in by else F.lit(None).cast(by_product.schema[c].dataType).alias(c) for c in ("month", "product_id")]
        return sums.select(*keys, "orders", "customers", "units", "revenue")

    return (summed(by_product, "month", "product_id").unionByName(summed(by_product, "product_id"))
            .unionByName(summed(by_order, "month")).unionByName(summed(by_order).filter("orders > 0")))


# Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

ORDER_TOTALS_SQL = """
WITH ids AS (
  SELECT order_id FROM order_headers
  UNION SELECT before.order_id FROM item_changes WHERE before.order_id IS NOT NULL
  UNION SELECT after.order_id FROM item_changes WHERE after.order_id IS NOT NULL),
s AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM order_items GROUP BY order_id)
SELECT ids.order_id, TRY_CAST(COALESCE(s.total, 0) AS DECIMAL(12,2)) AS total
FROM ids LEFT JOIN s USING (order_id)
"""

RECONCILE_ORDER_TOTALS_SQL = """
WITH s AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM order_items GROUP BY order_id)
SELECT o.order_id, o.total_amount AS stored_total,
       CAST(COALESCE(s.total, 0) AS DECIMAL(38,2)) AS computed_total,
       CAST(o.total_amount - COALESCE(s.total, 0) AS DECIMAL(38,2)) AS difference,
       o.total_amount = COALESCE(s.total, 0) AS matches
FROM order_headers o LEFT JOIN s USING (order_id)
"""

DRIFT_SUMMARY_BY_STATUS_SQL = """
WITH s AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM order_items GROUP BY order_id),
d AS (SELECT o.status, o.total_amount - COALESCE(s.total, 0) AS difference
      FROM order_headers o LEFT JOIN s USING (order_id))
SELECT status, COUNT(*) AS orders, COUNT(*) FILTER (WHERE difference <> 0) AS drifted,
       CAST(SUM(difference) AS DECIMAL(38,2)) AS total_difference
FROM d GROUP BY status
"""

REFRESH_ORDER_TOTALS_SQL = """
WITH s AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM order_items GROUP BY order_id),
j AS (SELECT o.*, COALESCE(s.total, 0) AS computed,
             TRY_CAST(COALESCE(s.total, 0) AS DECIMAL(12,2)) AS fitted
      FROM order_headers o LEFT JOIN s USING (order_id))
SELECT order_id, customer_id, order_date,
       CASE WHEN computed <> total_amount AND fitted IS NOT NULL THEN fitted
            ELSE TRY_CAST(total_amount AS DECIMAL(12,2)) END AS total_amount,
       status, created_at,
       CASE WHEN computed <> total_amount AND fitted IS NOT NULL
            THEN TIMESTAMP '2025-03-01 00:00:00' ELSE updated_at END AS updated_at
FROM j
"""

SQL_ORDER_TOTAL_SQL = """
WITH s AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM order_items GROUP BY order_id)
SELECT o.order_id, TRY_CAST(COALESCE(s.total, 0) AS DECIMAL(12,2)) AS total
FROM order_headers o LEFT JOIN s USING (order_id)
"""

ORDERS_NEEDING_REFRESH_SQL = """
WITH s AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM order_items GROUP BY order_id),
r AS (SELECT o.order_id, o.total_amount - COALESCE(s.total, 0) <> 0 AS drifted
      FROM order_headers o LEFT JOIN s USING (order_id)),
p AS (SELECT DISTINCT * FROM item_changes WHERE change_id NOT IN (SELECT change_id FROM applied_changes)),
n AS (SELECT order_id, COUNT(DISTINCT change_id) AS c FROM (
        SELECT change_id, before.order_id AS order_id FROM p
        UNION ALL SELECT change_id, after.order_id FROM p)
      WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT r.order_id, r.drifted, COALESCE(n.c, 0) AS pending_changes
FROM r LEFT JOIN n USING (order_id) WHERE r.drifted OR n.c > 0
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH s AS (SELECT order_id, COUNT(*) AS n, SUM(quantity * unit_price) AS total
           FROM order_items GROUP BY order_id)
SELECT o.customer_id, COUNT(*) AS orders, CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS lines,
       CAST(SUM(COALESCE(s.total, 0)) AS DECIMAL(38,2)) AS computed_total,
       COUNT(*) FILTER (WHERE o.total_amount <> COALESCE(s.total, 0)) AS drifted_orders
FROM order_headers o LEFT JOIN s USING (order_id) GROUP BY o.customer_id
"""
