"""Jobs that update, stamp and delete rows of the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import mutations as M
from rowkeeper.operators import people
from rowkeeper.operators.feeds import of_op, one_per_change
from rowkeeper.plans.common import DEFAULT_NOW, Tables, written
from rowkeeper.session import cut, run_dir

ORDER_DATA = ["customer_id", "order_date", "total_amount", "status", "created_at"]
CUSTOMER_DATA = ["first_name", "last_name", "email", "phone", "created_at"]


def keyed_order_update(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Apply the last key-preserving update of each order; stamp matched orders."""
    t = Tables(spark, root)
    updates = M.final_updates(one_per_change(t.order_changes), "order_id")
    return M.keyed_update(t.order_headers, updates, "order_id", ORDER_DATA, now)


def _customer_updates(t: Tables) -> DataFrame:
    updates = M.final_updates(one_per_change(t.customer_changes), "customer_id")
    return updates.join(t.customers.select("customer_id"), "customer_id", "left_semi")


def touch_updated_at(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Updated customers, each stamped with now whatever the update carried."""
    return M.touch_updated_at(_customer_updates(Tables(spark, root)), "customer_id",
                              CUSTOMER_DATA, now)


def touch_on_change(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Stamp only customer updates that change a value; an explicit stamp wins."""
    return M.touch_on_change(_customer_updates(Tables(spark, root)), "customer_id",
                             CUSTOMER_DATA, now)


def _table_counts(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """``table, rows_before, rows_removed, rows_after`` from (name, before, after) tables."""
    frames = []
    for name, before, after in pairs:
        b = before.agg(F.count(F.lit(1)).alias("rows_before")).withColumn("table", F.lit(name))
        a = after.agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table", F.lit(name))
        frames.append(b.join(a, "table").select(
            "table", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            "rows_after"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cascade_delete_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the orders the feed deletes and their lines; write both tables."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "cascade_delete_orders")
    deleted = of_op(t.order_changes, "D").select(F.col("before.order_id").alias("order_id"))
    orders, items = M.cascade_delete_orders(t.order_headers, t.order_items, deleted)
    orders.write.parquet(f"{out}/order_headers")
    items.write.parquet(f"{out}/order_items")
    return _table_counts([("order_headers", t.order_headers, written(spark, f"{out}/order_headers")),
                          ("order_items", t.order_items, written(spark, f"{out}/order_items"))])


def _deleted_customers(t: Tables) -> DataFrame:
    return of_op(t.customer_changes, "D").select(F.col("before.customer_id").alias("customer_id"))


def cascade_delete_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the customers the feed deletes, their orders and lines; write all three."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "cascade_delete_customers")
    tables = M.cascade_delete_customers(t.customers, t.order_headers, t.order_items,
                                        _deleted_customers(t))
    names = ["customers", "order_headers", "order_items"]
    for name, df in zip(names, tables):
        df.write.parquet(f"{out}/{name}")
    return _table_counts([(n, getattr(t, n), written(spark, f"{out}/{n}")) for n in names])


def cascade_delete_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each customer the feed deletes: orders and lines the cascade would remove."""
    t = Tables(spark, root)
    return M.cascade_impact(t.customers, t.order_headers, t.order_items, _deleted_customers(t))


def restrict_delete_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reject deleting referenced products; delete the rest and write the products table."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "restrict_delete_products")
    requested = of_op(t.product_changes, "D").select(F.col("before.product_id").alias("product_id"))
    decisions, _ = M.restrict_delete_products(t.products, t.order_items, requested)
    decisions = cut(decisions)
    decisions.filter(~F.col("accepted")).write.parquet(f"{out}/rejected_deletes")
    (t.products.join(decisions.filter("accepted").select("product_id"), "product_id", "left_anti")
     .write.parquet(f"{out}/products"))
    return decisions.select("product_id", "blocked_lines", "accepted")


def restrict_key_update(spark: SparkSession, root: str) -> DataFrame:
    """Reject changes of a parent key that child rows still reference."""
    t = Tables(spark, root)
    frames = []
    for feed, key, child, fk in (("customer_changes", "customer_id", t.order_headers, "customer_id"),
                                 ("order_changes", "order_id", t.order_items, "order_id")):
        changes = of_op(getattr(t, feed), "U").filter(M.key_changed(key))
        keyed = one_per_change(changes, [F.lit(feed).alias("feed"), "change_id",
                                         F.col(f"before.{key}").alias("old_key"),
                                         F.col(f"after.{key}").alias("new_key")])
        frames.append(M.referencing_counts(keyed, "old_key", child, fk, "referencing_rows"))
    return (frames[0].unionByName(frames[1])
            .select("feed", "change_id", "old_key", "new_key", "referencing_rows",
                    (F.col("referencing_rows") == 0).alias("accepted")))



def merge_duplicate_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge customers whose emails are equal but for case and accents, and hand their orders over.

    Writes the merged customers and the orders; returns each merged customer
    with the one who stays and the number of orders moved.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "merge_duplicate_customers")
    merged = cut(people.survivors(t.customers))
    people.merged_customers(t.customers, merged).write.parquet(f"{out}/customers")
    people.handed_over(t.order_headers, merged).write.parquet(f"{out}/order_headers")
    moved = t.order_headers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    return merged.join(moved, "customer_id", "left").select("customer_id", "survivor_id", F.coalesce("orders_moved", F.lit(0)).alias("orders_moved"))


KEYED_ORDER_UPDATE_SQL = """
WITH u AS (SELECT after.order_id AS k, arg_max(after, change_id) AS a
           FROM (SELECT DISTINCT * FROM order_changes)
           WHERE op = 'U' AND before.order_id = after.order_id GROUP BY after.order_id)
SELECT o.order_id,
       CASE WHEN u.k IS NULL THEN o.customer_id ELSE u.a.customer_id END AS customer_id,
       CASE WHEN u.k IS NULL THEN o.order_date ELSE u.a.order_date END AS order_date,
       CASE WHEN u.k IS NULL THEN o.total_amount ELSE u.a.total_amount END AS total_amount,
       CASE WHEN u.k IS NULL THEN o.status ELSE u.a.status END AS status,
       CASE WHEN u.k IS NULL THEN o.created_at ELSE u.a.created_at END AS created_at,
       CASE WHEN u.k IS NULL THEN o.updated_at ELSE TIMESTAMP '2025-03-01 00:00:00' END AS updated_at
FROM order_headers o LEFT JOIN u ON u.k = o.order_id
"""

_CUSTOMER_UPDATES = """
WITH u AS (SELECT after.customer_id AS customer_id, arg_max(after, change_id) AS a,
                  arg_max(before, change_id) AS b
           FROM (SELECT DISTINCT * FROM customer_changes)
           WHERE op = 'U' AND before.customer_id = after.customer_id GROUP BY after.customer_id
           HAVING after.customer_id IN (SELECT customer_id FROM customers))
"""

TOUCH_UPDATED_AT_SQL = _CUSTOMER_UPDATES + """
SELECT customer_id, a.first_name, a.last_name, a.email, a.phone, a.created_at,
       TIMESTAMP '2025-03-01 00:00:00' AS updated_at FROM u
"""

TOUCH_ON_CHANGE_SQL = _CUSTOMER_UPDATES + """,
c AS (SELECT customer_id, a, b,
             (a.first_name IS DISTINCT FROM b.first_name OR a.last_name IS DISTINCT FROM b.last_name
              OR a.email IS DISTINCT FROM b.email OR a.phone IS DISTINCT FROM b.phone
              OR a.created_at IS DISTINCT FROM b.created_at) AS changed FROM u)
SELECT customer_id, changed,
       CASE WHEN a.updated_at IS DISTINCT FROM b.updated_at THEN a.updated_at
            WHEN changed THEN TIMESTAMP '2025-03-01 00:00:00' ELSE b.updated_at END AS updated_at
FROM c
"""

CASCADE_DELETE_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT before.order_id AS order_id FROM order_changes
           WHERE op = 'D' AND before.order_id IS NOT NULL)
SELECT 'order_headers' AS "table", COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)) AS rows_removed,
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM d)) AS rows_after
FROM order_headers
UNION ALL
SELECT 'order_items', COUNT(*),
       COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)),
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM d))
FROM order_items
"""

CASCADE_DELETE_CUSTOMERS_SQL = """
WITH d AS (SELECT DISTINCT before.customer_id AS customer_id FROM customer_changes
           WHERE op = 'D' AND before.customer_id IS NOT NULL),
o AS (SELECT DISTINCT order_id FROM order_headers
      WHERE customer_id IN (SELECT customer_id FROM d) AND order_id IS NOT NULL)
SELECT 'customers' AS "table", COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM d)) AS rows_removed,
       COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM d))
         AS rows_after
FROM customers
UNION ALL
SELECT 'order_headers', COUNT(*),
       COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM d)),
       COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM d))
FROM order_headers
UNION ALL
SELECT 'order_items', COUNT(*),
       COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM o)),
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM o))
FROM order_items
"""

CASCADE_DELETE_IMPACT_SQL = """
WITH d AS (SELECT DISTINCT before.customer_id AS customer_id FROM customer_changes
           WHERE op = 'D' AND before.customer_id IS NOT NULL)
SELECT d.customer_id,
       EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = d.customer_id) AS present,
       (SELECT COUNT(*) FROM order_headers o WHERE o.customer_id = d.customer_id) AS orders_removed,
       (SELECT COUNT(*) FROM order_items i WHERE i.order_id IN
           (SELECT order_id FROM order_headers o WHERE o.customer_id = d.customer_id)) AS lines_removed
FROM d
"""

RESTRICT_DELETE_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT before.product_id AS product_id FROM product_changes
           WHERE op = 'D' AND before.product_id IS NOT NULL)
SELECT r.product_id, COUNT(i.product_id) AS blocked_lines, COUNT(i.product_id) = 0 AS accepted
FROM r LEFT JOIN order_items i ON i.product_id = r.product_id GROUP BY r.product_id
"""

RESTRICT_KEY_UPDATE_SQL = """
WITH c AS (SELECT DISTINCT 'customer_changes' AS feed, change_id, before.customer_id AS old_key,
                  after.customer_id AS new_key
           FROM customer_changes WHERE op = 'U' AND before.customer_id <> after.customer_id),
o AS (SELECT DISTINCT 'order_changes' AS feed, change_id, before.order_id AS old_key,
             after.order_id AS new_key
      FROM order_changes WHERE op = 'U' AND before.order_id <> after.order_id)
SELECT feed, change_id, old_key, new_key, n AS referencing_rows, n = 0 AS accepted FROM (
  SELECT c.*, (SELECT COUNT(*) FROM order_headers h WHERE h.customer_id = c.old_key) AS n FROM c
  UNION ALL
  SELECT o.*, (SELECT COUNT(*) FROM order_items i WHERE i.order_id = o.old_key) FROM o)
"""
