"""Jobs over the row-change feeds: reduce, compare, preview, insert once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import changes as CH
from rowkeeper.operators.constraints import union_all
from rowkeeper.operators.feeds import of_op, one_per_change
from rowkeeper.operators.history import misfit_changes, row_versions
from rowkeeper.operators.mutations import referencing_counts
from rowkeeper.plans.common import Tables
from rowkeeper.session import cut, run_dir
from rowkeeper.spec import CUSTOMERS, FEEDS, ORDER_ITEMS

ALL_FEEDS = ("item_changes", "order_changes", "customer_changes", "product_changes", "stock_deltas")


def latest_change(spark: SparkSession, root: str) -> DataFrame:
    """The final state of each order line the line feed touches."""
    t = Tables(spark, root)
    return CH.latest_change(one_per_change(t.item_changes), "order_item_id", ORDER_ITEMS.column_names)


def pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of all feeds that the applied-change ledger does not hold yet."""
    t = Tables(spark, root)
    return CH.pending_changes({f: getattr(t, f) for f in ALL_FEEDS}, t.applied_changes)


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Incoming product rows that are new or differ from the stored row."""
    t = Tables(spark, root)
    incoming = one_per_change(of_op(t.product_changes, "I", "U")).select(
        "change_id", F.col("after").alias("row"))
    return CH.changed_rows(incoming, t.products, "product_id")


def _keyed_customer_inserts(t: Tables, column: str = "*") -> DataFrame:
    keyed = of_op(t.customer_changes, "I").filter(F.col("after.customer_id").isNotNull())
    return one_per_change(keyed, ["change_id", f"after.{column}"])


def insert_if_absent(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add only customers whose key is new; write the customers table with them."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "insert_if_absent")
    added = cut(CH.insert_if_absent(t.customers, _keyed_customer_inserts(t), "customer_id"))
    (t.customers.unionByName(added.select(*CUSTOMERS.column_names))
     .write.parquet(f"{out}/customers"))
    return added.select("customer_id", "change_id", "email")


def preview_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the product feed: the net change per product, writing nothing."""
    t = Tables(spark, root)
    return CH.preview_changes(t.products, one_per_change(t.product_changes), "product_id")


def count_precondition(spark: SparkSession, root: str, expected: int = 0) -> DataFrame:
    """Gate each keyed customer insert on the count of stored rows with its key."""
    t = Tables(spark, root)
    inserts = _keyed_customer_inserts(t, "customer_id")
    counted = referencing_counts(inserts, "customer_id", t.customers, "customer_id", "matching")
    return counted.select("change_id", "customer_id", "matching",
                          (F.col("matching") == expected).alias("run"),
                          F.lit(True).alias("marked_ran"))


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every order, with the time span in which it was valid."""
    t = Tables(spark, root)
    versions = row_versions(t.order_headers, one_per_change(t.order_changes), "order_id")
    return versions.select("order_id", "version", "image.customer_id", "image.status", "image.total_amount",
                           "valid_from", "valid_to")


def change_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the four feeds that do not fit the row they claim to change."""
    t = Tables(spark, root)
    return union_all([
        misfit_changes(getattr(t, spec.stored_as), one_per_change(getattr(t, feed)), spec.key)
        .select(F.lit(feed).alias("feed"), "change_id", "problem") for feed, spec in FEEDS.items()])


LATEST_CHANGE_SQL = """
WITH c AS (SELECT *, COALESCE(after.order_item_id, before.order_item_id) AS k
           FROM (SELECT DISTINCT * FROM item_changes)),
l AS (SELECT k, arg_max(struct_pack(change_id, op, after), change_id) AS s, COUNT(*) AS changes
      FROM c GROUP BY k)
SELECT k AS order_item_id, s.change_id, s.op, s.op = 'D' AS deleted, changes,
       s.after.order_id, s.after.product_id, s.after.quantity, s.after.unit_price, s.after.created_at
FROM l
"""

PENDING_CHANGES_SQL = """
SELECT DISTINCT change_id, feed FROM (
  SELECT change_id, 'item_changes' AS feed FROM item_changes
  UNION ALL SELECT change_id, 'order_changes' FROM order_changes
  UNION ALL SELECT change_id, 'customer_changes' FROM customer_changes
  UNION ALL SELECT change_id, 'product_changes' FROM product_changes
  UNION ALL SELECT change_id, 'stock_deltas' FROM stock_deltas)
WHERE change_id NOT IN (SELECT change_id FROM applied_changes)
"""

CHANGED_ROWS_SQL = """
WITH i AS (SELECT DISTINCT change_id, after AS r FROM product_changes WHERE op IN ('I', 'U'))
SELECT i.change_id, i.r.product_id AS product_id,
       CASE WHEN p.product_id IS NULL THEN 'new' ELSE 'changed' END AS status
FROM i LEFT JOIN products p ON p.product_id = i.r.product_id
WHERE p.product_id IS NULL
   OR p.product_name IS DISTINCT FROM i.r.product_name OR p.description IS DISTINCT FROM i.r.description
   OR p.price IS DISTINCT FROM i.r.price OR p.stock_quantity IS DISTINCT FROM i.r.stock_quantity
   OR p.is_active IS DISTINCT FROM i.r.is_active OR p.created_at IS DISTINCT FROM i.r.created_at
   OR p.updated_at IS DISTINCT FROM i.r.updated_at
"""

INSERT_IF_ABSENT_SQL = """
WITH i AS (SELECT DISTINCT change_id, after.customer_id AS customer_id, after.email AS email
           FROM customer_changes WHERE op = 'I' AND after.customer_id IS NOT NULL)
SELECT customer_id, MIN(change_id) AS change_id, arg_min(email, change_id) AS email
FROM i WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

PREVIEW_PRODUCT_CHANGES_SQL = """
WITH c AS (SELECT *, COALESCE(after.product_id, before.product_id) AS k
           FROM (SELECT DISTINCT * FROM product_changes)),
l AS (SELECT k, arg_max(struct_pack(change_id, op, after), change_id) AS s FROM c GROUP BY k),
j AS (SELECT l.k, l.s.change_id AS change_id,
             CASE WHEN l.s.op <> 'D' THEN l.s.after END AS a,
             CASE WHEN p.product_id IS NOT NULL THEN struct_pack(p.product_id, p.product_name,
                  p.description, p.price, p.stock_quantity, p.is_active, p.created_at, p.updated_at)
             END AS b
      FROM l LEFT JOIN products p ON p.product_id = l.k)
SELECT k AS product_id,
       CASE WHEN b IS NULL THEN 'I' WHEN a IS NULL THEN 'D' ELSE 'U' END AS op,
       change_id, b AS "before", a AS "after"
FROM j
WHERE (b IS NULL) <> (a IS NULL)
   OR (b IS NOT NULL AND a IS NOT NULL AND (
       a.product_name IS DISTINCT FROM b.product_name OR a.description IS DISTINCT FROM b.description
       OR a.price IS DISTINCT FROM b.price OR a.stock_quantity IS DISTINCT FROM b.stock_quantity
       OR a.is_active IS DISTINCT FROM b.is_active OR a.created_at IS DISTINCT FROM b.created_at
       OR a.updated_at IS DISTINCT FROM b.updated_at))
"""

COUNT_PRECONDITION_SQL = """
WITH i AS (SELECT DISTINCT change_id, after.customer_id AS customer_id
           FROM customer_changes WHERE op = 'I' AND after.customer_id IS NOT NULL)
SELECT i.change_id, i.customer_id, COUNT(c.customer_id) AS matching,
       COUNT(c.customer_id) = 0 AS run, TRUE AS marked_ran
FROM i LEFT JOIN customers c ON c.customer_id = i.customer_id
GROUP BY i.change_id, i.customer_id
"""
