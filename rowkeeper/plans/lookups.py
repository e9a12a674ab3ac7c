"""Lookup jobs: the access paths the indexes serve, fed by the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import lookups as L
from rowkeeper.operators.constraints import union_all
from rowkeeper.operators.feeds import of_op, one_per_change
from rowkeeper.operators.similar import most_similar, within_two_edits
from rowkeeper.plans.common import Tables


def customers_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers holding the email of each incoming customer insert."""
    t = Tables(spark, root)
    keys = one_per_change(of_op(t.customer_changes, "I"), ["change_id", F.col("after.email").alias("email")])
    return L.customers_by_email(t.customers, keys)


def customers_by_last_name(spark: SparkSession, root: str) -> DataFrame:
    """Stored customers sharing a last name with an incoming insert."""
    t = Tables(spark, root)
    names = of_op(t.customer_changes, "I").select(F.col("after.last_name").alias("last_name"))
    return L.customers_by_last_name(t.customers, names)


def orders_by_customer_status(spark: SparkSession, root: str, status: str = "pending") -> DataFrame:
    """The pending orders of every customer the feed deletes."""
    t = Tables(spark, root)
    deleted = of_op(t.customer_changes, "D").select(F.col("before.customer_id").alias("customer_id"))
    return L.orders_by_customer_status(t.order_headers, deleted, status)


def orders_by_date(spark: SparkSession, root: str, start: str = "2024-12-01 00:00:00",
                   end: str = "2025-01-01 00:00:00", k: int = 1000) -> DataFrame:
    """The newest k orders in a half-open date range."""
    return L.orders_by_date(Tables(spark, root).order_headers, start, end, k)


def items_by_order_product(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each (order, product) pair named by an incoming line insert."""
    t = Tables(spark, root)
    pairs = of_op(t.item_changes, "I").select(F.col("after.order_id").alias("order_id"),
                                               F.col("after.product_id").alias("product_id"))
    return L.items_by_order_product(t.order_items, pairs)


def active_products(spark: SparkSession, root: str) -> DataFrame:
    """The active catalogue in product-name order, with positions."""
    return L.active_products(Tables(spark, root).products)


def products_by_name_prefix(spark: SparkSession, root: str, prefix: str = "Premium") -> DataFrame:
    """Products whose name starts with a prefix (case-sensitive)."""
    return L.products_by_name_prefix(Tables(spark, root).products, prefix)


def latest_orders_by_status(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The newest k orders in each status."""
    return L.latest_orders_by_status(Tables(spark, root).order_headers, k)


def collated_lookups(spark: SparkSession, root: str, prefix: str = "black") -> DataFrame:
    """Customers by email and last name, products by name prefix, ignoring case and accents."""
    t = Tables(spark, root)
    inserts = of_op(t.customer_changes, "I")
    found = [(column, L.collated_matches(t.customers, column, "customer_id",
                                         inserts.select(F.col(f"after.{column}").alias("term"))))
             for column in ("email", "last_name")]
    found.append(("name_prefix", L.collated_prefix_matches(t.products, "product_name", "product_id", prefix)))
    return union_all([df.select(F.lit(lookup).alias("lookup"), "term", "id") for lookup, df in found])


def near_equal_emails(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of customer emails that differ by one or two typing errors, each with its lowest customer."""
    held = Tables(spark, root).customers.groupBy("email").agg(F.min("customer_id").alias("customer"))
    near = within_two_edits(held.select(F.col("email").alias("text")))
    for side in "ab":
        near = near.join(held.select(F.col("email").alias(side), F.col("customer").alias(f"customer_{side}")).hint("shuffle_hash"), side)
    return near.select(F.col("a").alias("email_a"), F.col("b").alias("email_b"), "distance", "customer_a", "customer_b")


def product_name_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k product names most like that of each newly inserted product."""
    t = Tables(spark, root)
    searches = (one_per_change(of_op(t.product_changes, "I"), ["change_id", F.col("after.product_name").alias("text")])
                .filter("text IS NOT NULL"))
    names = t.products.groupBy(F.col("product_name").alias("name")).agg(F.count(F.lit(1)).alias("products"))
    found = most_similar(searches, names.select("name"), k).join(names, "name")
    return searches.join(found, "text").select("change_id", "rank", F.col("name").alias("product_name"), "similarity", "products")


CUSTOMERS_BY_EMAIL_SQL = """
SELECT DISTINCT i.change_id, i.email, c.customer_id
FROM (SELECT DISTINCT change_id, after.email AS email FROM customer_changes WHERE op = 'I') i
JOIN customers c ON c.email = i.email
"""

CUSTOMERS_BY_LAST_NAME_SQL = """
SELECT DISTINCT c.last_name, c.customer_id FROM customers c
WHERE c.last_name IN (SELECT after.last_name FROM customer_changes
                      WHERE op = 'I' AND after.last_name IS NOT NULL)
"""

ORDERS_BY_CUSTOMER_STATUS_SQL = """
SELECT o.customer_id, o.order_id, o.order_date FROM order_headers o
WHERE o.status = 'pending'
  AND o.customer_id IN (SELECT before.customer_id FROM customer_changes
                        WHERE op = 'D' AND before.customer_id IS NOT NULL)
"""

ORDERS_BY_DATE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_date DESC, order_id) AS INTEGER) AS position,
       order_id, order_date
FROM order_headers
WHERE order_date >= TIMESTAMP '2024-12-01 00:00:00' AND order_date < TIMESTAMP '2025-01-01 00:00:00'
ORDER BY order_date DESC, order_id LIMIT 1000
"""

ITEMS_BY_ORDER_PRODUCT_SQL = """
SELECT DISTINCT i.order_id, i.product_id, i.order_item_id FROM order_items i
JOIN (SELECT DISTINCT after.order_id AS order_id, after.product_id AS product_id
      FROM item_changes WHERE op = 'I') p
  ON p.order_id = i.order_id AND p.product_id = i.product_id
"""

ACTIVE_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_name COLLATE C, product_id) AS INTEGER) AS position,
       product_id, product_name
FROM products WHERE is_active
"""

PRODUCTS_BY_NAME_PREFIX_SQL = """
SELECT product_id, product_name, is_active FROM products WHERE starts_with(product_name, 'Premium')
"""

LATEST_ORDERS_BY_STATUS_SQL = """
SELECT status, position, order_id, order_date FROM (
  SELECT status, CAST(ROW_NUMBER() OVER (PARTITION BY status ORDER BY order_date DESC, order_id)
                      AS INTEGER) AS position, order_id, order_date
  FROM order_headers WHERE status IS NOT NULL)
WHERE position <= 5
"""

PRODUCT_NAME_SEARCH_SQL = """
WITH s AS (SELECT DISTINCT change_id, after.product_name AS t FROM product_changes
           WHERE op = 'I' AND after.product_name IS NOT NULL),
n AS (SELECT product_name, COUNT(*) AS products FROM products GROUP BY product_name),
g AS (SELECT t, list_distinct([substring('  ' || lower(t) || ' ', i, 3) FOR i IN range(1, length(t) + 2)]) AS grams
      FROM (SELECT t FROM s UNION SELECT product_name FROM n)),
r AS (SELECT change_id, product_name, products,
             len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
      FROM s JOIN g a ON a.t = s.t CROSS JOIN n JOIN g b ON b.t = n.product_name)
SELECT change_id, CAST(ROW_NUMBER() OVER (PARTITION BY change_id ORDER BY similarity DESC, product_name) AS INTEGER) AS rank,
       product_name, similarity, products
FROM r WHERE similarity > 0 QUALIFY rank <= 5
"""
