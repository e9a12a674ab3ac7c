"""The lookups the tables' indexes were declared for, as set-based queries.

Each lookup takes a DataFrame of keys as well as a literal, so a batch of
lookups is one semi join (AQE broadcasts a small key set at run time), and
literal predicates reach the Parquet scan as pushed filters.  Ordered
results break ties on the primary key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowkeeper.operators.constraints import collation_key
from rowkeeper.operators.keys import key_set
from rowkeeper.operators.numbering import position_in_order


def customers_by_email(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """``change_id, email, customer_id`` for each key (``change_id, email``) and exact match."""
    return (keys.filter(F.col("email").isNotNull())
            .join(customers.select("email", "customer_id"), "email")
            .select("change_id", "email", "customer_id").distinct())


def customers_by_last_name(customers: DataFrame, names: DataFrame) -> DataFrame:
    """``last_name, customer_id`` of stored customers sharing a name in ``names``."""
    wanted = key_set(names, "last_name")
    return (customers.select("last_name", "customer_id")
            .join(wanted, "last_name", "left_semi").distinct())


def orders_by_customer_status(orders: DataFrame, customers: DataFrame, status: str | None) -> DataFrame:
    """``customer_id, order_id, order_date`` of the given customers' orders, in one status if given."""
    picked = orders if status is None else orders.filter(F.col("status") == F.lit(status))
    ids = key_set(customers, "customer_id")
    return picked.join(ids, "customer_id", "left_semi").select("customer_id", "order_id", "order_date")


def orders_by_date(orders: DataFrame, start: str, end: str, k: int) -> DataFrame:
    """The newest ``k`` orders with ``start <= order_date < end``, newest first.

    ``orderBy(...).limit(k)`` plans as a top-k per task and a merge of at
    most ``k`` rows per task, so the position window below sees ``k`` rows.
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    order = [F.col("order_date").desc(), F.col("order_id").asc()]
    top = (orders.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi))
           .select("order_id", "order_date").orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                      "order_id", "order_date")


def items_by_order_product(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """``order_id, product_id, order_item_id`` of lines matching a pair in ``pairs``."""
    wanted = (pairs.select("order_id", "product_id").dropna()
              .withColumn("_key_hash", F.hash("order_id", "product_id")).distinct().drop("_key_hash"))
    return (items.select("order_id", "product_id", "order_item_id")
            .join(wanted, ["order_id", "product_id"], "left_semi").distinct())


def active_products(products: DataFrame) -> DataFrame:
    """``position, product_id, product_name`` of active products in binary name order."""
    active = products.filter(F.col("is_active")).select("product_id", "product_name")
    ranked = position_in_order(active, [F.col("product_name").asc(), F.col("product_id").asc()])
    return ranked.select("position", "product_id", "product_name")


def products_by_name_prefix(products: DataFrame, prefix: str) -> DataFrame:
    """``product_id, product_name, is_active`` of products whose name starts with ``prefix``."""
    return (products.filter(F.col("product_name").startswith(prefix))
            .select("product_id", "product_name", "is_active"))


def latest_orders_by_status(orders: DataFrame, k: int) -> DataFrame:
    """``status, position, order_id, order_date``: the newest ``k`` orders of each status.

    The rank filter lets Spark insert a per-task group limit before the
    shuffle, so a status held by most orders still ships only ``k`` rows
    per task.
    """
    w = Window.partitionBy("status").orderBy(F.col("order_date").desc(), F.col("order_id").asc())
    return (orders.filter(F.col("status").isNotNull())
            .select("status", "order_id", "order_date")
            .withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select("status", "position", "order_id", "order_date"))


def collated_matches(df: DataFrame, column: str, key: str, terms: DataFrame) -> DataFrame:
    """``term, id`` of rows whose ``column`` equals a ``term`` but for case, accents and trailing spaces."""
    wanted = terms.filter("term IS NOT NULL").distinct().withColumn("_text", collation_key(F.col("term")))
    held = df.select(F.col(key).alias("id"), collation_key(F.col(column)).alias("_text"))
    return held.join(wanted, "_text").select("term", "id").distinct()


def collated_prefix_matches(df: DataFrame, column: str, key: str, prefix: str) -> DataFrame:
    """``term, id`` of rows where a leading part of ``column`` equals ``prefix`` in the same way.

    Every leading part is compared, because accents written as characters of
    their own make equal texts differ in length.  So each distinct text is
    compared once, and rows are found by it.
    """
    lengths = F.sequence(F.lit(0), F.char_length(column))
    found = F.exists(lengths, lambda n: collation_key(F.substring(F.col(column), F.lit(1), n))
                     == collation_key(F.lit(prefix)))
    texts = df.select(column).distinct().filter(found)
    return df.join(texts, column, "left_semi").select(F.lit(prefix).alias("term"), F.col(key).alias("id")).distinct()
