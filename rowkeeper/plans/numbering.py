"""Numbering jobs: identity keys and the invoice and tracking sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.feeds import of_op, one_per_change
from rowkeeper.operators.numbering import number_rows
from rowkeeper.plans.common import Tables, written
from rowkeeper.session import run_dir

#: Sequence starts: the invoice sequence starts at 1000, the tracking sequence at 100000.
INVOICE_START = 1000
TRACKING_START = 100000


def _store_last(df: DataFrame, column: str, name: str, path: str) -> None:
    """Store the sequence's last value (high-water mark) as a one-row table."""
    (df.agg(F.max(column).alias("last_value"))
     .select(F.lit(name).alias("sequence"), "last_value")
     .coalesce(1).write.parquet(path))


def invoice_numbers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Number every order from the invoice sequence, in order_id order."""
    out = out or run_dir(spark, "invoice_numbers")
    numbered = number_rows(Tables(spark, root).order_headers.select("order_id"),
                           [F.col("order_id").asc()], "invoice_number", INVOICE_START)
    numbered.write.parquet(f"{out}/numbers")
    result = written(spark, f"{out}/numbers")
    _store_last(result, "invoice_number", "invoice_seq", f"{out}/sequence")
    return result


def tracking_numbers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Number every order from the tracking sequence, by order date then order_id."""
    out = out or run_dir(spark, "tracking_numbers")
    numbered = number_rows(Tables(spark, root).order_headers.select("order_id", "order_date"),
                           [F.col("order_date").asc(), F.col("order_id").asc()],
                           "tracking_number", TRACKING_START)
    numbered.select("order_id", "tracking_number").write.parquet(f"{out}/numbers")
    result = written(spark, f"{out}/numbers")
    _store_last(result, "tracking_number", "tracking_seq", f"{out}/sequence")
    return result


def high_water_mark(customers: DataFrame, changes: DataFrame) -> int:
    """Largest customer_id in the table or in any image of its feed (0 if none)."""
    ids = (customers.select(F.max("customer_id").alias("m"))
           .unionByName(changes.select(F.max("before.customer_id").alias("m")))
           .unionByName(changes.select(F.max("after.customer_id").alias("m"))))
    return ids.agg(F.max("m")).first()[0] or 0


def assign_customer_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give key-less customer inserts identity keys after the stored high-water mark."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "assign_customer_ids")
    changes = t.customer_changes
    last = high_water_mark(t.customers, changes)
    keyless = one_per_change(of_op(changes, "I").filter(F.col("after.customer_id").isNull()), ["change_id"])
    numbered = number_rows(keyless, [F.col("change_id").asc()], "customer_id", last + 1)
    numbered.write.parquet(f"{out}/assigned")
    result = written(spark, f"{out}/assigned")
    (result.agg(F.coalesce(F.max("customer_id"), F.lit(last)).alias("last_value"))
     .select(F.lit("customers.customer_id").alias("sequence"), "last_value")
     .coalesce(1).write.parquet(f"{out}/high_water_mark"))
    return result.select("change_id", "customer_id")


INVOICE_NUMBERS_SQL = """
SELECT order_id, 999 + ROW_NUMBER() OVER (ORDER BY order_id) AS invoice_number FROM order_headers
"""

TRACKING_NUMBERS_SQL = """
SELECT order_id, 99999 + ROW_NUMBER() OVER (ORDER BY order_date, order_id) AS tracking_number
FROM order_headers
"""

ASSIGN_CUSTOMER_IDS_SQL = """
WITH last AS (SELECT COALESCE(MAX(m), 0) AS m FROM (
    SELECT MAX(customer_id) AS m FROM customers
    UNION ALL SELECT MAX(before.customer_id) FROM customer_changes
    UNION ALL SELECT MAX(after.customer_id) FROM customer_changes)),
k AS (SELECT DISTINCT change_id FROM customer_changes WHERE op = 'I' AND after.customer_id IS NULL)
SELECT change_id, (SELECT m FROM last) + ROW_NUMBER() OVER (ORDER BY change_id) AS customer_id FROM k
"""
