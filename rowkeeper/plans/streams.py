"""Streaming jobs over the change feeds, run until the available feed is consumed.

``source`` is the folder holding the feed's files (by default the tables'
folder); ``out`` keeps the checkpoint and outputs, so calling a job again
with the same ``out`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.plans.common import Tables
from rowkeeper.session import run_dir
from rowkeeper.streaming import aggregates, delivery


def stream_order_totals(spark: SparkSession, root: str, source: str | None = None,
                        out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Order totals kept current from the line feed, seeded with the extract's lines."""
    out = out or run_dir(spark, "stream_order_totals")
    return aggregates.stream_order_totals(spark, Tables(spark, root).order_items, source or root, out,
                                          files_per_trigger)


def stream_stock_levels(spark: SparkSession, root: str, source: str | None = None,
                        out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Product stock kept current from the delta feed, starting from the extract's stock."""
    out = out or run_dir(spark, "stream_stock_levels")
    return aggregates.stream_stock_levels(spark, Tables(spark, root).products, source or root, out,
                                          files_per_trigger)


def stream_apply_once(spark: SparkSession, root: str, source: str | None = None,
                      out: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Each line change not yet in the ledger, delivered exactly once."""
    out = out or run_dir(spark, "stream_apply_once")
    return delivery.stream_apply_once(spark, Tables(spark, root).applied_changes, source or root, out,
                                      files_per_trigger=files_per_trigger)


def stream_apply_within_horizon(spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
                                files_per_trigger: int | None = None, horizon: str = "1 day") -> DataFrame:
    """Each pending line change once, remembering only recent ones; later arrivals are marked late."""
    out = out or run_dir(spark, "stream_apply_within_horizon")
    return delivery.stream_apply_within_horizon(spark, Tables(spark, root).applied_changes, source or root, out, horizon,
                                                files_per_trigger=files_per_trigger)


def stream_validated_item_ingest(spark: SparkSession, root: str, source: str | None = None,
                                 out: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Line inserts validated on arrival: accepted lines appended, failures quarantined."""
    out = out or run_dir(spark, "stream_validated_item_ingest")
    t = Tables(spark, root)
    return delivery.stream_validated_ingest(spark, t.order_items, t.order_headers, t.products,
                                            source or root, out, files_per_trigger)


STREAM_ORDER_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM item_changes),
a AS (SELECT order_id, quantity * unit_price AS amount FROM order_items
      UNION ALL SELECT after.order_id, COALESCE(after.quantity * after.unit_price, 0) FROM c
      WHERE after.order_id IS NOT NULL
      UNION ALL SELECT before.order_id, -COALESCE(before.quantity * before.unit_price, 0) FROM c
      WHERE before.order_id IS NOT NULL)
SELECT order_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total FROM a GROUP BY order_id
"""

STREAM_STOCK_LEVELS_SQL = """
WITH d AS (SELECT DISTINCT * FROM stock_deltas WHERE quantity_change IS NOT NULL),
s AS (SELECT product_id, SUM(CAST(quantity_change AS BIGINT)) AS delta FROM d GROUP BY product_id)
SELECT p.product_id, CAST(p.stock_quantity + COALESCE(s.delta, 0) AS BIGINT) AS stock_quantity
FROM products p LEFT JOIN s USING (product_id)
"""

STREAM_APPLY_ONCE_SQL = """
SELECT DISTINCT * FROM item_changes WHERE change_id NOT IN (SELECT change_id FROM applied_changes)
"""

STREAM_VALIDATED_ITEM_INGEST_SQL = """
WITH i AS (SELECT DISTINCT change_id, after AS l FROM item_changes WHERE op = 'I'),
r AS (SELECT change_id, l.order_item_id AS k, list_filter([
        CASE WHEN l.order_item_id IS NULL OR l.order_id IS NULL OR l.product_id IS NULL
                  OR l.quantity IS NULL OR l.unit_price IS NULL OR l.created_at IS NULL
             THEN 'not_null' END,
        CASE WHEN abs(l.unit_price) >= 100000000 THEN 'range' END,
        CASE WHEN l.order_id IS NOT NULL
                  AND l.order_id NOT IN (SELECT order_id FROM order_headers) THEN 'orphan_order' END,
        CASE WHEN l.product_id IS NOT NULL
                  AND l.product_id NOT IN (SELECT product_id FROM products) THEN 'orphan_product' END,
        CASE WHEN l.order_item_id IN (SELECT order_item_id FROM order_items) THEN 'duplicate_key' END
      ], lambda x: x IS NOT NULL) AS reasons FROM i),
w AS (SELECT k, MIN(change_id) AS wc FROM r WHERE len(reasons) = 0 GROUP BY k),
f AS (SELECT r.change_id, r.k,
             list_sort(list_distinct(CASE WHEN w.wc < r.change_id
                                          THEN list_append(reasons, 'duplicate_key')
                                          ELSE reasons END)) AS reasons
      FROM r LEFT JOIN w ON w.k = r.k)
SELECT change_id, k AS order_item_id, len(reasons) = 0 AS accepted, reasons FROM f
"""
