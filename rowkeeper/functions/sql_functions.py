"""The order-total and stock-check functions, callable from plain Spark SQL.

Each is registered as a temporary SQL function over a temporary view of
the table it reads.  Catalyst decorrelates the scalar subquery in the
body into an aggregation and a join, so ``SELECT f(order_id) FROM orders``
runs as one set-based plan, not one lookup per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _view(df: DataFrame, stem: str) -> str:
    name = f"{stem}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(name)
    return name


def register_order_total(spark: SparkSession, items: DataFrame,
                         name: str = "calculate_order_total") -> str:
    """Register ``name(order_id BIGINT) -> DECIMAL(12,2)`` over ``items``.

    Sum of quantity * unit_price over the order's lines, 0.00 when none
    count, NULL when the exact sum does not fit.
    """
    view = _view(items, "order_items")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(oid BIGINT) RETURNS DECIMAL(12,2)
        RETURN SELECT TRY_CAST(COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 0)
                               AS DECIMAL(12,2))
               FROM {view} WHERE {view}.order_id = oid""")
    return name


def register_stock_available(spark: SparkSession, products: DataFrame,
                             name: str = "check_stock_available") -> str:
    """Register ``name(product_id BIGINT, quantity INT) -> BOOLEAN`` over ``products``.

    True iff an active product with that id has ``stock_quantity >=
    quantity``; false otherwise, including unknown products and a NULL
    quantity.
    """
    view = _view(products, "products")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(pid BIGINT, qty INT) RETURNS BOOLEAN
        RETURN COALESCE((SELECT MAX(stock_quantity) FROM {view}
                         WHERE {view}.product_id = pid AND {view}.is_active) >= qty, FALSE)""")
    return name
