"""Merge customers who are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.components import components
from rowkeeper.operators.constraints import collation_key
from rowkeeper.operators.keys import grouped_by_key
from rowkeeper.session import cut


def survivors(customers: DataFrame) -> DataFrame:
    """``customer_id, survivor_id`` for each customer_id that belongs to a person with a smaller one.

    Rows belong to one person if they share a customer_id or an email but for
    case, accents and trailing spaces, also through a chain of such rows.
    """
    held = cut(customers.select("customer_id", collation_key(F.col("email")).alias("email")).dropna())
    first = grouped_by_key(held, "email", F.min("customer_id").alias("first"))
    links = held.join(first, "email").filter("customer_id != first").select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    return (components(links).filter("id != component")
            .select(F.col("id").alias("customer_id"), F.col("component").alias("survivor_id")))


def merged_customers(customers: DataFrame, merged: DataFrame) -> DataFrame:
    """One row for each person: the latest row of the one who stays; of equally late ones the greatest."""
    left = customers.join(merged.select("customer_id"), "customer_id", "left_anti").select(customers.columns)
    return (grouped_by_key(left, "customer_id", F.max_by(F.struct(*customers.columns), F.struct("updated_at", *customers.columns)).alias("row"))
            .select("row.*"))


def handed_over(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """The orders with each merged customer replaced by the one who stays."""
    moved = orders.join(merged, "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("survivor_id", "customer_id")).select(orders.columns)
