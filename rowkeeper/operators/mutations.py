"""Keyed updates, audit stamps, cascading and restricted deletes.

Parquet tables cannot be updated in place, so every mutation returns the
next snapshot of a table: a join of the current rows with the change set,
keyed on the primary key.  Deletes are anti joins; the cascade follows the
foreign keys parent-first (customers -> orders -> order lines), and the
restricted delete is a semi join that finds referencing lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions.time import ts_literal
from rowkeeper.operators.keys import key_set


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: NULL equals NULL, text compares exactly."""
    return ~a.eqNullSafe(b)


def key_changed(key: str) -> Column:
    """An update that moves a row to another key: both keys present and different."""
    before, after = F.col(f"before.{key}"), F.col(f"after.{key}")
    return before.isNotNull() & after.isNotNull() & (before != after)


def any_differs(left: str, right: str, columns: list[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"))
    return out


def final_updates(changes: DataFrame, key: str) -> DataFrame:
    """Key-preserving updates (op 'U', same key before and after), reduced to
    the highest change_id per key: ``key, change_id, before, after``.

    A grouped ``max_by`` with map-side combine, not a window, so a key
    updated millions of times does not land in one task.
    """
    same_key = (F.col("op") == "U") & F.col(f"before.{key}").eqNullSafe(F.col(f"after.{key}")) \
        & F.col(f"after.{key}").isNotNull()
    return (changes.filter(same_key)
            .groupBy(F.col(f"after.{key}").alias(key))
            .agg(F.max_by(F.struct("change_id", "before", "after"), "change_id").alias("_last"))
            .select(key, "_last.*"))


def keyed_update(target: DataFrame, updates: DataFrame, key: str, columns: list[str],
                 now: str, stamp: str = "updated_at") -> DataFrame:
    """Apply ``updates`` (``key, after``) to ``target`` by key.

    Matched rows take ``columns`` from the after image, NULLs included (a
    match marker, not a NULL test, decides), and ``stamp`` = ``now``.
    Unmatched rows are unchanged; updates of absent keys have no effect.
    """
    marked = updates.select(key, "after", F.lit(True).alias("_matched"))
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"after.{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp:
            out.append(F.when(F.col("_matched"), ts_literal(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return target.join(marked, key, "left").select(*out)


def touch_updated_at(updates: DataFrame, key: str, columns: list[str], now: str) -> DataFrame:
    """Every updated row stamped with ``now``, overriding any stamp it carried."""
    return updates.select(key, *[F.col(f"after.{c}").alias(c) for c in columns],
                          ts_literal(now).alias("updated_at"))


def touch_on_change(updates: DataFrame, key: str, columns: list[str], now: str) -> DataFrame:
    """Stamp only updates that change a value; an explicitly changed stamp wins.

    ``key, changed, updated_at``.
    """
    changed = any_differs("before", "after", columns)
    explicit = differs(F.col("after.updated_at"), F.col("before.updated_at"))
    stamp = (F.when(explicit, F.col("after.updated_at"))
             .when(changed, ts_literal(now))
             .otherwise(F.col("before.updated_at")))
    return updates.select(key, changed.alias("changed"), stamp.alias("updated_at"))


def _keys(df: DataFrame, column: str, as_name: str) -> DataFrame:
    return key_set(df, column, as_name)


def cascade_delete_orders(orders: DataFrame, items: DataFrame, order_ids: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """Delete the orders in ``order_ids`` (column ``order_id``) and all their lines.

    Returns ``(orders, items)`` after the delete.  Stock is not restored.
    """
    ids = _keys(order_ids, "order_id", "order_id")
    return (orders.join(ids, "order_id", "left_anti"),
            items.join(ids, "order_id", "left_anti"))


def cascade_delete_customers(customers: DataFrame, orders: DataFrame, items: DataFrame,
                             customer_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete customers, their orders and those orders' lines; returns the three tables."""
    ids = _keys(customer_ids, "customer_id", "customer_id")
    doomed_orders = orders.join(ids, "customer_id", "left_semi").select("order_id")
    kept_orders, kept_items = cascade_delete_orders(orders, items, doomed_orders)
    return customers.join(ids, "customer_id", "left_anti"), kept_orders, kept_items


def cascade_impact(customers: DataFrame, orders: DataFrame, items: DataFrame,
                   customer_ids: DataFrame) -> DataFrame:
    """``customer_id, present, orders_removed, lines_removed`` per customer to delete."""
    ids = _keys(customer_ids, "customer_id", "customer_id")
    present = _keys(customers, "customer_id", "customer_id").withColumn("present", F.lit(True))
    doomed = orders.select("order_id", "customer_id").join(ids, "customer_id", "left_semi")
    per_orders = doomed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_removed"))
    owner = doomed.filter(F.col("order_id").isNotNull()).select("order_id", "customer_id").distinct()
    per_lines = (items.select("order_id").join(owner, "order_id")
                 .groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines_removed")))
    return (ids.join(present, "customer_id", "left")
            .join(per_orders, "customer_id", "left")
            .join(per_lines, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("present", F.lit(False)).alias("present"),
                    F.coalesce("orders_removed", F.lit(0)).cast("bigint").alias("orders_removed"),
                    F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed")))


def referencing_counts(keys: DataFrame, key: str, child: DataFrame, fk: str, out: str) -> DataFrame:
    """``keys`` with ``out`` = child rows whose ``fk`` equals ``key`` (repeats counted)."""
    wanted = _keys(keys, key, fk)
    # Count first: map-side partial counts collapse a hot key before the join.
    counts = (child.select(fk).filter(F.col(fk).isNotNull())
              .groupBy(fk).agg(F.count(F.lit(1)).alias(out))
              .join(wanted, fk, "left_semi"))
    return (keys.join(counts.withColumnRenamed(fk, key), key, "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint")))


def restrict_delete_products(products: DataFrame, items: DataFrame, product_ids: DataFrame
                             ) -> tuple[DataFrame, DataFrame]:
    """Refuse to delete products that any order line references.

    Returns ``(decisions, products)``: ``product_id, blocked_lines,
    accepted`` per requested product, and the products without the
    accepted ones.
    """
    requested = _keys(product_ids, "product_id", "product_id")
    decisions = (referencing_counts(requested, "product_id", items, "product_id", "blocked_lines")
                 .withColumn("accepted", F.col("blocked_lines") == 0))
    accepted = decisions.filter("accepted").select("product_id")
    return decisions, products.join(accepted, "product_id", "left_anti")


def apply_defaults(df: DataFrame, columns: list[tuple[str, str, str]], now: str) -> DataFrame:
    """Add each omitted column with its declared default.

    ``columns`` lists ``(name, spark_type, default)`` in table order;
    ``default`` is ``"now"`` or a SQL literal.  A column that is present is
    kept as it is -- a present NULL included; it is not filled.
    """
    out = []
    for name, dtype, default in columns:
        if name in df.columns:
            out.append(F.col(name))
        elif default == "now":
            out.append(ts_literal(now).alias(name))
        elif default is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        else:
            out.append(F.expr(default).cast(dtype).alias(name))
    extra = [c for c in df.columns if c not in {n for n, _, _ in columns}]
    return df.select(*extra, *out)


def add_column(df: DataFrame, name: str, dtype: str, fill: Column | None = None) -> DataFrame:
    """Evolve a populated table: existing rows get NULL, or ``fill`` when given."""
    return df.withColumn(name, (fill if fill is not None else F.lit(None)).cast(dtype))
