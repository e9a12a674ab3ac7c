"""Jobs that load, count, lay out and derive whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.functions.json import is_valid_json, member_of_type
from rowkeeper.operators.conform import conform_types, derive_active_flag, overflowed
from rowkeeper.operators.mutations import add_column, apply_defaults
from rowkeeper.plans.common import DEFAULT_NOW, Tables, written
from rowkeeper.session import run_dir
from rowkeeper.sources.sinks import clustered_write, finished, subset_write, two_key_write, write_if_absent
from rowkeeper.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

COUNTED = ("customers", "products", "order_headers", "order_items", "item_changes", "order_changes",
           "customer_changes", "product_changes", "stock_deltas", "applied_changes", "app_users",
           "user_sessions")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every table, repeats and rows with NULLs included."""
    t = Tables(spark, root)
    return _union([getattr(t, n).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table"), "row_count") for n in COUNTED])


def load_order_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the four extracts with their declared schema and write each table once.

    Money is narrowed to its declared type (a value that does not fit
    becomes NULL and is counted).  An existing table is left untouched and
    reports 0 rows written, so running twice leaves the same tables.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "load_order_tables")
    frames = []
    for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS):
        source = getattr(t, spec.stored_as)
        path = f"{out}/{spec.stored_as}"
        wrote = write_if_absent(conform_types(source, spec), path)
        read = source.agg(F.count(F.lit(1)).alias("rows_read"), overflowed(source, spec).alias("overflowed"))
        if wrote:
            done = written(spark, finished(spark, path)).agg(F.count(F.lit(1)).alias("rows_written"))
        else:
            done = spark.range(1).select(F.lit(0).cast("bigint").alias("rows_written"))
        frames.append(read.unionByName(done, allowMissingColumns=True)
                      .agg(F.max("rows_read").alias("rows_read"), F.max("rows_written").alias("rows_written"),
                           F.max("overflowed").alias("overflowed"))
                      .select(F.lit(spec.stored_as).alias("table"), "rows_read", "rows_written", "overflowed"))
    return _union(frames)


def conform_product_types(spark: SparkSession, root: str) -> DataFrame:
    """The product extract cast to declared types, flagging prices that do not fit."""
    products = Tables(spark, root).products
    declared = {c.name: F.col(c.name).try_cast(c.dtype).alias(c.name) for c in PRODUCTS.columns}
    fits = F.col("price").isNull() | declared["price"].isNotNull()
    return products.select(declared["product_id"], declared["price"], fits.alias("price_fits"),
                           declared["stock_quantity"], declared["is_active"])


def two_key_line_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store order_items so that lookups by order and by product each skip most files; rows are unchanged."""
    out = out or run_dir(spark, "two_key_line_layout")
    two_key_write(Tables(spark, root).order_items, f"{out}/order_items", "order_id", "product_id")
    return written(spark, f"{out}/order_items")


def clustered_order_layout(spark: SparkSession, root: str, out: str | None = None,
                           files: int | None = None) -> DataFrame:
    """Rewrite order_items clustered by order then product; rows are unchanged.

    Without ``files`` the number of files follows the data size (AQE sizes
    the range partitions), each file covering a narrow range of order_id.
    """
    out = out or run_dir(spark, "clustered_order_layout")
    clustered_write(Tables(spark, root).order_items, f"{out}/order_items", ["order_id", "product_id"],
                    partitions=files)
    return written(spark, f"{out}/order_items")


def active_session_subset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store only sessions flagged active, clustered by user and expiry (a partial index)."""
    out = out or run_dir(spark, "active_session_subset")
    subset_write(Tables(spark, root).user_sessions, f"{out}/active_sessions",
                 F.col("is_active").eqNullSafe(F.lit(True)), ["user_id", "expires_at"])
    return written(spark, f"{out}/active_sessions")


def session_active_flag(spark: SparkSession, root: str, now: str = "2025-02-15 00:00:00") -> DataFrame:
    """Each session's active flag recomputed from its expiry, with the stale stored ones marked."""
    sessions = Tables(spark, root).user_sessions
    return derive_active_flag(sessions, now).select("session_id", "user_id", "expires_at",
                                                    "is_active", "stale")


def json_profile(spark: SparkSession, root: str) -> DataFrame:
    """Validity of each user's JSON profile and two documented fields of valid ones."""
    users = Tables(spark, root).app_users
    return users.select("id", is_valid_json("profile").alias("valid"),
                        member_of_type("profile", "lang", "STRING", "string").alias("lang"),
                        member_of_type("profile", "logins", "BIGINT", "bigint").alias("logins"))


def add_flag_column(spark: SparkSession, sessions: DataFrame, out: str | None = None) -> DataFrame:
    """Evolve a populated sessions table by adding ``is_active`` (NULL for existing rows)
    and write the evolved table."""
    out = out or run_dir(spark, "add_session_flag_column")
    add_column(sessions, "is_active", "boolean").write.parquet(f"{out}/user_sessions")
    return written(spark, f"{out}/user_sessions")


def order_defaults(orders: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Fill the order columns an insert omits with their declared defaults."""
    declared = [(c.name, c.dtype.simpleString(), c.default) for c in ORDERS.columns]
    return apply_defaults(orders, declared, now)


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"table\", COUNT(*) AS row_count FROM {n}" for n in COUNTED)

_LIMITS = {"price": "100000000", "unit_price": "100000000", "total_amount": "10000000000"}


def _load_sql() -> str:
    parts = []
    for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS):
        lost = " + ".join(f"COUNT(*) FILTER (WHERE abs({c.name}) >= {_LIMITS[c.name]})"
                          for c in spec.money) or "0"
        parts.append(f"SELECT '{spec.stored_as}' AS \"table\", COUNT(*) AS rows_read, "
                     f"COUNT(*) AS rows_written, CAST({lost} AS BIGINT) AS overflowed FROM {spec.stored_as}")
    return "\nUNION ALL\n".join(parts)


LOAD_ORDER_TABLES_SQL = _load_sql()

CONFORM_PRODUCT_TYPES_SQL = """
SELECT product_id, TRY_CAST(price AS DECIMAL(10,2)) AS price,
       price IS NULL OR abs(price) < 100000000 AS price_fits, stock_quantity, is_active
FROM products
"""

CLUSTERED_ORDER_LAYOUT_SQL = "SELECT * FROM order_items"

ACTIVE_SESSION_SUBSET_SQL = "SELECT * FROM user_sessions WHERE is_active"

SESSION_ACTIVE_FLAG_SQL = """
SELECT session_id, user_id, expires_at, expires_at > TIMESTAMP '2025-02-15 00:00:00' AS is_active,
       is_active IS NOT NULL AND is_active IS DISTINCT FROM (expires_at > TIMESTAMP '2025-02-15 00:00:00')
         AS stale
FROM user_sessions
"""

JSON_PROFILE_SQL = """
SELECT id,
  CASE WHEN profile IS NULL THEN NULL ELSE json_valid(profile) END AS valid,
  CASE WHEN json_valid(profile) AND json_type(profile) = 'OBJECT' AND json_type(profile, '$.lang') = 'VARCHAR'
       THEN json_extract_string(profile, '$.lang') END AS lang,
  CASE WHEN json_valid(profile) AND json_type(profile) = 'OBJECT' AND json_type(profile, '$.logins') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(profile, '$.logins') AS BIGINT) END AS logins
FROM app_users
"""
