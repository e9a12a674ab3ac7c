"""Declared schema and rules of the order database.

Four related tables::

    customers 1 --< orders 1 --< order_items >-- 1 products
            CASCADE        CASCADE          RESTRICT

Every column is required unless marked optional.  Text columns carry a
maximum length in characters; money columns a declared decimal type.  The
staged extracts store money wider than declared (so that overflow stays
visible) -- :data:`STAGED` holds the storage types, :data:`TABLES` the
declared ones.  The orders table is stored as ``order_headers``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY_10_2 = T.DecimalType(10, 2)
MONEY_12_2 = T.DecimalType(12, 2)
STAGED_MONEY = T.DecimalType(12, 2)
STAGED_TOTAL = T.DecimalType(14, 2)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType            # declared type
    required: bool = True
    max_len: int | None = None   # declared length in characters
    default: str | None = None   # "now", or a SQL literal


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str
    parent_column: str
    on_delete: str               # "cascade" or "restrict"


@dataclass(frozen=True)
class TableSpec:
    name: str                    # logical table name
    stored_as: str               # name of the staged extract
    columns: tuple[ColumnSpec, ...]
    key: str
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def limited(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.max_len is not None]

    @property
    def money(self) -> list[ColumnSpec]:
        return [c for c in self.columns if isinstance(c.dtype, T.DecimalType)]


CUSTOMERS = TableSpec(
    "customers", "customers",
    (
        ColumnSpec("customer_id", T.LongType()),
        ColumnSpec("first_name", T.StringType(), max_len=100),
        ColumnSpec("last_name", T.StringType(), max_len=100),
        ColumnSpec("email", T.StringType(), max_len=320),
        ColumnSpec("phone", T.StringType(), required=False, max_len=20),
        ColumnSpec("created_at", TS, default="now"),
        ColumnSpec("updated_at", TS, default="now"),
    ),
    key="customer_id",
)

ORDERS = TableSpec(
    "orders", "order_headers",
    (
        ColumnSpec("order_id", T.LongType()),
        ColumnSpec("customer_id", T.LongType()),
        ColumnSpec("order_date", TS, default="now"),
        ColumnSpec("total_amount", MONEY_12_2),
        ColumnSpec("status", T.StringType(), max_len=20, default="'pending'"),
        ColumnSpec("created_at", TS, default="now"),
        ColumnSpec("updated_at", TS, default="now"),
    ),
    key="order_id",
    foreign_keys=(ForeignKey("orders_customer", "customer_id", "customers", "customer_id", "cascade"),),
)

PRODUCTS = TableSpec(
    "products", "products",
    (
        ColumnSpec("product_id", T.LongType()),
        ColumnSpec("product_name", T.StringType(), max_len=200),
        ColumnSpec("description", T.StringType(), required=False),
        ColumnSpec("price", MONEY_10_2),
        ColumnSpec("stock_quantity", T.IntegerType(), default="0"),
        ColumnSpec("is_active", T.BooleanType(), default="true"),
        ColumnSpec("created_at", TS, default="now"),
        ColumnSpec("updated_at", TS, default="now"),
    ),
    key="product_id",
)

ORDER_ITEMS = TableSpec(
    "order_items", "order_items",
    (
        ColumnSpec("order_item_id", T.LongType()),
        ColumnSpec("order_id", T.LongType()),
        ColumnSpec("product_id", T.LongType()),
        ColumnSpec("quantity", T.IntegerType()),
        ColumnSpec("unit_price", MONEY_10_2),
        ColumnSpec("created_at", TS, default="now"),
    ),
    key="order_item_id",
    foreign_keys=(
        ForeignKey("items_order", "order_id", "orders", "order_id", "cascade"),
        ForeignKey("items_product", "product_id", "products", "product_id", "restrict"),
    ),
)

#: The four tables in parent-first order.
TABLES: dict[str, TableSpec] = {t.name: t for t in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}


def _struct(spec_cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec_cols])


def staged_row(spec: TableSpec) -> T.StructType:
    """Row type of a staged extract: declared types with money stored wide."""
    cols = []
    for c in spec.columns:
        dtype = c.dtype
        if isinstance(dtype, T.DecimalType):
            dtype = STAGED_TOTAL if c.name == "total_amount" else STAGED_MONEY
        cols.append((c.name, dtype))
    return _struct(cols)


def change_feed_schema(row: T.StructType) -> T.StructType:
    """The row-change shape: ``change_id, op (I/U/D), ts, before, after``."""
    return T.StructType([
        T.StructField("change_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("ts", TS, True),
        T.StructField("before", row, True),
        T.StructField("after", row, True),
    ])


#: Storage schema of every staged table and feed, by file name.
STAGED: dict[str, T.StructType] = {
    "customers": staged_row(CUSTOMERS),
    "products": staged_row(PRODUCTS),
    "order_headers": staged_row(ORDERS),
    "order_items": staged_row(ORDER_ITEMS),
    "customer_changes": change_feed_schema(staged_row(CUSTOMERS)),
    "product_changes": change_feed_schema(staged_row(PRODUCTS)),
    "order_changes": change_feed_schema(staged_row(ORDERS)),
    "item_changes": change_feed_schema(staged_row(ORDER_ITEMS)),
    "stock_deltas": _struct([("change_id", T.LongType()), ("product_id", T.LongType()),
                             ("quantity_change", T.IntegerType()), ("ts", TS)]),
    "applied_changes": _struct([("change_id", T.LongType()), ("feed", T.StringType()),
                                ("batch_id", T.LongType()), ("applied_at", TS)]),
    "app_users": _struct([("id", T.LongType()), ("username", T.StringType()),
                          ("email", T.StringType()), ("password_hash", T.StringType()),
                          ("profile", T.StringType()), ("created_at", T.TimestampType()),
                          ("updated_at", T.TimestampType())]),
    "user_sessions": _struct([("session_id", T.LongType()), ("user_id", T.LongType()),
                              ("created_at", TS), ("expires_at", TS),
                              ("is_active", T.BooleanType())]),
}

#: Feed name -> the table its row images belong to.
FEEDS: dict[str, TableSpec] = {
    "customer_changes": CUSTOMERS,
    "product_changes": PRODUCTS,
    "order_changes": ORDERS,
    "item_changes": ORDER_ITEMS,
}
