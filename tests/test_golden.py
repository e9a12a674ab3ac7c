"""Hand-worked cases on a four-table order database of made-up rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from rowkeeper.operators import mutations as M
from rowkeeper.operators import totals as T
from rowkeeper.operators.conform import conform_types
from rowkeeper.operators.constraints import numeric_range_violations
from rowkeeper.operators.numbering import number_rows
from rowkeeper.spec import ORDERS, PRODUCTS
from tests.test_apply import golden

NOW = "2025-03-01 00:00:00"


def test_order_total_function(spark):
    t = golden(spark)
    ids = spark.createDataFrame([(100,), (101,), (102,), (999,)], "order_id long")
    got = {r.order_id: r.total for r in T.order_totals(ids, t["order_items"]).collect()}
    assert got == {100: Decimal("15.00"), 101: Decimal("7.50"), 102: Decimal("0.00"), 999: Decimal("0.00")}


def test_reconcile_only_the_empty_order_differs(spark):
    t = golden(spark)
    rows = T.reconcile_totals(t["order_headers"], t["order_items"]).filter("NOT matches").collect()
    assert [(r.order_id, r.difference) for r in rows] == [(102, Decimal("99.00"))]


def test_null_factor_adds_nothing_and_overflow_is_null(spark):
    items = spark.createDataFrame(
        [(1, 5, None, "1.00"), (2, 5, 2, None), (3, 6, 2147483647, "99999999.99")],
        "order_item_id long, order_id long, quantity int, unit_price string") \
        .withColumn("unit_price", F.col("unit_price").cast("decimal(12,2)"))
    ids = spark.createDataFrame([(5,), (6,)], "order_id long")
    got = {r.order_id: r.total for r in T.order_totals(ids, items).collect()}
    assert got == {5: Decimal("0.00"), 6: None}


def test_keyed_update_keeps_an_explicit_null(spark):
    t = golden(spark)
    after = t["order_headers"].filter("order_id = 101").first().asDict()
    after["status"] = None
    row_type = t["order_headers"].schema.simpleString()[len("struct"):]
    updates = spark.createDataFrame([(101, after)], f"order_id long, after struct{row_type}")
    out = {r.order_id: r for r in
           M.keyed_update(t["order_headers"], updates, "order_id", ["status"], NOW).collect()}
    assert out[101].status is None and str(out[101].updated_at) == "2025-03-01 00:00:00"
    assert out[100].status == "pending" and str(out[100].updated_at) == "2024-01-01 00:00:00"


def test_stamps_on_a_no_op_update(spark):
    t = golden(spark)
    row = t["customers"].filter("customer_id = 1").first().asDict()
    schema = t["customers"].schema.simpleString()[len("struct"):]
    updates = spark.createDataFrame([(1, row, row)], f"customer_id long, before struct{schema}, "
                                                     f"after struct{schema}")
    cols = ["first_name", "last_name", "email", "phone", "created_at"]
    always = M.touch_updated_at(updates, "customer_id", cols, NOW).first()
    on_change = M.touch_on_change(updates, "customer_id", cols, NOW).first()
    assert str(always.updated_at) == "2025-03-01 00:00:00"
    assert on_change.changed is False and str(on_change.updated_at) == "2024-01-01 00:00:00"


def test_price_boundary(spark):
    df = spark.createDataFrame([(1, "99999999.99"), (2, "100000000.00"), (3, "-5.00")],
                               "product_id long, price string") \
        .withColumn("price", F.col("price").cast("decimal(12,2)"))
    row = numeric_range_violations(df, PRODUCTS).collect()
    assert [(r.column_name, r.out_of_range, r.max_abs) for r in row] == [
        ("price", 1, Decimal("100000000.00"))]
    conformed = {r.product_id: r.price for r in conform_types(df, PRODUCTS).collect()}
    assert conformed == {1: Decimal("99999999.99"), 2: None, 3: Decimal("-5.00")}


def test_defaults_fill_only_omitted_columns(spark):
    declared = [(c.name, c.dtype.simpleString(), c.default) for c in ORDERS.columns]
    omitted = spark.createDataFrame([(1, 5)], "order_id long, customer_id long")
    explicit = spark.createDataFrame([(2, 5, None)], "order_id long, customer_id long, status string")
    assert M.apply_defaults(omitted, declared, NOW).first().status == "pending"
    assert M.apply_defaults(explicit, declared, NOW).first().status is None


def test_sequences_start_where_declared(spark):
    t = golden(spark)
    ids = t["order_headers"].select("order_id")
    inv = sorted(r.n for r in number_rows(ids, ["order_id"], "n", 1000).collect())
    trk = sorted(r.n for r in number_rows(ids, ["order_id"], "n", 100000).collect())
    assert inv == [1000, 1001, 1002] and trk == [100000, 100001, 100002]


def test_restricted_product_delete(spark):
    t = golden(spark)
    ids = spark.createDataFrame([(10,), (12,)], "product_id long")
    decisions, products = M.restrict_delete_products(t["products"], t["order_items"], ids)
    assert {r.product_id: r.accepted for r in decisions.collect()} == {10: False, 12: True}
    assert {r.product_id for r in products.collect()} == {10, 11}


def test_cascade_delete_orders_keeps_stock(spark):
    t = golden(spark)
    ids = spark.createDataFrame([(100,)], "order_id long")
    orders, items = M.cascade_delete_orders(t["order_headers"], t["order_items"], ids)
    assert {r.order_id for r in orders.collect()} == {101, 102}
    assert {r.order_item_id for r in items.collect()} == {3}


def test_conform_turns_bit_flags_into_booleans(spark):
    # Made-up extract of another dialect: BIT flags as 0/1 and money as text.
    df = spark.createDataFrame([(1, "Lamp", "12.50", 3, 1), (2, "Desk", "7.00", 0, 0)],
                               "product_id long, product_name string, price string, "
                               "stock_quantity long, is_active int")
    got = {r.product_id: (r.price, r.stock_quantity, r.is_active, r.description)
           for r in conform_types(df, PRODUCTS).collect()}
    assert got == {1: (Decimal("12.50"), 3, True, None), 2: (Decimal("7.00"), 0, False, None)}


def test_count_gate_and_upper_match(spark):
    from rowkeeper.operators.constraints import count_precondition, upper_match
    # Made-up user rows.
    users = spark.createDataFrame([(1, "ADMIN"), (2, "admin"), (3, "Éva"), (4, "ÉVA")],
                                  "id long, username string")
    gate = count_precondition(users, F.col("username") == "ADMIN", 1).first()
    assert (gate.matching, gate.run, gate.marked_ran) == (1, True, True)
    assert count_precondition(users, F.col("id") > 10, 1).first().run is False
    assert [r.id for r in upper_match(users, "username", "admin").collect()] == [1]
    assert [r.id for r in upper_match(users, "username", "éva").collect()] == [4]
