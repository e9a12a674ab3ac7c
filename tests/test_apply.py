import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowkeeper.plans import apply
from rowkeeper.sources.extracts import read_table
from tests.conftest import data


TABLE_KEYS = {"customers": "customer_id", "products": "product_id", "order_headers": "order_id", "order_items": "order_item_id"}


def golden(spark):
    """The small order database used by the golden cases (made-up rows)."""
    ts = "2024-01-01 00:00:00"
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee", "ann@example.com", None), (2, "Bob", "Ray", "bob@example.com", None)],
        "customer_id long, first_name string, last_name string, email string, phone string") \
        .withColumn("created_at", F.lit(ts).cast("timestamp_ntz")) \
        .withColumn("updated_at", F.lit(ts).cast("timestamp_ntz"))
    products = spark.createDataFrame(
        [(10, "A", None, "2.50", 5, True), (11, "B", None, "10.00", 9, False),
         (12, "C", None, "1.00", 0, True)],
        "product_id long, product_name string, description string, price string, "
        "stock_quantity int, is_active boolean") \
        .withColumn("price", F.col("price").cast("decimal(12,2)")) \
        .withColumn("created_at", F.lit(ts).cast("timestamp_ntz")) \
        .withColumn("updated_at", F.lit(ts).cast("timestamp_ntz"))
    orders = spark.createDataFrame(
        [(100, 1, "15.00"), (101, 1, "7.50"), (102, 2, "99.00")],
        "order_id long, customer_id long, total_amount string") \
        .select("order_id", "customer_id", F.lit(ts).cast("timestamp_ntz").alias("order_date"),
                F.col("total_amount").cast("decimal(14,2)").alias("total_amount"),
                F.lit("pending").alias("status"), F.lit(ts).cast("timestamp_ntz").alias("created_at"),
                F.lit(ts).cast("timestamp_ntz").alias("updated_at"))
    items = spark.createDataFrame(
        [(1, 100, 10, 2, "2.50"), (2, 100, 11, 1, "10.00"), (3, 101, 10, 3, "2.50")],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price string") \
        .withColumn("unit_price", F.col("unit_price").cast("decimal(12,2)")) \
        .withColumn("created_at", F.lit(ts).cast("timestamp_ntz"))
    return {"customers": customers, "products": products, "order_headers": orders, "order_items": items}


def feed(spark, table, rows):
    """A made-up change feed for ``table``: rows of (change_id, op, before dict, after dict)."""
    schema = table.schema
    row_type = schema.simpleString()[len("struct"):]
    data = [(cid, op, before, after) for cid, op, before, after in rows]
    return spark.createDataFrame(
        data, f"change_id long, op string, before struct{row_type}, after struct{row_type}") \
        .withColumn("ts", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))


def empty(spark, table):
    return feed(spark, table, [])


def run(spark, tables, **feeds):
    from rowkeeper.operators.apply import apply_changes
    names = {"customers": "customer_changes", "products": "product_changes",
             "order_headers": "order_changes", "order_items": "item_changes"}
    given = {names[t]: feeds.get(t, empty(spark, tables[t])) for t in tables}
    return apply_changes(tables, given, "2025-03-01 00:00:00")


def as_dict(df, key):
    return {r[key]: r for r in df.collect()}


def test_delete_customer_cascades(spark):
    t = golden(spark)
    c = t["customers"].filter("customer_id = 1").first().asDict()
    out = run(spark, t, customers=feed(spark, t["customers"], [(1, "D", c, None)]))
    assert set(as_dict(out.tables["order_headers"], "order_id")) == {102}
    assert out.tables["order_items"].count() == 0
    stock = {r.product_id: r.stock_quantity for r in out.tables["products"].collect()}
    assert stock == {10: 5, 11: 9, 12: 0}


def test_restricted_product_delete_and_insert_trigger(spark):
    t = golden(spark)
    p10 = t["products"].filter("product_id = 10").first().asDict()
    p12 = t["products"].filter("product_id = 12").first().asDict()
    line = {"order_item_id": 4, "order_id": 102, "product_id": 10, "quantity": 4,
            "unit_price": __import__("decimal").Decimal("2.50"), "created_at": None}
    line["created_at"] = t["order_items"].first().created_at
    out = run(spark, t,
              products=feed(spark, t["products"], [(1, "D", p10, None), (2, "D", p12, None)]),
              order_items=feed(spark, t["order_items"], [(3, "I", None, line)]))
    assert set(as_dict(out.tables["products"], "product_id")) == {10, 11}
    totals = {k: r.total_amount for k, r in as_dict(out.tables["order_headers"], "order_id").items()}
    assert str(totals[102]) == "10.00"
    reasons = [tuple(r.reasons) for r in out.rejects.collect()]
    assert reasons == [("restrict_delete",)]


def test_move_line_refreshes_both_orders(spark):
    t = golden(spark)
    before = t["order_items"].filter("order_item_id = 2").first().asDict()
    after = dict(before, order_id=101)
    out = run(spark, t, order_items=feed(spark, t["order_items"], [(1, "U", before, after)]))
    totals = {k: str(r.total_amount) for k, r in as_dict(out.tables["order_headers"], "order_id").items()}
    assert totals == {100: "5.00", 101: "17.50", 102: "99.00"}


def test_rekey_of_referenced_customer_is_refused(spark):
    t = golden(spark)
    c = t["customers"].filter("customer_id = 1").first().asDict()
    out = run(spark, t, customers=feed(spark, t["customers"], [(1, "U", c, dict(c, customer_id=7))]))
    assert set(as_dict(out.tables["customers"], "customer_id")) == {1, 2}
    assert [tuple(r.reasons) for r in out.rejects.collect()] == [("restrict_key_update",)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_feeds_leave_no_orphans(spark, tmp_path, scale):
    out = str(tmp_path / "apply")
    counts = {r.table: r for r in apply.apply_row_changes(spark, data(scale), out=out).collect()}
    assert set(counts) == {"customers", "products", "order_headers", "order_items"}
    after = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in counts}
    before = {name: read_table(spark, data(scale), name) for name in counts}
    for child, parent, key in (("order_headers", "customers", "customer_id"), ("order_items", "order_headers", "order_id"),
                               ("order_items", "products", "product_id")):
        orphans = [t[child].filter(F.col(key).isNotNull()).join(t[parent], key, "left_anti").select(TABLE_KEYS[child], key)
                   for t in (after, before)]
        assert orphans[0].subtract(orphans[1]).count() == 0, f"new orphans in {child}.{key}"
    log = spark.read.parquet(f"{out}/log").filter("action IN ('delete', 'cascade')")
    for name, key in TABLE_KEYS.items():
        gone = before[name].select(key).filter(F.col(key).isNotNull()).subtract(after[name].select(key))
        logged = log.filter(F.col("table") == name).select(F.col("key").alias(key))
        assert gone.join(logged, key, "left_anti").count() == 0, f"rows of {name} are gone without a reason"


def order(key, customer=2, status="new"):
    day = dt.datetime(2024, 1, 1)
    return {"order_id": key, "customer_id": customer, "order_date": day, "total_amount": Decimal("1.00"), "status": status,
            "created_at": day, "updated_at": day}


def test_a_key_change_is_applied_or_refused_as_one(spark):
    """Made-up key changes of orders without lines: a bad new row, a taken key, an absent order, a chain that ends badly."""
    t = golden(spark)
    ids = (5, 6, 7, 8, 9)
    t["order_headers"] = t["order_headers"].unionByName(spark.createDataFrame([order(i) for i in ids], t["order_headers"].schema))
    moves = [(1, order(5), order(500, status=None)), (2, order(6), order(7)), (3, order(70), order(700)),
             (4, order(8), order(800)), (5, order(800), order(801, customer=12345)), (6, order(9), order(900))]
    out = run(spark, t, order_headers=feed(spark, t["order_headers"], [(i, "U", b, a) for i, b, a in moves]))
    assert set(as_dict(out.tables["order_headers"], "order_id")) == {100, 101, 102, 5, 6, 7, 8, 900}
    reasons = {r.key: set(r.reasons) for r in out.rejects.collect()}
    assert reasons[6] == {"duplicate_key"} and reasons[700] == {"missing_key"} and "orphan" in reasons[801]
    assert {5, 500, 8} <= reasons.keys() and 900 not in reasons


def test_a_refused_line_change_keeps_its_product(spark):
    """Made-up: line 3 may not move to an unknown order, so it stays on product 10, which then cannot be deleted."""
    t = golden(spark)
    items = t["order_items"].filter("order_item_id = 3").first().asDict()
    t["order_items"] = t["order_items"].filter("order_item_id != 1")
    gone = t["products"].filter("product_id = 10").first().asDict()
    out = run(spark, t, products=feed(spark, t["products"], [(1, "D", gone, None)]),
              order_items=feed(spark, t["order_items"], [(2, "U", items, dict(items, order_id=999, product_id=12))]))
    assert 10 in as_dict(out.tables["products"], "product_id")
    assert as_dict(out.tables["order_items"], "order_item_id")[3].product_id == 10
    assert {(r.table, r.key): r.reasons for r in out.rejects.collect()} == {
        ("products", 10): ["restrict_delete"], ("order_items", 3): ["orphan"]}


def test_apply_once_then_nothing_pending(spark, small, tmp_path):
    out1 = str(tmp_path / "first")
    first = {r.table: r for r in apply.apply_changes_once(spark, small, out=out1).collect()}
    again = {r.table: r for r in apply.apply_changes_once(spark, small, out=out1).collect()}
    assert first == again
    attempt = spark.read.parquet(f"{out1}/commit").first().attempt
    out2 = str(tmp_path / "second")
    second = {r.table: r for r in apply.apply_changes_once(spark, small, out=out2,
                                                           state_root=attempt).collect()}
    for name in ("customers", "products", "order_headers", "order_items"):
        assert second[name].inserted == second[name].updated == second[name].deleted == 0
        assert second[name].rows_before == second[name].rows_after
    assert second["applied_changes"].rows_after == 0


def person(key, email, first="Eve"):
    day = dt.datetime(2024, 1, 1)
    return {"customer_id": key, "first_name": first, "last_name": "Fox", "email": email, "phone": None,
            "created_at": day, "updated_at": day}


def test_rejected_changes_neither_claim_nor_free_an_email(spark):
    """Made-up rows: a too long name claims nothing; a refused update keeps the stored email taken."""
    tables = golden(spark)
    changes = feed(spark, tables["customers"], [
        (1, "I", None, person(5, "new@example.com", "x" * 101)),
        (2, "I", None, person(6, "new@example.com")),
        (3, "U", person(1, "ann@example.com"), person(1, "moved@example.com", "x" * 101)),
        (4, "I", None, person(7, "ann@example.com"))])
    done = run(spark, tables, customers=changes)
    emails = {r.customer_id: r.email for r in done.tables["customers"].collect()}
    assert emails == {1: "ann@example.com", 2: "bob@example.com", 6: "new@example.com"}


def test_product_and_line_inserts_without_a_key_get_one(spark):
    day = dt.datetime(2024, 1, 1)
    tables = golden(spark)
    line = {"order_item_id": None, "order_id": 102, "product_id": 10, "quantity": 4, "unit_price": None, "created_at": day}
    from decimal import Decimal
    line["unit_price"] = Decimal("1.00")
    product = {"product_id": None, "product_name": "D", "description": None, "price": Decimal("3.00"),
               "stock_quantity": 1, "is_active": True, "created_at": day, "updated_at": day}
    done = run(spark, tables, order_items=feed(spark, tables["order_items"], [(1, "I", None, line)]),
               products=feed(spark, tables["products"], [(2, "I", None, product)]))
    assert {r.order_item_id for r in done.tables["order_items"].collect()} == {1, 2, 3, 4}
    assert {r.product_id for r in done.tables["products"].collect()} == {10, 11, 12, 13}
