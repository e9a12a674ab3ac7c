"""Laws the jobs promise, checked on the real tables."""

from pyspark.sql import functions as F

from rowkeeper.operators import changes as CH
from rowkeeper.plans import changes, mutations
from rowkeeper.sources.extracts import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_if_absent_is_idempotent(spark, small, tmp_path):
    out = str(tmp_path / "first")
    changes.insert_if_absent(spark, small, out=out).collect()
    grown = spark.read.parquet(f"{out}/customers")
    feed = read_table(spark, small, "customer_changes")
    keyed = (feed.filter("op = 'I'").distinct().filter(F.col("after.customer_id").isNotNull())
             .select("change_id", "after.*"))
    assert CH.insert_if_absent(grown, keyed, "customer_id").count() == 0


def test_customer_cascade_leaves_no_reference_to_removed_parents(spark, small, tmp_path):
    out = str(tmp_path / "cascade")
    mutations.cascade_delete_customers(spark, small, out=out).collect()
    customers = spark.read.parquet(f"{out}/customers")
    orders = spark.read.parquet(f"{out}/order_headers")
    items = spark.read.parquet(f"{out}/order_items")
    deleted = (read_table(spark, small, "customer_changes").filter("op = 'D'")
               .select(F.col("before.customer_id").alias("customer_id")))
    assert customers.join(deleted, "customer_id", "left_semi").count() == 0
    assert orders.join(deleted, "customer_id", "left_semi").count() == 0
    removed_orders = read_table(spark, small, "order_headers").join(deleted, "customer_id", "left_semi")
    assert items.join(removed_orders.select("order_id"), "order_id", "left_semi").count() == 0
