import pytest

from rowkeeper.plans import changes, mutations
from tests.conftest import data
from tests.oracle import assert_same

CASES = [
    (mutations.keyed_order_update, mutations.KEYED_ORDER_UPDATE_SQL),
    (mutations.touch_updated_at, mutations.TOUCH_UPDATED_AT_SQL),
    (mutations.touch_on_change, mutations.TOUCH_ON_CHANGE_SQL),
    (mutations.cascade_delete_orders, mutations.CASCADE_DELETE_ORDERS_SQL),
    (mutations.cascade_delete_customers, mutations.CASCADE_DELETE_CUSTOMERS_SQL),
    (mutations.cascade_delete_impact, mutations.CASCADE_DELETE_IMPACT_SQL),
    (mutations.restrict_delete_products, mutations.RESTRICT_DELETE_PRODUCTS_SQL),
    (mutations.restrict_key_update, mutations.RESTRICT_KEY_UPDATE_SQL),
    (changes.latest_change, changes.LATEST_CHANGE_SQL),
    (changes.pending_changes, changes.PENDING_CHANGES_SQL),
    (changes.changed_rows, changes.CHANGED_ROWS_SQL),
    (changes.insert_if_absent, changes.INSERT_IF_ABSENT_SQL),
    (changes.preview_product_changes, changes.PREVIEW_PRODUCT_CHANGES_SQL),
    (changes.count_precondition, changes.COUNT_PRECONDITION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data(scale)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hash_comparison_equals_direct_comparison(spark, scale):
    from pyspark.sql import functions as F

    from rowkeeper.operators import changes as CH
    from rowkeeper.operators.feeds import of_op, one_per_change
    root = data(scale)
    products = spark.read.parquet(f"{root}/products.parquet")
    feed = spark.read.parquet(f"{root}/product_changes.parquet")
    incoming = one_per_change(of_op(feed, "I", "U")).select("change_id", F.col("after").alias("row"))
    direct = {tuple(r) for r in CH.changed_rows(incoming, products, "product_id").collect()}
    hashed = {tuple(r) for r in CH.changed_rows_by_hash(
        incoming, CH.seen_hashes(products, "product_id"), "product_id", products.columns).collect()}
    assert direct == hashed
