import contextlib
import io

import pytest

from rowkeeper.operators.numbering import number_rows
from rowkeeper.plans import lookups, numbering
from tests.conftest import data
from tests.oracle import assert_same

CASES = [
    (lookups.customers_by_email, lookups.CUSTOMERS_BY_EMAIL_SQL),
    (lookups.customers_by_last_name, lookups.CUSTOMERS_BY_LAST_NAME_SQL),
    (lookups.orders_by_customer_status, lookups.ORDERS_BY_CUSTOMER_STATUS_SQL),
    (lookups.orders_by_date, lookups.ORDERS_BY_DATE_SQL),
    (lookups.items_by_order_product, lookups.ITEMS_BY_ORDER_PRODUCT_SQL),
    (lookups.active_products, lookups.ACTIVE_PRODUCTS_SQL),
    (lookups.products_by_name_prefix, lookups.PRODUCTS_BY_NAME_PREFIX_SQL),
    (lookups.latest_orders_by_status, lookups.LATEST_ORDERS_BY_STATUS_SQL),
    (numbering.invoice_numbers, numbering.INVOICE_NUMBERS_SQL),
    (numbering.tracking_numbers, numbering.TRACKING_NUMBERS_SQL),
    (numbering.assign_customer_ids, numbering.ASSIGN_CUSTOMER_IDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data(scale)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_numbering_ignores_partitioning(spark, parts):
    # Made-up keys in scrambled storage order.
    keys = [(k * 7919) % 1009 for k in range(1009)]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r.k: r.n for r in number_rows(df, ["k"], "n", start=1000, partitions=parts).collect()}
    assert got == {k: 1000 + k for k in range(1009)}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_prefix_filter_reaches_the_scan(spark, small):
    plan = plan_text(lookups.products_by_name_prefix(spark, small))
    assert "StringStartsWith(product_name,Premium)" in plan


def test_group_limit_before_shuffle(spark, small):
    assert "WindowGroupLimit" in plan_text(lookups.latest_orders_by_status(spark, small))
