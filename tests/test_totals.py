import pytest

from rowkeeper.plans import totals
from tests.oracle import assert_same

CASES = [
    (totals.order_totals, totals.ORDER_TOTALS_SQL),
    (totals.reconcile_order_totals, totals.RECONCILE_ORDER_TOTALS_SQL),
    (totals.drift_summary_by_status, totals.DRIFT_SUMMARY_BY_STATUS_SQL),
    (totals.refresh_order_totals, totals.REFRESH_ORDER_TOTALS_SQL),
    (totals.orders_needing_refresh, totals.ORDERS_NEEDING_REFRESH_SQL),
    (totals.customer_order_summary, totals.CUSTOMER_ORDER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    from tests.conftest import data
    root = data(scale)
    assert_same(job(spark, root), root, sql)
