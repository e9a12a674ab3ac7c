"""Property tests on made-up feeds: set-based operators equal change-by-change replays."""

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowkeeper.operators import lines as LN
from rowkeeper.operators import totals as T
from tests import linesim

ITEM = ("order_item_id long, order_id long, product_id long, quantity int, "
        "unit_price decimal(12,2), created_at timestamp_ntz")

ROW = ("order_item_id:bigint, order_id:bigint, product_id:bigint, quantity:int, "
       "unit_price:decimal(12,2), created_at:timestamp_ntz")


def line(key, order, qty):
    return (key, order, 7, qty, Decimal("1.50"), None)


changes_st = st.lists(
    st.tuples(st.sampled_from("IUD"), st.integers(1, 4), st.integers(1, 3), st.integers(-2, 5)),
    max_size=25)
items_st = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3), st.integers(0, 4)), max_size=6)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(initial=items_st, ops=changes_st, width=st.sampled_from([1, 3, 1 << 20]))
def test_line_apply_equals_replay(spark, initial, ops, width):
    items = [line(k, o, q) for k, o, q in initial]
    feed = []
    for i, (op, key, order, qty) in enumerate(ops, start=1):
        img = dict(zip(linesim.COLS, line(key, order, qty)))
        before = None if op == "I" else dict(img, order_id=order % 3 + 1)
        after = None if op == "D" else img
        feed.append((i * 5, op, before, after))
    want, effective = linesim.apply(items, feed)
    items_df = spark.createDataFrame(items, ITEM)
    feed_df = spark.createDataFrame(feed, f"change_id long, op string, before struct<{ROW}>, "
                                          f"after struct<{ROW}>")
    got, eff = LN.apply_line_changes(items_df, feed_df, width=width)
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
    assert sorted(r.change_id for r in eff.collect()) == sorted(c[0] for c in effective)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(initial=items_st, ops=changes_st)
def test_incremental_totals_equal_full_recompute(spark, initial, ops):
    items = [line(k, o, q) for k, o, q in initial]
    feed = []
    for i, (op, key, order, qty) in enumerate(ops, start=1):
        img = dict(zip(linesim.COLS, line(key, order, qty)))
        feed.append((i, op, None if op == "I" else img, None if op == "D" else img))
    items_df = spark.createDataFrame(items, ITEM)
    feed_df = spark.createDataFrame(feed, f"change_id long, op string, before struct<{ROW}>, "
                                          f"after struct<{ROW}>")
    orders = spark.createDataFrame([(o,) for o in (1, 2, 3)], "order_id long")
    new_lines, eff = LN.apply_line_changes(items_df, feed_df)
    touched = LN.touched_orders(eff)
    incremental = {r.order_id: r.total_amount for r in
                   T.recompute_touched(new_lines, touched, orders, "2025-03-01 00:00:00").collect()}
    full = {r.order_id: r.total for r in T.order_totals(orders, new_lines).collect()}
    assert all(full[k] == v for k, v in incremental.items())
    assert set(incremental) == {r.order_id for r in touched.join(orders, "order_id").collect()}
