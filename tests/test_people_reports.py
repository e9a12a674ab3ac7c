"""Merged customers, the sales report, totals as of a moment, compared snapshots and the two-key layout."""

from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from rowkeeper.operators import snapshots
from rowkeeper.operators.constraints import collation_key
from rowkeeper.plans import lines, mutations, tables, totals
from tests import linesim
from tests.conftest import data
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_customers(spark, tmp_path, scale):
    out = str(tmp_path)
    result = mutations.merge_duplicate_customers(spark, data(scale), out).collect()
    before, after = spark.read.parquet(f"{data(scale)}/customers.parquet"), spark.read.parquet(f"{out}/customers")
    held = before.select("customer_id").collect()
    equal = (before.select("customer_id", collation_key(F.col("email")).alias("k")).filter("k IS NOT NULL")
             .groupBy("k").agg(F.collect_set("customer_id").alias("ids")).filter("size(ids) > 1").collect())
    group = {r.customer_id: r.customer_id for r in held}
    changed = True
    while changed:
        changed = False
        for row in equal:
            least = min(group[i] for i in row.ids)
            for i in row.ids:
                changed |= group[i] != least
                group[i] = least
    orders = Counter(r[0] for r in duckdb.sql(f"SELECT customer_id FROM '{data(scale)}/order_headers.parquet'").fetchall())
    assert {tuple(r) for r in result} == {(i, g, orders[i]) for i, g in group.items() if g != i} and result
    assert Counter(r.customer_id for r in after.collect()) == Counter(set(group.values()))
    assert after.filter("email IS NOT NULL").groupBy(collation_key(F.col("email"))).count().filter("count > 1").isEmpty()
    moved = Counter()
    for customer, n in orders.items():
        moved[group.get(customer, customer)] += n
    assert Counter(r.customer_id for r in spark.read.parquet(f"{out}/order_headers").collect()) == moved


def test_sales_report(spark, tmp_path):
    out = str(tmp_path)
    report = totals.sales_report(spark, data("sf0.01"), out)
    want = duckdb.sql(f"""SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id, COUNT(DISTINCT order_id),
                                 COUNT(DISTINCT customer_id), SUM(quantity), SUM(quantity * CAST(unit_price AS DECIMAL(25, 2)))
                          FROM '{out}/kept/order_items/*.parquet' JOIN '{out}/kept/order_headers/*.parquet' USING (order_id)
                          GROUP BY CUBE (month, product_id)""").fetchall()
    assert Counter(map(tuple, report.collect())) == Counter(want) and len(want) > 100


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_totals_as_of_each_moment(spark, scale):
    root = data(scale)
    items, changes, _ = linesim.load(root)
    moments = duckdb.sql(f"""SELECT DISTINCT change_id, coalesce(after.order_id, before.order_id) AS o
                             FROM '{root}/order_changes.parquet' WHERE o IS NOT NULL ORDER BY 1""").fetchall()
    worth = lambda r: (r[3] or 0) * (r[4] or Decimal(0)) if r[3] is not None and r[4] is not None else Decimal(0)
    rows, total = defaultdict(list), defaultdict(Decimal)
    for r in items:
        rows[r[0]].append(tuple(r))
        total[r[1]] += worth(r)
    want, left = {}, sorted(changes, key=lambda c: c[0])[::-1]
    for moment, order in moments:
        while left and left[-1][0] < moment:
            change = left.pop()
            key = next((i["order_item_id"] for i in (change[3], change[2]) if i is not None and i["order_item_id"] is not None), None)
            after, _ = linesim.apply(rows[key], [change])
            for r in rows[key]:
                total[r[1]] -= worth(r)
            for r in after:
                total[r[1]] += worth(r)
            rows[key] = [tuple(r) for r in after]
        want[moment] = (order, total[order])
    got = totals.order_totals_as_of(spark, root).collect()
    assert {r.change_id: (r.order_id, r.total) for r in got} == want and len(got) == len(want)


def test_snapshots_read_only_buckets_that_differ(spark, tmp_path):
    first, second = (str(tmp_path / side) for side in "ab")
    rows = [(i, i % 7, None if i % 5 else "x") for i in range(2000)] + [(1, 1, None), (5, 5, "x")]
    kinds = "id long, bucket int, text string"
    snapshots.store_snapshot(spark.createDataFrame(rows, kinds), first)
    assert snapshots.compare_snapshots(spark, first, first).isEmpty()
    snapshots.store_snapshot(spark.createDataFrame([], kinds), str(tmp_path / "none"))
    assert snapshots.compare_snapshots(spark, str(tmp_path / "none"), first).count() == 2000
    # Made-up differences: a line less, one more copy, a changed value.
    other = rows[1:] + [(3, 3, None)]
    other[other.index((10, 3, "x"))] = (10, 3, None)
    snapshots.store_snapshot(spark.createDataFrame(other[::-1], kinds).repartition(3), second)
    found = snapshots.compare_snapshots(spark, first, second)
    assert {tuple(r) for r in found.collect()} == {(0, 0, "x", 1, 0), (3, 3, None, 1, 2), (10, 3, "x", 1, 0), (10, 3, None, 0, 1)}
    assert len(snapshots.differing_buckets(spark, first, second)) <= 4
    assert {tuple(r) for r in snapshots.compare_snapshots(spark, second, first).collect()} == {
        (*r[:3], r[4], r[3]) for r in found.collect()}


def test_compared_lines_equal_a_full_comparison(spark):
    root = data("sf0.001")
    items, changes, ledger = linesim.load(root)
    applied = {c for c, _ in ledger}
    rebuilt, _ = linesim.apply(items, [c for c in changes if c[0] in applied])
    a, b = Counter(map(tuple, items)), Counter(map(tuple, rebuilt))
    assert {tuple(r) for r in lines.compare_line_snapshots(spark, root).collect()} == {
        (*r, a[r], b[r]) for r in a.keys() | b.keys() if a[r] != b[r]}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_two_key_layout_skips_files(spark, tmp_path, scale):
    assert_same(tables.two_key_line_layout(spark, data(scale), str(tmp_path)), data(scale), "SELECT * FROM order_items")
    files = duckdb.sql(f"""SELECT min(order_id), max(order_id), min(product_id), max(product_id)
                           FROM read_parquet('{tmp_path}/order_items/*.parquet', filename = true) GROUP BY filename""").fetchall()
    assert len(files) == 64
    for column, at in (("order_id", 0), ("product_id", 2)):
        ids = [r[0] for r in duckdb.sql(f"SELECT DISTINCT {column} FROM '{data(scale)}/order_items.parquet'").fetchall()]
        few = sum(sum(f[at] <= i <= f[at + 1] for f in files) <= 16 for i in ids)
        assert few >= 0.9 * len(ids)
