import pytest
from pyspark.sql import functions as F
from rowkeeper.operators.scan import last_before, running_sum
from tests.conftest import data
from tests.oracle import assert_same, rows_of


def golden_products(spark):
    return spark.createDataFrame(
        [(10, 5, True), (11, 9, False), (12, 0, True)],
        "product_id long, stock_quantity int, is_active boolean")


def test_chunked_scans_equal_plain_windows(spark):
    # Made-up rows: key 1 is hot and spans many chunks of width 3.
    rows = [(1, i, (i * 7) % 5 - 2, None if i % 4 else f"v{i}") for i in range(1, 60)]
    rows += [(2, i, i, None) for i in range(5, 9)]
    df = spark.createDataFrame(rows, "k long, o long, v int, s string")
    chunked = running_sum(df, "k", "o", F.col("v"), "run", width=3)
    got = {(r.k, r.o): r.run for r in chunked.collect()}
    want, acc = {}, {}
    for k, o, v, _ in sorted(rows):
        acc[k] = acc.get(k, 0) + v
        want[(k, o)] = acc[k]
    assert got == want
    lb = last_before(df, "k", "o", F.col("s"), "prev", width=3)
    got = {(r.k, r.o): r.prev for r in lb.collect()}
    want, last = {}, {}
    for k, o, _, s in sorted(rows):
        want[(k, o)] = last.get(k)
        if s is not None:
            last[k] = s
    assert got == want
