import random
from collections import Counter

import duckdb
import pytest

from rowkeeper.operators.similar import within_two_edits
from rowkeeper.plans import lookups
from tests.conftest import data
from tests.oracle import assert_same


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_pairs_within_two_edits(spark):
    rng = random.Random(3)
    texts = {"".join(rng.choices("abé😀", k=rng.randint(0, 6))) for _ in range(250)} | {"x" * 90, "x" * 88 + "y"}
    df = spark.createDataFrame([(t, 1) for t in [*texts, *texts, None]], "text string, a int")
    got = Counter((r.a, r.b, r.distance) for r in within_two_edits(df).collect())
    want = Counter((a, b, d) for a in texts for b in texts if a < b and abs(len(a) - len(b)) < 3 and (d := edits(a, b)) <= 2)
    assert got == want and len(want) > 500


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_near_equal_emails(spark, scale):
    rows = duckdb.sql(f"SELECT email, min(customer_id) FROM '{data(scale)}/customers.parquet' WHERE email IS NOT NULL GROUP BY 1").fetchall()
    rows = sorted(rows)[:600]
    wanted = {e for e, _ in rows}
    want = {(a, b, d, i, j) for k, (a, i) in enumerate(rows) for b, j in rows[k + 1:]
            if abs(len(a) - len(b)) < 3 and (d := edits(a, b)) <= 2}
    got = {tuple(r) for r in lookups.near_equal_emails(spark, data(scale)).collect()}
    assert {r for r in got if r[0] in wanted and r[1] in wanted} == want and got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_names_equal_full_scan(spark, scale):
    assert_same(lookups.product_name_search(spark, data(scale)), data(scale), lookups.PRODUCT_NAME_SEARCH_SQL)
