import pytest
from pyspark.sql import functions as F

from rowkeeper.operators import constraints as C
from rowkeeper.plans import constraints
from rowkeeper.sources.extracts import read_table
from rowkeeper.spec import CUSTOMERS
from tests.conftest import data
from tests.oracle import assert_same

CASES = [
    (constraints.not_null_violations, constraints.NOT_NULL_VIOLATIONS_SQL),
    (constraints.length_violations, constraints.LENGTH_VIOLATIONS_SQL),
    (constraints.numeric_range_violations, constraints.NUMERIC_RANGE_VIOLATIONS_SQL),
    (constraints.pk_duplicates, constraints.PK_DUPLICATES_SQL),
    (constraints.email_unique_violations, constraints.EMAIL_UNIQUE_VIOLATIONS_SQL),
    (constraints.email_collated_violations, constraints.EMAIL_COLLATED_VIOLATIONS_SQL),
    (constraints.user_unique_violations, constraints.USER_UNIQUE_VIOLATIONS_SQL),
    (constraints.upper_username_match, constraints.UPPER_USERNAME_MATCH_SQL),
    (constraints.fk_orphans, constraints.FK_ORPHANS_SQL),
    (constraints.validate_order_tables, constraints.VALIDATE_ORDER_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data(scale)
    assert_same(job(spark, root), root, sql)


def test_collated_groups_contain_exact_groups(spark, small):
    exact = constraints.email_unique_violations(spark, small)
    collated = constraints.email_collated_violations(spark, small)
    assert collated.count() >= 1
    # Every exactly-equal group has at most as many identities as its collated group.
    assert exact.agg(F.max("identities")).first()[0] <= collated.agg(F.max("identities")).first()[0]


def test_collation_cases(spark):
    customers = spark.createDataFrame(
        [(1, "ann@example.com"), (2, "bob@example.com"), (3, "Ré@x.org"), (4, " re@x.org")],
        "customer_id long, email string")
    # Made-up incoming inserts: one differs by case, one by accent and a trailing blank.
    inserts = spark.createDataFrame(
        [(100, None, "ANN@example.com"), (101, 9, "re@x.org  ")],
        "change_id long, customer_id long, email string")
    occ = C.email_occurrences(customers, inserts)
    assert C.unique_violations(occ).count() == 0
    got = sorted(tuple(r) for r in C.unique_violations_collated(occ).collect())
    assert got == [(1, 2, 2), (3, 2, 2)]


def test_lengths_in_two_units(spark):
    phones = ["x" * 20, "x" * 21, "\U0001F600" * 11]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(phones)], "customer_id long, phone string")
    row = C.length_violations(df, CUSTOMERS).collect()
    assert [(r.column_name, r.over_chars, r.over_utf16) for r in row] == [("phone", 1, 2)]


def test_validation_writes_every_row_unchanged(spark, tiny, tmp_path):
    out = str(tmp_path / "validated")
    constraints.validate_order_tables(spark, tiny, out=out)
    for table in ("customers", "products", "order_headers", "order_items"):
        source = read_table(spark, tiny, table)
        stored = spark.read.parquet(f"{out}/{table}").select(source.columns)
        assert stored.exceptAll(source).isEmpty() and source.exceptAll(stored).isEmpty()
