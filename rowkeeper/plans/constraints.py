"""Jobs that check the declared rules of the order and user tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import constraints as C
from rowkeeper.operators.consistency import judge_keys
from rowkeeper.operators.feeds import of_op, one_per_change
from rowkeeper.operators.validation import validate_tables, violation_counts
from rowkeeper.plans.common import Tables
from rowkeeper.session import at_once, cut, run_dir
from rowkeeper.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TABLES

FOUR = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


def _extract(t: Tables, spec):
    return getattr(t, spec.stored_as)


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of required columns in the four extracts."""
    t = Tables(spark, root)
    return C.union_all([C.not_null_violations(_extract(t, s), s) for s in FOUR])


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Over-long text per limited column, in characters and in UTF-16 units."""
    t = Tables(spark, root)
    return C.union_all([C.length_violations(_extract(t, s), s) for s in (CUSTOMERS, PRODUCTS, ORDERS)])


def numeric_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Money values that do not fit their declared decimal type."""
    t = Tables(spark, root)
    return C.union_all([C.numeric_range_violations(_extract(t, s), s)
                        for s in (PRODUCTS, ORDERS, ORDER_ITEMS)])


def pk_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Primary keys held by more than one row, with the number of distinct versions."""
    t = Tables(spark, root)
    return C.union_all([C.pk_duplicates(_extract(t, s), s.key, s.stored_as) for s in FOUR])


def _customer_inserts(t: Tables) -> DataFrame:
    return one_per_change(of_op(t.customer_changes, "I"), [
        "change_id", F.col("after.customer_id").alias("customer_id"), F.col("after.email").alias("email")])


def email_unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Emails held by two or more customers or incoming inserts, compared exactly."""
    t = Tables(spark, root)
    return C.unique_violations(C.email_occurrences(t.customers, _customer_inserts(t)))


def email_collated_violations(spark: SparkSession, root: str) -> DataFrame:
    """The email uniqueness check ignoring case, accents and trailing spaces."""
    t = Tables(spark, root)
    return C.unique_violations_collated(C.email_occurrences(t.customers, _customer_inserts(t)))


def user_unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Usernames and emails of the users table held by two or more rows."""
    t = Tables(spark, root)
    return C.stacked_value_counts(t.app_users, "id", ["username", "email"])


def upper_username_match(spark: SparkSession, root: str) -> DataFrame:
    """Users whose stored username equals the upper-case form of another user's name."""
    t = Tables(spark, root)
    return C.upper_matches(t.app_users)


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key has no parent, for the three foreign keys."""
    t = Tables(spark, root)
    frames = {"customers": t.customers, "orders": t.order_headers, "products": t.products}
    out = []
    for spec in (ORDERS, ORDER_ITEMS):
        child_key = "order_id" if spec is ORDERS else "order_item_id"
        for fk in spec.foreign_keys:
            out.append(C.fk_orphans(_extract(t, spec), frames[fk.parent], fk.name,
                                    fk.column, fk.parent_column, child_key))
    return C.union_all(out)


def validate_order_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the four extracts against every rule; write accepted and quarantined rows.

    Each table is written once, partitioned by ``outcome`` ('accepted' or
    'quarantined'), with the ``reasons`` array; counts are read back from
    the quarantined partitions.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "validate_order_tables")
    flagged = validate_tables(t.customers, t.products, t.order_headers, t.order_items)

    def write(name: str) -> DataFrame:
        path = f"{out}/{name}"
        (flagged[name].withColumn("outcome", F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined"))
         .write.partitionBy("outcome").parquet(path))
        quarantined = spark.read.parquet(path).filter(F.col("outcome") == "quarantined")
        return violation_counts(name, quarantined)

    return C.union_all(at_once(spark, *(partial(write, name) for name in flagged)))


def consistent_order_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the rows that satisfy every rule together; report each refused key with its reason.

    Writes the kept rows of each table to ``kept/<table>`` and all rows of
    refused keys, with the reason, to ``refused/<table>``.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "consistent_order_tables")
    kept, refused = {}, []
    for spec in TABLES.values():
        rows = _extract(t, spec)
        judged = cut(judge_keys(rows, spec, kept))
        judged.filter("reason IS NULL").drop("reason").write.parquet(f"{out}/kept/{spec.stored_as}")
        kept[spec.name] = spark.read.parquet(f"{out}/kept/{spec.stored_as}")
        keys = judged.filter("reason IS NOT NULL").select(F.col(spec.key).alias("_id"), "reason")
        (rows.join(keys, F.col(spec.key).eqNullSafe(F.col("_id"))).drop("_id").distinct()
         .write.parquet(f"{out}/refused/{spec.stored_as}"))
        refused.append(keys.select(F.lit(spec.stored_as).alias("table"), F.col("_id").alias("id"), "reason"))
    return C.union_all(refused)


# Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NOT_NULL_VIOLATIONS_SQL = "SELECT * FROM (" + _union([
    f"SELECT '{s.stored_as}' AS \"table\", '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {s.stored_as}"
    for s in FOUR for c in s.required]) + ") WHERE null_rows > 0"

_UTF16 = "length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))"

LENGTH_VIOLATIONS_SQL = "SELECT * FROM (" + _union([
    f"SELECT '{s.stored_as}' AS \"table\", '{c.name}' AS column_name, {c.max_len} AS limit_chars, "
    f"COUNT(*) FILTER (WHERE length({c.name}) > {c.max_len}) AS over_chars, "
    f"COUNT(*) FILTER (WHERE {_UTF16.format(c=c.name)} > {c.max_len}) AS over_utf16 "
    f"FROM {s.stored_as}"
    for s in (CUSTOMERS, PRODUCTS, ORDERS) for c in s.limited]) + \
    ") WHERE over_chars > 0 OR over_utf16 > 0"

NUMERIC_RANGE_VIOLATIONS_SQL = "SELECT * FROM (" + _union([
    f"SELECT '{table}' AS \"table\", '{col}' AS column_name, "
    f"COUNT(*) FILTER (WHERE abs({col}) >= {limit}) AS out_of_range, "
    f"CAST(MAX(abs({col})) FILTER (WHERE abs({col}) >= {limit}) AS DECIMAL(38,2)) AS max_abs "
    f"FROM {table}"
    for table, col, limit in (("products", "price", "100000000"),
                              ("order_headers", "total_amount", "10000000000"),
                              ("order_items", "unit_price", "100000000"))]) + \
    ") WHERE out_of_range > 0"

PK_DUPLICATES_SQL = _union([
    f"""SELECT '{s.stored_as}' AS "table", k.{s.key} AS key_value, k.row_count, v.versions
    FROM (SELECT {s.key}, COUNT(*) AS row_count FROM {s.stored_as} GROUP BY {s.key}
          HAVING COUNT(*) > 1) k
    JOIN (SELECT {s.key}, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM {s.stored_as})
          GROUP BY {s.key}) v ON v.{s.key} = k.{s.key}"""
    for s in FOUR])

_EMAIL_OCCURRENCES = """
WITH ins AS (SELECT DISTINCT change_id, after.customer_id AS customer_id, after.email AS email
             FROM customer_changes WHERE op = 'I'),
occ AS (SELECT email, 'k' AS kind, customer_id AS ident, 1 AS stored, 0 AS incoming FROM customers
        UNION ALL
        SELECT email, CASE WHEN customer_id IS NULL THEN 'n' ELSE 'k' END,
               COALESCE(customer_id, change_id), 0, 1 FROM ins),
per AS (SELECT email, kind, ident, MAX(stored) AS stored, SUM(incoming) AS incoming
        FROM occ WHERE email IS NOT NULL GROUP BY email, kind, ident)
"""

EMAIL_UNIQUE_VIOLATIONS_SQL = _EMAIL_OCCURRENCES + """
SELECT email, COUNT(*) AS identities,
       COUNT(*) FILTER (WHERE stored = 1 AND kind = 'k') AS stored,
       CAST(SUM(incoming) AS BIGINT) AS incoming
FROM per GROUP BY email HAVING COUNT(*) > 1
"""

# Lower-casing with accents stripped after rtrim stands in for the case- and accent-blind collation.
EMAIL_COLLATED_VIOLATIONS_SQL = """
WITH ins AS (SELECT DISTINCT change_id, after.customer_id AS customer_id, after.email AS email
             FROM customer_changes WHERE op = 'I'),
occ AS (SELECT email, 'k' AS kind, customer_id AS ident FROM customers
        UNION ALL SELECT email, CASE WHEN customer_id IS NULL THEN 'n' ELSE 'k' END, COALESCE(customer_id, change_id) FROM ins),
d AS (SELECT DISTINCT email, kind, ident FROM occ WHERE email IS NOT NULL)
SELECT MIN(ident) FILTER (WHERE kind = 'k') AS min_customer_id, COUNT(DISTINCT (kind, ident)) AS identities,
       COUNT(DISTINCT email) AS spellings
FROM d GROUP BY lower(strip_accents(rtrim(email))) HAVING COUNT(DISTINCT (kind, ident)) > 1
"""

USER_UNIQUE_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'username' AS column_name, username AS value, COUNT(*) AS rows, MIN(id) AS min_id
  FROM app_users WHERE username IS NOT NULL GROUP BY username
  UNION ALL
  SELECT 'email', email, COUNT(*), MIN(id) FROM app_users WHERE email IS NOT NULL GROUP BY email)
WHERE rows > 1
"""

UPPER_USERNAME_MATCH_SQL = """
SELECT u.id, u.username, w.id AS matched_id
FROM app_users u JOIN app_users w ON u.username = upper(w.username) AND u.id <> w.id
"""

FK_ORPHANS_SQL = """
SELECT 'orders_customer' AS fk, o.order_id AS child_key, o.customer_id AS missing_key
FROM order_headers o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'items_order', i.order_item_id, i.order_id FROM order_items i WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'items_product', i.order_item_id, i.product_id FROM order_items i WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


def _validation_sql() -> str:
    def nn(s):
        return " OR ".join(f"{c} IS NULL" for c in s.required)

    def ln(s):
        return " OR ".join(f"length({c.name}) > {c.max_len}" for c in s.limited) or "FALSE"

    def dup(s):
        return (f"{s.key} IN (SELECT {s.key} FROM {s.stored_as} WHERE {s.key} IS NOT NULL "
                f"GROUP BY {s.key} HAVING COUNT(*) > 1)")

    rng = {"products": "abs(price) >= 100000000",
           "order_headers": "abs(total_amount) >= 10000000000",
           "order_items": "abs(unit_price) >= 100000000"}
    extra = {
        "customers": [("duplicate_email",
                       "email IN (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email "
                       "HAVING COUNT(DISTINCT customer_id) > 1)")],
        "order_headers": [("orphan", "customer_id IS NOT NULL AND customer_id NOT IN "
                                     "(SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)")],
        "order_items": [("orphan", "(order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM "
                                   "order_headers WHERE order_id IS NOT NULL)) OR (product_id IS NOT NULL "
                                   "AND product_id NOT IN (SELECT product_id FROM products "
                                   "WHERE product_id IS NOT NULL))")],
    }
    parts = []
    for s in FOUR:
        rules = [("not_null", nn(s)), ("length", ln(s))]
        if s.stored_as in rng:
            rules.append(("range", rng[s.stored_as]))
        rules.append(("duplicate_key", dup(s)))
        rules += extra.get(s.stored_as, [])
        for name, pred in rules:
            parts.append(f"SELECT '{s.stored_as}' AS \"table\", '{name}' AS rule, "
                         f"COUNT(*) FILTER (WHERE COALESCE({pred}, FALSE)) AS violations "
                         f"FROM {s.stored_as}")
    return "SELECT * FROM (" + _union(parts) + ") WHERE violations > 0"


VALIDATE_ORDER_TABLES_SQL = _validation_sql()

