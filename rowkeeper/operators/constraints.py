"""Declared rules the database would enforce, checked over whole tables.

Spark accepts NULLs in NOT NULL columns, over-long text and duplicate keys
on Parquet without complaint, so each rule is an explicit check:

* column rules (not null, length, numeric range) are row-level predicates,
  counted for all columns of a table in one scan with one global aggregate;
* key rules (primary key, unique email) are aggregations by the key with
  map-side combine, so a key repeated millions of times costs one partial
  count per task in the shuffle;
* foreign keys are anti joins on non-NULL keys (AQE splits a hot key).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions.money import does_not_fit
from rowkeeper.functions.text import char_length, utf16_length
from rowkeeper.operators.keys import grouped_by_key
from rowkeeper.spec import TableSpec

#: Declared money types: (precision, scale) for each checked column.
MONEY_RULES = {"price": (10, 2), "unit_price": (10, 2), "total_amount": (12, 2)}


def _unpivot(row: DataFrame, table: str, names: list[str], values: list[str]) -> DataFrame:
    """Turn one wide row of per-column figures into one row per column."""
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(n).alias("column_name"),
                 *[F.col(f"{n}__{v}").alias(v) for v in values])
        for n in names])).alias("r")).select("r.*")


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table, column_name, null_rows`` for required columns holding NULLs."""
    cols = [c for c in spec.required if c in df.columns]
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__null_rows") for c in cols])
    return _unpivot(row, spec.stored_as, cols, ["null_rows"]).filter("null_rows > 0")


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table, column_name, limit_chars, over_chars, over_utf16`` for limited columns.

    Lengths count every character, blanks included; NULLs are skipped.  A
    character outside the basic plane is one code point but two UTF-16 units.
    """
    limited = [c for c in spec.limited if c.name in df.columns]
    aggs = []
    for c in limited:
        aggs += [F.count_if(char_length(c.name) > c.max_len).alias(f"{c.name}__over_chars"),
                 F.count_if(utf16_length(c.name) > c.max_len).alias(f"{c.name}__over_utf16"),
                 F.lit(c.max_len).alias(f"{c.name}__limit_chars")]
    row = df.agg(*aggs)
    return (_unpivot(row, spec.stored_as, [c.name for c in limited],
                     ["limit_chars", "over_chars", "over_utf16"])
            .filter("over_chars > 0 OR over_utf16 > 0"))


def numeric_range_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table, column_name, out_of_range, max_abs`` for money not fitting its declared type."""
    cols = [c for c in MONEY_RULES if c in df.columns and c in spec.column_names]
    aggs = []
    for c in cols:
        bad = does_not_fit(c, *MONEY_RULES[c])
        aggs += [F.count_if(bad).alias(f"{c}__out_of_range"),
                 F.max(F.when(bad, F.abs(F.col(c)))).cast("decimal(38,2)").alias(f"{c}__max_abs")]
    row = df.agg(*aggs)
    return _unpivot(row, spec.stored_as, cols, ["out_of_range", "max_abs"]).filter("out_of_range > 0")


def pk_duplicates(df: DataFrame, key: str, table: str) -> DataFrame:
    """``table, key_value, row_count, versions`` for keys held by two or more rows.

    ``versions`` counts distinct full rows (NULL equals NULL): 1 means exact
    repeats, more means conflicting versions.  Repeated keys are found from
    the key column alone; only their rows are then compared in full.
    """
    repeated = grouped_by_key(df, key, F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
    versions = (df.join(repeated.select(key), key, "left_semi")
                .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy(key).agg(F.count(F.lit(1)).alias("versions")))
    return (repeated.join(versions, key)
            .select(F.lit(table).alias("table"), F.col(key).cast("bigint").alias("key_value"),
                    "row_count", "versions"))


def email_occurrences(customers: DataFrame, inserts: DataFrame) -> DataFrame:
    """Who holds which email: ``email, kind, ident, stored, incoming``.

    A stored row is identified by its customer_id (kind 'k'); an incoming
    insert by its customer_id, or -- when that is NULL -- by its change_id
    as an identity of its own (kind 'n').  Inserts are ``change_id,
    customer_id, email`` rows.
    """
    stored = customers.select("email", F.lit("k").alias("kind"),
                              F.col("customer_id").alias("ident"),
                              F.lit(1).alias("stored"), F.lit(0).alias("incoming"))
    keyless = F.col("customer_id").isNull()
    incoming = inserts.select("email", F.when(keyless, "n").otherwise("k").alias("kind"),
                              F.coalesce("customer_id", "change_id").alias("ident"),
                              F.lit(0).alias("stored"), F.lit(1).alias("incoming"))
    return stored.unionByName(incoming).filter(F.col("email").isNotNull())


def unique_violations(occurrences: DataFrame) -> DataFrame:
    """``email, identities, stored, incoming`` for emails held by 2+ identities (exact)."""
    per_identity = (occurrences.groupBy("email", "kind", "ident")
                    .agg(F.max("stored").alias("stored"), F.sum("incoming").alias("incoming")))
    return (per_identity.groupBy("email")
            .agg(F.count(F.lit(1)).alias("identities"),
                 F.count_if((F.col("stored") == 1) & (F.col("kind") == "k")).alias("stored"),
                 F.sum("incoming").cast("bigint").alias("incoming"))
            .filter("identities > 1"))


def collation_key(c: Column, collation: str = "UNICODE_CI_AI") -> Column:
    """Comparison key ignoring case and accents (primary strength) and trailing spaces."""
    return F.collate(F.rtrim(c), collation)


def unique_violations_collated(occurrences: DataFrame, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """``min_customer_id, identities, spellings`` per group of emails equal under
    ``collation`` after trailing spaces are removed, for groups with 2+ identities."""
    keyed = (occurrences.select("email", "kind", "ident").distinct()
             .withColumn("_ckey", collation_key(F.col("email"), collation)))
    return (keyed.groupBy("_ckey")
            .agg(F.min(F.when(F.col("kind") == "k", F.col("ident"))).alias("min_customer_id"),
                 F.count_distinct("kind", "ident").alias("identities"),
                 F.count_distinct("email").alias("spellings"))
            .filter("identities > 1")
            .select("min_customer_id", "identities", "spellings"))


def fk_orphans(child: DataFrame, parent: DataFrame, fk: str, column: str,
               parent_column: str, child_key: str) -> DataFrame:
    """``fk, child_key, missing_key`` for child rows whose non-NULL key has no parent."""
    parents = parent.select(F.col(parent_column).alias(column))
    return (child.filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(F.lit(fk).alias("fk"), F.col(child_key).alias("child_key"),
                    F.col(column).alias("missing_key")))


def stacked_value_counts(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``column_name, value, rows, min_id`` for values of ``columns`` held by 2+ rows.

    One scan: each row is stacked into one (column, value) pair per column,
    then a single aggregation counts them.
    """
    pairs = df.select(id_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("p")).select(id_col, "p.*").filter(F.col("value").isNotNull())
    return (pairs.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(id_col).alias("min_id"))
            .filter("rows > 1"))


def upper_matches(users: DataFrame) -> DataFrame:
    """``id, username, matched_id``: ordered pairs of distinct users (u, w) with
    u.username equal to the full Unicode upper-case form of w.username."""
    u = users.select("id", "username")
    w = users.select(F.col("id").alias("matched_id"), F.upper("username").alias("username"))
    return u.join(w, "username").filter(F.col("id") != F.col("matched_id")).select(
        "id", "username", "matched_id")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_precondition(df: DataFrame, predicate: Column, expected: int) -> DataFrame:
    """A gate on a data change: ``matching`` rows satisfying ``predicate`` and
    ``run`` = whether that count equals ``expected`` (one row, one global aggregate).
    A change whose gate fails is skipped but still recorded as run."""
    return (df.agg(F.count_if(predicate).alias("matching"))
            .withColumn("run", F.col("matching") == F.lit(expected))
            .withColumn("marked_ran", F.lit(True)))


def upper_match(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals the upper-case form of ``value`` (stored text unchanged)."""
    return df.filter(F.col(column) == F.upper(F.lit(value)))
