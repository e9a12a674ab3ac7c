"""Validate the four order tables against every declared rule at once.

Each row gets the array of rules it breaks (a row may break several):

* ``not_null``       a required column is NULL
* ``length``         text longer than declared, in characters, no trimming
* ``range``          money not fitting its declared decimal type
* ``duplicate_key``  the key value is held by another row too
* ``duplicate_email`` (customers) the exact email of a row with another customer_id
* ``orphan``         a non-NULL foreign key without a parent row (parents as given)

Key and email checks aggregate the key first and join the offending keys
back, so that only keys and flags -- never whole groups -- move to one task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions.money import does_not_fit
from rowkeeper.functions.text import length_in
from rowkeeper.operators.constraints import MONEY_RULES
from rowkeeper.operators.keys import grouped_by_key, key_set, mark_keys
from rowkeeper.session import at_once
from rowkeeper.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec

RULES = ("not_null", "length", "range", "duplicate_key", "duplicate_email", "orphan")


def _any(preds: list[Column]) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return grouped_by_key(df.filter(F.col(key).isNotNull()), key, F.count(F.lit(1)).alias("_n")).filter("_n > 1")


def _missing_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """The distinct keys in ``child_col`` that name no row of ``parent``."""
    return key_set(child, child_col).join(key_set(parent, parent_col, child_col), child_col, "left_anti")


def row_checks(spec: TableSpec, unit: str = "chars") -> list[tuple[str, Column]]:
    """The rules a single row can break on its own: not_null, length (in ``unit``:
    'chars' or 'utf16'), range."""
    checks: list[tuple[str, Column]] = [
        ("not_null", _any([F.col(c).isNull() for c in spec.required])),
    ]
    if spec.limited:
        checks.append(("length", _any([length_in(c.name, unit) > c.max_len for c in spec.limited])))
    money = [c for c in MONEY_RULES if c in spec.column_names]
    if money:
        checks.append(("range", _any([does_not_fit(c, *MONEY_RULES[c]) for c in money])))
    return checks


def reasons_of(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in checks]))


def flag_rules(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with a ``reasons`` array: the rules each row breaks (empty if none).

    Rules that need other rows are settled on distinct keys; the rows
    themselves are only joined to the keys that break them.
    """
    flagged = mark_keys(df, _repeated_keys(df, spec.key), spec.key, "_dup")
    checks = row_checks(spec)
    checks.append(("duplicate_key", F.col("_dup").isNotNull()))
    if spec is CUSTOMERS:
        shared = (grouped_by_key(df.filter(F.col("email").isNotNull()), "email",
                                 F.count_distinct("customer_id").alias("_ids"))
                  .filter("_ids > 1"))
        flagged = mark_keys(flagged, shared, "email", "_shared")
        checks.append(("duplicate_email", F.col("_shared").isNotNull()))
    orphan_preds = []
    for i, fk in enumerate(spec.foreign_keys):
        missing = _missing_keys(df, fk.column, parents[fk.parent], fk.parent_column)
        flagged = mark_keys(flagged, missing, fk.column, f"_missing{i}")
        orphan_preds.append(F.col(f"_missing{i}"))
    if orphan_preds:
        checks.append(("orphan", _any(orphan_preds)))
    return flagged.select(*df.columns, reasons_of(checks).alias("reasons"))


def validate_tables(customers: DataFrame, products: DataFrame, orders: DataFrame,
                    items: DataFrame) -> dict[str, DataFrame]:
    """Flag every row of the four tables; returns table name -> flagged rows."""
    parents = {"customers": customers, "orders": orders, "products": products}
    rows = [(customers, CUSTOMERS), (products, PRODUCTS), (orders, ORDERS), (items, ORDER_ITEMS)]
    flagged = at_once(items.sparkSession, *(partial(flag_rules, df, spec, parents) for df, spec in rows))
    return {spec.stored_as: df for (_, spec), df in zip(rows, flagged)}


def violation_counts(table: str, flagged: DataFrame) -> DataFrame:
    """``table, rule, violations`` from flagged rows."""
    return (flagged.filter(F.size("reasons") > 0)
            .select(F.explode("reasons").alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit(table).alias("table"), "rule", "violations"))
