"""Refuse rows until the four order tables satisfy every declared rule together.

Keys are judged table by table, parents first, so that children of refused
parents are refused too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.keys import grouped_by_key, key_set
from rowkeeper.operators.validation import row_checks
from rowkeeper.spec import CUSTOMERS, TableSpec


def judge_keys(df: DataFrame, spec: TableSpec, kept: dict[str, DataFrame]) -> DataFrame:
    """One row per key of ``df`` with ``reason``: why the key is refused, or NULL.

    Exact copies count as one row.  The first reason that holds is given:

    * ``key``     rows of the key differ (one of them is returned)
    * ``value``   a required value is missing, a text too long or an amount too large
    * ``email``   a customer with a lower id and neither fault has the same email
    * ``parent``  a foreign key names no row of ``kept``, the parents' kept rows by table name
    """
    row = F.struct(*df.columns)
    rows = (grouped_by_key(df, spec.key, F.min(row).alias("_row"), F.max(row).alias("_other"))
            .select("_row.*", (~F.col("_row").eqNullSafe(F.col("_other"))).alias("_differ")))
    faulty = reduce(lambda a, b: a | b, (check for _, check in row_checks(spec)))
    reason = F.when(F.col("_differ"), "key").when(faulty, "value")
    judged = rows.withColumn("reason", reason).drop("_differ")
    if spec is CUSTOMERS:
        first = grouped_by_key(judged.filter("reason IS NULL"), "email", F.min("customer_id").alias("_first"))
        judged = judged.join(first, "email", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("customer_id") > F.col("_first"), "email")))
    for fk in spec.foreign_keys:
        parents = key_set(kept[fk.parent], fk.parent_column, fk.column).withColumn("_parent", F.lit(True))
        judged = judged.join(parents, fk.column, "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_parent").isNull(), "parent"))).drop("_parent")
    return judged.select(*df.columns, "reason")
