"""Pieces shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators.numbering import number_rows


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def number_within(df: DataFrame, group: str, order_by: list[str], out: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in ``order_by`` order.

    All rows are numbered at once in (group, order) order, so a group that
    holds most rows is spread over many tasks; a group's first number is then
    subtracted.  ``group`` must have few distinct values: one row for each is
    broadcast.
    """
    numbered = number_rows(df, [group, *order_by], "_number", start=0)
    first = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_number").alias("_first"))
    return (numbered.join(F.broadcast(first), F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(out, F.col("_number") - F.col("_first"))
            .drop("_number", "_group", "_first"))
