"""Read staged extracts and change feeds with their storage schema.

Passing the schema up front means no footer is sampled to infer it, and a
file written with an unexpected type fails loudly instead of silently
changing a column's type.  Only the columns a job selects are decoded:
Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.spec import STAGED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the staged table or feed ``name`` under folder ``root``."""
    reader = spark.read
    if name in STAGED:
        reader = reader.schema(STAGED[name])
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
