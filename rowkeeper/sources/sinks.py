"""Writing tables: once only, clustered for lookups, or as a filtered subset."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rowkeeper.operators.numbering import number_rows


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def finished(spark: SparkSession, path: str) -> str | None:
    """The folder with the finished table of :func:`write_if_absent`, or None."""
    commits = f"{path}/commits"
    if not table_exists(spark, commits):
        return None
    first = spark.read.parquet(commits).orderBy("attempt").first()
    return first and first.attempt


def write_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` under ``path`` unless a finished table is there; True if written.

    Each attempt has a folder of its own, and a one-row commit that names it
    is written last.  So a write that was cut short is never taken for a table,
    and nothing is overwritten.  :func:`finished` names the folder to read.
    """
    spark = df.sparkSession
    if finished(spark, path):
        return False
    attempt = f"{path}/attempt-{uuid.uuid4().hex[:12]}"
    df.write.parquet(attempt)
    (spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
     .write.parquet(f"{path}/commits/id={uuid.uuid4().hex[:12]}"))
    return True


def clustered_write(df: DataFrame, path: str, keys: list[str | Column],
                    partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``keys``.

    Each file then covers a narrow, barely overlapping range of the leading
    key, so Parquet min/max statistics let a lookup on the keys skip most
    files -- the job the secondary indexes do in the database.
    """
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.parquet(path)


def two_key_write(df: DataFrame, path: str, first: str, second: str, side: int = 8) -> None:
    """Write ``df`` as ``side * side`` files of equal size, so that lookups by either key skip most of them.

    The rows are cut into ``side`` strips of equal size by the first key, and
    each strip into as many by the second.  A file thus covers a narrow range of
    both keys, and a lookup reads about one file in ``side``.  A value that many
    rows share is spread over several files; it does not make one large.
    """
    total = df.count()
    part = lambda at, parts: F.floor(F.col(at) * parts / F.lit(max(total, 1))).cast("int")
    strips = number_rows(df, [first, second], "_at", start=0).withColumn("_strip", part("_at", side)).drop("_at")
    cells = number_rows(strips, ["_strip", second, first], "_at", start=0).withColumn("_cell", part("_at", side * side))
    cells.repartitionById(side * side, F.col("_cell")).select(df.columns).write.parquet(path)


def subset_write(df: DataFrame, path: str, predicate: Column, keys: list[str | Column]) -> None:
    """Store only rows matching a time-independent ``predicate``, clustered on ``keys``
    (a partial index)."""
    clustered_write(df.filter(predicate), path, keys)


def jdbc_read(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel extract: ``partitions`` range queries on the numeric ``key``.

    Rows outside ``[lower, upper]`` are still read (by the first and last
    range), so no row is lost when the bounds are stale.
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def jdbc_write(df: DataFrame, url: str, table: str, batch_size: int = 10000,
               partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Parallel bulk load, ``batch_size`` rows per round trip, one connection per partition."""
    out = df.repartition(partitions) if partitions else df
    (out.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def jdbc_load_tables(tables: list[tuple[str, DataFrame]], url: str,
                     properties: dict[str, str] | None = None) -> None:
    """Load tables in the given (parent-first) order, so foreign keys always find parents."""
    for name, df in tables:
        jdbc_write(df, url, name, properties=properties)


def bucketed_write(df: DataFrame, table: str, keys: list[str], buckets: int, path: str) -> DataFrame:
    """Store ``df`` as a catalog table at ``path``, hash-bucketed and sorted on ``keys``.

    Tables bucketed on the same keys with the same bucket count join and
    aggregate on those keys without a shuffle (for example order_items and
    the orders table on order_id, for repeated reconciliation).  Returns the
    table.
    """
    (df.write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
