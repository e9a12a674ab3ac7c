"""Find the rows in which two stored copies of a table differ.

A snapshot is stored in buckets, by a hash of all columns, next to a small table
of checksums.  Two snapshots are compared by their checksums first.  Only buckets
that differ are read, so comparing large copies that differ in few rows reads
little of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Buckets of a snapshot; both must have as many.
BUCKETS = 256


def _stored(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(StructType([*columns, StructField("_bucket", IntegerType())])).parquet(f"{path}/rows")


def store_snapshot(df: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write ``df`` as a snapshot under the new folder ``path``."""
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets)).cast("int")
    df.withColumn("_bucket", bucket).repartition(buckets, "_bucket").write.partitionBy("_bucket").parquet(f"{path}/rows")
    df.limit(0).write.parquet(f"{path}/columns")  # a table without rows leaves no other trace of them
    stored = _stored(spark, path)
    # Sums, unlike exclusive ors, do not lose rows that occur twice; halves keep them from overflowing.
    digest = F.xxhash64(F.lit(1), *df.columns)
    (stored.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(digest, 32)).alias("high"),
                                   F.sum(digest.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"))
     .coalesce(1).write.parquet(f"{path}/checksums"))


def differing_buckets(spark: SparkSession, first: str, second: str) -> list[int]:
    """The buckets whose checksums differ, at most as many as a snapshot has."""
    a, b = (spark.read.parquet(f"{path}/checksums").select("_bucket", F.struct("n", "high", "low").alias(side))
            for path, side in ((first, "a"), (second, "b")))
    return sorted(row[0] for row in a.join(b, "_bucket", "full").filter("NOT a <=> b").select("_bucket").collect())


def compare_snapshots(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Each distinct row that does not occur equally often in both: its columns, ``first_count, second_count``."""
    differ = differing_buckets(spark, first, second)
    copies = []
    for path, counts in ((first, (1, 0)), (second, (0, 1))):
        rows = _stored(spark, path).filter(F.col("_bucket").isin(differ)).drop("_bucket")
        copies.append(rows.select("*", *(F.lit(n).cast("bigint").alias(f"{side}_count") for n, side in zip(counts, ("first", "second")))))
    columns = copies[0].columns[:-2]
    return (copies[0].unionByName(copies[1]).groupBy(*columns)
            .agg(F.sum("first_count").alias("first_count"), F.sum("second_count").alias("second_count"))
            .filter("first_count != second_count"))
