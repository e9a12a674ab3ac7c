"""Shared pieces of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.sources.extracts import read_table

#: The statement clock used by the jobs that stamp rows, unless given.
DEFAULT_NOW = "2025-03-01 00:00:00"


class Tables:
    """Lazy access to the staged tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
