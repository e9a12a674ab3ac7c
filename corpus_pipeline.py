"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept, and returns a DataFrame.  :func:`run` writes each result as Parquet
in the shared folder and gives the written table to the next stage, so that a
lost executor costs at most one stage.  All stages but the last return the
columns of ``documents``.

    python corpus_pipeline.py FOLDER     # the folder that holds documents.parquet
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from rowkeeper.llm import bpe, exact, language, neardup, packing, passages
from rowkeeper.session import build_session, run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or whose language is undecided."""
    return language.drop_undecided(docs)


def no_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of identical documents."""
    return exact.drop_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates: 0.8 similar by groups of five words."""
    return neardup.drop_near_duplicates(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return passages.cut_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and give each piece its place in a training sequence."""
    return packing.pack_documents(docs, bpe.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact_duplicates", no_copies),
    ("near_duplicates", no_near_copies),
    ("repeated_passages", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
