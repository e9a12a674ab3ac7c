"""Apply the four change feeds to the four order tables, once.

Outputs are written as ``<table>.parquet`` folders, so an output folder is
itself a valid input folder for the next run.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.functions.time import ts_literal
from rowkeeper.operators.apply import FEED_OF, apply_changes, summary
from rowkeeper.operators.keys import among
from rowkeeper.plans.common import DEFAULT_NOW, Tables
from rowkeeper.session import at_once, run_dir
from rowkeeper.sources.extracts import read_table
from rowkeeper.sources.sinks import table_exists

TABLE_NAMES = ("customers", "products", "order_headers", "order_items")


def _write_applied(spark: SparkSession, applied, tables: dict[str, DataFrame], out: str) -> DataFrame:
    parts = {**{f"{name}.parquet": df for name, df in applied.tables.items()}, "rejects": applied.rejects, "log": applied.log}
    at_once(spark, *(partial(df.write.parquet, f"{out}/{name}") for name, df in parts.items()))
    after = {n: spark.read.parquet(f"{out}/{n}.parquet") for n in TABLE_NAMES}
    return summary(tables, after, spark.read.parquet(f"{out}/log"), spark.read.parquet(f"{out}/rejects"))


def apply_row_changes(spark: SparkSession, root: str, now: str = DEFAULT_NOW,
                      out: str | None = None) -> DataFrame:
    """Apply one mixed batch from the four feeds with every rule and trigger effect.

    Writes the four new tables, the rejected changes with reasons and a log
    of net, cascaded and refreshed rows; returns per-table counts.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "apply_row_changes")
    tables = {n: getattr(t, n) for n in TABLE_NAMES}
    feeds = {FEED_OF[n]: getattr(t, FEED_OF[n]) for n in TABLE_NAMES}
    return _write_applied(spark, apply_changes(tables, feeds, now), tables, out)


def pending_feeds(spark: SparkSession, root: str, ledger: DataFrame) -> dict[str, DataFrame]:
    """The changes of each feed that the ``ledger`` does not hold.

    The ledger holds every change ever applied, so it is never sent to the driver to be broadcast.
    """
    return {FEED_OF[n]: among(read_table(spark, root, FEED_OF[n]), ledger, "change_id", "left_anti") for n in TABLE_NAMES}


def apply_changes_once(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None,
                       state_root: str | None = None) -> DataFrame:
    """Apply only the feed changes the ledger does not hold; write the next snapshot
    and the extended ledger.

    Tables and ledger come from ``state_root`` (default ``root``), feeds from
    ``root``.  Work goes to a fresh attempt folder; a one-row commit table
    naming it is written last, so a rerun after a stop either finds the commit
    and returns its result or starts a new attempt.  Rejected changes are
    recorded too, so they are not retried.
    """
    out = out or run_dir(spark, "apply_changes_once")
    commit = f"{out}/commit"
    if table_exists(spark, commit):
        return spark.read.parquet(f"{spark.read.parquet(commit).first().attempt}/summary")
    state = Tables(spark, state_root or root)
    attempt = f"{out}/attempt-{uuid.uuid4().hex[:12]}"
    ledger = state.applied_changes
    pending = pending_feeds(spark, root, ledger)
    tables = {n: getattr(state, n) for n in TABLE_NAMES}
    result = _write_applied(spark, apply_changes(tables, pending, now), tables, attempt)
    batch = (ledger.agg(F.max("batch_id")).first()[0] or 0) + 1
    entries = None
    for feed, changes in pending.items():
        part = changes.select("change_id").distinct().select(
            "change_id", F.lit(feed).alias("feed"), F.lit(batch).cast("bigint").alias("batch_id"),
            ts_literal(now).alias("applied_at"))
        entries = part if entries is None else entries.unionByName(part)
    ledger.unionByName(entries).write.parquet(f"{attempt}/applied_changes.parquet")
    added = spark.read.parquet(f"{attempt}/applied_changes.parquet").filter(F.col("batch_id") == batch)
    ledger_row = added.agg(F.count(F.lit(1)).alias("rows_after")).select(
        F.lit("applied_changes").alias("table"), F.lit(None).cast("bigint").alias("rows_before"),
        "rows_after")
    result.unionByName(ledger_row, allowMissingColumns=True).write.parquet(f"{attempt}/summary")
    spark.createDataFrame([(attempt,)], "attempt string").write.parquet(commit)
    return spark.read.parquet(f"{attempt}/summary")
