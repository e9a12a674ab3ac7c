"""Replay ledger batches of line changes in order, resumable after a stop.

State carried between rounds is limited to the rows of keys the ledger
touches; untouched lines are only read once, at the end.  Each round reads
the previous round's state from what it wrote, which also cuts lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rowkeeper.operators import lines as LN
from rowkeeper.operators.keys import among
from rowkeeper.operators.scan import running_sum
from rowkeeper.session import cut

FEED = "item_changes"
#: Most files that hold the changes of one round.
FILES_PER_ROUND = 16


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def batch_rounds(entries: DataFrame, round_changes: int) -> DataFrame:
    """``batch_id, round``: consecutive batches in rounds of about ``round_changes`` changes.

    Batch sizes and their running total come from a chunked prefix sum, not
    from a single-task window.
    """
    sizes = (entries.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_all", F.lit(0)))
    running = running_sum(sizes, "_all", "batch_id", F.col("_n"), "_upto", width=4096)
    return running.select("batch_id", F.floor((F.col("_upto") - F.col("_n")) / F.lit(round_changes)).alias("round"))


def replay_batches(spark: SparkSession, items: DataFrame, changes: DataFrame, ledger: DataFrame,
                   out: str, round_changes: int = 1_000_000) -> DataFrame:
    """Apply the ledger's line batches to ``items`` in batch order; returns the final lines.

    A rerun continues after the last finished batch, also if the ledger has
    grown: lines that no finished batch names are taken from ``items``.
    """
    entries = ledger.filter(F.col("feed") == FEED).select("change_id", "batch_id")
    progress = _read_or_none(spark, f"{out}/progress")
    done = None
    state_path = None
    if progress is not None:
        last = progress.orderBy(F.col("batch_id").desc()).first()
        if last is not None:
            done, state_path = last.batch_id, last.state
    pending = entries if done is None else entries.filter(F.col("batch_id") > done)
    rounds = cut(batch_rounds(pending, round_changes))
    # The feed is read once: each round then reads its own folder.
    feed = f"{out}/feed/{uuid.uuid4().hex[:8]}"
    fed = changes.join(pending, "change_id").join(rounds, "batch_id").drop("batch_id")
    (fed.repartition("round", F.pmod("change_id", F.lit(FILES_PER_ROUND)))
     .write.partitionBy("round").parquet(feed))
    by_round = spark.read.schema(fed.schema).parquet(feed)  # no file if nothing is pending
    named = by_round.select(LN.image_key_column().alias(LN.KEY))
    if state_path is None:
        keys = cut(named.distinct())
        state = cut(among(items, keys, LN.KEY))
    else:
        finished = entries.filter(F.col("batch_id") <= done)
        settled = cut(changes.join(finished, "change_id", "left_semi")
                      .select(LN.image_key_column().alias(LN.KEY)).distinct())
        keys = cut(named.unionByName(settled).distinct())
        state = cut(among(spark.read.parquet(state_path), settled, LN.KEY)
                    .unionByName(among(items, keys.join(settled, LN.KEY, "left_anti"), LN.KEY)))
    for (number,) in rounds.select("round").distinct().orderBy("round").collect():
        effective = cut(LN.effective_changes(state, by_round.filter(F.col("round") == number).drop("round")).filter("_effective"))
        path = f"{out}/state/round={number}-{uuid.uuid4().hex[:8]}"
        LN.lines_after(state, effective).write.parquet(path)
        (rounds.filter(F.col("round") == number).select("batch_id", F.lit(path).alias("state"))
         .write.mode("append").parquet(f"{out}/progress"))
        state = spark.read.parquet(path)
    return among(items, keys, LN.KEY, "left_anti").unionByName(state)
