"""Running order totals and stock levels from change streams.

Both are streaming aggregations in update mode: a change is deduplicated by
``change_id`` (state kept without a watermark, because a late change must
still count -- use a RocksDB state store when the id set is large), turned
into signed amounts, and summed per key together with the seed, which enters
as a stream of its own.  After each micro-batch the keys it changed are
published under a folder named by batch id.

When a run has caught up with its feed, it merges what it published into the
next version of the result, one row for each key.  The next run publishes after
that version and never reads what came before, so reading costs as much as
there are keys, not as much as was ever published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.functions.money import WIDE, line_amount
from rowkeeper.operators.totals import line_totals
from rowkeeper.sources.sinks import finished, write_if_absent
from rowkeeper.streaming.common import feed_stream, read_or_none, run_to_end


def signed_line_amounts(changes: DataFrame) -> DataFrame:
    """``order_id, amount``: +after amount under the after order, -before amount under
    the before order.  A NULL image adds nothing; a NULL factor adds 0."""
    def side(img: str, sign: int):
        amount = F.coalesce(line_amount(F.col(f"{img}.quantity"), F.col(f"{img}.unit_price")),
                            F.lit(0)) * F.lit(sign)
        return F.struct(F.col(f"{img}.order_id").alias("order_id"), amount.cast(WIDE).alias("amount"))
    return (changes.select(F.explode(F.array(side("after", 1), side("before", -1))).alias("s"))
            .select("s.*").filter(F.col("order_id").isNotNull()))


def last_version(spark: SparkSession, out: str) -> int:
    """The number of finished versions under ``out``, found in logarithmic time; they are numbered from 1."""
    done = lambda n: finished(spark, f"{out}/versions/{n}") is not None
    low, high = 0, 1
    while done(high):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if done(middle) else (low, middle)
    return low


def merge_published(spark: SparkSession, out: str, version: int, key: str, value: str) -> DataFrame:
    """Merge what was published after ``version`` into the next one, and return the current result.

    Call it only when the stream has ended, with every batch complete.  A stop
    before the new version is finished leaves the old one in force.
    """
    newer = read_or_none(spark, f"{out}/published/after={version}")
    rows = None if newer is None else newer.select(key, value, "batch_id")
    if version:
        old = spark.read.parquet(finished(spark, f"{out}/versions/{version}"))
        if rows is None:
            return old
        rows = rows.unionByName(old.withColumn("batch_id", F.lit(-1)))
    target = f"{out}/versions/{version + 1}"
    write_if_absent(rows.groupBy(key).agg(F.max_by(value, "batch_id").alias(value)), target)
    return spark.read.parquet(finished(spark, target))


def _seed_stream(spark: SparkSession, seed: DataFrame, path: str) -> DataFrame:
    """Write ``seed`` once and read it back as a stream, so that it enters the
    same stateful aggregation as the changes (its first micro-batch)."""
    write_if_absent(seed, path)
    return spark.readStream.schema(seed.schema).parquet(finished(spark, path))


def publish_to(out: str, version: int):
    def publish(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch is written again with equal rows, so an attempt that was cut short does no harm.
        batch.write.parquet(f"{out}/published/after={version}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")
    return publish


def stream_order_totals(spark: SparkSession, items: DataFrame, source: str, out: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Keep order totals current from the line feed under ``source``; returns the final totals.

    The seed (each order's line total) is a second stream unioned with the
    signed change amounts, so the aggregation state always holds seed plus
    changes and each micro-batch publishes the totals it changed, with no join.
    """
    seed = line_totals(items).select("order_id", F.col("computed_total").cast(WIDE).alias("amount"))
    seeded = _seed_stream(spark, seed, f"{out}/seed")
    changes = feed_stream(spark, source, "item_changes", files_per_trigger).dropDuplicates(["change_id"])
    totals = (seeded.unionByName(signed_line_amounts(changes))
              .groupBy("order_id").agg(F.sum("amount").cast(WIDE).alias("total")))
    version = last_version(spark, out)
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(publish_to(out, version))
               .option("checkpointLocation", f"{out}/checkpoint"))
    return merge_published(spark, out, version, "order_id", "total")


def stream_stock_levels(spark: SparkSession, products: DataFrame, source: str, out: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Keep stock current from the delta feed under ``source``; returns the final stock.

    Opening stock is a second stream marked ``known``; deltas of products
    never seen in it are summed in state but never published.
    """
    opening = products.select("product_id", F.col("stock_quantity").cast("bigint").alias("amount"),
                              F.lit(True).alias("known"))
    seeded = _seed_stream(spark, opening, f"{out}/opening")
    deltas = (feed_stream(spark, source, "stock_deltas", files_per_trigger)
              .dropDuplicates(["change_id"])
              .filter(F.col("quantity_change").isNotNull())
              .select("product_id", F.col("quantity_change").cast("bigint").alias("amount"),
                      F.lit(False).alias("known")))
    stock = (seeded.unionByName(deltas).groupBy("product_id")
             .agg(F.sum("amount").alias("stock_quantity"), F.max("known").alias("known"))
             .filter(F.col("known")).drop("known"))
    version = last_version(spark, out)
    run_to_end(stock.writeStream.outputMode("update").foreachBatch(publish_to(out, version))
               .option("checkpointLocation", f"{out}/checkpoint"))
    return merge_published(spark, out, version, "product_id", "stock_quantity")
