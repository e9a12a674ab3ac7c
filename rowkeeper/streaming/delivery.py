"""Exactly-once delivery of a redelivering feed, and validated ingest of line inserts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.functions.money import does_not_fit
from rowkeeper.operators.keys import key_set
from rowkeeper.session import cut
from rowkeeper.sources.sinks import finished, write_if_absent
from rowkeeper.spec import ORDER_ITEMS
from rowkeeper.streaming.aggregates import last_version, publish_to
from rowkeeper.streaming.common import feed_stream, read_or_none, run_to_end


def _keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct keys of a static table, kept hash-partitioned on the key, so each
    micro-batch's stream-static join shuffles only the batch's own rows."""
    return (df.select(col).filter(F.col(col).isNotNull()).distinct()
            .repartition(col).persist(StorageLevel.MEMORY_AND_DISK))


def stream_apply_once(spark: SparkSession, ledger: DataFrame, source: str, out: str,
                      feed: str = "item_changes", files_per_trigger: int | None = None) -> DataFrame:
    """Deliver each change not in ``ledger`` exactly once, however late it arrives.

    Deduplication state holds the delivered ids (no watermark, so no late
    change is lost); the file sink's commit log makes each micro-batch's
    output appear exactly once across restarts.
    """
    applied = _keys(ledger, "change_id")
    delivered = (feed_stream(spark, source, feed, files_per_trigger)
                 .dropDuplicates(["change_id"])
                 .join(applied, "change_id", "left_anti"))
    try:
        run_to_end(delivered.writeStream.format("parquet").outputMode("append")
                   .option("path", f"{out}/delivered")
                   .option("checkpointLocation", f"{out}/checkpoint"))
    finally:
        applied.unpersist()
    return spark.read.parquet(f"{out}/delivered")


def stream_apply_within_horizon(spark: SparkSession, ledger: DataFrame, source: str, out: str, horizon: str = "1 day",
                                feed: str = "item_changes", files_per_trigger: int | None = None) -> DataFrame:
    """Deliver each change not in ``ledger`` once, while remembering only those of the last ``horizon``.

    The stream's state holds the change ids since its watermark: the latest
    change seen so far, less the horizon.  So its size follows the feed's rate,
    not its length.  A change older than that is neither delivered nor known to
    be a redelivery.  At the end of each run, the changes that arrived in it are
    therefore compared with what was delivered, read back only as far as the
    oldest of them.  Those never seen before are kept too, marked ``late``.

    Returns all changes so far: ``change_id, op, ts, before, after, late``, one row for each.
    """
    applied = _keys(ledger, "change_id")
    version = last_version(spark, out)
    arrived = feed_stream(spark, source, feed, files_per_trigger)
    timely = (arrived.withColumn("_at", F.col("ts").cast("timestamp")).withWatermark("_at", horizon)
              .dropDuplicatesWithinWatermark(["change_id"]).drop("_at").join(applied, "change_id", "left_anti"))
    try:
        # Arrivals are noted first: a file that comes in between is then delivered, not taken for late.
        run_to_end(arrived.writeStream.foreachBatch(publish_to(out, version)).option("checkpointLocation", f"{out}/checkpoint-arrived"))
        run_to_end(timely.writeStream.format("parquet").outputMode("append")
                   .option("path", f"{out}/delivered").option("checkpointLocation", f"{out}/checkpoint"))
    finally:
        applied.unpersist()
    delivered = spark.read.parquet(f"{out}/delivered")
    late = spark.read.parquet(finished(spark, f"{out}/versions/{version}")) if version else delivered.limit(0)
    new = read_or_none(spark, f"{out}/published/after={version}")
    if new is not None:
        oldest = new.agg(F.min("ts")).first()[0]
        seen = (delivered.filter(F.col("ts") >= F.lit(oldest)).select("change_id").unionByName(late.select("change_id"))
                .unionByName(ledger.select("change_id")))
        missed = new.select(delivered.columns).distinct().join(seen, "change_id", "left_anti")
        write_if_absent(late.unionByName(missed), f"{out}/versions/{version + 1}")
        late = spark.read.parquet(finished(spark, f"{out}/versions/{version + 1}"))
    return delivered.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))


def _rule_reasons(inserts: DataFrame, orders: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """``change_id, order_item_id, line, reasons`` with every rule except the in-feed duplicate."""
    line = F.col("after")
    cols = ORDER_ITEMS.column_names
    flagged = (inserts.select("change_id", line.alias("line"))
               .withColumn("order_item_id", F.col("line.order_item_id"))
               .withColumn("_oid", F.col("line.order_id"))
               .withColumn("_pid", F.col("line.product_id"))
               .join(key_set(orders, "order_id", "_oid").withColumn("_has_order", F.lit(True)), "_oid", "left")
               .join(key_set(products, "product_id", "_pid").withColumn("_has_product", F.lit(True)), "_pid", "left")
               .join(key_set(items, "order_item_id").withColumn("_stored", F.lit(True)), "order_item_id", "left"))
    null_any = F.lit(False)
    for c in cols:
        null_any = null_any | F.col(f"line.{c}").isNull()
    checks = [
        ("not_null", null_any),
        ("range", does_not_fit(F.col("line.unit_price"), 10, 2)),
        ("orphan_order", F.col("_oid").isNotNull() & F.col("_has_order").isNull()),
        ("orphan_product", F.col("_pid").isNotNull() & F.col("_has_product").isNull()),
        ("duplicate_key", F.col("_stored").isNotNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(p, F.lit(n)) for n, p in checks]))
    return flagged.select("change_id", "order_item_id", "line", reasons.alias("reasons"))


def _winners(outcomes: DataFrame) -> DataFrame:
    """Per key, the lowest-change_id insert that breaks no rule: ``order_item_id, change_id, line``."""
    return (outcomes.filter(F.size("reasons") == 0)
            .groupBy("order_item_id")
            .agg(F.min_by(F.struct("change_id", "line"), "change_id").alias("_w"))
            .select("order_item_id", "_w.change_id", "_w.line"))


def final_decisions(outcomes: DataFrame) -> DataFrame:
    """Per insert: accepted, and its sorted reasons, including a duplicate of an
    accepted insert with a lower change_id.  ``broken`` are the reasons without that one."""
    winners = _winners(outcomes).select("order_item_id", F.col("change_id").alias("_winner"))
    dup = F.col("_winner").isNotNull() & (F.col("_winner") < F.col("change_id"))
    reasons = F.array_sort(F.array_distinct(F.when(dup, F.array_append("reasons", F.lit("duplicate_key")))
                                            .otherwise(F.col("reasons"))))
    return (outcomes.join(winners, "order_item_id", "left")
            .select("change_id", "order_item_id", (F.size(reasons) == 0).alias("accepted"),
                    reasons.alias("reasons"), F.col("reasons").alias("broken"), "line"))


def _decided(spark: SparkSession, out: str, version: int, after: int = 0) -> DataFrame | None:
    """The latest decision on each insert from the versions ``after + 1`` to ``version``, None if there are none.

    Version n also holds what the versions before it decided, back to n without its
    lowest set bit.  So all decisions are in as many tables as ``version``
    has bits set, and each row is rewritten a logarithmic number of times.
    """
    parts = None
    while version > after:
        part = spark.read.parquet(finished(spark, f"{out}/versions/{version}")).withColumn("_version", F.lit(version))
        parts = part if parts is None else parts.unionByName(part)
        version &= version - 1
    if parts is None:
        return None
    rest = [c for c in parts.columns if c not in ("change_id", "order_item_id", "_version")]
    return (parts.groupBy("change_id", "order_item_id").agg(F.max_by(F.struct(*rest), "_version").alias("_last"))
            .select("change_id", "order_item_id", "_last.*"))


def ingested(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The ``order_items`` that validated ingest accepted so far, or its ``quarantine``."""
    decided = _decided(spark, out, last_version(spark, out))
    if table == "order_items":
        return decided.filter("accepted").select("line.*")
    return decided.filter("NOT accepted").select("change_id", "reasons", "line.*")


def stream_validated_ingest(spark: SparkSession, items: DataFrame, orders: DataFrame,
                            products: DataFrame, source: str, out: str,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Validate line inserts as they arrive; accepted lines form a table, the rest a quarantine.

    The stream publishes each insert once.  At the end of a run, the new ones are
    judged in one batch, where AQE can split hot parents, against the tables
    as they are then.  Of earlier inserts, only those with the same line ids
    are looked at again, since a late insert with a lower change_id displaces an
    accepted one.  The run's decisions become the next version (see
    :func:`_decided`).  A restart without new inserts writes nothing, and
    one after a stop judges the published inserts anew.  :func:`ingested`
    reads both tables.  Returns the decision per insert.
    """
    version = last_version(spark, out)
    inserts = (feed_stream(spark, source, "item_changes", files_per_trigger).filter(F.col("op") == "I")
               .select("change_id", "after").dropDuplicates(["change_id"]))
    run_to_end(inserts.writeStream.foreachBatch(publish_to(out, version)).option("checkpointLocation", f"{out}/checkpoint"))
    new = read_or_none(spark, f"{out}/published/after={version}")
    if new is not None:
        judged = cut(_rule_reasons(new.dropDuplicates(["change_id"]), orders, products, items))
        if version:
            low, high = (F.lit(v).cast("bigint") for v in judged.agg(F.min("order_item_id"), F.max("order_item_id")).first())
            same_line = (_decided(spark, out, version).filter(F.col("order_item_id").between(low, high))
                         .join(key_set(judged, "order_item_id"), "order_item_id", "left_semi"))
            judged = judged.unionByName(same_line.select("change_id", "order_item_id", "line", F.col("broken").alias("reasons")))
        decisions = cut(final_decisions(judged))
        earlier = _decided(spark, out, version, after=version & (version + 1))
        if earlier is not None:
            decisions = decisions.unionByName(earlier.join(decisions.select("change_id"), "change_id", "left_anti"))
        # Sorted by line id, so that a later run reads only the files around its own lines.
        version += 1
        write_if_absent(decisions.repartitionByRange("order_item_id").sortWithinPartitions("order_item_id"), f"{out}/versions/{version}")
    decided = _decided(spark, out, version)
    if decided is None:
        return spark.createDataFrame([], "change_id bigint, order_item_id bigint, accepted boolean, "
                                         "reasons array<string>")
    return decided.select("change_id", "order_item_id", "accepted", "reasons")
