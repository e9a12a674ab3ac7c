"""Physical-plan checks: no Python in batch jobs, pruned scans, bounded per-key windows."""

import contextlib
import io

import pytest

from rowkeeper.plans import changes, lines, lookups, tables, totals


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reconciliation_reads_only_needed_columns(spark, small):
    text = plan_text(totals.reconcile_order_totals(spark, small))
    assert "ReadSchema: struct<order_id:bigint,total_amount:decimal(14,2)>" in text
    assert "ReadSchema: struct<order_id:bigint,quantity:int,unit_price:decimal(12,2)>" in text


def test_lookup_filters_are_pushed(spark, small):
    text = plan_text(lookups.orders_by_customer_status(spark, small))
    assert "EqualTo(status,pending)" in text
    text = plan_text(lookups.orders_by_date(spark, small))
    assert "GreaterThanOrEqual(order_date" in text and "LessThan(order_date" in text


def test_bucketed_tables_reconcile_without_shuffle(spark, small, tmp_path):
    from rowkeeper.operators.totals import reconcile_totals
    from rowkeeper.sources.extracts import read_table
    from rowkeeper.sources.sinks import bucketed_write
    suffix = tmp_path.name.replace("-", "_")
    items = bucketed_write(read_table(spark, small, "order_items"), f"items_{suffix}", ["order_id"], 8,
                           str(tmp_path / "items"))
    orders = bucketed_write(read_table(spark, small, "order_headers"), f"orders_{suffix}", ["order_id"], 8,
                            str(tmp_path / "orders"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = reconcile_totals(orders, items)
        text = plan_text(result)
        assert "SortMergeJoin" in text and "Exchange" not in text
        assert result.count() == orders.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def test_hot_customer_partition_is_split(spark, small, tmp_path):
    """The marketplace customer's orders stay where they are read in validation, and are split across tasks in cascade joins."""
    from rowkeeper.operators.mutations import cascade_impact
    from rowkeeper.operators.validation import validate_tables
    from rowkeeper.sources.extracts import read_table
    frames = {}
    for name in ("customers", "products", "order_headers", "order_items"):
        path = str(tmp_path / name)
        read_table(spark, small, name).repartition(8).write.parquet(path)
        frames[name] = spark.read.parquet(path)
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        flagged = validate_tables(frames["customers"], frames["products"], frames["order_headers"],
                                  frames["order_items"])["order_headers"]
        impact = cascade_impact(frames["customers"], frames["order_headers"], frames["order_items"],
                                frames["customers"].select("customer_id"))
        flagged.collect()
        assert "hashpartitioning" not in plan_text(flagged)
        impact.collect()
        assert "SortMergeJoin(skew=true)" in plan_text(impact)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("job", [lines.totals_after_insert, lines.totals_after_update,
                                 lines.totals_after_update_new_only, lines.totals_after_delete],
                         ids=lambda job: job.__name__)
def test_totals_read_the_lines_once_more(spark, small, job):
    """Besides the one read that finds the changes of stored lines."""
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [order_item_id") == 1


def test_repeated_deliveries_are_found_on_few_columns(spark, small):
    text = plan_text(lookups.customers_by_email(spark, small))
    assert "after:struct<email:string>" in text


def test_stored_rows_stream_past_changed_keys(spark, small):
    for df in (lines.totals_after_update(spark, small), lines.replay_item_batches(spark, small)):
        assert "ShuffledHashJoin LeftAnti" in plan_text(df)


def test_sales_report_does_not_multiply_its_rows(spark, small):
    assert "Expand" not in plan_text(totals.sales_report(spark, small))


def test_the_ledger_is_not_broadcast(spark, small):
    from rowkeeper.plans.apply import pending_feeds
    for df in pending_feeds(spark, small, spark.range(9).withColumnRenamed("id", "change_id")).values():
        assert "BroadcastHashJoin" not in plan_text(df)


def test_accepted_changes_are_hashed_by_partition(spark):
    from rowkeeper.operators.apply import _keys_after
    accepted = spark.range(9).selectExpr("id _k", "id % 2 = 0 _present")
    assert "ShuffledHashJoin LeftAnti" in plan_text(_keys_after(spark.range(99), accepted, "id"))


def test_keys_of_emails_are_not_broadcast(spark, small):
    assert "BroadcastHashJoin" not in plan_text(lookups.near_equal_emails(spark, small))
