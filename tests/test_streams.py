import datetime as dt
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowkeeper.plans import streams
from rowkeeper.streaming.aggregates import last_version, merge_published, publish_to
from rowkeeper.streaming.delivery import ingested, stream_apply_within_horizon
from tests.conftest import data
from tests.oracle import assert_same

CASES = [
    (streams.stream_order_totals, streams.STREAM_ORDER_TOTALS_SQL),
    (streams.stream_stock_levels, streams.STREAM_STOCK_LEVELS_SQL),
    (streams.stream_apply_once, streams.STREAM_APPLY_ONCE_SQL),
    (streams.stream_validated_item_ingest, streams.STREAM_VALIDATED_ITEM_INGEST_SQL),
]
FEED = {
    "stream_order_totals": "item_changes",
    "stream_stock_levels": "stock_deltas",
    "stream_apply_once": "item_changes",
    "stream_validated_item_ingest": "item_changes",
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_batch_twin(spark, job, sql, scale):
    root = data(scale)
    assert_same(job(spark, root), root, sql)


def split_feed(root, name, folder, parts=3):
    """Write the feed as ``parts`` files in arrival order (made-up split of the real feed)."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_restart_equals_batch_twin(spark, tmp_path, job, sql):
    root = data("sf0.01")
    name = FEED[job.__name__]
    staging, source = tmp_path / "staging", tmp_path / "source"
    staging.mkdir()
    source.mkdir()
    paths = split_feed(root, name, str(staging))
    out = str(tmp_path / "out")
    os.rename(paths[0], source / os.path.basename(paths[0]))
    job(spark, root, source=str(source), out=out, files_per_trigger=1).collect()
    for p in paths[1:]:
        os.rename(p, source / os.path.basename(p))
    result = job(spark, root, source=str(source), out=out, files_per_trigger=1)
    assert_same(result, root, sql)
    if job is streams.stream_apply_once:
        ids = Counter(r.change_id for r in spark.read.parquet(f"{out}/delivered").select("change_id").collect())
        assert max(ids.values()) == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingested_tables_hold_every_insert_once(spark, tmp_path, scale):
    root = data(scale)
    out = str(tmp_path / "ingest")
    for _ in range(2):  # the second run has no new input
        decisions = streams.stream_validated_item_ingest(spark, root, out=out, files_per_trigger=1)
        lines, quarantine = (ingested(spark, out, table) for table in ("order_items", "quarantine"))
        assert lines.columns == spark.read.parquet(f"{root}/order_items.parquet").columns
        assert (Counter(r.order_item_id for r in lines.collect())
                == Counter(r.order_item_id for r in decisions.filter("accepted").collect()))
        assert (Counter(r.change_id for r in quarantine.collect())
                == Counter(r.change_id for r in decisions.filter("NOT accepted").collect()))
    assert last_version(spark, out) == 1


def test_ingest_in_many_runs_equals_one_run(spark, tmp_path):
    """Made-up inserts of a few line ids arrive in five runs, in no order; some break a rule."""
    root, source, out = data("sf0.001"), tmp_path / "source", str(tmp_path / "ingest")
    source.mkdir()
    item = spark.read.parquet(f"{root}/order_items.parquet").first().asDict()
    order_id = spark.read.parquet(f"{root}/order_headers.parquet").first().order_id
    product_id = spark.read.parquet(f"{root}/products.parquet").first().product_id
    schema = pq.read_schema(os.path.join(root, "item_changes.parquet"))
    rng, seen = random.Random(3), {}
    ids = rng.sample(range(100), 40)
    for run in range(5):
        rows = []
        for cid in ids[8 * run:8 * run + 8]:
            key, orphan = rng.choice([None, *range(10 ** 15, 10 ** 15 + 8)]), rng.random() < 0.3
            seen[cid] = (key, orphan)
            rows.append({"change_id": cid, "op": "I", "ts": item["created_at"], "before": None,
                         "after": dict(item, order_item_id=key, order_id=-1 if orphan else order_id, product_id=product_id)})
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), str(source / f"item_changes-{run}.parquet"))
        got = {r.change_id: list(r.reasons) for r in
               streams.stream_validated_item_ingest(spark, root, source=str(source), out=out).collect()}
        want, taken = {}, set()
        for cid, (key, orphan) in sorted(seen.items()):
            want[cid] = ["duplicate_key"] * (key in taken) + ["not_null"] * (key is None) + ["orphan_order"] * orphan
            if not want[cid]:
                taken.add(key)
        assert got == want
    assert {r.order_item_id for r in ingested(spark, out, "order_items").collect()} == taken
    assert ingested(spark, out, "quarantine").count() == sum(map(bool, want.values()))


def test_replayed_batch_completes_a_partial_one(spark, tmp_path):
    out = str(tmp_path)
    batch = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    # Made up: an attempt of which only one row was written.
    batch.filter("k = 1").write.parquet(f"{out}/published/after=0/batch_id=0/attempt=partial")
    publish_to(out, 0)(batch, 0)
    got = merge_published(spark, out, 0, "k", "v")
    assert {(r.k, r.v) for r in got.collect()} == {(1, 10), (2, 20)}


def test_published_rows_are_merged_and_not_read_again(spark, tmp_path):
    out, want = str(tmp_path), {}
    for run in range(5):
        assert last_version(spark, out) == run
        for batch in (2 * run, 2 * run + 1):
            rows = [(batch % 3, batch), (100 + run, batch)]
            want |= dict(rows)
            publish_to(out, run)(spark.createDataFrame(rows, "k int, v int"), batch)
        # Made up: a merge that was stopped before it was finished.
        spark.createDataFrame([(1, -1)], "k int, v int").write.parquet(f"{out}/versions/{run + 1}/attempt-stopped")
        got = merge_published(spark, out, run, "k", "v")
        assert {r.k: r.v for r in got.collect()} == want and got.count() == len(want)
        assert all("/published/" not in path for path in got.inputFiles())
    assert merge_published(spark, out, 5, "k", "v").count() == len(want)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_feeds_stored_as_folders_are_read_whole(spark, tmp_path, job, sql):
    root, name = data("sf0.001"), FEED[job.__name__]
    spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same(job(spark, root, source=str(tmp_path)), root, sql)


def test_changes_beyond_the_horizon_are_marked_late(spark, tmp_path):
    """Made-up feed in three files: a redelivery in time, one too late, and a new change too late."""
    source, day = tmp_path / "source", dt.datetime(2025, 1, 1)
    source.mkdir()
    arrivals = [[(1, 0), (2, 1)], [(1, 0), (3, 1), (4, 40)], [(2, 1), (5, 2), (6, 41), (6, 41)]]
    schema = spark.read.parquet(f"{data('sf0.001')}/item_changes.parquet").schema
    ledger = spark.createDataFrame([(3,)], "change_id long")
    for i, rows in enumerate(arrivals):
        part = spark.createDataFrame([(c, "D", day + dt.timedelta(days=d), None, None) for c, d in rows], schema).coalesce(1)
        part.write.parquet(str(source / f"item_changes-{i}.parquet"))
        got = stream_apply_within_horizon(spark, ledger, str(source), str(tmp_path / "out"), "2 days", files_per_trigger=1)
        seen = Counter((r.change_id, r.late) for r in got.collect())
        assert {c for c, _ in seen} == {c for rows in arrivals[:i + 1] for c, _ in rows} - {3}
    assert seen == Counter([(1, False), (2, False), (4, False), (5, True), (6, False)])


def test_late_lower_insert_displaces_the_accepted_one(spark, tmp_path):
    root = data("sf0.001")
    source = tmp_path / "source"
    source.mkdir()
    item = spark.read.parquet(f"{root}/order_items.parquet").first().asDict()
    order_id = spark.read.parquet(f"{root}/order_headers.parquet").first().order_id
    product_id = spark.read.parquet(f"{root}/products.parquet").first().product_id
    # Made-up inserts of one new line id, arriving in the order 20 then 10.
    line = dict(item, order_item_id=10 ** 15, order_id=order_id, product_id=product_id)
    schema = pq.read_schema(os.path.join(root, "item_changes.parquet"))
    ts = item["created_at"]
    for i, cid in enumerate((20, 10)):
        table = pa.Table.from_pylist([{"change_id": cid, "op": "I", "ts": ts, "before": None,
                                       "after": line}], schema=schema)
        pq.write_table(table, str(source / f"item_changes-{i}.parquet"))
    out = str(tmp_path / "ingest")
    got = {r.change_id: (r.accepted, list(r.reasons)) for r in
           streams.stream_validated_item_ingest(spark, root, source=str(source), out=out,
                                                files_per_trigger=1).collect()}
    assert got == {10: (True, []), 20: (False, ["duplicate_key"])}
    assert ingested(spark, out, "order_items").count() == 1
