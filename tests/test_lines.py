from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowkeeper.operators.feeds import one_per_change, well_formed
from rowkeeper.operators.replay import replay_batches
from rowkeeper.plans import lines
from rowkeeper.plans.common import Tables
from tests import linesim
from tests.conftest import data
from tests.oracle import assert_same, norm

CASES = [
    (lines.totals_after_insert, lines.TOTALS_AFTER_INSERT_SQL),
    (lines.totals_after_update, lines.TOTALS_AFTER_UPDATE_SQL),
    (lines.totals_after_update_new_only, lines.TOTALS_AFTER_UPDATE_NEW_ONLY_SQL),
    (lines.totals_after_delete, lines.TOTALS_AFTER_DELETE_SQL),
    (lines.apply_item_changes, lines.APPLY_ITEM_CHANGES_SQL),
    (lines.rollback_item_changes, lines.ROLLBACK_ITEM_CHANGES_SQL),
    (lines.replay_item_batches, lines.REPLAY_ITEM_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data(scale)
    assert_same(job(spark, root), root, sql)


def as_counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_apply_equals_change_by_change_simulation(spark, tmp_path, scale):
    root = data(scale)
    items, changes, _ = linesim.load(root)
    want, _ = linesim.apply(items, changes)
    out = str(tmp_path / "apply")
    lines.apply_item_changes(spark, root, out=out).collect()
    got = spark.read.parquet(f"{out}/order_items").select(*linesim.COLS).collect()
    assert as_counter(got) == as_counter(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_resumes_and_equals_one_pass(spark, tmp_path, scale):
    root = data(scale)
    items, changes, ledger = linesim.load(root)
    in_ledger = {c for c, _ in ledger}
    want, _ = linesim.apply(items, [c for c in changes if c[0] in in_ledger])
    out = str(tmp_path / "replay")
    # Replay the first half of the ledger, then continue with the whole of it.
    tables = Tables(spark, root)
    half = sorted({b for _, b in ledger})[len({b for _, b in ledger}) // 2]
    replay_batches(spark, tables.order_items, well_formed(one_per_change(tables.item_changes)),
                   tables.applied_changes.filter(F.col("batch_id") <= half), out, round_changes=20).collect()
    first = spark.read.parquet(f"{out}/progress").agg(F.max("batch_id")).first()[0]
    got = lines.replay_item_batches(spark, root, out=out, round_changes=20).collect()
    assert as_counter(got) == as_counter(want)
    progress = spark.read.parquet(f"{out}/progress")
    assert progress.count() == len({b for _, b in ledger})
    assert progress.filter(F.col("batch_id") <= first).count() < progress.count()
