"""Jobs that apply order-line changes and keep order totals in step.

The line triggers recompute an order's total in full whenever one of its
lines is inserted, updated or deleted.  Here a whole batch of line changes
is applied at once and only the touched orders are recomputed: their lines
are semi-joined to the touched ids before the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.operators import lines as LN
from rowkeeper.operators.feeds import image_key, of_op, one_per_change, well_formed
from rowkeeper.operators.keys import among, grouped_by_key
from rowkeeper.operators.snapshots import compare_snapshots, store_snapshot
from rowkeeper.operators.totals import recompute_touched
from rowkeeper.plans.common import DEFAULT_NOW, Tables, written
from rowkeeper.session import cut, run_dir

KEY = LN.KEY
#: What an order's total is computed from.
AMOUNTS = ["order_id", "quantity", "unit_price"]


def write_totals_into_orders(orders: DataFrame, totals: DataFrame, path: str) -> None:
    """Write ``orders`` with the refreshed ``total_amount`` and ``updated_at`` of ``totals``."""
    fresh = totals.select("order_id", F.col("total_amount").alias("_total"),
                          F.col("updated_at").alias("_stamp"), F.lit(True).alias("_hit"))
    out = []
    for c in orders.columns:
        if c == "total_amount":
            out.append(F.when(F.col("_hit"), F.col("_total").cast(orders.schema[c].dataType))
                       .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("_hit"), F.col("_stamp")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    orders.join(fresh, "order_id", "left").select(*out).write.parquet(path)


def apply_item_changes(spark: SparkSession, root: str, now: str = DEFAULT_NOW,
                       out: str | None = None) -> DataFrame:
    """Apply the line feed to order_items and refresh the totals of touched orders."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "apply_item_changes")
    items = t.order_items
    effective = cut(LN.effective_changes(items, well_formed(one_per_change(t.item_changes)))
                    .filter("_effective"))
    LN.lines_after(items, effective).write.parquet(f"{out}/order_items")
    totals = recompute_touched(written(spark, f"{out}/order_items"), LN.touched_orders(effective),
                               t.order_headers, now)
    totals.write.parquet(f"{out}/refreshed_totals")
    result = written(spark, f"{out}/refreshed_totals")
    write_totals_into_orders(t.order_headers, result, f"{out}/order_headers")
    return result


def _line_changes(t: Tables, op: str) -> DataFrame:
    """The line changes of one kind, once each, with only what order totals depend on."""
    return one_per_change(well_formed(of_op(t.item_changes, op)), [
        "change_id", image_key(KEY).alias(KEY), F.struct("before.order_id").alias("before"),
        F.struct(*(f"after.{c}" for c in AMOUNTS)).alias("after")])


def _of_stored_lines(t: Tables, op: str) -> DataFrame:
    """The updates or deletes that name a stored line, written down: they are read several times."""
    changes = cut(_line_changes(t, op))
    return cut(changes.join(among(t.order_items.select(KEY), changes.select(KEY).distinct(), KEY), KEY, "left_semi"))


def totals_after_insert(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """After a batch of inserted lines, recompute each order that gained a line."""
    t = Tables(spark, root)
    inserts = cut(_line_changes(t, "I"))
    lines = t.order_items.select(AMOUNTS).unionByName(inserts.select("after.*"))
    return recompute_touched(lines, LN.touched_orders(inserts, ("after",)), t.order_headers, now)


def totals_after_update(spark: SparkSession, root: str, now: str = DEFAULT_NOW,
                        refresh_old: bool = True) -> DataFrame:
    """After a batch of updated lines, recompute the old and the new order of each line.

    ``refresh_old=False`` refreshes only the new order, as one dialect's
    update trigger does (leaving a stale total behind on a moved line).
    """
    t = Tables(spark, root)
    effective = _of_stored_lines(t, "U")
    final = grouped_by_key(effective, KEY, F.max_by("after", "change_id").alias("_image"))
    lines = (among(t.order_items, final, KEY, "left_anti").select(AMOUNTS)
             .unionByName(final.select("_image.*")))
    sides = ("before", "after") if refresh_old else ("after",)
    return recompute_touched(lines, LN.touched_orders(effective, sides), t.order_headers, now)


def totals_after_update_new_only(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The update trigger that refreshes only the new order of each updated line."""
    return totals_after_update(spark, root, now, refresh_old=False)


def totals_after_delete(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """After a batch of deleted lines, recompute each order that lost a line."""
    t = Tables(spark, root)
    effective = _of_stored_lines(t, "D")
    lines = among(t.order_items, effective, KEY, "left_anti").select(AMOUNTS)
    return recompute_touched(lines, LN.touched_orders(effective, ("before",)), t.order_headers, now)


def _last_batches(ledger: DataFrame, n: int) -> DataFrame:
    return ledger.select("batch_id").distinct().orderBy(F.col("batch_id").desc()).limit(n)


def rollback_item_changes(spark: SparkSession, root: str, n: int = 3, now: str = DEFAULT_NOW,
                          out: str | None = None) -> DataFrame:
    """Restore the lines touched by the last n applied batches to their earlier state.

    Writes the restored order_items, the ledger without the rolled-back
    batches, and the orders with the totals of restored orders refreshed.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "rollback_item_changes")
    ledger = t.applied_changes
    batches = _last_batches(ledger, n)
    rolled = (ledger.join(batches, "batch_id", "left_semi")
              .filter(F.col("feed") == "item_changes").select("change_id"))
    changes = one_per_change(t.item_changes).join(rolled, "change_id", "left_semi")
    plan = cut(LN.rollback_plan(changes))
    items = t.order_items
    LN.apply_rollback(items, plan).write.parquet(f"{out}/order_items")
    ledger.join(batches, "batch_id", "left_anti").write.parquet(f"{out}/applied_changes")
    touched = (plan.select("order_id")
               .unionByName(items.join(plan.select(KEY), KEY, "left_semi").select("order_id")))
    totals = recompute_touched(written(spark, f"{out}/order_items"), touched, t.order_headers, now)
    write_totals_into_orders(t.order_headers, totals, f"{out}/order_headers")
    return plan


def replay_item_batches(spark: SparkSession, root: str, out: str | None = None,
                        round_changes: int = 1_000_000) -> DataFrame:
    """Rebuild the lines by applying the ledger's line batches in batch order.

    Batches are applied in rounds of consecutive batches holding about
    ``round_changes`` changes.  Only the rows of keys the ledger touches are
    carried from round to round; after each round their state and one
    progress row per finished batch are written, so a stopped run resumes
    after its last finished batch.
    """
    from rowkeeper.operators.replay import replay_batches

    t = Tables(spark, root)
    out = out or run_dir(spark, "replay_item_batches")
    return replay_batches(spark, t.order_items, well_formed(one_per_change(t.item_changes)),
                          t.applied_changes,
                          out, round_changes=round_changes)


def compare_line_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the stored lines with those rebuilt from the ledger; list every line in which they differ."""
    out = out or run_dir(spark, "compare_line_snapshots")
    store_snapshot(Tables(spark, root).order_items, f"{out}/stored")
    store_snapshot(replay_item_batches(spark, root, f"{out}/replay").select(LN.LINE_COLUMNS), f"{out}/rebuilt")
    return compare_snapshots(spark, f"{out}/stored", f"{out}/rebuilt")



# Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

def _recompute(lines: str, touched: str) -> str:
    return f""",
lines AS ({lines}),
t AS (SELECT DISTINCT o AS order_id FROM ({touched}) WHERE o IN (SELECT order_id FROM order_headers)),
s AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM lines GROUP BY order_id)
SELECT t.order_id, TRY_CAST(COALESCE(s.total, 0) AS DECIMAL(12,2)) AS total_amount,
       TIMESTAMP '2025-03-01 00:00:00' AS updated_at
FROM t LEFT JOIN s USING (order_id)
"""


TOTALS_AFTER_INSERT_SQL = """
WITH ins AS (SELECT DISTINCT * FROM item_changes WHERE op = 'I' AND after IS NOT NULL)""" + _recompute(
    "SELECT order_id, quantity, unit_price FROM order_items "
    "UNION ALL SELECT after.order_id, after.quantity, after.unit_price FROM ins",
    "SELECT after.order_id AS o FROM ins")

_UPDATES = """
WITH u AS (SELECT *, COALESCE(after.order_item_id, before.order_item_id) AS k
           FROM (SELECT DISTINCT * FROM item_changes WHERE op = 'U' AND after IS NOT NULL)),
e AS (SELECT * FROM u WHERE k IN (SELECT order_item_id FROM order_items)),
f AS (SELECT k, arg_max(after, change_id) AS a FROM e GROUP BY k)"""

_UPDATED_LINES = ("SELECT order_id, quantity, unit_price FROM order_items "
                  "WHERE order_item_id NOT IN (SELECT k FROM f) "
                  "UNION ALL SELECT a.order_id, a.quantity, a.unit_price FROM f")

TOTALS_AFTER_UPDATE_SQL = _UPDATES + _recompute(
    _UPDATED_LINES, "SELECT before.order_id AS o FROM e UNION ALL SELECT after.order_id FROM e")

TOTALS_AFTER_UPDATE_NEW_ONLY_SQL = _UPDATES + _recompute(
    _UPDATED_LINES, "SELECT after.order_id AS o FROM e")

TOTALS_AFTER_DELETE_SQL = """
WITH d AS (SELECT *, COALESCE(after.order_item_id, before.order_item_id) AS k
           FROM (SELECT DISTINCT * FROM item_changes WHERE op = 'D')),
e AS (SELECT * FROM d WHERE k IN (SELECT order_item_id FROM order_items))""" + _recompute(
    "SELECT order_id, quantity, unit_price FROM order_items "
    "WHERE order_item_id NOT IN (SELECT k FROM d WHERE k IS NOT NULL)",
    "SELECT before.order_id AS o FROM e")

APPLY_ITEM_CHANGES_SQL = """
WITH c AS (SELECT *, COALESCE(after.order_item_id, before.order_item_id) AS k
           FROM (SELECT DISTINCT * FROM item_changes)
           WHERE NOT (op IN ('I', 'U') AND after IS NULL)),
c2 AS (SELECT c.*, k IN (SELECT order_item_id FROM order_items) AS init,
              last_value(CASE WHEN op IN ('I', 'D') THEN op END IGNORE NULLS) OVER (
                PARTITION BY k ORDER BY change_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
       FROM c WHERE k IS NOT NULL),
c3 AS (SELECT *, CASE WHEN prev = 'I' THEN TRUE WHEN prev = 'D' THEN FALSE ELSE init END AS present
       FROM c2),
e AS (SELECT * FROM c3 WHERE (op = 'I' AND NOT present) OR (op IN ('U', 'D') AND present)),
f AS (SELECT k, arg_max(op, CASE WHEN op IN ('I', 'D') THEN change_id END) AS lt,
             arg_max(after, CASE WHEN op IN ('I', 'U') THEN change_id END) AS img,
             bool_or(init) AS init
      FROM e GROUP BY k),
fin AS (SELECT k, CASE WHEN lt = 'I' THEN TRUE WHEN lt = 'D' THEN FALSE ELSE init END AS present, img
        FROM f)""" + _recompute(
    "SELECT order_id, quantity, unit_price FROM order_items WHERE order_item_id NOT IN (SELECT k FROM fin) "
    "UNION ALL SELECT img.order_id, img.quantity, img.unit_price FROM fin WHERE present",
    "SELECT before.order_id AS o FROM e UNION ALL SELECT after.order_id FROM e")

ROLLBACK_ITEM_CHANGES_SQL = """
WITH b AS (SELECT DISTINCT batch_id FROM applied_changes ORDER BY batch_id DESC LIMIT 3),
ids AS (SELECT change_id FROM applied_changes
        WHERE feed = 'item_changes' AND batch_id IN (SELECT batch_id FROM b)),
c AS (SELECT *, COALESCE(after.order_item_id, before.order_item_id) AS k
      FROM (SELECT DISTINCT * FROM item_changes) WHERE change_id IN (SELECT change_id FROM ids)),
f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY k ORDER BY change_id) AS rn FROM c)
      WHERE rn = 1)
SELECT k AS order_item_id, CASE WHEN before IS NULL THEN 'remove' ELSE 'restore' END AS action,
       before.order_id, before.product_id, before.quantity, before.unit_price, before.created_at
FROM f
"""

REPLAY_ITEM_BATCHES_SQL = """
WITH c AS (SELECT *, COALESCE(after.order_item_id, before.order_item_id) AS k
           FROM (SELECT DISTINCT * FROM item_changes)
           WHERE NOT (op IN ('I', 'U') AND after IS NULL)
             AND change_id IN (SELECT change_id FROM applied_changes WHERE feed = 'item_changes')),
c2 AS (SELECT c.*, k IN (SELECT order_item_id FROM order_items) AS init,
              last_value(CASE WHEN op IN ('I', 'D') THEN op END IGNORE NULLS) OVER (
                PARTITION BY k ORDER BY change_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
       FROM c WHERE k IS NOT NULL),
c3 AS (SELECT *, CASE WHEN prev = 'I' THEN TRUE WHEN prev = 'D' THEN FALSE ELSE init END AS present
       FROM c2),
e AS (SELECT * FROM c3 WHERE (op = 'I' AND NOT present) OR (op IN ('U', 'D') AND present)),
f AS (SELECT k, arg_max(op, CASE WHEN op IN ('I', 'D') THEN change_id END) AS lt,
             arg_max(after, CASE WHEN op IN ('I', 'U') THEN change_id END) AS img,
             bool_or(init) AS init
      FROM e GROUP BY k),
fin AS (SELECT k, CASE WHEN lt = 'I' THEN TRUE WHEN lt = 'D' THEN FALSE ELSE init END AS present, img
        FROM f)
SELECT order_item_id, order_id, product_id, quantity, unit_price, created_at FROM order_items
WHERE order_item_id NOT IN (SELECT k FROM fin)
UNION ALL
SELECT img.order_item_id, img.order_id, img.product_id, img.quantity, img.unit_price, img.created_at
FROM fin WHERE present
"""
