"""Applying a row-change feed by key; the order-line feed is the main user.

Changes apply in ``change_id`` order.  A key is *present* if it has rows.
An insert of an absent key adds its after image; an update of a present key
replaces all the key's rows by its after image; a delete of a present key
removes all its rows; any other change has no effect and touches nothing.

Sequential in appearance, this is set-based: an insert always leaves a key
present and a delete always leaves it absent, so a key's presence before a
change is fixed by the last insert-or-delete before it (or, if none, by the
starting table).  That "last value before" is a chunked prefix scan
(:func:`rowkeeper.operators.scan.last_before`), and the final state of
each key is a grouped ``max_by`` -- neither needs a key's whole history in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.operators.feeds import image_key
from rowkeeper.operators.keys import among, key_set
from rowkeeper.operators.scan import CHUNK_WIDTH, last_before
from rowkeeper.spec import ORDER_ITEMS

LINE_COLUMNS = ORDER_ITEMS.column_names
KEY = "order_item_id"


def image_key_column():
    """The key of a line change: the after image's line id, else the before image's."""
    return image_key(KEY)


def effective_changes(items: DataFrame, changes: DataFrame, width: int = CHUNK_WIDTH,
                      key: str = KEY) -> DataFrame:
    """Each change with ``_k`` (its key), ``_init`` (key present at the start)
    and ``_effective`` (whether it changes the table)."""
    keyed = changes.withColumn("_k", image_key(key)).filter(F.col("_k").isNotNull())
    # Semi-join first: only keys named by the feed are de-duplicated.
    initial = (key_set(among(items.select(F.col(key).alias("_k")), keyed.select("_k").distinct(), "_k"), "_k")
               .withColumn("_init", F.lit(True)))
    toggle = F.when(F.col("op").isin("I", "D"), F.col("op"))
    scanned = last_before(keyed, "_k", "change_id", toggle, "_prev", width)
    present = (F.when(F.col("_prev") == "I", True).when(F.col("_prev") == "D", False)
               .otherwise(F.coalesce(F.col("_init"), F.lit(False))))
    effective = (((F.col("op") == "I") & ~present)
                 | (F.col("op").isin("U", "D") & present))
    return (scanned.join(initial, "_k", "left")
            .withColumn("_init", F.coalesce(F.col("_init"), F.lit(False)))
            .withColumn("_effective", effective)
            .drop("_prev"))


def final_states(effective: DataFrame) -> DataFrame:
    """Per key with an effective change: ``_k, _init, _present, _image, _last_change``
    after all changes (``_image`` is the last effective insert or update image)."""
    eff = effective.filter("_effective")
    toggle_order = F.when(F.col("op").isin("I", "D"), F.col("change_id"))
    image_order = F.when(F.col("op").isin("I", "U"), F.col("change_id"))
    return (eff.groupBy("_k")
            .agg(F.max_by("op", toggle_order).alias("_last_toggle"),
                 F.max_by("after", image_order).alias("_image"),
                 F.first("_init").alias("_init"),
                 F.max("change_id").alias("_last_change"))
            .select("_k", "_init",
                    F.when(F.col("_last_toggle") == "I", True)
                    .when(F.col("_last_toggle") == "D", False)
                    .otherwise(F.col("_init")).alias("_present"),
                    "_image", "_last_change"))


def rows_after(current: DataFrame, finals: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``current`` with each key in ``finals`` replaced by its final image, or removed."""
    kept = among(current, finals.select(F.col("_k").alias(key)), key, "left_anti")
    replaced = finals.filter("_present").select([F.col(f"_image.{c}").alias(c) for c in columns])
    return kept.unionByName(replaced)


def apply_line_changes(items: DataFrame, changes: DataFrame, width: int = CHUNK_WIDTH
                       ) -> tuple[DataFrame, DataFrame]:
    """Apply deduplicated line changes to ``items``.

    Returns ``(lines, effective)``: the lines afterwards (rows of untouched
    keys as they were, repeats included) and the effective changes.
    """
    effective = effective_changes(items, changes, width).filter("_effective")
    return lines_after(items, effective), effective


def lines_after(items: DataFrame, effective: DataFrame) -> DataFrame:
    """The lines once the ``effective`` changes are applied to ``items``."""
    return rows_after(items, final_states(effective), KEY, LINE_COLUMNS)


def touched_orders(effective: DataFrame, sides: tuple[str, ...] = ("before", "after")) -> DataFrame:
    """``order_id`` named by the given images of the effective changes."""
    out = None
    for side in sides:
        part = effective.select(F.col(f"{side}.order_id").alias("order_id"))
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col("order_id").isNotNull()).distinct()


def rollback_plan(changes: DataFrame) -> DataFrame:
    """Per key touched by ``changes``: restore its earliest before image, or remove it.

    ``order_item_id, action, <line columns>`` where ``action`` is 'restore'
    (columns from the before image of the key's lowest change) or 'remove'
    (that change was an insert; columns NULL).
    """
    first = (changes.withColumn("_k", image_key(KEY))
             .groupBy("_k")
             .agg(F.min_by(F.struct("change_id", "before"), "change_id").alias("_f")))
    restore = F.col("_f.before").isNotNull()
    return first.select(
        F.col("_k").alias(KEY),
        F.when(restore, "restore").otherwise("remove").alias("action"),
        *[F.col(f"_f.before.{c}").alias(c) for c in LINE_COLUMNS if c != KEY])


def apply_rollback(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Lines after a rollback: touched keys are removed, restored keys get their before image."""
    kept = items.join(plan.select(KEY), KEY, "left_anti")
    restored = plan.filter(F.col("action") == "restore").select(*LINE_COLUMNS)
    return kept.unionByName(restored)
