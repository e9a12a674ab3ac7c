"""Apply one mixed batch of inserts, updates and deletes to the four order tables.

Order of work (every step is a join or a grouped aggregation on keys):

1. Deduplicate each feed and drop malformed changes.  Number key-less
   customer and order inserts after the stored high-water mark.
2. Key changes of customers and orders are refused while child rows still
   reference the old key; accepted ones become a delete of the old key and an
   insert of the new one.  Both halves share one fate: if the new row is
   refused, or its key is taken, the old row stays.
3. Reduce each table's changes to the net change per key (insert, update or
   delete with per-key presence semantics) and check the row rules (not
   null, length, range) on the final images; a failing key keeps its rows.
   Customer emails may not collide: the stored row wins, then the lowest
   change_id.
4. Parents first: orders must reference an accepted customer; deleting a
   customer cascades to its orders along the *new* references, and deleting
   an order to its lines.  Changed lines must reference accepted orders and
   products.  Product deletes come last: one is refused while any line that is
   left references the product, also a line whose own change was refused.
5. Recompute the totals of orders whose lines changed and stamp them;
   stamp every updated customer, order and product with ``now``.

The batch is validated by its net result, so a violation that the same
batch repairs is accepted.

Whole row images are stored once, when the net changes are known.  What
follows is decided on keys and the few columns that rules on other rows look at; the
images of accepted changes join the tables at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.functions.time import ts_literal
from rowkeeper.operators.feeds import one_per_change, well_formed
from rowkeeper.operators.keys import among, key_set
from rowkeeper.operators.lines import effective_changes, final_states
from rowkeeper.operators.mutations import key_changed, referencing_counts
from rowkeeper.operators.numbering import number_rows
from rowkeeper.operators.totals import recompute_touched
from rowkeeper.operators.validation import reasons_of, row_checks
from rowkeeper.session import at_once, cut
from rowkeeper.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec

FEED_OF = {"customers": "customer_changes", "products": "product_changes",
           "order_headers": "order_changes", "order_items": "item_changes"}


@dataclass
class Applied:
    tables: dict[str, DataFrame]   # next snapshot of each table
    rejects: DataFrame             # table, key, change_id, reasons
    log: DataFrame                 # table, key, action, change_id


@dataclass
class Net:
    """What a feed comes to for one table."""

    effective: DataFrame           # the changes that alter the table
    finals: DataFrame              # _k, _init, _present, _last_change, reasons and the columns that other rows decide on
    images: DataFrame              # _k and _image, the whole row afterwards
    moves: DataFrame | None        # old and new key of each possible key change


def _high_water(table: DataFrame, feed: DataFrame, key: str) -> int:
    parts = (table.select(F.max(key).alias("m"))
             .unionByName(feed.select(F.max(f"before.{key}").alias("m")))
             .unionByName(feed.select(F.max(f"after.{key}").alias("m"))))
    return parts.agg(F.max("m")).first()[0] or 0


def number_keyless_inserts(table: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Give key-less inserts keys after the high-water mark, in change_id order."""
    keyless = (F.col("op") == "I") & F.col(f"after.{key}").isNull()
    todo = feed.filter(keyless).select("change_id")
    numbered = number_rows(todo, ["change_id"], "_new_key", _high_water(table, feed, key) + 1)
    return (feed.join(numbered, "change_id", "left")
            .withColumn("after", F.when(keyless, F.col("after").withField(key, F.col("_new_key")))
                        .otherwise(F.col("after")))
            .drop("_new_key"))


def split_rekeys(feed: DataFrame, key: str, child: DataFrame, fk: str
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns ``(changes, refused, moves)``: accepted key changes become delete + insert
    and are listed in ``moves`` (``change_id, old, new``); refused ones (children
    still reference the old key) are reported."""
    rekey = (F.col("op") == "U") & key_changed(key)
    moves = feed.filter(rekey).withColumn("_old", F.col(f"before.{key}"))
    counted = referencing_counts(moves, "_old", child, fk, "_refs")
    ok = counted.filter(F.col("_refs") == 0).drop("_old", "_refs")
    refused = counted.filter(F.col("_refs") > 0).select(
        F.col("_old").alias("key"), "change_id", F.array(F.lit("restrict_key_update")).alias("reasons"))
    null_row = F.lit(None).cast(feed.schema["before"].dataType)
    split = (ok.select("change_id", F.lit("D").alias("op"), "ts", "before", null_row.alias("after"))
             .unionByName(ok.select("change_id", F.lit("I").alias("op"), "ts", null_row.alias("before"),
                                    "after")))
    moves = ok.select("change_id", F.col(f"before.{key}").alias("old"), F.col(f"after.{key}").alias("new"))
    return feed.filter(~rekey).unionByName(split), refused, moves


def _net(current: DataFrame, changes: DataFrame, spec: TableSpec, now: str, moves: DataFrame | None = None) -> Net:
    """The net changes of one table, with the row rules that they break.

    Updated rows are stamped with ``now``.  A key change whose new key is taken, or whose old one is absent, is
    refused here; the ``moves`` returned are the others.
    """
    judged = effective_changes(current, changes, key=spec.key)
    judged = cut(judged.filter("_effective") if moves is None else judged.drop("before"))
    effective = judged.filter("_effective")
    image = F.col("_image")
    if "updated_at" in spec.column_names:
        image = F.when(F.col("_init") & F.col("_present"),
                       image.withField("updated_at", ts_literal(now))).otherwise(image)
    carried = ["_k", "_init", "_present", "_last_change"]
    flat = final_states(effective).select(*carried, image.alias("_image"), *[F.col(f"_image.{c}").alias(c) for c in spec.column_names])
    reasons = F.when(F.col("_present"), reasons_of(row_checks(spec))).otherwise(F.array().cast("array<string>"))
    decisive = [fk.column for fk in spec.foreign_keys] + (["email"] if spec is CUSTOMERS else [])
    flat = cut(flat.select(*carried, *decisive, reasons.alias("reasons"), "_image"))
    finals, images = flat.drop("_image"), flat.select("_k", "_image")
    if moves is None:
        return Net(effective, finals, images, None)
    idle = judged.filter("NOT _effective")
    halves = cut(moves.join(idle.groupBy("change_id").agg(F.max(F.col("op") == "I").alias("taken")), "change_id", "left"))
    finals = _add_reason(finals, halves.filter("taken").select(F.col("old").alias("_k")), "duplicate_key")
    finals = _add_reason(finals, halves.filter("NOT taken").select(F.col("new").alias("_k")), "missing_key")
    return Net(effective, finals, images, halves.filter("taken IS NULL").select("old", "new"))


def _keys_after(current: DataFrame, accepted: DataFrame, key: str, *columns: str) -> DataFrame:
    """``key`` and some decisive ``columns`` of the table once the ``accepted`` changes are applied."""
    kept = among(current.select(key, *columns), accepted.select(F.col("_k").alias(key)), key, "left_anti")
    return kept.unionByName(accepted.filter("_present").select(F.col("_k").alias(key), *columns))


def _rows_after(current: DataFrame, accepted: DataFrame, images: DataFrame, spec: TableSpec) -> DataFrame:
    """The table once the ``accepted`` changes are applied."""
    kept = among(current, accepted.select(F.col("_k").alias(spec.key)), spec.key, "left_anti")
    changed = images.join(accepted.filter("_present").select("_k"), "_k", "left_semi")
    return kept.unionByName(changed.select([F.col(f"_image.{c}").alias(c) for c in spec.column_names]))


def _halves_apart(finals: DataFrame, moves: DataFrame) -> DataFrame:
    """Accepted keys (``_k``) whose other half of a key change is refused."""
    refused = finals.filter(F.size("reasons") > 0).select("_k")
    other = (moves.join(refused.withColumnRenamed("_k", "old"), "old", "left_semi").select(F.col("new").alias("_k"))
             .unionByName(moves.join(refused.withColumnRenamed("_k", "new"), "new", "left_semi").select(F.col("old").alias("_k"))))
    return _accepted(finals).join(other, "_k", "left_semi").select("_k")


def _with_whole_moves(finals: DataFrame, moves: DataFrame) -> DataFrame:
    """Refuse both halves of a key change if one is refused, along chains of key changes too."""
    while True:
        finals = cut(finals)
        apart = cut(_halves_apart(finals, moves))
        if apart.isEmpty():
            return finals
        finals = _add_reason(finals, apart, "key_change_refused")


def _add_reason(finals: DataFrame, bad: DataFrame, name: str) -> DataFrame:
    """Append ``name`` to the reasons of keys listed in ``bad`` (column ``_k``)."""
    marked = bad.select("_k").distinct().withColumn("_bad", F.lit(True))
    return (finals.join(marked, "_k", "left")
            .withColumn("reasons", F.when(F.col("_bad"), F.array_append("reasons", F.lit(name)))
                        .otherwise(F.col("reasons")))
            .drop("_bad"))


def _accepted(finals: DataFrame) -> DataFrame:
    return finals.filter(F.size("reasons") == 0)


def _without_email_clashes(customers: DataFrame, finals: DataFrame, moves: DataFrame) -> DataFrame:
    """Reject customers whose email is taken: by a stored row, or by an earlier change of the batch.

    Only accepted changes claim an email.  A rejected one leaves the stored row
    and its email in place, which can clash in turn; so this repeats until
    nothing more is rejected.
    """
    while True:
        finals = _with_whole_moves(finals, moves)
        accepted = _accepted(finals)
        unchanged = among(customers.select("customer_id", "email"), accepted.select(F.col("_k").alias("customer_id")), "customer_id", "left_anti")
        live = accepted.filter(F.col("_present") & F.col("email").isNotNull()).select("_k", "email", "_last_change")
        taken = live.join(among(unchanged, live, "email").select("email"), "email", "left_semi").select("_k")
        first = live.groupBy("email").agg(F.min("_last_change").alias("_first"))
        later = live.join(first, "email").filter(F.col("_last_change") > F.col("_first")).select("_k")
        clashes = cut(taken.union(later))
        if clashes.isEmpty():
            return finals
        finals = _add_reason(finals, clashes, "duplicate_email")


def _rejected(table: str, finals: DataFrame) -> DataFrame:
    return finals.filter(F.size("reasons") > 0).select(
        F.lit(table).alias("table"), F.col("_k").alias("key"), F.col("_last_change").alias("change_id"),
        "reasons")


def _missing_parent(finals: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Present final images whose non-NULL ``column`` has no parent key."""
    children = finals.filter(F.col("_present") & F.col(column).isNotNull())
    named = among(parent_keys.select(F.col(parent_keys.columns[0]).alias(column)), children, column)
    return children.join(named, column, "left_anti")


def _net_actions(table: str, finals: DataFrame) -> DataFrame:
    action = (F.when(~F.col("_init") & F.col("_present"), "insert")
              .when(F.col("_init") & F.col("_present"), "update")
              .when(F.col("_init") & ~F.col("_present"), "delete"))
    return (finals.select(F.lit(table).alias("table"), F.col("_k").alias("key"), action.alias("action"),
                          F.col("_last_change").alias("change_id"))
            .filter(F.col("action").isNotNull()))


def apply_changes(tables: dict[str, DataFrame], feeds: dict[str, DataFrame], now: str) -> Applied:
    """Apply the four feeds (``customer_changes`` ... ``item_changes``) to the four tables."""
    customers, products = tables["customers"], tables["products"]
    orders, items = tables["order_headers"], tables["order_items"]
    clean = {name: well_formed(one_per_change(feed)) for name, feed in feeds.items()}

    def net(spec: TableSpec, child: DataFrame | None = None) -> tuple[Net, DataFrame | None]:
        """Net changes and, for a table whose keys may change, the key changes refused for ``child`` rows."""
        current = tables[spec.stored_as]
        feed = number_keyless_inserts(current, clean[FEED_OF[spec.stored_as]], spec.key)
        if child is None:
            return _net(current, feed, spec, now), None
        feed, refused, moves = split_rekeys(feed, spec.key, child, spec.key)
        return _net(current, feed, spec, now, moves), refused

    (c, c_refused), (o, o_refused), (p, _), (i, _) = at_once(
        customers.sparkSession,
        lambda: net(CUSTOMERS, orders), lambda: net(ORDERS, items), lambda: net(PRODUCTS), lambda: net(ORDER_ITEMS))

    # Customers: emails (the stored row wins, then the lowest change_id).
    c_fin = _without_email_clashes(customers, c.finals, c.moves)
    c_ok = _accepted(c_fin)
    deleted_customers = c_ok.filter(F.col("_init") & ~F.col("_present")).select(F.col("_k").alias("customer_id"))

    # Orders: must reference an accepted customer; cascade from deleted customers.
    o_fin = _add_reason(o.finals, _missing_parent(o.finals, "customer_id", _keys_after(customers, c_ok, "customer_id")), "orphan")
    o_fin = _with_whole_moves(o_fin, o.moves)
    o_ok = _accepted(o_fin)
    order_keys = _keys_after(orders, o_ok, "order_id", "customer_id")
    cascaded_orders = among(order_keys, deleted_customers, "customer_id").select("order_id")
    kept_keys = among(order_keys, deleted_customers, "customer_id", "left_anti").select("order_id")
    orders_kept = among(_rows_after(orders, o_ok, o.images, ORDERS), deleted_customers, "customer_id", "left_anti")
    removed_orders = cut(o_ok.filter(F.col("_init") & ~F.col("_present")).select(F.col("_k").alias("order_id"))
                         .unionByName(cascaded_orders).distinct())

    # Lines: orphans.  A product to be deleted still counts: a line left on it blocks the delete.
    known = (products.select("product_id")
             .unionByName(_accepted(p.finals).filter("_present").select(F.col("_k").alias("product_id"))))
    i_fin = _add_reason(i.finals, _missing_parent(i.finals, "order_id", kept_keys), "orphan")
    i_fin = cut(_add_reason(i_fin, _missing_parent(i_fin, "product_id", known), "orphan"))
    i_ok = _accepted(i_fin)
    line_keys = _keys_after(items, i_ok, "order_item_id", "order_id", "product_id")
    cascaded_lines = among(line_keys, removed_orders, "order_id").select("order_item_id")
    items_new = among(_rows_after(items, i_ok, i.images, ORDER_ITEMS), removed_orders, "order_id", "left_anti")

    # Products: a delete is refused while a line that is left references it.
    deleting = _accepted(p.finals).filter(F.col("_init") & ~F.col("_present"))
    left = among(line_keys, removed_orders, "order_id", "left_anti").select(F.col("product_id").alias("_k"))
    blocked = deleting.join(key_set(among(left, deleting, "_k"), "_k"), "_k", "left_semi")
    p_fin = cut(_add_reason(p.finals, blocked, "restrict_delete"))

    # Totals of orders whose lines changed, then the orders table.
    applied_lines = i.effective.join(i_ok.select("_k"), "_k", "left_semi")
    touched = (applied_lines.select(F.col("before.order_id").alias("order_id"))
               .unionByName(applied_lines.select(F.col("after.order_id").alias("order_id"))))
    totals = cut(recompute_touched(items_new, touched, kept_keys, now))
    fresh = totals.select("order_id", F.col("total_amount").alias("_total"), F.lit(True).alias("_hit"))
    total_type = orders.schema["total_amount"].dataType
    orders_new = (orders_kept.join(fresh, "order_id", "left")
                  .select(*[F.when(F.col("_hit"), F.col("_total").cast(total_type)).otherwise(F.col(c)).alias(c)
                            if c == "total_amount" else
                            F.when(F.col("_hit"), ts_literal(now)).otherwise(F.col(c)).alias(c)
                            if c == "updated_at" else F.col(c) for c in orders.columns]))

    rejects = (_rejected("customers", c_fin).unionByName(_rejected("order_headers", o_fin))
               .unionByName(_rejected("products", p_fin)).unionByName(_rejected("order_items", i_fin))
               .unionByName(c_refused.select(F.lit("customers").alias("table"), "key", "change_id", "reasons"))
               .unionByName(o_refused.select(F.lit("order_headers").alias("table"), "key", "change_id",
                                             "reasons")))
    log = (_net_actions("customers", c_ok).unionByName(_net_actions("order_headers", o_ok))
           .unionByName(_net_actions("products", _accepted(p_fin)))
           .unionByName(_net_actions("order_items", i_ok))
           .unionByName(cascaded_orders.select(F.lit("order_headers").alias("table"),
                                               F.col("order_id").alias("key"), F.lit("cascade").alias("action"),
                                               F.lit(None).cast("bigint").alias("change_id")))
           .unionByName(cascaded_lines.select(F.lit("order_items").alias("table"),
                                              F.col("order_item_id").alias("key"),
                                              F.lit("cascade").alias("action"),
                                              F.lit(None).cast("bigint").alias("change_id")))
           .unionByName(totals.select(F.lit("order_headers").alias("table"), F.col("order_id").alias("key"),
                                      F.lit("refresh").alias("action"),
                                      F.lit(None).cast("bigint").alias("change_id"))))
    return Applied({"customers": _rows_after(customers, c_ok, c.images, CUSTOMERS),
                    "products": _rows_after(products, _accepted(p_fin), p.images, PRODUCTS),
                    "order_headers": orders_new, "order_items": items_new}, rejects, log)


def summary(before: dict[str, DataFrame], after: dict[str, DataFrame], log: DataFrame,
            rejects: DataFrame) -> DataFrame:
    """Per table: rows before and after, and the net actions and rejects of the batch."""
    counts = None
    for name in before:
        b = before[name].agg(F.count(F.lit(1)).alias("rows_before")).withColumn("table", F.lit(name))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table", F.lit(name))
        row = b.join(a, "table")
        counts = row if counts is None else counts.unionByName(row)
    actions = (log.groupBy("table").pivot("action", ["insert", "update", "delete", "cascade", "refresh"])
               .agg(F.count(F.lit(1))))
    refused = rejects.groupBy("table").agg(F.count(F.lit(1)).alias("rejected"))
    cols = ["insert", "update", "delete", "cascade", "refresh", "rejected"]
    out = counts.join(actions, "table", "left").join(refused, "table", "left")
    return out.select("table", "rows_before", "rows_after",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(
                          {"insert": "inserted", "update": "updated", "delete": "deleted",
                           "cascade": "cascaded", "refresh": "refreshed"}.get(c, c)) for c in cols])


