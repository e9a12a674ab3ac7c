"""Row histories, feed audits, consistent tables and shared baskets against change-by-change simulations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowkeeper.operators import lookups as L
from rowkeeper.operators.history import misfit_changes, row_versions
from rowkeeper.plans import changes, constraints
from rowkeeper.spec import FEEDS, TABLES
from tests.conftest import data
from tests.oracle import assert_same, duck


def rows(root, name):
    cols, found = duck(root, f"SELECT * FROM {name}")
    return [dict(zip(cols, r)) for r in found]


def feed(root, name):
    return sorted({c["change_id"]: c for c in rows(root, name)}.values(), key=lambda c: c["change_id"])


def simulated_history(root):
    current, history = {}, defaultdict(list)

    def close(k, ts):
        history[k][-1][-1] = ts

    def begin(k, image, ts):
        history[k].append([k, len(history[k]) + 1, image["customer_id"], image["status"], image["total_amount"], ts, None])

    def insert(k, image, ts):
        if k is not None and k not in current:
            current[k] = image
            begin(k, image, ts)

    def delete(k, ts):
        if k in current:
            del current[k]
            close(k, ts)

    for o in rows(root, "order_headers"):
        insert(o["order_id"], o, o["updated_at"])
    for c in feed(root, "order_changes"):
        old, new = ((c[side] or {}).get("order_id") for side in ("before", "after"))
        if c["op"] == "U" and None not in (old, new) and old != new:
            delete(old, c["ts"])
            insert(new, c["after"], c["ts"])
        elif c["op"] == "I":
            insert(new, c["after"], c["ts"])
        elif c["op"] == "D":
            delete(old, c["ts"])
        elif new in current:
            same = all(current[new][x] == c["after"][x] for x in current[new] if x != "updated_at")
            current[new] = c["after"]
            if not same:
                close(new, c["ts"])
                begin(new, c["after"], c["ts"])
    return Counter(tuple(v) for versions in history.values() for v in versions)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_history(spark, scale):
    got = Counter(tuple(r) for r in changes.order_history(spark, data(scale)).collect())
    assert got == simulated_history(data(scale))


def simulated_misfits(root, name):
    spec = FEEDS[name]
    state = defaultdict(list)
    for r in rows(root, spec.stored_as):
        state[r[spec.key]].append(r)
    found = {}
    for c in feed(root, name):
        before, after = c["before"], c["after"]
        if (c["op"] in "IU" and after is None) or (c["op"] in "UD" and before is None):
            found[c["change_id"]] = "image"
            continue
        old, new = ((image or {}).get(spec.key) for image in (before, after))
        if before is not None and not (old is not None and state[old]):
            found[c["change_id"]] = "missing"
        elif before is not None and before not in state[old]:
            found[c["change_id"]] = "differs"
        elif new is not None and (c["op"] == "I" or (c["op"] == "U" and new != old)) and state[new]:
            found[c["change_id"]] = "exists"
        for k in {old, new} - {None}:
            state[k] = [after] if k == new else []
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_audit(spark, scale):
    got = [tuple(r) for r in changes.change_feed_audit(spark, data(scale)).collect()]
    want = [(name, i, problem) for name in FEEDS for i, problem in simulated_misfits(data(scale), name).items()]
    assert Counter(got) == Counter(want)


def test_scans_do_not_depend_on_the_chunk_width(spark, tiny):
    from rowkeeper.plans.common import Tables
    t = Tables(spark, tiny)
    feed_ = t.order_changes.distinct()
    for job in (row_versions, misfit_changes):
        wide, narrow = (Counter(map(str, job(t.order_headers, feed_, "order_id", width).collect())) for width in (1 << 20, 50))
        assert wide == narrow


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_consistent_tables(spark, scale, tmp_path):
    root, out = data(scale), str(tmp_path / "out")
    refused = constraints.consistent_order_tables(spark, root, out=out).collect()
    assert len({(r.table, r.id) for r in refused}) == len(refused)
    kept = {}
    for spec in TABLES.values():
        kept[spec.name] = rows_ = [r.asDict() for r in spark.read.parquet(f"{out}/kept/{spec.stored_as}").collect()]
        originals = {tuple(r.values()) for r in rows(root, spec.stored_as)}
        assert {tuple(r.values()) for r in rows_} <= originals
        ids = [r[spec.key] for r in rows_]
        gone = {r.id for r in refused if r.table == spec.stored_as}
        assert len(set(ids)) == len(ids) and not gone & set(ids)
        assert gone | set(ids) == {r[0] for r in originals}
        held = {tuple(r)[1:-1] for r in spark.read.parquet(f"{out}/refused/{spec.stored_as}")
                .select(spec.key, *spec.column_names, "reason").collect()}
        assert held == {r for r in originals if r[0] in gone}
    # The kept tables break no rule when they are validated in turn.
    from rowkeeper.operators.validation import validate_tables
    frames = [spark.read.parquet(f"{out}/kept/{name}") for name in ("customers", "products", "order_headers", "order_items")]
    assert all(df.filter(F.size("reasons") > 0).isEmpty() for df in validate_tables(*frames).values())


def test_first_reason_is_given(spark):
    from rowkeeper.operators.consistency import judge_keys
    from rowkeeper.spec import CUSTOMERS
    # Made-up customers: 1 over-long phone, 2 and 3 share its email, 4 has two versions.
    df = spark.createDataFrame(
        [(1, "A", "B", "x@example.com", "1" * 21), (2, "A", "B", "x@example.com", None), (2, "A", "B", "x@example.com", None),
         (3, "A", "B", "x@example.com", None), (4, "A", "B", "y@example.com", None), (4, "A", "C", "y@example.com", None)],
        "customer_id long, first_name string, last_name string, email string, phone string") \
        .withColumn("created_at", F.current_timestamp()).withColumn("updated_at", F.current_timestamp())
    got = {r.customer_id: r.reason for r in judge_keys(df, CUSTOMERS, {}).collect()}
    assert got == {1: "value", 2: None, 3: "email", 4: "key"}


def test_collated_lookups(spark):
    # Made-up names; the fifth writes its accent as a character of its own.
    names = [(1, "José"), (2, "JOSE "), (3, " jose"), (4, "Josef"), (5, "José"), (6, None)]
    people = spark.createDataFrame(names, "id long, name string")
    terms = spark.createDataFrame([("jose",), ("JOSÉ",), ("jose",), (None,)], "term string")
    got = Counter(tuple(r) for r in L.collated_matches(people, "name", "id", terms).collect())
    assert got == Counter((t, i) for t in ("jose", "JOSÉ") for i in (1, 2, 5))
    assert {r.id for r in L.collated_prefix_matches(people, "name", "id", "jos").collect()} == {1, 2, 4, 5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collated_lookups_find_all_exact_matches(spark, scale):
    from rowkeeper.plans import lookups
    found = {tuple(r) for r in lookups.collated_lookups(spark, data(scale)).collect()}
    _, exact = duck(data(scale), """
        SELECT 'email', c.email, c.customer_id FROM customers c JOIN customer_changes i ON i.op = 'I' AND i.after.email = c.email
        UNION SELECT 'last_name', c.last_name, c.customer_id FROM customers c
        JOIN customer_changes i ON i.op = 'I' AND i.after.last_name = c.last_name
        UNION SELECT 'name_prefix', 'black', product_id FROM products WHERE product_name ILIKE 'black%'""")
    assert exact and set(exact) <= found
