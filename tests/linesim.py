"""A plain-Python, change-by-change simulation of the line rules (test oracle)."""

from __future__ import annotations

import duckdb

COLS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "created_at"]


def load(root: str):
    con = duckdb.connect()
    items = con.execute(f"SELECT {', '.join(COLS)} FROM '{root}/order_items.parquet'").fetchall()
    changes = con.execute(
        f"SELECT DISTINCT change_id, op, before, after FROM '{root}/item_changes.parquet' "
        "ORDER BY change_id").fetchall()
    ledger = con.execute(f"SELECT change_id, batch_id FROM '{root}/applied_changes.parquet' "
                         "WHERE feed = 'item_changes'").fetchall()
    return items, changes, ledger


def apply(items, changes):
    """Return (lines as list of tuples, effective change list)."""
    rows: dict = {}
    for r in items:
        rows.setdefault(r[0], []).append(tuple(r))
    effective = []
    for change_id, op, before, after in sorted(changes, key=lambda c: c[0]):
        if op in ("I", "U") and after is None:
            continue
        img = after if after is not None else before
        key = img["order_item_id"] if img else None
        if after is not None and after["order_item_id"] is not None:
            key = after["order_item_id"]
        elif before is not None:
            key = before["order_item_id"]
        if key is None:
            continue
        present = key in rows
        if op == "I" and not present:
            rows[key] = [tuple(after[c] for c in COLS)]
        elif op == "U" and present:
            rows[key] = [tuple(after[c] for c in COLS)]
        elif op == "D" and present:
            del rows[key]
        else:
            continue
        effective.append((change_id, op, before, after))
    return [r for rs in rows.values() for r in rs], effective
