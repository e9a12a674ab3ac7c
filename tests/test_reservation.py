import random
from collections import defaultdict

import pytest

from rowkeeper.operators.reservation import reserve
from tests.conftest import data


def one_by_one(requests, products):
    """Serve requests ``(id, product, quantity)`` in the order given."""
    left, out = {p: s for p, s, _ in products}, {}
    active = {p: a for p, _, a in products}
    for i, product, quantity in requests:
        filled = bool(active.get(product)) and quantity is not None and left[product] >= quantity
        if filled:
            left[product] -= quantity
        out[i] = (filled, left.get(product))
    return out


@pytest.mark.parametrize("chunk_rows", [3, 40, 10**6])
def test_chunks_of_a_best_seller_equal_one_chain(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    products = [(1, 300, True), (2, 5, True), (3, 50, False), (4, -2, True), (5, 0, True)]
    requests = [(i, rng.choice([1] * 8 + [2, 3, 4, 5, 6, None]), rng.choice([1, 2, 3, 7, 30, 0, -4, None])) for i in range(400)]
    got = reserve(spark.createDataFrame(requests, "id long, product_id long, quantity int").repartition(5),
                  spark.createDataFrame(products, "product_id long, stock_quantity int, is_active boolean"), ["id"], chunk_rows)
    assert {r.id: (r.filled, r.stock_left) for r in got.collect()} == one_by_one(requests, products)
