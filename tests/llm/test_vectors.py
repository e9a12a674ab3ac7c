"""Vector codes against the plain computation on small made-up tables."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from rowkeeper.llm import vectors

ROWS = "vec_id bigint, embedding array<float>, label int, code string"


def plain(rows):
    kept = sorted((r[0], [float(np.float32(x)) for x in r[1]], r[2]) for r in rows)
    whole = np.floor(np.array([v for _, v, _ in kept]) * 4096).astype(np.int64).reshape(len(kept), 8, -1)
    books = whole[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        away = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        codes = away.argmin(2)
        for part, entry in np.ndindex(books.shape[:2]) if turn < 6 else ():
            near = whole[codes[:, part] == entry, part]
            if len(near):
                books[part, entry] = near.sum(0) // len(near)
    error = away.min(2).sum(1)
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error.tolist()):
        by_label[label] += e
    name = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted((i, bytes(c.tolist()).hex(), e, by_label[label], name) for (i, _, label), c, e in zip(kept, codes, error.tolist()))


@pytest.mark.parametrize("n, width, values", [(300, 16, 40), (200, 8, 3), (5, 24, 9)])
def test_equals_plain_computation(spark, n, width, values):
    rng = random.Random(n)
    rows = [(i, [rng.randrange(-values, values) / 64 for _ in range(width)], rng.choice([1, 2])) for i in range(n)]
    rows += [(n + i, rows[3][1], 1) for i in range(n)]  # half of all rows are copies of one vector
    odd = [(-1, None, 1), (-2, [None] * width, 1), (-3, [float("nan")] * width, 1), (-4, [float("-inf")] * width, 1), (-5, [], 1)]
    df = spark.createDataFrame([(*r, "own") for r in rows + odd], ROWS)
    assert sorted(map(tuple, vectors.compress(df).collect())) == plain(rows)


def test_rows_without_label_count_together(spark):
    df = spark.createDataFrame([(i, [i / 8] * 8, None, "") for i in range(40)], ROWS)
    got = vectors.compress(df).collect()
    assert {r.label_error for r in got} == {sum(r.error for r in got)}


def test_no_usable_vector_and_uneven_length(spark):
    assert vectors.compress(spark.createDataFrame([], ROWS)).count() == 0
    assert vectors.compress(spark.createDataFrame([(1, None, 1, "")], ROWS)).count() == 0
    with pytest.raises(ValueError):
        vectors.compress(spark.createDataFrame([(1, [1.0] * 9, 1, "")], ROWS))
