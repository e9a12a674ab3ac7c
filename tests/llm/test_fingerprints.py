"""Fingerprints: equal texts, moved passages, odd rows."""

import random

from pyspark.sql import functions as F

from rowkeeper.llm.fingerprints import SAMPLE, add_fingerprints, likeness


def _likeness(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    df = add_fingerprints(add_fingerprints(df, "a", "fa"), "b", "fb")
    return [(r.near, bytes(r.fa), bytes(r.fb)) for r in df.select("i", "fa", "fb", likeness(F.col("fa"), F.col("fb")).alias("near")).orderBy("i").collect()]


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_shared_passages_count_wherever_they_stand(spark):
    rng = random.Random(1)
    text = _words(rng, 400)
    pairs = [(text, text), (text, "xy " + text), (text, _words(rng, 50) + text), (text, text[:len(text) // 2] + _words(rng, 200)),
             (text, _words(rng, 400)), (text[700:], text)]
    near = [n for n, _, _ in _likeness(spark, pairs)]
    assert near[0] == 1.0
    # The longest phrases, about two levels in eight, hold the changed place.
    assert near[1] > 0.65 and near[2] > 0.55 and near[5] > 0.4
    assert 0.15 < near[3] < 0.55
    assert near[4] < 0.05


def test_a_text_has_one_fingerprint_in_any_company(spark):
    rng = random.Random(2)
    texts = ["a", "aaaaaaa", "ab", "é", "日本", _words(rng, 3), _words(rng, 30)]
    alone = [_likeness(spark, [(t, t)])[0][1] for t in texts]
    together = [fa for _, fa, _ in _likeness(spark, [(t, _words(rng, 2000)) for t in texts])]
    assert alone == together
    assert len(set(alone)) == len(texts)


def test_missing_empty_and_very_long_texts(spark):
    (none, a, b), (apart, _, _), (long, c, _) = _likeness(spark, [(None, ""), ("", "words"), ("ab" * 2_000_000, "ab" * 1_999_999)])
    assert (none, a, b, apart) == (1.0, b"", b"", 0.0)
    assert 0 <= long <= 1 and 0 < len(c) <= 4 * SAMPLE
    empty = add_fingerprints(spark.createDataFrame([], "text string, fingerprints int"))
    assert empty.columns == ["text", "fingerprints", "fingerprint"] and empty.count() == 0
