"""The conversation trie against plain dictionaries of all beginnings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from rowkeeper.llm import trie

TURNS = "conv_id bigint, turn bigint, role string, text string, source string"


def all_beginnings(convs: dict[int, list[tuple[str, str]]]) -> Counter:
    members, longer = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            longer[start[:-1]].append(start)
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[s] for s in longer[start]) or 1
        own = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        saved[start] = own + sum(saved[s] for s in longer[start])
    complete = {s: ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(s)) for s, m in members.items()}
    return Counter((min(m), len(s), min(members[s[:-1]]) if s else None, len(m), len(longer[s]), leaves[s], saved[s],
                    hashlib.sha256(complete[s].encode()).hexdigest()) for s, m in members.items())


def found(spark, convs: dict[int, list[tuple[str, str]]], batches: int) -> Counter:
    turns = [(conv, i, role, text, "made up") for conv, said in convs.items() for i, (role, text) in enumerate(said)]
    random.Random(batches).shuffle(turns)
    names = spark.createDataFrame([(conv,) for conv in convs], "conv_id bigint")
    return Counter(map(tuple, trie.prefix_tree(spark.createDataFrame(turns, TURNS), names, batches).collect()))


@pytest.mark.parametrize("batches", [1, 3])
def test_equals_all_beginnings(spark, batches):
    # Made-up turns of few different texts, so that many conversations begin alike.
    rng = random.Random(7)
    convs = {i: [(rng.choice(["user", "bot"]), rng.choice(["", "é", "yes"])) for _ in range(rng.choice([0, 1, 3, 5, 12]))]
             for i in range(90)}
    convs[1000] = convs[3] + [("user", "more")]
    assert found(spark, convs, batches) == all_beginnings(convs)


def test_snapshots_of_one_long_conversation(spark):
    said = [("user", f"made-up turn {i}") for i in range(70)]
    convs = {i: said[:i] for i in range(0, 71, 7)} | {200 + i: said for i in range(5)}
    assert found(spark, convs, 2) == all_beginnings(convs)


def test_missing_values_and_no_rows(spark):
    rows = [(1, None, "user", "first", "x"), (1, 0, None, None, "x"), (1, 0, None, None, "x"), (None, 0, "user", "lost", "x")]
    got = Counter(map(tuple, trie.prefix_tree(spark.createDataFrame(rows, TURNS)).collect()))
    assert got == all_beginnings({1: [("user", "first"), ("", ""), ("", "")]})
    assert trie.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
