"""The trie of conversation prefixes against a plain one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chronomart.llm.prefix_trie import conversation_paths, prefix_trie

# All conversations are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, path string, depth long"


def _expected(conversations):
    """``conversations``: conv_id -> list of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        yield prefix
        for child in children[prefix]:
            yield from below(child)

    rows = []
    for prefix, ids in members.items():
        tree = list(below(prefix))
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        rows.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children[prefix]),
                     sum(not children[p] for p in tree), sum((len(members[p]) - 1) * len(p[-1][1]) for p in tree if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _paths(spark, conversations):
    rows = [(i, place, role or None, text or None, "own", 3) for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    paths = conversation_paths(spark.createDataFrame(rows, SCHEMA).repartition(3))
    silent = spark.createDataFrame([(i,) for i, turns in conversations.items() if not turns], "conv_id long")
    return paths.union(silent.select("conv_id", F.lit(b"")))


def _random_conversations(seed, count, words, longest):
    rng = random.Random(seed)
    turns = [("user" if i % 2 else "", "ü" * (i % 5) + str(i) * (i % 3)) for i in range(words)]
    return {i * 7 % 1009: [rng.choice(turns) for _ in range(rng.randint(0, longest))] for i in range(count)}


@pytest.mark.parametrize("seed, count, words, longest", [(1, 120, 2, 7), (2, 200, 12, 3), (3, 60, 40, 9), (4, 90, 1, 2), (5, 1, 3, 4)])
@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_trie_equals_a_plain_one(spark, seed, count, words, longest, ranges):
    conversations = _random_conversations(seed, count, words, longest)
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = sorted((tuple(r) for r in prefix_trie(_paths(spark, conversations)).collect()), key=str)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == _expected(conversations)


def test_copies_of_one_conversation_spread_over_ranges(spark):
    conversations = {i: [("user", "same"), ("assistant", "again")] for i in range(300)} | {900: [("user", "same")]}
    spread = _paths(spark, conversations)
    found = prefix_trie(spread).where("depth = 2").collect()
    assert [tuple(r) for r in found] == [r for r in _expected(conversations) if r[1] == 2]


def test_order_of_turns(spark):
    rows = [(1, 2, "b", "y"), (1, None, "z", "z"), (1, 2, "a", "z"), (1, 2, "b", "x"), (1, 0, None, None), (None, 0, "a", "a"),
            (2, 5, "z", "z"), (2, 6, "", ""), (2, 7, "a", "z"), (2, 8, "b", "x"), (2, 9, "b", "y")]
    paths = {r["conv_id"]: bytes(r["path"]) for r in conversation_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(paths) == {1, 2} and paths[1] == paths[2] and len(paths[1]) == 100


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(conversation_paths(empty)).count() == 0
