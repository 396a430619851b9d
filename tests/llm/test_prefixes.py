"""The chat turns here are made up for the tests."""

import hashlib
import random

import pytest

from meterline.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_tree(conversations):
    """``conversations``: id to a list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in members) for p in members}
    nodes = set()
    for path, inside in members.items():
        below = [q for q in members if q[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(path))
        nodes.add((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), children[path],
                   sum(not children[q] for q in below),
                   sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    texts = ["", "hi there", "tell me more", "one two three four", "ok"]
    made = {i * 3: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for i in range(80)}
    made |= {1000 + i: made[0] + [("user", "a very common conversation")] for i in range(60)}
    made[7] = [("user", "long")] * 300
    made[8] = []
    return made


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 9, "merged_shards": 2}])
def test_tree_equals_a_plain_one(spark, conversations, sizes):
    rows = [(c, None if at == 0 else at, role or None, text or None, "x")
            for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefixes.prefix_tree(turns, ids, **sizes).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_tree(conversations)


def test_repeated_turns_and_no_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", "x")] * 2 + [(2, 0, "user", "hi", "x")], SCHEMA)
    assert {tuple(r) for r in prefixes.prefix_tree(turns).collect()} == plain_tree({1: [("user", "hi")] * 2, 2: [("user", "hi")]})
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0


def test_search_tree_is_balanced():
    tree = prefixes.TurnTree()
    for at in prefixes.median_order(1000):
        tree.insert([at])
    level = [0] * 1001
    for node in range(1, 1001):
        for child in (tree.low[node], tree.high[node]):
            if child:
                level[child] = level[node] + 1
    assert sorted(prefixes.median_order(1000)) == list(range(1000)) and max(level) <= 9
