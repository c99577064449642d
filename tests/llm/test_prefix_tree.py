"""The tree of conversations against one built turn by turn; all conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tradeledger.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, turns string, x int"


def plain_tree(conversations):
    """The same rows from the conversations (id to turns), by walking every prefix."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[n] for n in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[node] = (min(members[node]), len(node), parent, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, own + sum(b[6] for b in below),
                     hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


def made_up(kind):
    rng = random.Random(kind)
    texts = [("user", "hi"), ("assistant", "hello there"), ("user", ""), ("", "ok")]
    if kind == "few turns":
        return {c: [rng.choice(texts) for _ in range(rng.randint(0, 5))] for c in range(700)}
    if kind == "copies":
        base = [rng.choice(texts) for _ in range(150)]
        return {c * 37: base[:rng.choice([150, 150, 149, 70, 64, 1])] + [("user", str(c))] * rng.choice([0, 0, 1])
                for c in range(400)}
    return {5: []} if kind == "no turns" else {}


@pytest.mark.parametrize("kind", ["few turns", "copies", "no turns", "none"])
def test_tree_equals_a_walk_over_every_prefix(spark, kind):
    told = made_up(kind)
    rows = [(c, None if i == 0 else i, r or None, t or None, "x", 1)
            for c, turns in told.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    assert sorted(map(tuple, got), key=str) == plain_tree(told)


def test_repeated_turns_and_missing_ids_count(spark):
    rows = [(1, 0, "user", "hi", "x", 1)] * 2 + [(None, 0, "user", "hi", "x", 1)]
    got = {r.depth: r for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[d].n_convs for d in (0, 1, 2)] == [2, 2, 1]
    assert [got[d].conv_id for d in (0, 1, 2)] == [1, 1, 1]
