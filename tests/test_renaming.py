"""Renames along long chains equal a replay one by one; all names are made up."""

from __future__ import annotations

import random

import pytest

from tradeledger.operators import masterdata
from tradeledger.sources.tables import SCHEMAS, Snapshot


def replay(names, requests):
    names, out = dict(names), {}
    fold = lambda s: (s or "").strip().lower()
    for seq, i, value in sorted(requests):
        value = (value or "").strip()
        if not value:
            out[seq] = ("name", names[i])
        elif any(j != i and fold(n) == fold(value) for j, n in names.items()):
            out[seq] = ("duplicate", names[i])
        else:
            names[i] = value
            out[seq] = (None, value)
    return out


@pytest.mark.parametrize("case", ["chain", "random"])
def test_renames_equal_a_replay(spark, case):
    rng = random.Random(4)
    if case == "chain":  # each takes the name that the one before it just gave up
        names = {i: f"N{i}" for i in range(300)}
        requests = [(1, 0, "free")] + [(i + 1, i, f"n{i - 1} ") for i in range(1, 300)]
    else:
        names = {i: rng.choice([None, "", "A", "b ", "C", "D", "E", f"x{i}"]) for i in range(60)}
        requests = [(s, i, rng.choice([None, " ", "a", "B", "c", "d", "e", "f", f"X{i}"]))
                    for s, i in enumerate(rng.sample(range(60), 60))]
    snap = Snapshot(spark, tables={"warehouse": spark.createDataFrame(
        [(i, n, None) for i, n in names.items()], SCHEMAS["warehouse"])})
    posted = masterdata.update_names(snap, "warehouse", spark.createDataFrame(requests, "seq long, id long, value string"))
    assert {r.seq: (r.reason, r.value_after) for r in posted.outcomes.collect()} == replay(names, requests)
