"""Small built inputs for the building blocks: text matching, numbering, paging,
supersession chains and order-exact stock admission."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import tradeledger.functions.numbering as numbering
from tradeledger.functions.text import clean_text, contains_ci_ai, normalise_part_number
from tradeledger.operators import lineage
from tradeledger.functions import running
from tradeledger.operators import admission
from tradeledger.operators.admission import admit
from tradeledger.operators.paging import page_count, sort_page


def test_text_cleaning_and_matching(spark):
    # Names below are made up for the test.
    rows = [(1, "Société Générale"), (2, " SOCIETE\t"), (3, None), (4, "  \t"), (5, ""),
            (6, "50%_off")]
    df = spark.createDataFrame(rows, "id int, name string")
    got = {r["id"]: (r["c"], r["m"], r["pct"], r["pn"]) for r in df.select(
        "id", clean_text("name").alias("c"), contains_ci_ai("name", "societe").alias("m"),
        contains_ci_ai("name", "%_").alias("pct"), normalise_part_number("name").alias("pn")).collect()}
    assert got[1][1] and got[2][1] and not got[3][1]
    assert got[2][0] == "SOCIETE" and got[4][0] == "" and got[5][0] is None and got[3][0] is None
    assert got[6][2] and not got[1][2]
    assert got[2][3] == "SOCIETE"


@pytest.mark.parametrize("lead", ["varied", "constant", "outlier"])
def test_consecutive_numbers_have_no_gaps(spark, lead):
    rnd = random.Random(7)
    ids = rnd.sample(range(1, 10_000), 300) + ([2 ** 60] if lead == "outlier" else [])
    rows = [(1 if lead == "constant" else i, i, None if i % 3 == 0 else i % 3 == 1) for i in ids]
    df = spark.createDataFrame(rows, "day long, id long, g boolean").repartition(5)
    out = numbering.consecutive_numbers(df, ["day", "id"], "n", start=5, group_by=["g"]).collect()
    assert len(out) == len(ids)
    for g in (True, False, None):
        mine = sorted((r["id"], r["n"]) for r in out if r["g"] == g)
        assert [n for _, n in mine] == list(range(5, 5 + len(mine)))


def test_sort_page_and_page_count(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 24)], "id int, v int")
    page = sort_page(df, ["-v", "id"], 2, 5).collect()
    full = sorted(((r["v"], r["id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r["row_no"] for r in page] == [6, 7, 8, 9, 10]
    assert [(r["v"], r["id"]) for r in page] == full[5:10]
    assert all(r["total_count"] == 23 for r in page)
    assert sort_page(df, ["id"], 9, 5).count() == 0
    assert page_count(df, 5).collect()[0]["pages"] == 5


def _walk(parents, start):
    seen, chain, cur = set(), [], start
    while cur is not None and cur not in seen:
        seen.add(cur)
        chain.append(cur)
        cur = parents.get(cur)
    return chain


def test_ancestors_and_roots_match_walk(spark):
    # A 40-deep chain, a branch, a loop of three, a rho shape, a self loop, a dangling
    # predecessor and loners.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 41)] + [(41, 20), (42, 41)]
    rows += [(50, 52), (51, 50), (52, 51), (60, 61), (61, 62), (62, 61), (70, 70), (80, 999),
             (90, None)]
    df = spark.createDataFrame(rows, "id long, replaces_id long")
    ids = {i for i, _ in rows}
    parents = {i: p for i, p in rows if p in ids}
    got = {(r["id"], r["ancestor_id"]): r["depth"] for r in lineage.ancestors(df).collect()}
    want = {}
    for i in ids:
        for d, a in enumerate(_walk(parents, i)):
            want[(i, a)] = d
    assert got == want
    family = set(parents) | set(parents.values())
    roots = {r["id"]: r["root_id"] for r in lineage.roots(df).collect()}
    for i in ids:
        assert roots[i] == (min(_walk(parents, i)) if i in family else None)


def _replay(requests, stock):
    left, out = dict(stock), {}
    for seq, legs, apply in sorted(requests):
        net = {}
        for cell, delta, checked in legs:
            net[cell] = net.get(cell, 0) + delta
        ok = all(left.get(c, 0) is not None and left.get(c, 0) + net[c] >= 0
                 for c, _, checked in legs if checked)
        if ok and apply:
            for c, d in net.items():
                if left.get(c, 0) is not None:
                    left[c] = left.get(c, 0) + d
        out[seq] = ok
    return out


def _admit(spark, requests, stock):
    legs = [(seq, c[0], c[1], d, chk, 0, "stock") for seq, ls, _ in requests for c, d, chk in ls]
    L = spark.createDataFrame(legs, "seq long, product_id long, loc string, delta long, "
                                    "checked boolean, check_order int, reason string")
    S = spark.createDataFrame([(c[0], c[1], v) for c, v in stock.items()],
                              "product_id long, loc string, avail long")
    R = spark.createDataFrame([(s, a) for s, _, a in requests], "seq long, apply boolean")
    return {r["seq"]: r["ok"] for r in admit(L, S, R, missing_is_zero=True).collect()}


def test_admission_example_from_the_rule(spark):
    # With 5 in stock, requests for 4, 3 and 1: accept, reject, accept.
    reqs = [(1, [((1, "s"), -4, True)], True), (2, [((1, "s"), -3, True)], True),
            (3, [((1, "s"), -1, True)], True)]
    assert _admit(spark, reqs, {(1, "s"): 5}) == {1: True, 2: False, 3: True}


def test_only_open_requests_move_to_the_replay_task(spark, monkeypatch):
    plans = []
    cut = admission.cut_lineage
    monkeypatch.setattr(admission, "cut_lineage",
                        lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut(df))
    reqs = [(seq, [((1, "s"), -q, True)], True) for seq, q in ((1, 4), (2, 3), (3, 1))]
    assert _admit(spark, reqs, {(1, "s"): 5}) == {1: True, 2: False, 3: True}
    # "false" would be a coalesce, which computes the running sums of all requests in that task too.
    assert [("Repartition 1, true" in p, "Repartition 1, false" in p) for p in plans if "MapInPandas" in p] == [(True, False)]


@pytest.mark.parametrize("replayed", [0, 15, 20_000])
def test_admission_equals_replay_on_random_batches(spark, monkeypatch, replayed):
    monkeypatch.setattr(admission, "REPLAY", replayed)
    monkeypatch.setattr(running, "BLOCK", 7)
    rnd = random.Random(11)
    cells = [(p, loc) for p in range(1, 6) for loc in ("s", "w1", "w2")]
    stock = {c: rnd.choice([0, 1, 3, 5, 8, None]) for c in cells}
    reqs = []
    for seq in range(1, 80):
        src, dst = rnd.sample(cells, 2)
        q = rnd.randint(0, 4)
        legs = [(src, -q, True)]
        if rnd.random() < 0.5:
            legs.append((dst, q, False))
        if rnd.random() < 0.3:
            legs.append((rnd.choice(cells), -rnd.randint(0, 2), True))
        reqs.append((seq, legs, rnd.random() < 0.9))
    assert _admit(spark, reqs, stock) == _replay(reqs, stock)


def test_dedup_on_key_matches_full_row_dedup(spark):
    from tradeledger.sources.tables import distinct_rows
    rows = [(1, 5), (1, 5), (2, 7), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "id long, amount int")
    assert distinct_rows(df, "payment_customer").count() == df.distinct().count() == 3
    assert distinct_rows(df, "sale").count() == 5
    assert df.where(F.col("id") == 1).count() == 2
