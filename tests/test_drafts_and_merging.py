"""Posting of drafts against a replay one by one, and what a merge of clients leaves unchanged."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tradeledger.operators import drafts, ledger, merging
from tradeledger.sources.tables import Snapshot


def number(text, pattern):
    text = (text or "").strip()
    return text if re.fullmatch(pattern, text) else None


def replay(snap):
    """Accepted drafts with their lines, and the stock left."""
    stock = {str(r.id): r.store_qt for r in snap["product"].collect()}
    clients = {str(r.id) for r in snap["client"].select("id").collect()}
    staff = {0} | {r.id for r in snap["employee"].collect()}
    rows = sorted(snap["sale_draft"].collect(), key=lambda r: (r.date is None, r.date, r.id))
    done = {}
    for d in rows:
        lines = [((o.product_id or "").strip(), number(o.quantity, "[0-9]+"), number(o.price_per_item, r"[0-9]+(\.[0-9]{1,2})?"))
                 for o in d.orders or []]
        if ((d.customer_id or "").strip() not in clients or not set(d.employees_belong or []) <= staff
                or any(p not in stock or not int(q or 0) or price is None for p, q, price in lines)):
            continue
        left = dict(stock)
        for p, q, _ in lines:
            if left[p] is None or left[p] < int(q):
                break
            left[p] -= int(q)
        else:
            stock = left
            done[d.id] = [(int(p), int(q)) for p, q, _ in lines]
    return done, stock


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_posting_drafts_equals_a_replay(spark, data):
    snap = Snapshot(spark, sf_dir(data))
    posted = drafts.post_drafts(snap)
    done, stock = replay(snap)
    assert {r.draft_id for r in posted.outcomes.where("accepted").collect()} == set(done)
    want = {}
    for lines in done.values():
        for p, q in lines:
            want[p] = want.get(p, 0) + q
    assert {r.product_id: (r.sold, r.store_qt) for r in posted.reports["sold"].collect()} == {
        p: (q, stock[str(p)]) for p, q in want.items()}
    tables = posted.tables
    assert tables["sale"].count() == snap["sale"].count() + len(done)
    assert tables["order_customer"].count() == snap["order_customer"].count() + sum(map(len, done.values()))
    assert {r.id for r in tables["sale_draft"].collect()} == {r.id for r in snap["sale_draft"].collect()} - set(done)
    assert {r.id: r.store_qt for r in tables["product"].collect()} == {int(p): q for p, q in stock.items()}


def test_draft_details_keep_order_and_typed_text(spark):
    snap = Snapshot(spark, sf_dir("odd"))
    typed = {r.id: r for r in snap["sale_draft"].collect()}
    parts = {str(r.id): r.part_number for r in snap["product"].collect()}
    got = drafts.draft_details(snap).collect()
    assert len(got) == len(typed)
    for r in got:
        d = typed[r.id]
        assert [(x.typed_product, x.part_number) for x in r.lines] == [
            ((o.product_id or "").strip() or None, parts.get((o.product_id or "").strip())) for o in d.orders or []]
        assert r.customer_id == ((d.customer_id or "").strip() or None)
        assert [s.employee_id for s in r.staff] == [e for e in d.employees_belong or [] if e]


def test_merging_keeps_totals_and_leaves_nothing_to_merge(spark):
    before = Snapshot(spark, sf_dir("odd"))
    posted = merging.merge_duplicate_clients(before)
    merged = {i for r in posted.outcomes.collect() for i in r.merged_ids}
    assert merged
    after = before.replace(**posted.tables)
    owed = lambda snap: sorted(map(tuple, ledger.total_owed(snap).collect()))
    assert owed(after) == owed(before)
    assert merging.merge_duplicate_clients(after).outcomes.count() == 0
    for table, party in (merging.DOCUMENTS | merging.LINES).items():
        assert after[table].count() == before[table].count()
        assert after[table].where(F.col(party).isin(list(merged))).count() == 0
