"""Posting with missing ends, missing products and transfers within one place."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tradeledger.operators.posting import reverse_purchases
from tradeledger.operators.transfers import post_transfers, reverse_transfers
from tradeledger.plans.closing import merge_balances, store_balances
from tradeledger.sources.tables import SCHEMAS, Snapshot

DAY = dt.datetime(2024, 1, 1)


def _snapshot(spark, **rows):
    """Tables of the given rows (dicts; columns left out are NULL)."""
    table = lambda name: spark.createDataFrame(
        [tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows.get(name, [])], SCHEMAS[name])
    return Snapshot(spark, tables={n: table(n) for n in (
        "product", "warehouse", "product_warehouse", "reallocation", "purchase", "order_supplier")})


def _reasons(posted):
    return {r.seq: r.reason for r in posted.outcomes.collect()}


def test_transfer_edges_and_bins(spark):
    snap = _snapshot(spark, product=[{"id": 1, "store_qt": 2, "store_loc": "A"}, {"id": 2, "store_qt": 5, "store_loc": "B"}],
                     warehouse=[{"id": 1}])
    requests = spark.createDataFrame([
        (1, 11, 1, "store", None, "store", None, 5, "N/A", DAY),      # more than the store holds
        (2, 12, 2, None, 1, "warehouse", 1, 1, "N/A", DAY),           # both ends are warehouse 1
        (3, 13, 2, "store", None, "warehouse", 1, 5, "W-7", DAY)],    # empties the store
        "seq long, transfer_id long, product_id long, from_loc string, from_warehouse_id long, to_loc string, "
        "to_warehouse_id long, quantity int, location string, date timestamp_ntz")
    posted = post_transfers(snap, requests)
    assert _reasons(posted) == {1: "stock", 2: "same", 3: None}
    stock = {r.id: (r.store_qt, r.store_loc) for r in posted.tables["product"].collect()}
    assert stock == {1: (2, "A"), 2: (0, "None")}
    assert [tuple(r) for r in posted.tables["product_warehouse"].collect()] == [(2, 1, 5, "W-7")]


def test_reversals_need_a_destination_and_a_product(spark):
    snap = _snapshot(
        spark, product=[{"id": 1, "store_qt": 9}], purchase=[{"id": 5}, {"id": 6}],
        order_supplier=[{"id": 1, "purchase_id": 5, "quantity": 1}, {"id": 2, "purchase_id": 6, "product_id": 1, "quantity": 1}],
        reallocation=[{"id": 7, "product_id": 1, "quantity": 1, "from_loc": "store"}])
    of = lambda column, *ids: spark.createDataFrame(list(enumerate(ids)), f"seq long, {column} long")
    assert _reasons(reverse_transfers(snap, of("transfer_id", 7))) == {0: "stock"}
    assert _reasons(reverse_purchases(snap, of("purchase_id", 5, 6, 6, 8))) == {
        0: "stock", 1: None, 2: "unknown", 3: "unknown"}


def test_merge_adds_new_customers(spark, scratch_dir):
    store_balances(spark, scratch_dir, spark.createDataFrame(
        [(1, Decimal(3), Decimal(10))], "id long, total_paid decimal(18,2), total_invoiced decimal(18,2)"))
    entries = spark.createDataFrame([(2, Decimal(1), Decimal(4))], "party_id long, paid decimal(18,2), total_price decimal(18,2)")
    for _ in range(2):
        merged = merge_balances(spark, scratch_dir, entries, "a")
    assert {r.id: (r.total_paid, r.amount_due) for r in merged.collect()} == {1: (3, 7), 2: (1, 3)}
