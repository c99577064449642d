"""Commits to a store of tables: what readers see, and what a stopped job leaves behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradeledger.operators import payments, posting
from tradeledger.sources import log
from tradeledger.sources.store import Store
from tradeledger.sources.tables import SCHEMAS


@pytest.fixture()
def store(spark, scratch_dir):
    given = {"client": [(1, "Ann", None, "customer", None, None, None)],
             "payment_customer": [(7, None, None, 1)]}
    for name, rows in given.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(scratch_dir, "in", name + ".parquet"))
    opened = Store(spark, os.path.join(scratch_dir, "store"))
    opened.create(os.path.join(scratch_dir, "in"))
    return opened


def test_a_batch_is_written_with_its_rejects(spark, store):
    requests = spark.createDataFrame([(1, 1, 5), (2, 9, 5), (3, 1, None)], "seq long, party_id long, amount int") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumn("date", F.lit(None).cast("timestamp_ntz"))
    outcomes = store.post(payments.post_payments(store.snapshot(), "customer", requests))
    assert [(r.payment_id, r.reason) for r in outcomes.orderBy("seq").collect()] == [
        (8, None), (None, "customer"), (None, "amount")]
    again = Store(spark, store.root)
    assert {r.id for r in again.snapshot()["payment_customer"].collect()} == {7, 8}
    assert {r.seq for r in again.reports()["rejects"].collect()} == {2, 3}
    assert again.snapshot(version=1)["payment_customer"].count() == 1
    # Tables that did not change are still read from where they were.
    paths = log.latest(spark, store.root)[1]["tables"]
    assert len(paths["payment_customer"]) == 2 and "commit-" not in paths["client"][0]


def test_a_stop_between_tables_changes_nothing(spark, store):
    snap = store.snapshot()
    fails = snap["payment_customer"].withColumn("id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        store.commit({"client": snap["client"].limit(0), "payment_customer": fails}, {})
    assert store.snapshot()["client"].count() == 1


def test_an_unfinished_entry_does_not_count(spark, store):
    os.makedirs(os.path.join(store.root, log.LOG, f"{2:012d}", "_temporary"))
    assert log.latest(spark, store.root)[0] == 1
    assert store.commit({"client": store.snapshot()["client"].limit(0)}, {}) == 3
    assert store.snapshot()["client"].count() == 0


def test_unknown_store(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        Store(spark, scratch_dir).snapshot()


def test_numbers_stand_in_their_own_series(spark):
    sales = spark.createDataFrame([(1, True, 5, 1500), (2, False, 1000, 9), (3, True, 7, 7)],
                                  "id long, sale_type boolean, official_id long, unofficial_id long")
    numbers = spark.createDataFrame([(1, 50), (2, 60)], "id long, number long")
    assert sorted(map(tuple, posting.numbered_sales(sales, numbers).collect())) == [
        (1, True, 50, None), (2, False, None, 60), (3, True, 7, 7)]
