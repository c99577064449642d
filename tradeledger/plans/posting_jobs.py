"""Batches that need no requests: they work through what the tables hold, and commit the changes.

``root`` is the folder of the store that takes the commit; without it, a fresh store over the
snapshot is started in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import drafts, merging
from tradeledger.session import scratch_folder
from tradeledger.sources.store import Store


def open_store(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> Store:
    """The store under ``root``, or a new one over the tables of a snapshot folder."""
    if root is not None:
        return Store(spark, root)
    store = Store(spark, scratch_folder(spark, "store"))
    store.create(snapshot_dir)
    return store


def post_drafts(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Turns finished drafts into sales; one row per product sold, with what is left of it."""
    store = open_store(spark, snapshot_dir, root)
    store.post(drafts.post_drafts(store.snapshot()))
    return store.reports()["sold"]


def merge_duplicate_clients(spark: SparkSession, snapshot_dir: str, root: str | None = None) -> DataFrame:
    """Merges clients entered twice; one row per survivor."""
    store = open_store(spark, snapshot_dir, root)
    return store.post(merging.merge_duplicate_clients(store.snapshot())).drop("accepted")
