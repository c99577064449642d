"""Period-end and nightly jobs that write their results as published tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.dates import month_period
from tradeledger.operators import inventory as inv
from tradeledger.operators import ledger as L
from tradeledger.sources import log
from tradeledger.sources.snapshot import current, publish
from tradeledger.sources.tables import Snapshot


def month_close(snap: Snapshot, year: int, month: int) -> DataFrame:
    """Per customer and supplier: due brought forward, the month's invoices and
    payments, and due carried forward (``side, id, opening_due, month_invoiced,
    month_paid, closing_due``)."""
    start, end = (d.isoformat() for d in month_period(year, month))
    parts = []
    for side in ("customer", "supplier"):
        r = L.period_reconciliation(snap, side, start, end)
        parts.append(r.select(F.lit(side).alias("side"), "id", "opening_due",
                              F.col("period_invoiced").alias("month_invoiced"),
                              F.col("period_paid").alias("month_paid"), "closing_due"))
    return parts[0].unionByName(parts[1])


def month_end_close(spark: SparkSession, snapshot_dir: str, out_root: str, year: int = 2024,
                    month: int = 3) -> DataFrame:
    """Closes a month: writes both sides' statements and the closing balances keyed by
    side, id and month, then returns the balances as written.

    Outputs are partitioned by month and written with dynamic partition overwrite, so
    rerunning a month replaces exactly its partition and a restart after a stop rewrites
    it from scratch.
    """
    snap = Snapshot(spark, snapshot_dir)
    start, end = (d.isoformat() for d in month_period(year, month))
    tag = F.lit(f"{year:04d}-{month:02d}-01").cast("date").alias("month")
    for side in ("customer", "supplier"):
        (L.statement(snap, side, start, end).select("*", tag).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
         .parquet(os.path.join(out_root, f"{side}_statement")))
    balances = os.path.join(out_root, "closing_balance")
    (month_close(snap, year, month).select("*", tag).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(balances))
    written = spark.read.parquet(balances).where(F.col("month") == tag)
    return written.select("side", "id", "opening_due", "month_invoiced", "month_paid", "closing_due")


STANDING_REPORTS = {
    "customer_outstanding_report": lambda s: L.outstanding_report(s, "customer"),
    "supplier_outstanding_report": lambda s: L.outstanding_report(s, "supplier"),
    "customer_balances": lambda s: L.balances(s, "customer"),
    "supplier_balances": lambda s: L.balances(s, "supplier"),
    "stock_totals": inv.stock_totals,
    "reorder_report": inv.reorder_report,
}


def nightly_refresh(spark: SparkSession, snapshot_dir: str, out_root: str,
                    run_date: str) -> DataFrame:
    """Rebuilds the standing reports from one snapshot under ``out_root/run_date``.

    Each report is written to a fresh folder and published by its own marker only
    after the write completes; a restart skips reports already published and rebuilds
    the rest.  Returns ``(report, rows)`` counted from the published tables.
    """
    snap = Snapshot(spark, snapshot_dir)
    base = os.path.join(out_root, run_date)
    counts = []
    for name, build in STANDING_REPORTS.items():
        root = os.path.join(base, name)
        done = current(spark, root)
        if done is None:
            target = os.path.join(root, f"v-{uuid.uuid4().hex[:12]}")
            build(snap).write.mode("errorifexists").parquet(target)
            publish(spark, root, target)
            done = target
        counts.append(spark.read.parquet(done).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _state(spark: SparkSession, root: str) -> dict | None:
    found = log.latest(spark, root)
    return found and found[1]


def _set_state(spark: SparkSession, root: str, state: dict) -> None:
    log.append(spark, root, state)


def customer_totals(entries: DataFrame) -> DataFrame:
    """``(id, total_paid, total_invoiced)`` per customer over ledger entries."""
    return (entries.groupBy(F.col("party_id").alias("id"))
            .agg(L.money(F.coalesce(F.sum("paid"), F.lit(0))).alias("total_paid"),
                 L.money(F.coalesce(F.sum("total_price"), F.lit(0))).alias("total_invoiced")))


def merge_balances(spark: SparkSession, root: str, increment: DataFrame,
                   increment_id: str) -> DataFrame:
    """Merges ledger entries into the stored customer totals under ``root``.

    Customers in the increment change, or are added if the table has no row for them yet; the
    others' rows are carried over.  The increment holds entries of customers only.
    The published state names the folder and every increment already applied, and is
    replaced in one small write after the new folder is complete, so applying the same
    increment again is a no-op and a stop midway leaves the previous version in force.
    Returns the current ``(id, total_paid, amount_due)``.
    """
    state = _state(spark, root)
    if state is None:
        raise FileNotFoundError(f"no stored balance table under {root}")
    if increment_id not in state["applied"]:
        stored = spark.read.parquet(state["path"])
        delta = customer_totals(increment).select(
            "id", F.col("total_paid").alias("dp"), F.col("total_invoiced").alias("di"))
        total = lambda old, new: L.money(F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))).alias(old)
        merged = stored.join(delta, "id", "full").select("id", total("total_paid", "dp"), total("total_invoiced", "di"))
        target = os.path.join(root, f"v-{uuid.uuid4().hex[:12]}")
        merged.write.mode("errorifexists").parquet(target)
        state = {"path": target, "applied": state["applied"] + [increment_id]}
        _set_state(spark, root, state)
    out = spark.read.parquet(state["path"])
    return out.select("id", "total_paid",
                      L.money(F.col("total_invoiced") - F.col("total_paid")).alias("amount_due"))


def store_balances(spark: SparkSession, root: str, table: DataFrame) -> None:
    """Writes an initial stored balance table ``(id, total_paid, total_invoiced)``."""
    target = os.path.join(root, f"v-{uuid.uuid4().hex[:12]}")
    table.write.mode("errorifexists").parquet(target)
    _set_state(spark, root, {"path": target, "applied": []})
