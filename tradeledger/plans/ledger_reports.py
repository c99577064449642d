"""Ledger reports: outstanding amounts, balances, statements, activity, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators import ledger as L
from tradeledger.operators.paging import page_count, sort_page
from tradeledger.sources.tables import Snapshot

# Standard report period: the first quarter of 2024, as a half-open range.
Q_START, Q_END = "2024-01-01", "2024-04-01"


def customer_outstanding_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Customers with ledger activity: amount outstanding, latest date, entry types."""
    return L.outstanding_report(Snapshot(spark, snapshot_dir), "customer")


def supplier_outstanding_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Suppliers with ledger activity: amount outstanding, latest date, entry types."""
    return L.outstanding_report(Snapshot(spark, snapshot_dir), "supplier")


def customer_balances(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every customer with contact fields, total paid and amount due."""
    return L.balances(Snapshot(spark, snapshot_dir), "customer")


def supplier_balances(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every supplier with contact fields, total paid and amount owed to them."""
    return L.balances(Snapshot(spark, snapshot_dir), "supplier")


def total_owed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Total owed over the whole customer ledger and the whole supplier ledger."""
    return L.total_owed(Snapshot(spark, snapshot_dir))


def customer_opening_balances(spark: SparkSession, snapshot_dir: str,
                              cutoff: str = "2024-07-01") -> DataFrame:
    """Per customer: paid and invoiced before the first day of the month ``cutoff``."""
    return L.opening_balances(Snapshot(spark, snapshot_dir), "customer", cutoff)


def supplier_opening_balances(spark: SparkSession, snapshot_dir: str,
                              cutoff: str = "2024-07-01") -> DataFrame:
    """Per supplier: paid and invoiced before the first day of the month ``cutoff``."""
    return L.opening_balances(Snapshot(spark, snapshot_dir), "supplier", cutoff)


def customer_statement(spark: SparkSession, snapshot_dir: str, start: str = Q_START,
                       end: str = Q_END) -> DataFrame:
    """Statements of all customers: active sale lines and receipts of the period."""
    return L.statement(Snapshot(spark, snapshot_dir), "customer", start, end)


def supplier_statement(spark: SparkSession, snapshot_dir: str, start: str = Q_START,
                       end: str = Q_END) -> DataFrame:
    """Statements of all suppliers: purchase lines and payments of the period."""
    return L.statement(Snapshot(spark, snapshot_dir), "supplier", start, end)


def customer_activity(spark: SparkSession, snapshot_dir: str, start: str = Q_START,
                      end: str = Q_END) -> DataFrame:
    """Active sales and receipts of the period, one row per document."""
    return L.activity(Snapshot(spark, snapshot_dir), "customer", start, end)


def supplier_activity(spark: SparkSession, snapshot_dir: str, start: str = Q_START,
                      end: str = Q_END) -> DataFrame:
    """Purchases and supplier payments of the period, one row per document."""
    return L.activity(Snapshot(spark, snapshot_dir), "supplier", start, end)


def party_activity_years(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """First and last year with ledger entries, for every customer and supplier."""
    return L.activity_years(Snapshot(spark, snapshot_dir))


def customer_period_reconciliation(spark: SparkSession, snapshot_dir: str,
                                   start: str = Q_START, end: str = Q_END) -> DataFrame:
    """Per customer: due brought forward, period invoiced and paid, due carried forward."""
    return L.period_reconciliation(Snapshot(spark, snapshot_dir), "customer", start, end)


def outstanding_page(spark: SparkSession, snapshot_dir: str, page: int = 3,
                     per_page: int = 50) -> DataFrame:
    """One page of the customer outstanding report in its default order (largest
    outstanding first, then id, then type), numbered, with the report's row count."""
    report = L.outstanding_report(Snapshot(spark, snapshot_dir), "customer")
    paged = sort_page(report, ["-outstanding", "id", "type"], page, per_page)
    return paged.select("row_no", "id", "name", "outstanding", "latest_date", "type",
                        "total_count")


def supplier_page_count(spark: SparkSession, snapshot_dir: str, per_page: int = 20) -> DataFrame:
    """Number of suppliers and the pages needed to list them."""
    return page_count(L.parties(Snapshot(spark, snapshot_dir), "supplier"), per_page,
                      "suppliers")


def customer_balance_search(spark: SparkSession, snapshot_dir: str,
                            keyword: str = "societe") -> DataFrame:
    """Customer balances of customers whose name contains the keyword, ignoring case
    and accents."""
    return L.balance_search(Snapshot(spark, snapshot_dir), "customer", keyword)
