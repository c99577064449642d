"""Period and headline reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import quality
from tradeledger.operators import reports as rep
from tradeledger.sources.tables import Snapshot

Q_START, Q_END = "2024-01-01", "2024-04-01"


def daily_sale_counts(spark: SparkSession, snapshot_dir: str, start: str = Q_START,
                      end: str = Q_END) -> DataFrame:
    """Active sales invoices per calendar day of a period."""
    return rep.daily_sale_counts(Snapshot(spark, snapshot_dir), start, end)


def daily_purchase_counts(spark: SparkSession, snapshot_dir: str, start: str = Q_START,
                          end: str = Q_END) -> DataFrame:
    """Purchase invoices per calendar day of a period."""
    return rep.daily_purchase_counts(Snapshot(spark, snapshot_dir), start, end)


def period_totals(spark: SparkSession, snapshot_dir: str, start: str = Q_START,
                  end: str = Q_END) -> DataFrame:
    """Invoiced value and invoice count of a period, for sales and for purchases."""
    return rep.period_totals(Snapshot(spark, snapshot_dir), start, end)


def year_range(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """First and last calendar year of each dated table."""
    return rep.year_range(Snapshot(spark, snapshot_dir))


def entity_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Suppliers, customers, purchases, active sales and products."""
    return rep.entity_counts(Snapshot(spark, snapshot_dir))


def employee_leaderboard(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Active sales credited to each staff member."""
    return rep.employee_leaderboard(Snapshot(spark, snapshot_dir))


def approx_monthly_active_customers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return rep.approx_monthly_active_customers(Snapshot(spark, snapshot_dir))


def dangling_reference_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """For each reference column: NULL rows, dangling rows and dangling values."""
    return quality.dangling_references(Snapshot(spark, snapshot_dir))


def duplicate_part_numbers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Products whose part numbers coincide once normalised."""
    return quality.duplicate_part_numbers(Snapshot(spark, snapshot_dir))


def party_name_conflicts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Pairs of clients whose cleaned names are equal ignoring case and accents."""
    return quality.party_name_conflicts(Snapshot(spark, snapshot_dir))
