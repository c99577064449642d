"""Reports on debts, invoice series, quotes and buying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import buying, costing, directory, documents, drafts, forecast, quotes, receivables
from tradeledger.sources.tables import Snapshot


def receivables_ageing(spark: SparkSession, snapshot_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """What each customer owes, split by age."""
    return receivables.receivables_ageing(Snapshot(spark, snapshot_dir), dt.date.fromisoformat(as_of))


def invoice_series_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Gaps, repeats and backdated numbers in both invoice series."""
    return receivables.invoice_series_audit(Snapshot(spark, snapshot_dir))


def quote_conversion(spark: SparkSession, snapshot_dir: str, days: int = 90) -> DataFrame:
    """Which quoted parts were bought within so many days."""
    return quotes.quote_conversion(Snapshot(spark, snapshot_dir), days)


def quote_supply_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Whether each quoted part can be delivered, or which part could replace it."""
    return quotes.quote_supply_check(Snapshot(spark, snapshot_dir))


def quote_register(spark: SparkSession, snapshot_dir: str, start: str = "2024-01-01",
                   end: str = "2024-04-01") -> DataFrame:
    """Quotes of a period with customer and terms."""
    return quotes.quote_register(Snapshot(spark, snapshot_dir), start, end)


def quote_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every quoted line with part number, customer and line total."""
    return quotes.quote_lines(Snapshot(spark, snapshot_dir))


def parts_sold_together(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The five parts most often sold with each part."""
    return buying.parts_sold_together(Snapshot(spark, snapshot_dir))


def purchase_proposal(spark: SparkSession, snapshot_dir: str, start: str = "2024-10-01",
                      end: str = "2025-01-01") -> DataFrame:
    """What to buy, how much, and who sold it last."""
    return buying.purchase_proposal(Snapshot(spark, snapshot_dir), start, end)


def document_search(spark: SparkSession, snapshot_dir: str, keyword: str = "CAFE") -> DataFrame:
    """Documents of all parties whose name contains the keyword."""
    return documents.document_search(Snapshot(spark, snapshot_dir), keyword)


def draft_details(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sale drafts with names in place of ids."""
    return drafts.draft_details(Snapshot(spark, snapshot_dir))


def draft_register(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sale drafts with names in place of ids, newest first."""
    return drafts.draft_register(Snapshot(spark, snapshot_dir))


def draft_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """How many drafts there are, and the only one."""
    return drafts.draft_summary(Snapshot(spark, snapshot_dir))


def employee_directory(spark: SparkSession, snapshot_dir: str, keyword: str = "") -> DataFrame:
    """Staff by part of their name."""
    return directory.employee_directory(Snapshot(spark, snapshot_dir), keyword)


def subcategory_list(spark: SparkSession, snapshot_dir: str, category_ids: list[int] | None = None) -> DataFrame:
    """Subcategories of some or all categories."""
    return directory.subcategories(Snapshot(spark, snapshot_dir), category_ids)


def supplier_category_filter(spark: SparkSession, snapshot_dir: str, category_id: int = 1) -> DataFrame:
    """Balances of suppliers that deal in a category."""
    return directory.supplier_category_filter(Snapshot(spark, snapshot_dir), category_id)


def supplier_category_review(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Categories that suppliers are listed under or deliver."""
    return directory.supplier_category_review(Snapshot(spark, snapshot_dir))


def profit_report(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Revenue, cost and profit by month, category and brand."""
    return costing.profit_report(Snapshot(spark, snapshot_dir))


def year_end_inventory(spark: SparkSession, snapshot_dir: str, year: int = 2023) -> DataFrame:
    """Stock when the year ended, and what it had cost."""
    return costing.inventory_at(Snapshot(spark, snapshot_dir), dt.date(year + 1, 1, 1))


def demand_forecast(spark: SparkSession, snapshot_dir: str, first: str = "2024-01-01", last: str = "2025-01-01") -> DataFrame:
    """Pieces sold and expected of every part, month by month."""
    return forecast.demand_forecast(Snapshot(spark, snapshot_dir), dt.date.fromisoformat(first), dt.date.fromisoformat(last))
