"""Registers and line listings of sales, purchases, payments and staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators import documents as doc
from tradeledger.operators.paging import search
from tradeledger.sources.tables import Snapshot

Q_START, Q_END = "2024-01-01", "2024-04-01"
Y_START, Y_END = "2024-01-01", "2025-01-01"


def sale_line_details(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every sale line with part number, customer name and line total."""
    return doc.sale_line_details(Snapshot(spark, snapshot_dir))


def purchase_line_details(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every purchase line with part number, supplier name and line total."""
    return doc.purchase_line_details(Snapshot(spark, snapshot_dir))


def sales_register(spark: SparkSession, snapshot_dir: str, start: str = Q_START, end: str = Q_END, *,
                   keyword: str | None = None, sale_type: bool | None = None,
                   page: int | None = None, per_page: int = 50) -> DataFrame:
    """Sales of a period in every state, with customer and credited staff; by part of the
    customer's name, by series and by page if wanted."""
    sales = doc.sales_register(Snapshot(spark, snapshot_dir), start, end)
    if sale_type is not None:
        sales = sales.where(F.col("sale_type") == sale_type)
    return search(sales, keyword, ["customer"], page=page, per_page=per_page)


def purchase_register(spark: SparkSession, snapshot_dir: str, start: str = Q_START, end: str = Q_END, *,
                      keyword: str | None = None, supplier_id: int | None = None,
                      page: int | None = None, per_page: int = 50) -> DataFrame:
    """Purchases of a period with the supplier's name; of one supplier, by part of the name and by
    page if wanted."""
    purchases = doc.purchase_register(Snapshot(spark, snapshot_dir), start, end)
    if supplier_id is not None:
        purchases = purchases.where(F.col("supplier_id") == supplier_id)
    return search(purchases, keyword, ["supplier"], page=page, per_page=per_page)


def payment_register(spark: SparkSession, snapshot_dir: str, start: str = Q_START, end: str = Q_END, *,
                     keyword: str | None = None, party_id: int | None = None,
                     page: int | None = None, per_page: int = 50) -> DataFrame:
    """Customer receipts and supplier payments of a period with the party's name; of one party, by
    part of the name and by page if wanted."""
    payments = doc.payment_register(Snapshot(spark, snapshot_dir), start, end)
    if party_id is not None:
        payments = payments.where(F.col("party_id") == party_id)
    return search(payments, keyword, ["party"], page=page, per_page=per_page)


def customer_sales(spark: SparkSession, snapshot_dir: str, customer_id: int = 1,
                   start: str = Y_START, end: str = Y_END, sale_type: bool = True) -> DataFrame:
    """One customer's active sales of one series in a period."""
    return doc.customer_sales(Snapshot(spark, snapshot_dir), customer_id, start, end, sale_type)


def employee_sales(spark: SparkSession, snapshot_dir: str, employee_id: int = 1,
                   start: str = Q_START, end: str = Q_END) -> DataFrame:
    """One staff member's active sales in a period."""
    return doc.employee_sales(Snapshot(spark, snapshot_dir), employee_id, start, end)


def product_sales(spark: SparkSession, snapshot_dir: str, product_id: int = 1,
                  start: str = Y_START, end: str = Y_END) -> DataFrame:
    """A product's lines on active sales in a period."""
    return doc.product_sales(Snapshot(spark, snapshot_dir), product_id, start, end)


def product_purchases(spark: SparkSession, snapshot_dir: str, product_id: int = 1,
                      start: str = Y_START, end: str = Y_END) -> DataFrame:
    """A product's purchase lines in a period."""
    return doc.product_purchases(Snapshot(spark, snapshot_dir), product_id, start, end)
