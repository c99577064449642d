"""Period reporting: daily invoice counts, period totals, year ranges, headline counts,
staff leaderboard and monthly active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.operators.ledger import active_sales, money
from tradeledger.sources.tables import DATE_COLUMNS, Snapshot


# The dated tables that hold sales, purchases, payments and stock transfers.
LEDGER_TABLES = ("sale", "purchase", "payment_customer", "payment_supplier", "order_customer", "order_supplier",
                 "reallocation")


def daily_counts(invoices: DataFrame, out: str) -> DataFrame:
    """Invoices per calendar day; days without invoices give no row."""
    return (invoices.groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias(out)))


def daily_sale_counts(snap: Snapshot, start: str, end: str) -> DataFrame:
    return daily_counts(active_sales(snap, (start, end)), "sales")


def daily_purchase_counts(snap: Snapshot, start: str, end: str) -> DataFrame:
    return daily_counts(snap.within("purchase", start, end), "purchases")


def period_totals(snap: Snapshot, start: str, end: str) -> DataFrame:
    """Invoiced value (NULL when no value is known) and invoice count of a period."""
    def one(df: DataFrame, side: str) -> DataFrame:
        return (df.agg(money(F.sum("total_price")).alias("value"),
                     F.count(F.lit(1)).alias("invoices"))
                .select(F.lit(side).alias("side"), "value", "invoices"))
    return one(active_sales(snap, (start, end)), "sale").unionByName(
        one(snap.within("purchase", start, end), "purchase"))


def year_range(snap: Snapshot, tables: tuple[str, ...] = LEDGER_TABLES) -> DataFrame:
    """First and last calendar year of each dated table (active sales only for ``sale``)."""
    parts = []
    for name in tables:
        df = active_sales(snap) if name == "sale" else snap[name]
        col = F.col(DATE_COLUMNS[name])
        parts.append(df.agg(F.min(F.year(col)).alias("min_year"), F.max(F.year(col)).alias("max_year"))
                     .select(F.lit(name).alias("table_name"), "min_year", "max_year"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_counts(snap: Snapshot) -> DataFrame:
    """One row: suppliers, customers, purchases, active sales and products."""
    roles = snap["client"].agg(
        F.count_if(F.col("role") == "supplier").alias("suppliers"),
        F.count_if(F.col("role") == "customer").alias("customers"))
    purchases = snap["purchase"].agg(F.count(F.lit(1)).alias("purchases"))
    sales = snap["sale"].agg(F.count_if(F.col("is_active")).alias("sales"))
    products = snap["product"].agg(F.count(F.lit(1)).alias("products"))
    return roles.crossJoin(purchases).crossJoin(sales).crossJoin(products)


def employee_leaderboard(snap: Snapshot) -> DataFrame:
    """Active sales credited to each staff member; a shared sale counts for each."""
    live = active_sales(snap).select(F.col("id").alias("sale_id"))
    return (snap["sale_employee_association"].join(live, "sale_id", "left_semi")
            .groupBy("employee_id").agg(F.countDistinct("sale_id").alias("total_sales")))


def approx_monthly_active_customers(snap: Snapshot, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative standard
    deviation ``rsd``): one small sketch per month instead of a distinct set."""
    s = active_sales(snap).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    return (s.groupBy(F.trunc(F.col("date").cast("date"), "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))
