"""Document registers and line details: sales, purchases, payments and their lines.

Names are attached with left joins to ``client`` and ``product``; staff on a sale are
gathered per sale into a sorted array once, then joined, so a sale with many lines or
staff never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.text import contains_ci_ai
from tradeledger.operators.ledger import active_sales, money
from tradeledger.sources.tables import Snapshot, distinct_rows


def client_names(snap: Snapshot, key: str, alias: str) -> DataFrame:
    return snap["client"].select(F.col("id").alias(key), F.col("name").alias(alias))


def part_numbers(snap: Snapshot, key: str = "product_id", alias: str = "part_number") -> DataFrame:
    return snap["product"].select(F.col("id").alias(key), F.col("part_number").alias(alias))


def line_total() -> Column:
    """``quantity x price_per_item``; NULL when either is NULL."""
    return money(F.col("quantity") * F.col("price_per_item"))


def staff_by_sale(snap: Snapshot) -> DataFrame:
    """``(sale_id, employee_ids)`` with distinct employee ids ascending."""
    return (snap["sale_employee_association"].groupBy("sale_id")
            .agg(F.array_sort(F.collect_set("employee_id")).alias("employee_ids")))


def with_staff(sales: DataFrame, snap: Snapshot) -> DataFrame:
    """Adds ``employee_ids`` to sales; an empty array when nobody is credited."""
    staff = staff_by_sale(snap).withColumnRenamed("sale_id", "id")
    empty = F.array().cast("array<bigint>")
    return (sales.join(staff, "id", "left")
            .withColumn("employee_ids", F.coalesce(F.col("employee_ids"), empty)))


def sale_line_details(snap: Snapshot, lines: DataFrame | None = None) -> DataFrame:
    """Sale lines (any sale state) with part number, customer name and line total."""
    ln = snap.clean("order_customer") if lines is None else lines
    return (ln.join(part_numbers(snap), "product_id", "left")
            .join(client_names(snap, "customer_id", "customer"), "customer_id", "left")
            .select("id", "sale_id", "date", "product_id", "part_number", "customer_id", "customer",
                    "quantity", "price_per_item", line_total().alias("total"), "description"))


def purchase_line_details(snap: Snapshot, lines: DataFrame | None = None) -> DataFrame:
    """Purchase lines with part number, supplier name and line total."""
    ln = snap["order_supplier"] if lines is None else lines
    return (ln.join(part_numbers(snap), "product_id", "left")
            .join(client_names(snap, "supplier_id", "supplier"), "supplier_id", "left")
            .select("id", "purchase_id", "date", "product_id", "part_number", "supplier_id",
                    "supplier", "quantity", "price_per_item", line_total().alias("total")))


def sales_register(snap: Snapshot, start: str, end: str) -> DataFrame:
    """Sales dated in ``[start, end)`` in every state, with customer and staff."""
    s = snap.within("sale", start, end)
    s = s.join(client_names(snap, "customer_id", "customer"), "customer_id", "left")
    return with_staff(s, snap).select(
        "id", "date", "customer_id", "customer", "total_price", "paid", "sale_type", "is_active",
        "official_id", "unofficial_id", "employee_ids")


def purchase_register(snap: Snapshot, start: str, end: str) -> DataFrame:
    """Purchases dated in ``[start, end)`` with the supplier's name."""
    return (snap.within("purchase", start, end)
            .join(client_names(snap, "supplier_id", "supplier"), "supplier_id", "left")
            .select("id", "date", "supplier_id", "supplier", "total_price", "paid",
                    "taxes_included"))


def payment_register(snap: Snapshot, start: str, end: str) -> DataFrame:
    """Customer receipts and supplier payments dated in ``[start, end)``."""
    parts = []
    for side, table, party in (("customer", "payment_customer", "customer_id"),
                               ("supplier", "payment_supplier", "supplier_id")):
        parts.append(snap.clean(table, dated=(start, end))
                     .select(F.lit(side).alias("side"), "id", "date",
                             F.col(party).alias("party_id"), "amount"))
    pays = parts[0].unionByName(parts[1])
    return (pays.join(client_names(snap, "party_id", "party"), "party_id", "left")
            .select("side", "id", "date", "party_id", "party", "amount"))


def customer_sales(snap: Snapshot, customer_id: int, start: str, end: str,
                   sale_type: bool | None = None) -> DataFrame:
    """One customer's active sales in ``[start, end)``, optionally of one series."""
    s = active_sales(snap, (start, end)).where(F.col("customer_id") == F.lit(customer_id))
    if sale_type is not None:
        s = s.where(F.col("sale_type") == F.lit(sale_type))
    s = s.join(client_names(snap, "customer_id", "customer"), "customer_id", "left")
    return with_staff(s, snap).select("id", "date", "customer", "total_price", "paid",
                                      "official_id", "employee_ids")


def employee_sales(snap: Snapshot, employee_id: int, start: str, end: str) -> DataFrame:
    """Active sales credited to one staff member, dated in ``[start, end)``."""
    links = (snap["sale_employee_association"].where(F.col("employee_id") == F.lit(employee_id))
             .select(F.col("sale_id").alias("id")))
    s = active_sales(snap, (start, end)).join(links, "id", "left_semi")
    return (s.join(client_names(snap, "customer_id", "customer"), "customer_id", "left")
            .select("id", "date", "customer_id", "customer", "total_price", "paid"))


def product_sales(snap: Snapshot, product_id: int, start: str, end: str) -> DataFrame:
    """A product's lines on active sales, by the line's own date in ``[start, end)``."""
    ln = snap.clean("order_customer", F.col("product_id") == F.lit(product_id), (start, end))
    live = active_sales(snap).select(F.col("id").alias("sale_id"))
    ln = ln.join(live, "sale_id", "left_semi")
    return (ln.join(client_names(snap, "customer_id", "customer"), "customer_id", "left")
            .select("id", "sale_id", "date", "customer_id", "customer", "quantity",
                    "price_per_item", line_total().alias("total")))


def product_purchases(snap: Snapshot, product_id: int, start: str, end: str) -> DataFrame:
    """A product's purchase lines, by the line's own date in ``[start, end)``."""
    ln = snap.within("order_supplier", start, end).where(F.col("product_id") == F.lit(product_id))
    return (ln.join(client_names(snap, "supplier_id", "supplier"), "supplier_id", "left")
            .select("id", "purchase_id", "date", "supplier_id", "supplier", "quantity",
                    "price_per_item", line_total().alias("total")))


def sale_documents(snap: Snapshot) -> DataFrame:
    """Every sale as one nested document: header, lines ordered by line id, staff.

    Lines are gathered per sale with a partial-aggregating ``collect_list`` and sorted
    inside the array, so no global sort is needed.  Lines of unknown sales are dropped
    by the join.
    """
    ln = (snap.clean("order_customer")
          .groupBy("sale_id")
          .agg(F.array_sort(F.collect_list(F.struct(
              F.col("id").alias("line_id"), "product_id", "quantity", "price_per_item",
              "description"))).alias("lines"))
          .withColumnRenamed("sale_id", "id"))
    empty_lines = F.array().cast(
        "array<struct<line_id:bigint,product_id:bigint,quantity:int,"
        "price_per_item:decimal(18,2),description:string>>")
    s = snap["sale"].select("id", "date", "customer_id", "total_price", "paid", "is_active",
                            "sale_type")
    s = s.join(ln, "id", "left").withColumn("lines", F.coalesce("lines", empty_lines))
    return with_staff(s, snap).select("id", "date", "customer_id", "total_price", "paid",
                                      "is_active", "sale_type", "lines", "employee_ids")


def document_search(snap: Snapshot, keyword: str) -> DataFrame:
    """Every document of the parties whose name contains the keyword, ignoring case and accents."""
    found = snap["client"].where(contains_ci_ai("name", keyword)).select(
        F.col("id").alias("party_id"), F.col("name").alias("party"))
    none = F.lit(None)
    number = F.when(F.col("sale_type"), F.col("official_id")).when(~F.col("sale_type"), F.col("unofficial_id"))
    kinds = [("sale", "sale", "customer_id", F.col("total_price"), F.col("paid"), number),
             ("purchase", "purchase", "supplier_id", F.col("total_price"), F.col("paid"), none),
             ("receipt", "payment_customer", "customer_id", none, F.col("amount"), none),
             ("payment", "payment_supplier", "supplier_id", none, F.col("amount"), none),
             ("quote", "price_quotas", "customer_id", F.col("total_price"), none, none)]
    out = None
    for kind, table, party, total, paid, no in kinds:
        rows = snap[table].withColumnRenamed(party, "party_id").join(found, "party_id")
        part = distinct_rows(rows, table).select(
            F.lit(kind).alias("kind"), "id", "date", "party_id", "party", money(total).alias("total_price"),
            money(paid).alias("paid"), no.cast("bigint").alias("number"))
        out = part if out is None else out.unionByName(part)
    return out
