"""Customer and supplier ledgers and everything computed from them.

A ledger is never stored: it is the union of a side's invoices and its payments on
account.  Customer invoices are active sales (``is_active`` true; cancelled and unknown
state excluded) whose unsettled ``paid`` counts as 0; supplier invoices are purchases
with ``paid`` as stored.  Payments carry ``total_price`` 0 and ``paid`` = amount.

Skew: one walk-in customer or one distributor can own a large share of all entries.  No
operator here partitions entries by party; per-party figures are computed with partial
(map-side) aggregation, and per-entry lookups join on (party, date) so a hot party's
entries still spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.dates import period, ts
from tradeledger.sources.tables import MONEY, Snapshot


@dataclass(frozen=True)
class Side:
    name: str
    invoice: str          # header table
    payment: str          # payment table
    party: str            # party column on header, lines and payments
    invoice_type: str     # ``type`` label of invoice entries
    lines: str            # line table
    header_fk: str        # line column naming its header


CUSTOMER = Side("customer", "sale", "payment_customer", "customer_id", "sale",
                "order_customer", "sale_id")
SUPPLIER = Side("supplier", "purchase", "payment_supplier", "supplier_id", "purchase",
                "order_supplier", "purchase_id")
SIDES = {"customer": CUSTOMER, "supplier": SUPPLIER}


def side_of(side: str | Side) -> Side:
    return side if isinstance(side, Side) else SIDES[side]


def money(c: Column) -> Column:
    return c.cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def active_sales(snap: Snapshot, dated: tuple[str, str] | None = None) -> DataFrame:
    """Sales that count in ledgers and reports, of a period if given: ``is_active`` exactly true."""
    return (snap.within("sale", *dated) if dated else snap["sale"]).where(F.col("is_active"))


def invoices(snap: Snapshot, side: str | Side, dated: tuple[str, str] | None = None) -> DataFrame:
    s = side_of(side)
    if s is CUSTOMER:
        return active_sales(snap, dated)
    return snap.within("purchase", *dated) if dated else snap["purchase"]


def ledger(snap: Snapshot, side: str | Side, *, numbers: bool = False,
           where: Column | None = None) -> DataFrame:
    """Ledger entries ``(party_id, id, type, date, total_price, paid)``.

    Payments are de-duplicated (copies share their id).  With ``numbers`` the customer
    ledger also carries ``official_id``, ``unofficial_id`` and ``sale_type`` (payments
    get 0, 0 and false).  ``where`` (on ``date``) restricts both sources before payments
    are de-duplicated, so a period filter reaches both Parquet scans.
    """
    s = side_of(side)
    inv = invoices(snap, s)
    if where is not None:
        inv = inv.where(where)
    paid = F.coalesce(F.col("paid"), zero_money()) if s is CUSTOMER else F.col("paid")
    inv_cols = [F.col(s.party).alias("party_id"), F.col("id"), F.lit(s.invoice_type).alias("type"),
                F.col("date"), F.col("total_price"), paid.alias("paid")]
    pay_cols = [F.col(s.party).alias("party_id"), F.col("id"), F.lit("payment").alias("type"),
                F.col("date"), zero_money().alias("total_price"), F.col("amount").alias("paid")]
    if numbers:
        inv_cols += [F.col("official_id"), F.col("unofficial_id"), F.col("sale_type")]
        pay_cols += [F.lit(0).cast("bigint").alias("official_id"),
                     F.lit(0).cast("bigint").alias("unofficial_id"),
                     F.lit(False).alias("sale_type")]
    return inv.select(*inv_cols).unionByName(snap.clean(s.payment, where).select(*pay_cols))


def _net() -> Column:
    """Entry's contribution to what is owed: counted only when both amounts are known."""
    return F.when(F.col("total_price").isNotNull() & F.col("paid").isNotNull(),
                  F.col("total_price") - F.col("paid"))


def total_owed(snap: Snapshot) -> DataFrame:
    """``(side, owed)`` over each whole ledger, whatever the party id."""
    parts = []
    for s in (CUSTOMER, SUPPLIER):
        parts.append(ledger(snap, s).agg(money(F.coalesce(F.sum(_net()), F.lit(0)))
                                         .alias("owed")).select(F.lit(s.name).alias("side"), "owed"))
    return parts[0].unionByName(parts[1])


def party_totals(entries: DataFrame) -> DataFrame:
    """Per party: ``outstanding`` (both amounts known), ``total_paid``, ``total_invoiced``,
    ``latest_date`` and ``entries``.  Partial aggregation keeps hot parties cheap."""
    return entries.groupBy("party_id").agg(
        money(F.round(F.coalesce(F.sum(_net()), F.lit(0)), 2)).alias("outstanding"),
        money(F.coalesce(F.sum("paid"), F.lit(0))).alias("total_paid"),
        money(F.coalesce(F.sum("total_price"), F.lit(0))).alias("total_invoiced"),
        F.max("date").alias("latest_date"),
        F.count(F.lit(1)).alias("entries"),
    )


def outstanding_report(snap: Snapshot, side: str | Side) -> DataFrame:
    """Per party with entries: outstanding amount, latest date and the type of every
    entry on that date (ties give several rows, possibly identical).

    Written as aggregate-then-join rather than a window per party: the window would put
    all of a dominant party's entries in one task, whereas the join on
    (party, latest date) keeps them spread.
    """
    s = side_of(side)
    entries = ledger(snap, s)
    totals = party_totals(entries).select("party_id", "outstanding", "latest_date")
    latest = entries.select("party_id", F.col("date").alias("latest_date"), "type")
    clients = snap["client"].select(F.col("id").alias("party_id"), "name")
    return (latest.join(totals, ["party_id", "latest_date"])
            .join(clients, "party_id")
            .select(F.col("party_id").alias("id"), "name", "outstanding", "latest_date", "type"))


def parties(snap: Snapshot, side: str | Side) -> DataFrame:
    """Clients whose role is exactly the side's name (case-sensitive; NULL is neither)."""
    return snap["client"].where(F.col("role") == F.lit(side_of(side).name))


def balances(snap: Snapshot, side: str | Side) -> DataFrame:
    """Every party of the side with contact fields, total paid and amount due.

    Parties without entries get zeros.  Entries of unknown parties or of clients of the
    other role are ignored.
    """
    s = side_of(side)
    totals = (ledger(snap, s).groupBy("party_id")
              .agg(F.sum("paid").alias("p"), F.sum("total_price").alias("t")))
    return (parties(snap, s).select("id", "name", "email", "phone_number", "address")
            .join(totals.withColumnRenamed("party_id", "id"), "id", "left")
            .select("id", "name", "email", "phone_number", "address",
                    money(F.coalesce("p", F.lit(0))).alias("total_paid"),
                    money(F.coalesce("t", F.lit(0)) - F.coalesce("p", F.lit(0))).alias("amount_due")))


def opening_balances(snap: Snapshot, side: str | Side, cutoff: str) -> DataFrame:
    """Per party of the side: totals paid and invoiced strictly before ``cutoff``."""
    s = side_of(side)
    before = ledger(snap, s, where=F.col("date") < ts(cutoff))
    totals = before.groupBy("party_id").agg(F.sum("paid").alias("p"), F.sum("total_price").alias("t"))
    return (parties(snap, s).select("id")
            .join(totals.withColumnRenamed("party_id", "id"), "id", "left")
            .select("id", money(F.coalesce("p", F.lit(0))).alias("total_paid"),
                    money(F.coalesce("t", F.lit(0))).alias("total_price")))


def period_reconciliation(snap: Snapshot, side: str | Side, start: str, end: str) -> DataFrame:
    """Per party: due brought forward, invoiced and paid within ``[start, end)`` and due
    carried forward.  One pass over the ledger with conditional sums."""
    s = side_of(side)
    e = ledger(snap, s, where=F.col("date") < ts(end))
    before = F.col("date") < ts(start)
    z = F.lit(0)
    totals = e.groupBy("party_id").agg(
        F.sum(F.when(before, F.col("total_price"))).alias("ti"),
        F.sum(F.when(before, F.col("paid"))).alias("tp"),
        F.sum(F.when(~before, F.col("total_price"))).alias("pi"),
        F.sum(F.when(~before, F.col("paid"))).alias("pp"))
    opening = F.coalesce("ti", z) - F.coalesce("tp", z)
    inv = F.coalesce("pi", z)
    paid = F.coalesce("pp", z)
    return (parties(snap, s).select("id")
            .join(totals.withColumnRenamed("party_id", "id"), "id", "left")
            .select("id", money(opening).alias("opening_due"), money(inv).alias("period_invoiced"),
                    money(paid).alias("period_paid"), money(opening + inv - paid).alias("closing_due")))


def activity(snap: Snapshot, side: str | Side, start: str, end: str) -> DataFrame:
    """One row per invoice or payment of the side dated in ``[start, end)``.

    Payments have NULL ``total_price``; customer rows carry invoice numbers (payments
    0, 0, false).  Ids of invoices and payments may coincide: ``type`` separates them.
    """
    s = side_of(side)
    e = ledger(snap, s, numbers=s is CUSTOMER, where=period("date", start, end))
    e = e.withColumn("total_price", F.when(F.col("type") != "payment", F.col("total_price")))
    cols = [F.col("party_id").alias(s.party), "type", "id", "date", "paid", "total_price"]
    if s is CUSTOMER:
        cols += ["official_id", "unofficial_id", "sale_type"]
    return e.select(*cols)


def activity_years(snap: Snapshot) -> DataFrame:
    """For every customer and supplier: first and last calendar year of its entries."""
    out = []
    for s in (CUSTOMER, SUPPLIER):
        years = (ledger(snap, s).where(F.col("date").isNotNull())
                 .groupBy("party_id").agg(F.min(F.year("date")).alias("min_year"),
                                          F.max(F.year("date")).alias("max_year")))
        out.append(parties(snap, s).select("id")
                   .join(years.withColumnRenamed("party_id", "id"), "id", "left")
                   .select(F.lit(s.name).alias("side"), "id", "min_year", "max_year"))
    return out[0].unionByName(out[1])


def statement(snap: Snapshot, side: str | Side, start: str, end: str) -> DataFrame:
    """Statements for all parties of a side over ``[start, end)``.

    One row per line of an invoice dated in the period (header amounts repeated on each
    line; lines of unknown products and invoices without lines give no row) and one per
    payment.  Customer lines keep their own description; supplier lines show the
    product's description.
    """
    s = side_of(side)
    hdr = invoices(snap, s, (start, end))
    paid = F.coalesce(F.col("paid"), zero_money()) if s is CUSTOMER else F.col("paid")
    hdr_cols = [F.col("id").alias(s.header_fk), F.col(s.party), F.col("date"), paid.alias("paid"),
                F.col("total_price")]
    if s is CUSTOMER:
        hdr_cols += ["official_id", "unofficial_id", "sale_type"]
    hdr = hdr.select(*hdr_cols)
    # Lines are joined to the period's headers first and de-duplicated afterwards
    # (copies are identical), so only the period's lines are shuffled.
    lines = snap[s.lines].select(F.col("id").alias("line_id"), s.header_fk, "quantity",
                                 "price_per_item", "product_id",
                                 *(["description"] if s is CUSTOMER else []))
    products = snap["product"].select(F.col("id").alias("product_id"),
                                      F.col("description").alias("product_description"))
    joined = lines.join(hdr, s.header_fk).join(products, "product_id")
    if s.lines == "order_customer":
        joined = joined.dropDuplicates(["line_id"])
    desc = F.col("description") if s is CUSTOMER else F.col("product_description")
    line_rows = joined.select(
        F.col(s.party), F.lit(s.invoice_type).alias("type"), F.col(s.header_fk).alias("id"),
        "line_id", "date", "paid", "total_price", "quantity", "price_per_item",
        money(F.col("quantity") * F.col("price_per_item")).alias("total"), "product_id",
        desc.alias("description"),
        *(["official_id", "unofficial_id", "sale_type"] if s is CUSTOMER else []))
    pays = snap.clean(s.payment, dated=(start, end))
    pay_rows = pays.select(
        F.col(s.party), F.lit("payment").alias("type"), "id",
        F.lit(None).cast("bigint").alias("line_id"), "date", F.col("amount").alias("paid"),
        zero_money().alias("total_price"), F.lit(0).alias("quantity"),
        zero_money().alias("price_per_item"), zero_money().alias("total"),
        F.lit(None).cast("bigint").alias("product_id"), F.lit("").alias("description"),
        *([F.lit(0).cast("bigint").alias("official_id"), F.lit(0).cast("bigint").alias("unofficial_id"),
           F.lit(False).alias("sale_type")] if s is CUSTOMER else []))
    return line_rows.unionByName(pay_rows)


def balance_search(snap: Snapshot, side: str | Side, keyword: str) -> DataFrame:
    """Balances of parties whose name contains ``keyword`` ignoring case and accents."""
    from tradeledger.functions.text import contains_ci_ai
    return balances(snap, side).where(contains_ci_ai("name", keyword))
