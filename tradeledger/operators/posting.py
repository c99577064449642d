"""Batch posting: sales, cancellations, settlements, purchases and their reversal.

Every operator takes a DataFrame of requests with a unique ordering column ``seq`` and
returns a :class:`Posted`: one outcome row per request (``accepted`` and the ``reason``
of a rejection) and the changed tables.  The outcome equals applying the requests one
at a time in ``seq`` order, where a rejected request changes nothing.  Checks that do not
depend on order are joins and expressions; only competition for stock goes through
:func:`tradeledger.operators.admission.admit`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.numbering import consecutive_numbers
from tradeledger.operators.admission import admit
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import SCHEMAS, Snapshot

# Staff ids that may be credited on a sale.
EMPLOYEE_IDS = (1, 40)
# First invoice number of each series when the series has no earlier invoice.
OFFICIAL_START = 1000
UNOFFICIAL_START = 1500
STORE = "store"


@dataclass
class NewRows:
    """A table that only gains rows: what it had, and what comes in."""

    before: DataFrame
    rows: DataFrame


class Posted:
    """Outcome of a posting batch: one row per request, and what changes in the tables.

    ``changes`` has a whole table where rows change, and ``NewRows`` where a table only grows.
    It may be given as a function; the changes are then planned only when first asked for, so
    reading the outcomes alone never pays for id allocation.  ``reports`` holds further results.
    """

    def __init__(self, outcomes: DataFrame,
                 changes: dict[str, DataFrame | NewRows] | Callable[[], dict[str, DataFrame | NewRows]],
                 reports: dict[str, DataFrame] | None = None):
        self.outcomes = outcomes
        self.reports = reports or {}
        self._changes = changes

    @property
    def changes(self) -> dict[str, DataFrame | NewRows]:
        if callable(self._changes):
            self._changes = self._changes()
        return self._changes

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The changed tables as they are after the batch."""
        return {name: c.before.unionByName(c.rows) if isinstance(c, NewRows) else c
                for name, c in self.changes.items()}

    @property
    def rejects(self) -> DataFrame:
        """The outcomes of requests that changed nothing."""
        done = next(c for c in ("accepted", "deleted", "found", "links_removed") if c in self.outcomes.columns)
        return self.outcomes.where(~F.col(done).cast("boolean"))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr if expr is not None
                                                       else F.lit(None).cast("string"))
    return expr


def conform(df: DataFrame, table: str) -> DataFrame:
    """Selects a table's declared columns in order, NULL where ``df`` lacks one."""
    cols = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _max_id(df: DataFrame, col: str = "id") -> DataFrame:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias("_base"))


def allocate_ids(accepted: DataFrame, existing: DataFrame, out: str,
                 order_by: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Numbers accepted rows ``max(existing id) + 1, + 2, ...`` in ``order_by`` order."""
    base = _max_id(existing)
    numbered = consecutive_numbers(accepted, list(order_by), "_k", start=0)
    return (numbered.crossJoin(F.broadcast(base))
            .withColumn(out, F.col("_base") + F.col("_k") + 1).drop("_base", "_k"))


def store_stock(snap: Snapshot) -> DataFrame:
    return snap["product"].select(F.col("id").alias("product_id"), F.lit(STORE).alias("loc"),
                                  F.col("store_qt").alias("avail"))


def raise_store(snap: Snapshot, deltas: DataFrame) -> DataFrame:
    """The product table with ``store_qt`` moved by ``deltas(product_id, delta)``."""
    per = deltas.groupBy("product_id").agg(F.sum("delta").alias("_d"))
    p = snap["product"]
    return (p.join(per.withColumnRenamed("product_id", "id"), "id", "left")
            .withColumn("store_qt", F.when(F.col("_d").isNull(), F.col("store_qt"))
                        .otherwise((F.col("store_qt") + F.col("_d")).cast("int")))
            .select(*p.columns))


def number_invoices(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Continues the official and unofficial invoice series for ``new`` sales.

    Each series restarts from the number on its existing sale with the highest id,
    cancelled or not (1000 or 1500 when the series is empty or that number is NULL).
    New sales of a series are numbered in id order without gaps.  Returns
    ``id, sale_type, number``.
    """
    last = (existing.where(F.col("sale_type").isNotNull())
            .groupBy("sale_type")
            .agg(F.max_by(F.when(F.col("sale_type"), F.col("official_id"))
                          .otherwise(F.col("unofficial_id")), F.col("id")).alias("_last")))
    default = F.when(F.col("sale_type"), F.lit(OFFICIAL_START)).otherwise(F.lit(UNOFFICIAL_START))
    series = (new.where(F.col("sale_type").isNotNull()).select("id", "sale_type")
              .join(F.broadcast(last), "sale_type", "left")
              .withColumn("_start", F.coalesce(F.col("_last") + 1, default)))
    return (consecutive_numbers(series, ["id"], "number", start="_start", group_by=["sale_type"])
            .select("id", "sale_type", "number"))


def numbered_sales(sales: DataFrame, numbers: DataFrame) -> DataFrame:
    """``sales`` with the ``numbers`` (id, number) in their series, and NULL in the series not used."""
    given = numbers.select("id", F.col("number").alias("_number"))
    chosen = lambda c, uses: F.when(F.col("_number").isNull(), F.col(c)).when(uses, F.col("_number")).alias(c)
    new = {"official_id": chosen("official_id", F.col("sale_type")),
           "unofficial_id": chosen("unofficial_id", ~F.col("sale_type"))}
    return sales.join(given, "id", "left").select(*(new.get(c, c) for c in sales.columns))


def _lines(requests: DataFrame, col: str = "lines") -> DataFrame:
    return requests.select("seq", F.posexplode_outer(col).alias("pos", "line")).where(
        F.col("line").isNotNull()).select("seq", "pos", "line.*")


def sale_changes(snap: Snapshot, accepted: DataFrame) -> dict[str, DataFrame | NewRows]:
    """What accepted sale requests change: headers numbered in their series, lines, staff links and
    lowered store stock.  ``accepted`` has the columns of :func:`post_sales`' requests."""
    with_ids = cut_lineage(allocate_ids(accepted, snap["sale"], "new_sale_id"))
    numbers = number_invoices(snap["sale"], with_ids.select(F.col("new_sale_id").alias("id"),
                                                             "sale_type"))
    headers = (with_ids.join(numbers.withColumnRenamed("id", "new_sale_id").drop("sale_type"),
                             "new_sale_id", "left")
               .withColumn("official_id", F.when(F.col("sale_type"), F.col("number")))
               .withColumn("unofficial_id", F.when(~F.col("sale_type"), F.col("number")))
               .withColumn("is_active", F.lit(True))
               .withColumn("id", F.col("new_sale_id")))
    new_lines = allocate_ids(
        _lines(with_ids.select("seq", "lines")).join(
            with_ids.select("seq", "new_sale_id", "customer_id", "date"), "seq"),
        snap["order_customer"], "id", order_by=("seq", "pos"))
    new_lines = new_lines.withColumn("sale_id", F.col("new_sale_id"))
    links = with_ids.select(F.col("new_sale_id").alias("sale_id"),
                            F.explode(F.array_distinct("employees")).alias("employee_id"))
    sold = _lines(with_ids.select("seq", "lines")).select("product_id",
                                                          (-F.col("quantity")).alias("delta"))
    return {
        "sale": NewRows(snap["sale"], conform(headers, "sale")),
        "order_customer": NewRows(snap["order_customer"], conform(new_lines, "order_customer")),
        "sale_employee_association": NewRows(
            snap["sale_employee_association"], conform(links, "sale_employee_association")),
        "product": raise_store(snap, sold),
    }


def post_sales(snap: Snapshot, requests: DataFrame) -> Posted:
    """Posts sale requests against store stock.

    ``requests``: ``seq, sale_id, customer_id, date, total_price, paid, sale_type, lines
    (array<struct<product_id, quantity, price_per_item, description>>), employees
    (array<bigint>)``.  Checks, first failure wins: customer known ('customer'); every
    product known ('product'); quantities present and not negative ('quantity'); stock
    left after earlier lines and accepted requests covers each line and is known
    ('stock'); staff ids within range ('employee').
    """
    lo, hi = EMPLOYEE_IDS
    requests = requests.cache()
    lines = _lines(requests).cache()
    products = snap["product"].select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    line_flags = (lines.join(products, "product_id", "left").groupBy("seq").agg(
        F.max(F.col("_known").isNull()).alias("bad_product"),
        F.max(F.col("quantity").isNull() | (F.col("quantity") < 0)).alias("bad_quantity")))
    clients = snap["client"].select(F.col("id").alias("customer_id"), F.lit(True).alias("_client"))
    bad_staff = F.coalesce(F.exists("employees", lambda e: e.isNull() | (e < lo) | (e > hi)),
                           F.lit(False))
    req = (requests.join(clients, "customer_id", "left").join(line_flags, "seq", "left")
           .withColumn("static_reason", first_failure(
               (F.col("_client").isNull(), "customer"),
               (F.coalesce("bad_product", F.lit(False)), "product"),
               (F.coalesce("bad_quantity", F.lit(False)), "quantity")))
           .withColumn("staff_ok", ~bad_staff))
    candidates = req.where(F.col("static_reason").isNull())
    legs = (lines.join(candidates.select("seq"), "seq", "left_semi")
            .groupBy("seq", "product_id").agg(F.sum("quantity").alias("q"))
            .select("seq", "product_id", F.lit(STORE).alias("loc"), (-F.col("q")).alias("delta"),
                    F.lit(True).alias("checked"), F.lit(0).alias("check_order"),
                    F.lit("stock").alias("reason")))
    decisions = admit(legs, store_stock(snap),
                      candidates.select("seq", F.col("staff_ok").alias("apply")))
    out = (req.join(decisions.withColumnRenamed("reason", "stock_reason"), "seq", "left")
           .withColumn("reason", F.coalesce(
               F.col("static_reason"), F.col("stock_reason"),
               F.when(~F.col("staff_ok"), F.lit("employee"))))
           .withColumn("accepted", F.col("reason").isNull()))
    out = cut_lineage(out)

    return Posted(out.select("seq", "sale_id", "accepted", "reason"), lambda: sale_changes(snap, out.where("accepted")))


def cancel_sales(snap: Snapshot, requests: DataFrame) -> Posted:
    """Cancels sales: returns their line quantities to the store, clears ``is_active``
    and turns an unsettled ``paid`` into 0.  ``requests``: ``seq, sale_id``.

    Reasons: 'unknown'; 'cancelled' (already, or by an earlier accepted request);
    'stock' (a line's product is unknown or has unknown store stock).  Only the first
    request for a sale can be accepted, so one aggregate per sale decides the batch.
    """
    sale = snap["sale"].select(F.col("id").alias("sale_id"), "is_active", F.lit(True).alias("_known"))
    lines = snap.clean("order_customer").select("sale_id", "product_id", "quantity")
    prod = snap["product"].select(F.col("id").alias("product_id"), "store_qt", F.lit(True).alias("_p"))
    bad = (lines.join(requests.select("sale_id").distinct(), "sale_id", "left_semi")
           .join(prod, "product_id", "left")
           .groupBy("sale_id").agg(F.max(F.col("_p").isNull() | F.col("store_qt").isNull())
                                   .alias("bad_stock")))
    first = requests.groupBy("sale_id").agg(F.min("seq").alias("_first"))
    req = (requests.join(sale, "sale_id", "left").join(bad, "sale_id", "left")
           .join(first, "sale_id"))
    reason = first_failure(
        (F.col("_known").isNull(), "unknown"),
        (F.coalesce(~F.col("is_active"), F.lit(False)), "cancelled"),
        (F.coalesce("bad_stock", F.lit(False)), "stock"),
        (F.col("seq") != F.col("_first"), "cancelled"))
    out = cut_lineage(req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    done = out.where("accepted").select(F.col("sale_id").alias("id"), F.lit(True).alias("_cancel"))
    s = snap["sale"]
    sale_new = (s.join(done, "id", "left")
                .withColumn("paid", F.when(F.col("_cancel"), F.coalesce("paid", F.lit(0).cast("decimal(18,2)")))
                            .otherwise(F.col("paid")))
                .withColumn("is_active", F.when(F.col("_cancel"), F.lit(False))
                            .otherwise(F.col("is_active")))
                .select(*s.columns))
    returned = (lines.join(done.withColumnRenamed("id", "sale_id"), "sale_id", "left_semi")
                .where(F.col("quantity").isNotNull())
                .select("product_id", F.col("quantity").alias("delta")))
    return Posted(out.select("seq", "sale_id", "accepted", "reason"),
                  {"sale": sale_new, "product": raise_store(snap, returned)})


def settle_sales(snap: Snapshot, requests: DataFrame) -> Posted:
    """Records payment once per unsettled sale.  ``requests``: ``seq, sale_id, amount``.

    Reasons: 'unknown'; 'cancelled' (``is_active`` false); 'paid' (already settled, or
    by an earlier accepted request); 'amount' (NULL, negative, above the total, or the
    total is NULL).  0 is a valid amount.
    """
    sale = snap["sale"].select(F.col("id").alias("sale_id"), "is_active", "paid", "total_price",
                               F.lit(True).alias("_known"))
    req = requests.join(sale, "sale_id", "left")
    open_ = F.col("_known").isNotNull() & F.coalesce(F.col("is_active"), F.lit(True)) \
        & F.col("paid").isNull()
    bad_amount = (F.col("amount").isNull() | (F.col("amount") < 0) | F.col("total_price").isNull()
                  | (F.col("amount") > F.col("total_price")))
    firsts = (req.where(open_ & ~bad_amount).groupBy("sale_id")
              .agg(F.min("seq").alias("_first")))
    req = req.join(firsts, "sale_id", "left")
    reason = first_failure(
        (F.col("_known").isNull(), "unknown"),
        (F.coalesce(~F.col("is_active"), F.lit(False)), "cancelled"),
        (F.col("paid").isNotNull() | (F.col("seq") > F.coalesce("_first", F.col("seq"))), "paid"),
        (bad_amount, "amount"))
    out = cut_lineage(req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    settled = out.where("accepted").select(F.col("sale_id").alias("id"), F.col("amount").alias("_amt"))
    s = snap["sale"]
    sale_new = (s.join(settled, "id", "left")
                .withColumn("paid", F.coalesce(F.col("_amt").cast("decimal(18,2)"), F.col("paid")))
                .select(*s.columns))
    return Posted(out.select("seq", "sale_id", "accepted", "reason"), {"sale": sale_new})


def post_purchases(snap: Snapshot, requests: DataFrame) -> Posted:
    """Posts supplier invoices and raises store stock.

    ``requests``: ``seq, id (NULL to allocate), supplier_id, date, total_price, paid,
    lines (array<struct<product_id, quantity, price_per_item>>)``.  Reasons: 'supplier',
    'product', 'quantity', 'duplicate id' (the id exists or an earlier accepted request
    took it).  Missing ids are allocated above every existing and requested id, in seq
    order, so an allocated id never collides with a given one.
    """
    requests = requests.cache()
    lines = _lines(requests).cache()
    products = snap["product"].select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    flags = (lines.join(products, "product_id", "left").groupBy("seq").agg(
        F.max(F.col("_known").isNull()).alias("bad_product"),
        F.max(F.col("quantity").isNull() | (F.col("quantity") < 0)).alias("bad_quantity")))
    clients = snap["client"].select(F.col("id").alias("supplier_id"), F.lit(True).alias("_client"))
    existing = snap["purchase"].select(F.col("id"), F.lit(True).alias("_taken"))
    req = (requests.join(clients, "supplier_id", "left").join(flags, "seq", "left")
           .join(existing, "id", "left"))
    static = first_failure((F.col("_client").isNull(), "supplier"),
                           (F.coalesce("bad_product", F.lit(False)), "product"),
                           (F.coalesce("bad_quantity", F.lit(False)), "quantity"))
    req = req.withColumn("static_reason", static)
    firsts = (req.where(F.col("static_reason").isNull() & F.col("id").isNotNull())
              .groupBy("id").agg(F.min("seq").alias("_first")))
    req = req.join(firsts, "id", "left")
    reason = F.coalesce(F.col("static_reason"), F.when(
        F.col("id").isNotNull() & (F.col("_taken").isNotNull() | (F.col("seq") != F.col("_first"))),
        F.lit("duplicate id")))
    out = cut_lineage(req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    accepted = out.where("accepted")
    ids_seen = snap["purchase"].select("id").unionByName(requests.select("id"))
    allocated = allocate_ids(accepted.where(F.col("id").isNull()), ids_seen, "_new")
    with_ids = cut_lineage(accepted.join(allocated.select("seq", "_new"), "seq", "left")
                .withColumn("purchase_id", F.coalesce("id", "_new")))
    headers = with_ids.withColumn("id", F.col("purchase_id"))
    new_lines = allocate_ids(
        _lines(with_ids.select("seq", "lines")).join(
            with_ids.select("seq", "purchase_id", "supplier_id", "date"), "seq"),
        snap["order_supplier"], "id", order_by=("seq", "pos"))
    bought = _lines(with_ids.select("seq", "lines")).select("product_id",
                                                            F.col("quantity").alias("delta"))
    outcomes = (out.join(with_ids.select("seq", F.col("purchase_id").alias("_pid")), "seq", "left")
                .select("seq", F.col("_pid").alias("purchase_id"), "accepted", "reason"))
    return Posted(outcomes, {
        "purchase": NewRows(snap["purchase"], conform(headers, "purchase")),
        "order_supplier": NewRows(snap["order_supplier"], conform(new_lines, "order_supplier")),
        "product": raise_store(snap, bought),
    })


def reverse_purchases(snap: Snapshot, requests: DataFrame) -> Posted:
    """Deletes purchases while the store still holds every line's quantity.

    ``requests``: ``seq, purchase_id``.  Reasons: 'unknown' (no such purchase, or removed
    by an earlier accepted request); 'stock' (for some product the purchase's total line
    quantity exceeds the store stock left, or the product or its stock is unknown).
    """
    known = snap["purchase"].select(F.col("id").alias("purchase_id"), F.lit(True).alias("_known"))
    req = requests.join(known, "purchase_id", "left")
    cand = req.where(F.col("_known").isNotNull()).select("seq", "purchase_id")
    need = (snap["order_supplier"].join(cand.select("purchase_id").distinct(), "purchase_id", "left_semi")
            .groupBy("purchase_id", "product_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("q")))
    # A line without a product can never be covered, whatever the stock.
    unnamed = need.where(F.col("product_id").isNull()).select("purchase_id", F.lit(True).alias("_unnamed"))
    stock_legs = cand.join(need, "purchase_id").select(
        "seq", "product_id", F.lit(STORE).alias("loc"), (-F.col("q")).alias("delta"),
        F.lit(True).alias("checked"), F.lit(1).alias("check_order"), F.lit("stock").alias("reason"))
    # The purchase itself is a cell holding 1: a second reversal of it finds nothing.
    doc_legs = cand.select("seq", F.col("purchase_id").alias("product_id"), F.lit("purchase").alias("loc"),
                           F.lit(-1).cast("bigint").alias("delta"), F.lit(True).alias("checked"),
                           F.lit(0).alias("check_order"), F.lit("unknown").alias("reason"))
    docs = cand.select(F.col("purchase_id").alias("product_id"), F.lit("purchase").alias("loc"),
                       F.lit(1).cast("bigint").alias("avail")).distinct()
    stock = store_stock(snap).unionByName(docs)
    # Checked at its turn, such a purchase never changes stock.
    turns = cand.join(unnamed, "purchase_id", "left").select("seq", F.col("_unnamed").isNull().alias("apply"))
    decisions = admit(stock_legs.unionByName(doc_legs), stock, turns)
    out = cut_lineage(req.join(decisions, "seq", "left").join(unnamed, "purchase_id", "left")
           .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown"))
                       .when(F.col("_unnamed"), F.coalesce("reason", F.lit("stock")))
                       .otherwise(F.col("reason")))
           .withColumn("accepted", F.col("reason").isNull()))
    gone = out.where("accepted").select("purchase_id")
    removed_lines = snap["order_supplier"].join(gone, "purchase_id", "left_semi")
    lowered = removed_lines.where(F.col("quantity").isNotNull()).select(
        "product_id", (-F.col("quantity")).alias("delta"))
    return Posted(out.select("seq", "purchase_id", "accepted", "reason"), {
        "purchase": snap["purchase"].join(gone.withColumnRenamed("purchase_id", "id"), "id", "left_anti"),
        "order_supplier": snap["order_supplier"].join(gone, "purchase_id", "left_anti"),
        "product": raise_store(snap, lowered),
    })
