"""Price quotes: registers, posting, and what became of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.text import clean_text
from tradeledger.operators.documents import client_names, line_total, part_numbers
from tradeledger.operators.ledger import active_sales
from tradeledger.operators.posting import NewRows, Posted, allocate_ids, conform, first_failure
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot

TERMS = ("payment", "supply_period", "supply_place", "attachment_period")


def quote_register(snap: Snapshot, start: str, end: str) -> DataFrame:
    """Quotes of a period with the customer's name and the cleaned terms, NULL where empty."""
    return (snap.within("price_quotas", start, end)
            .join(client_names(snap, "customer_id", "customer"), "customer_id", "left")
            .select("id", "date", "customer_id", "customer", "total_price",
                    *(F.nullif(clean_text(c), F.lit("")).alias(c) for c in TERMS), F.size("lines").alias("n_lines")))


def quote_lines(snap: Snapshot, quotes: DataFrame | None = None) -> DataFrame:
    """Lines of quotes in their order, with part number, customer and line total."""
    quotes = snap["price_quotas"] if quotes is None else quotes
    lines = quotes.select(F.col("id").alias("quote_id"), "date", "customer_id",
                          F.posexplode("lines").alias("pos", "line")).select("quote_id", "pos", "date", "customer_id", "line.*")
    return (lines.join(part_numbers(snap), "product_id", "left")
            .join(client_names(snap, "customer_id", "customer"), "customer_id", "left")
            .select("quote_id", "pos", "date", "customer_id", "customer", "product_id", "part_number",
                    "description", "quantity", "price_per_item", line_total().alias("total")))


def post_quotes(snap: Snapshot, requests: DataFrame) -> Posted:
    """Posts quotes; stock and ledgers stay as they are.

    ``requests``: ``seq`` and the columns of a quote but its id.  Reasons: 'customer' (NULL or
    unknown), 'product' (a line's is NULL or unknown).  Accepted quotes get ids above the existing
    ones in seq order.
    """
    clients = snap["client"].select(F.col("id").alias("customer_id"), F.lit(True).alias("_client"))
    products = snap["product"].select(F.col("id").alias("product_id"), F.lit(True).alias("_product"))
    flags = (requests.select("seq", F.explode("lines").alias("line")).select("seq", "line.product_id")
             .join(products, "product_id", "left").groupBy("seq").agg(F.max(F.col("_product").isNull()).alias("_bad")))
    out = cut_lineage(requests.join(clients, "customer_id", "left").join(flags, "seq", "left").withColumn(
        "reason", first_failure((F.col("_client").isNull(), "customer"), (F.coalesce("_bad", F.lit(False)), "product")))
        .withColumn("accepted", F.col("reason").isNull()))
    new = cut_lineage(allocate_ids(out.where("accepted").drop("id"), snap["price_quotas"], "id"))
    outcomes = out.select("seq", "accepted", "reason").join(
        new.select("seq", F.col("id").alias("quote_id")), "seq", "left").select("seq", "quote_id", "accepted", "reason")
    return Posted(outcomes, {"price_quotas": NewRows(snap["price_quotas"], conform(new, "price_quotas"))})


def delete_by_id(snap: Snapshot, table: str, ids: DataFrame) -> Posted:
    """Removes rows of ``table`` by ``ids`` (id), nested lines included, and reports which existed."""
    rows = snap[table]
    asked = ids.select("id").distinct()
    out = cut_lineage(asked.join(rows.select("id", F.lit(True).alias("_found")), "id", "left").select(
        "id", F.coalesce("_found", F.lit(False)).alias("deleted")))
    return Posted(out, {table: rows.join(asked, "id", "left_anti")})


def quote_conversion(snap: Snapshot, days: int = 90) -> DataFrame:
    """Which quoted parts the customer bought within so many days, and when first.

    For each quoted part the next sale of it to that customer decides.  It is looked for on the
    quote's own day first, then among the first sales of later days, so not even the walk-in
    customer's purchases of a popular part are compared with all its quotes.
    """
    quotes = snap["price_quotas"]
    parts = F.filter(F.array_distinct(F.transform("lines", lambda x: x["product_id"])), lambda p: p.isNotNull())
    asked = quotes.where(F.col("date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", F.explode(parts).alias("product_id"), "date", F.col("id").alias("quote_id"))
    sales = active_sales(snap).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull()).select(
        F.col("id").alias("sale_id"), "customer_id", "date")
    sold = (snap["order_customer"].where("product_id is not null").select("sale_id", "product_id")
            .join(sales, "sale_id").select("customer_id", "product_id", "date").distinct()
            .join(asked.select("customer_id", "product_id").distinct(), ["customer_id", "product_id"], "left_semi"))
    events = cut_lineage(asked.withColumn("sold", F.lit(None).cast("timestamp_ntz")).unionByName(
        sold.select("*", F.lit(None).cast("bigint").alias("quote_id"), F.col("date").alias("sold")))
        .withColumn("day", F.to_date("date")))
    pair = ["customer_id", "product_id"]
    same_day = Window.partitionBy(*pair, "day").orderBy("date").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.partitionBy(*pair).orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    next_days = events.groupBy(*pair, "day").agg(F.min("sold").alias("first")).select(
        *pair, "day", F.min("first").over(later).alias("later"))
    follows = (events.withColumn("today", F.min("sold").over(same_day)).where("quote_id is not null")
               .join(next_days, [*pair, "day"]).select("quote_id", "date", F.coalesce("today", "later").alias("sold"))
               .where(F.col("sold") < F.col("date") + F.make_dt_interval(F.lit(days)))
               .groupBy("quote_id").agg(F.count(F.lit(1)).alias("parts_bought"), F.min("sold").alias("first_sale")))
    return quotes.select(F.col("id").alias("quote_id"), "customer_id",
                         F.coalesce(F.greatest(F.size(parts), F.lit(0)), F.lit(0)).cast("bigint").alias("parts_quoted")).join(
        follows, "quote_id", "left").select(
        "quote_id", "customer_id", "parts_quoted", F.coalesce("parts_bought", F.lit(0)).alias("parts_bought"), "first_sale")


def quote_supply_check(snap: Snapshot) -> DataFrame:
    """Whether stock covers each quoted part, and if not, the newest part of its family that does.

    Rows are judged one by one, as if nothing else were delivered.
    """
    lines = snap["price_quotas"].select(F.col("id").alias("quote_id"), F.explode("lines").alias("x")).select(
        "quote_id", "x.product_id", "x.quantity").where("product_id is not null")
    wanted = lines.groupBy("quote_id", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("wanted"))
    shelves = snap["product_warehouse"].groupBy("product_id").agg(F.sum("quantity").alias("_there"))
    stock = cut_lineage(snap["product"].select(
        F.col("id").alias("product_id"), "store_qt", F.col("root_replacement_id").alias("family")).join(
        shelves, "product_id", "left").select(
        "product_id", "family", (F.col("store_qt") + F.coalesce("_there", F.lit(0))).cast("bigint").alias("stock")))
    judged = cut_lineage(wanted.join(stock, "product_id", "left").withColumn(
        "deliverable", F.coalesce(F.col("stock") >= F.col("wanted"), F.lit(False))))
    # Only a part with more stock than every newer one of its family can ever be the answer.
    newer = Window.partitionBy("family").orderBy(F.desc("product_id")).rowsBetween(Window.unboundedPreceding, -1)
    best = (stock.where("family is not null and stock is not null").withColumn("_newer", F.max("stock").over(newer))
            .where("_newer is null or stock > _newer").select("family", F.col("product_id").alias("_other"), F.col("stock").alias("_has")))
    need = judged.where("not deliverable and family is not null").select("family", "wanted").distinct()
    found = need.join(best, "family").where("_has >= wanted").groupBy("family", "wanted").agg(
        F.max("_other").alias("substitute_id"))
    return judged.join(found, ["family", "wanted"], "left").select(
        "quote_id", "product_id", "wanted", "stock", "deliverable",
        F.when(~F.col("deliverable"), F.col("substitute_id")).alias("substitute_id"))
