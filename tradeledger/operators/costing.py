"""What sold goods had cost, and what stock was worth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.dates import ts
from tradeledger.operators.ledger import active_sales, money
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot


def sold_lines(snap: Snapshot) -> DataFrame:
    """Lines of active sales, each once."""
    active = active_sales(snap).select(F.col("id").alias("sale_id"))
    return snap.clean("order_customer").join(active, "sale_id", "left_semi")


def profit_report(snap: Snapshot) -> DataFrame:
    """Revenue, cost and profit for each month, category and brand.

    A sold piece costs what its part's latest purchase up to then did.  That is looked for on the
    same day first and then among the last purchases of earlier days, so the many sales of a
    popular part are never sorted together.  Revenue without such a purchase is ``uncosted``.
    """
    sales = (sold_lines(snap).where("quantity is not null and price_per_item is not null")
             .groupBy("product_id", "date").agg(F.sum("quantity").alias("pieces"),
                                               F.sum(F.col("quantity") * F.col("price_per_item")).alias("revenue")))
    cost = F.struct("date", "id", F.col("price_per_item").alias("price"))
    bought = snap["order_supplier"].where("price_per_item is not null and date is not null and product_id is not null").select(
        "product_id", "date", cost.alias("cost"))
    none = F.lit(None)
    events = cut_lineage(sales.withColumn("cost", none.cast(bought.schema["cost"].dataType)).unionByName(
        bought.withColumns({c: none.cast(sales.schema[c].dataType) for c in ("pieces", "revenue")}))
        .withColumn("day", F.to_date("date")))
    today = Window.partitionBy("product_id", "day").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.groupBy("product_id", "day").agg(F.max("cost").alias("last")).select(
        "product_id", "day", F.max("last").over(before).alias("earlier"))
    priced = (events.withColumn("today", F.max("cost").over(today)).where("revenue is not null")
              .join(earlier, ["product_id", "day"], "left")
              .withColumn("unit", F.coalesce("today.price", "earlier.price")))
    lists = snap["dimension"]
    names = lambda kind, key, name: F.broadcast(lists.where(F.col("kind") == kind).select(F.col("id").alias(key), F.col("name").alias(name)))
    places = lists.where("kind = 'subcategory'").select(F.col("id").alias("subcategory_id"), "category_id")
    parts = snap["product"].select(F.col("id").alias("product_id"), "subcategory_id", "brand_id").join(
        F.broadcast(places), "subcategory_id", "left")
    total = priced.join(parts, "product_id", "left").groupBy(
        F.trunc("day", "month").alias("month"), "category_id", "brand_id").agg(
        F.sum("revenue").alias("revenue"), F.coalesce(F.sum(F.when(F.col("unit").isNull(), F.col("revenue"))), F.lit(0)).alias("uncosted"),
        F.coalesce(F.sum(F.col("pieces") * F.col("unit")), F.lit(0)).alias("cost"))
    return (total.join(names("category", "category_id", "category"), "category_id", "left")
            .join(names("brand", "brand_id", "brand"), "brand_id", "left")
            .select("month", "category_id", "category", "brand_id", "brand", money(F.col("revenue")).alias("revenue"),
                    money(F.col("uncosted")).alias("uncosted"), money(F.col("cost")).alias("cost"),
                    money(F.col("revenue") - F.col("uncosted") - F.col("cost")).alias("profit")))


def inventory_at(snap: Snapshot, day: dt.date) -> DataFrame:
    """Stock of every part just before ``day``, and what it had cost.

    Today's stock is taken back by what was sold and bought since.  The pieces then on hand are
    those bought last, so purchases are used up from the latest back, whole days first.
    """
    since = F.coalesce(F.col("date") >= ts(day), F.lit(False))
    count = lambda df, name: df.groupBy("product_id").agg(F.sum("quantity").alias(name))
    p = snap["product"].select(F.col("id").alias("product_id"), "store_qt")
    for name, df in (("_there", snap["product_warehouse"]), ("_sold", sold_lines(snap).where(since)),
                     ("_bought", snap["order_supplier"].where(since))):
        p = p.join(count(df, name), "product_id", "left")
    n = lambda c: F.coalesce(F.col(c), F.lit(0))
    stock = cut_lineage(p.select("product_id", (F.col("store_qt") + n("_there") + n("_sold") - n("_bought"))
                                 .cast("bigint").alias("stock")))
    lines = cut_lineage(snap["order_supplier"].where(~since & F.col("price_per_item").isNotNull() & (F.col("quantity") > 0))
                        .join(stock.where("stock > 0"), "product_id")
                        .select("product_id", "stock", "date", F.to_date("date").alias("day"), "id", "quantity", "price_per_item"))
    later_days = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("product_id", "day").orderBy(F.desc_nulls_last("date"), F.desc("id")).rowsBetween(
        Window.unboundedPreceding, -1)
    days = lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("_n")).select(
        F.col("product_id").alias("_p"), F.col("day").alias("_d"), F.sum("_n").over(later_days).alias("_later_days"))
    used = (lines.withColumn("_later", F.sum("quantity").over(later))
            .join(days, (F.col("product_id") == F.col("_p")) & F.col("day").eqNullSafe(F.col("_d")))
            .withColumn("used", F.greatest(F.lit(0), F.least("quantity", F.col("stock") - n("_later") - n("_later_days"))))
            .groupBy("product_id").agg(F.sum("used").alias("_used"), F.sum(F.col("used") * F.col("price_per_item")).alias("_value")))
    known = lambda c: F.when(F.col("stock").isNotNull(), c)
    return stock.join(used, "product_id", "left").select(
        "product_id", "stock", money(known(n("_value"))).alias("value"),
        known(F.greatest(F.col("stock"), F.lit(0)) - n("_used")).cast("bigint").alias("unpriced"))
