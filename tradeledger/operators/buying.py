"""What to buy, and what customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.operators.ledger import active_sales
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot


def parts_sold_together(snap: Snapshot, most: int = 5) -> DataFrame:
    """For every part, those most often on the same sale, the smaller id first among equals.

    Each pair of a sale is counted once, and the counts are added up before they are shuffled.
    Partners are ranked in part before all of a popular part's meet.
    """
    lines = snap["order_customer"].where("product_id is not null").select("sale_id", "product_id")
    baskets = cut_lineage(lines.join(active_sales(snap).select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
                          .groupBy("sale_id").agg(F.array_sort(F.collect_set("product_id")).alias("parts")))
    each = baskets.select(F.explode("parts").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("_all"))
    pairs = (baskets.select("parts", F.posexplode("parts").alias("at", "a"))
             .select("a", F.explode(F.slice("parts", F.col("at") + 2, F.size("parts"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("sales")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")))).alias("p"), "sales").select("p.*", "sales")
    order = Window.partitionBy("product_id").orderBy(F.desc("sales"), "partner_id")
    top = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return top.join(each, "product_id").select(
        "product_id", "rank", "partner_id", "sales", (F.col("sales") / F.col("_all")).alias("share"))


def purchase_proposal(snap: Snapshot, start: str, end: str) -> DataFrame:
    """Parts at or below their reorder point, with what was sold in a period and the last purchase.

    The quantity brings stock back to the reorder point and covers the period's demand again.
    """
    shelves = snap["product_warehouse"].groupBy("product_id").agg(F.sum("quantity").alias("_there"))
    low = cut_lineage(snap["product"].select(F.col("id").alias("product_id"), "part_number", "store_qt", "preorder_level")
                      .join(shelves, "product_id", "left")
                      .withColumn("stock", (F.col("store_qt") + F.col("_there")).cast("bigint"))
                      .where("stock <= preorder_level"))
    wanted = low.select("product_id")
    recent = active_sales(snap, (start, end)).select(F.col("id").alias("sale_id"))
    sold = (snap["order_customer"].join(recent, "sale_id", "left_semi").join(wanted, "product_id", "left_semi")
            .dropDuplicates(["id"]).groupBy("product_id").agg(F.sum("quantity").alias("sold")))
    last = (snap["order_supplier"].join(wanted, "product_id", "left_semi").groupBy("product_id")
            .agg(F.max_by(F.struct("supplier_id", F.col("price_per_item").alias("last_price")),
                          F.struct(F.col("date").isNotNull(), "date", "id")).alias("_last")))
    sold_then = F.coalesce("sold", F.lit(0)).cast("bigint")
    return low.join(sold, "product_id", "left").join(last, "product_id", "left").select(
        "product_id", "part_number", "stock", sold_then.alias("sold"),
        F.greatest(F.col("preorder_level") + sold_then - F.col("stock"), F.lit(0)).cast("bigint").alias("quantity"),
        "_last.supplier_id", "_last.last_price")
