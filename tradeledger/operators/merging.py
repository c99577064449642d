"""Merging clients that were entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.text import name_key, strip_spaces
from tradeledger.operators.posting import Posted
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot

# Tables that name a client, with the column that does.  Documents count as moved, lines go with them.
DOCUMENTS = {"sale": "customer_id", "purchase": "supplier_id", "payment_customer": "customer_id",
             "payment_supplier": "supplier_id", "price_quotas": "customer_id"}
LINES = {"order_customer": "customer_id", "order_supplier": "supplier_id"}


def merge_duplicate_clients(snap: Snapshot) -> Posted:
    """Merges clients of one role whose names are equal but for case, accents and outer white space.

    The smallest id survives and takes over all documents, lines, drafts and category links of the
    others; a category that both were linked to stays once.  Clients without a name are left
    alone.  Outcomes have one row for each group: the survivor, the ids merged into it, and how
    many documents moved.
    """
    clients = snap["client"]
    named = clients.withColumn("clean", strip_spaces("name")).where("clean <> ''")
    groups = named.groupBy(name_key("clean").alias("k"), "role").agg(
        F.min("id").alias("survivor_id"), F.array_sort(F.collect_list("id")).alias("ids")).where(F.size("ids") > 1)
    groups = cut_lineage(groups.select("survivor_id", F.slice("ids", 2, F.size("ids")).alias("merged_ids")))
    moves = cut_lineage(groups.select("survivor_id", F.explode("merged_ids").alias("merged")))
    count = None
    for table, party in DOCUMENTS.items():
        part = (snap.clean(table, F.col(party).isNotNull()).select(F.col(party).alias("merged"))
                .join(moves, "merged").groupBy("survivor_id").agg(F.count(F.lit(1)).alias("n")))
        count = part if count is None else count.unionByName(part)
    moved = count.groupBy("survivor_id").agg(F.sum("n").alias("documents_moved"))
    outcomes = (groups.join(clients.select(F.col("id").alias("survivor_id"), "name"), "survivor_id")
                .join(moved, "survivor_id", "left")
                .select("survivor_id", "name", "merged_ids", F.coalesce("documents_moved", F.lit(0)).alias("documents_moved"),
                        F.lit(True).alias("accepted")))

    def pointed(df: DataFrame, party: str) -> DataFrame:
        return df.join(moves, df[party] == F.col("merged"), "left").withColumn(
            party, F.coalesce("survivor_id", party)).select(*df.columns)

    def build() -> dict[str, DataFrame]:
        drafts = snap["sale_draft"]
        typed = moves.select(F.col("merged").cast("string").alias("merged"), F.col("survivor_id").cast("string").alias("new"))
        links = snap["dimension"]
        return {
            "client": clients.join(moves.select(F.col("merged").alias("id")), "id", "left_anti"),
            **{table: pointed(snap[table], party) for table, party in (DOCUMENTS | LINES).items()},
            "sale_draft": drafts.join(typed, strip_spaces("customer_id") == F.col("merged"), "left").withColumn(
                "customer_id", F.coalesce("new", "customer_id")).select(*drafts.columns),
            "dimension": links.where("kind <> 'supplier_category'").unionByName(
                pointed(links.where("kind = 'supplier_category'"), "supplier_id")
                .groupBy("kind", "category_id", "supplier_id").agg(F.min("id").alias("id"), F.min("name").alias("name"))
                .select(*links.columns)),
        }

    return Posted(outcomes, build)
