"""Data quality checks on the raw extracts: dangling references, part numbers that
collide once normalised, and client names that collide ignoring case and accents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.text import clean_text, name_key, normalise_part_number
from tradeledger.sources.tables import Snapshot

# Every reference column and the key it points to: (source table, column, target table).
REFERENCES = (
    ("sale", "customer_id", "client"),
    ("order_customer", "customer_id", "client"),
    ("payment_customer", "customer_id", "client"),
    ("purchase", "supplier_id", "client"),
    ("order_supplier", "supplier_id", "client"),
    ("payment_supplier", "supplier_id", "client"),
    ("order_customer", "sale_id", "sale"),
    ("sale_employee_association", "sale_id", "sale"),
    ("order_supplier", "purchase_id", "purchase"),
    ("product_warehouse", "product_id", "product"),
    ("reallocation", "product_id", "product"),
    ("order_customer", "product_id", "product"),
    ("order_supplier", "product_id", "product"),
    ("product", "replaces_id", "product"),
    ("product", "root_replacement_id", "product"),
    ("product_warehouse", "warehouse_id", "warehouse"),
    ("reallocation", "from_warehouse_id", "warehouse"),
    ("reallocation", "to_warehouse_id", "warehouse"),
)


def dangling_references(snap: Snapshot) -> DataFrame:
    """Per reference: rows with a NULL value, rows pointing to a missing row, and the
    number of distinct missing values.

    Each source table is scanned once: its reference columns are unpivoted into
    ``(source, target, value)`` rows and reduced to one row per distinct value with its
    row count (partial aggregation keeps a hot value cheap).  One join against the
    union of all target keys then marks the dangling values.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, col, target in REFERENCES:
        by_table.setdefault(table, []).append((col, target))
    values = None
    for table, cols in by_table.items():
        pairs = F.array(*[F.struct(F.lit(f"{table}.{c}").alias("source"),
                                   F.lit(f"{t}.id").alias("target"),
                                   F.col(c).cast("bigint").alias("v")) for c, t in cols])
        part = snap.clean(table).select(F.inline(pairs))
        values = part if values is None else values.unionByName(part)
    per_value = values.groupBy("source", "target", "v").agg(F.count(F.lit(1)).alias("n"))
    keys = None
    for target in sorted({t for _, _, t in REFERENCES}):
        k = snap[target].select(F.lit(f"{target}.id").alias("target"), F.col("id").alias("v"))
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.withColumn("_hit", F.lit(True))
    j = per_value.join(keys, ["target", "v"], "left")
    dangling = F.col("v").isNotNull() & F.col("_hit").isNull()
    counted = j.groupBy("source", "target").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_rows"),
        F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.count_if(dangling).cast("bigint").alias("dangling_values"))
    # Every reference is reported, even one whose source table is empty.
    listed = snap.spark.createDataFrame([(f"{t}.{c}", f"{g}.id") for t, c, g in REFERENCES],
                                        "source string, target string")
    return (listed.join(counted, ["source", "target"], "left")
            .select("source", "target",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("null_rows", "dangling_rows", "dangling_values")]))


def duplicate_part_numbers(snap: Snapshot) -> DataFrame:
    """Normalised part numbers held by two or more products, with their ids ascending."""
    p = snap["product"].select("id", normalise_part_number("part_number").alias("part_number_norm"))
    p = p.where(F.col("part_number_norm").isNotNull() & (F.col("part_number_norm") != ""))
    return (p.groupBy("part_number_norm")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.array_sort(F.collect_list("id")).alias("product_ids"))
            .where(F.col("products") >= 2))


def party_name_conflicts(snap: Snapshot) -> DataFrame:
    """Pairs of clients (``id_a < id_b``) whose cleaned names are equal ignoring case and
    accents.

    Names are first grouped on the collation key; only keys held by two or more clients
    are joined back, so clients with unique names never take part in the pairing.
    """
    c = (snap["client"].select("id", "name", clean_text("name").alias("clean"))
         .where(F.col("clean").isNotNull() & (F.col("clean") != ""))
         .withColumn("k", name_key("clean")))
    shared = c.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("k")
    held = c.join(shared, "k", "left_semi")
    a = held.select("k", F.col("id").alias("id_a"), F.col("name").alias("name_a"))
    b = held.select("k", F.col("id").alias("id_b"), F.col("name").alias("name_b"))
    return (a.join(b, "k").where(F.col("id_a") < F.col("id_b"))
            .select("id_a", "id_b", "name_a", "name_b"))
