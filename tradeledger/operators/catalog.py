"""Catalogue: product details, search across supersession families, facets.

A part may supersede an older one (``replaces_id``); parts linked this way form a
family whose stored root is ``root_replacement_id``.  Searching a keyword returns the
matching parts and every part of their families, so a customer asking for an old part
number also sees its current replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.text import contains_ci_ai
from tradeledger.operators.inventory import warehouse_sums
from tradeledger.sources.tables import Snapshot


def product_details(snap: Snapshot) -> DataFrame:
    """Every product with its predecessor's and stored root's part numbers and total
    stock (store plus warehouses; NULL when the store figure is NULL)."""
    p = snap["product"]
    pn = p.select(F.col("id").alias("_pid"), F.col("part_number").alias("_pn"))
    rep = pn.select(F.col("_pid").alias("replaces_id"), F.col("_pn").alias("replaces_part_number"))
    root = pn.select(F.col("_pid").alias("root_replacement_id"),
                     F.col("_pn").alias("root_part_number"))
    sums = warehouse_sums(snap).withColumnRenamed("product_id", "id")
    total = F.col("store_qt").cast("bigint") + F.coalesce(F.col("warehouse_qt"), F.lit(0)).cast("bigint")
    return (p.join(rep, "replaces_id", "left").join(root, "root_replacement_id", "left")
            .join(sums, "id", "left")
            .select("id", "part_number", "description", "store_qt", "preorder_level",
                    "subcategory_id", "brand_id", "replaces_id", "replaces_part_number",
                    "root_replacement_id", "root_part_number", total.alias("total_quantity")))


def product_options(snap: Snapshot) -> DataFrame:
    """Picker rows: ``value`` = id, ``label`` = part number, description."""
    return snap["product"].select(F.col("id").alias("value"), F.col("part_number").alias("label"),
                                  "description")


def product_lookup(snap: Snapshot, ids: DataFrame) -> DataFrame:
    """Requested ids (a one-column ``id`` DataFrame) with ``found`` and, when found, the
    part number and description."""
    req = ids.select(F.col("id").cast("bigint").alias("id")).distinct()
    p = snap["product"].select("id", "part_number", "description", F.lit(True).alias("_hit"))
    return (req.join(p, "id", "left")
            .select("id", F.coalesce("_hit", F.lit(False)).alias("found"), "part_number",
                    "description"))


def family_search(snap: Snapshot, keyword: str, products: DataFrame | None = None) -> DataFrame:
    """Products whose part number or description contains ``keyword`` (ignoring case and
    accents), plus every product sharing a non-NULL stored root with a match.

    Adds a boolean ``matched`` telling whether the row matched by itself.  The family
    expansion is a semi-join on the set of matched roots, which is at most one row per
    family, so no product is compared with another.
    """
    p = snap["product"] if products is None else products
    hit = contains_ci_ai("part_number", keyword) | contains_ci_ai("description", keyword)
    cand = p.withColumn("matched", hit)
    roots = (cand.where(F.col("matched") & F.col("root_replacement_id").isNotNull())
             .select(F.col("root_replacement_id").alias("_root")).distinct()
             .withColumn("_family", F.lit(True)))
    return (cand.join(roots, cand["root_replacement_id"] == roots["_root"], "left")
            .where(F.col("matched") | F.col("_family").isNotNull())
            .drop("_root", "_family"))


def browse_catalog(snap: Snapshot, keyword: str, brand_id: int | None = None,
                   subcategory_id: int | None = None,
                   attributes: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Faceted search.  Returns ``(products, attribute_keys)``.

    Candidates are the family search for ``keyword`` restricted to products with at
    least one warehouse row and to the given brand and subcategory.  ``attribute_keys``
    lists the distinct keys over the candidates, before attribute filters, so a user can
    refine further.  ``products`` keeps candidates whose attributes equal every given
    ``(key, value)`` pair exactly, with total stock.
    """
    cand = family_search(snap, keyword)
    sums = warehouse_sums(snap).withColumnRenamed("product_id", "id")
    cand = cand.join(sums, "id")
    if brand_id is not None:
        cand = cand.where(F.col("brand_id") == F.lit(brand_id))
    if subcategory_id is not None:
        cand = cand.where(F.col("subcategory_id") == F.lit(subcategory_id))
    keys = (cand.select(F.explode(F.map_keys("attributes")).alias("attr_key")).distinct())
    out = cand
    for k, v in (attributes or {}).items():
        out = out.where(F.coalesce(F.try_element_at("attributes", F.lit(k)) == F.lit(v),
                                   F.lit(False)))
    total = F.col("store_qt").cast("bigint") + F.coalesce(F.col("warehouse_qt"), F.lit(0)).cast("bigint")
    products = out.select("id", "part_number", "description", "subcategory_id",
                          total.alias("total_quantity"), "preorder_level")
    return products, keys


def attribute_keys(snap: Snapshot) -> DataFrame:
    """Distinct attribute names with the number of products carrying each."""
    return (snap["product"].select(F.explode(F.map_keys("attributes")).alias("attr_key"))
            .groupBy("attr_key").agg(F.count(F.lit(1)).alias("products")))


def attribute_values(snap: Snapshot, key: str) -> DataFrame:
    """Distinct values of one attribute (NULL is a value of its own) with counts."""
    p = snap["product"].where(F.map_contains_key("attributes", F.lit(key)))
    return (p.select(F.try_element_at("attributes", F.lit(key)).alias("value"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("products")))
