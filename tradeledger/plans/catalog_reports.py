"""Catalogue jobs: product details, lookups, family search, faceted browse, lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import catalog as cat
from tradeledger.operators import lineage
from tradeledger.sources.tables import Snapshot


def product_details(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every product with predecessor and root part numbers and total stock."""
    return cat.product_details(Snapshot(spark, snapshot_dir))


def product_options(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Picker list: value, label and description of every product."""
    return cat.product_options(Snapshot(spark, snapshot_dir))


def product_lookup(spark: SparkSession, snapshot_dir: str,
                   ids: tuple[int, ...] = (1, 5, 20, 999999999999999)) -> DataFrame:
    """Requested product ids, reporting those that do not exist."""
    req = spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    return cat.product_lookup(Snapshot(spark, snapshot_dir), req)


def family_search(spark: SparkSession, snapshot_dir: str, keyword: str = "timing belt") -> DataFrame:
    """Products matching a keyword plus every product of their stored families."""
    return cat.family_search(Snapshot(spark, snapshot_dir), keyword).select(
        "id", "part_number", "description", "root_replacement_id", "matched")


def browse_catalog(spark: SparkSession, snapshot_dir: str, keyword: str = "filter",
                   brand_id: int | None = 1, attributes: dict[str, str] | None = None,
                   keys_out: str | None = None) -> DataFrame:
    """Faceted catalogue search; the attribute keys offered are written to ``keys_out``
    when given."""
    attrs = {"material": "steel"} if attributes is None else attributes
    products, keys = cat.browse_catalog(Snapshot(spark, snapshot_dir), keyword, brand_id,
                                        attributes=attrs)
    if keys_out:
        keys.write.mode("overwrite").parquet(keys_out)
    return products


def browse_catalog_keys(spark: SparkSession, snapshot_dir: str, keyword: str = "filter",
                        brand_id: int | None = 1) -> DataFrame:
    """Attribute keys offered by the faceted search, before attribute filters."""
    return cat.browse_catalog(Snapshot(spark, snapshot_dir), keyword, brand_id)[1]


def attribute_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Distinct attribute names across the catalogue with product counts."""
    return cat.attribute_keys(Snapshot(spark, snapshot_dir))


def attribute_values(spark: SparkSession, snapshot_dir: str, key: str = "size") -> DataFrame:
    """Distinct values of one attribute with product counts."""
    return cat.attribute_values(Snapshot(spark, snapshot_dir), key)


def replacement_ancestors(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every product with itself and every older part it transitively supersedes."""
    return lineage.ancestors(Snapshot(spark, snapshot_dir)["product"])


def replacement_roots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Family root of every product computed from the supersession chain."""
    return lineage.roots(Snapshot(spark, snapshot_dir)["product"])


def replacement_root_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Products whose stored family root disagrees with the computed one."""
    return lineage.root_audit(Snapshot(spark, snapshot_dir)["product"])
