"""Supersession chains: ancestors and family roots by pointer doubling.

A part's chain is the part, the part it replaces, the part that one replaces, and so on
through existing products, stopping before any id would repeat.  Chains can run hundreds
of steps deep, so walking them one step per join would take hundreds of Spark jobs.
Pointer doubling needs only about log2(depth) rounds: round ``k`` knows each part's
``2^k``-th predecessor and everything on its chain closer than that, and combines the
two to double the reach.  Each round's tables are checkpointed to the shared checkpoint
folder so lineage stays short and a lost executor recomputes one round, not the walk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.session import cut_lineage


def parent_edges(products: DataFrame) -> DataFrame:
    """``(id, parent)`` for every product whose ``replaces_id`` names an existing one."""
    ids = products.select(F.col("id").alias("parent"))
    return (products.where(F.col("replaces_id").isNotNull())
            .select("id", F.col("replaces_id").alias("parent"))
            .join(ids, "parent", "left_semi"))


def ancestors(products: DataFrame) -> DataFrame:
    """``(id, ancestor_id, depth)``: each product at depth 0 and every part its chain
    reaches, at the depth where it is first met."""
    ids = products.select("id").distinct()
    found = cut_lineage(ids.select("id", F.col("id").alias("ancestor_id"), F.lit(0).alias("depth")))
    # jump: (id, hop) = the 2^k-th predecessor, kept only while the chain may go on.
    jump = cut_lineage(parent_edges(products).select("id", F.col("parent").alias("hop")))
    step = 1
    while jump.limit(1).count() > 0:
        reach = found.select(F.col("id").alias("hop"), F.col("ancestor_id"),
                             F.col("depth").alias("d"))
        new = (jump.join(reach, "hop")
               .select("id", "ancestor_id", (F.col("d") + F.lit(step)).alias("depth"))
               .join(found.select("id", "ancestor_id"), ["id", "ancestor_id"], "left_anti"))
        found = cut_lineage(found.unionByName(new))
        # Double the jump.  A part whose jump lands on a finished part (its chain ended
        # or looped) is finished too: the pairs just added complete it.
        nxt = (jump.join(jump.select(F.col("id").alias("hop"), F.col("hop").alias("hop2")), "hop")
               .select("id", F.col("hop2").alias("hop")))
        # Stop following a part once its next jump lands on a part already on its chain.
        nxt = nxt.join(found.select("id", F.col("ancestor_id").alias("hop")), ["id", "hop"],
                       "left_anti")
        jump = cut_lineage(nxt)
        step *= 2
    return found


def roots(products: DataFrame) -> DataFrame:
    """``(id, root_id)``: the smallest id on each product's chain, NULL for a product
    in no family (it neither replaces an existing product nor is replaced by one).

    Doubles a running minimum instead of listing ancestors, so the work is
    ``O(family members x log(depth))`` however deep the chains; products without a family take no
    part in it.  Looping chains never run out of predecessors, so the rounds are also bounded by
    ``log2(members)``: after that many doublings every chain has visited all of its parts.
    """
    edges = cut_lineage(parent_edges(products))
    first = edges.select(F.col("parent").alias("id")).distinct().join(edges, "id", "left_anti")
    # Each member with the part 2^k steps back on its chain, and the smallest id before that part.
    members = cut_lineage(edges.select("id", F.col("parent").alias("hop")).unionByName(
        first.withColumn("hop", F.lit(None).cast("bigint"))).withColumn("low", F.col("id")))
    for _ in range(math.ceil(math.log2(members.count() + 1)) + 1):
        if not members.where("hop is not null").limit(1).count():
            break
        back = members.select(F.col("id").alias("at"), F.col("hop").alias("further"), F.col("low").alias("theirs"))
        # Finished members look up their own id, which spreads them over all tasks.
        joined = members.withColumn("at", F.coalesce("hop", "id")).join(back, "at")
        members = cut_lineage(joined.select(
            "id", F.when(F.col("hop").isNotNull(), F.col("further")).alias("hop"), F.least("low", "theirs").alias("low")))
    return products.select("id").join(members.select("id", F.col("low").cast("bigint").alias("root_id")), "id", "left")


def root_audit(products: DataFrame) -> DataFrame:
    """Products whose stored ``root_replacement_id`` differs from the computed root
    (NULL equals NULL)."""
    computed = roots(products)
    return (products.select("id", F.col("root_replacement_id").alias("stored_root"))
            .join(computed.withColumnRenamed("root_id", "computed_root"), "id")
            .where(~F.col("stored_root").eqNullSafe(F.col("computed_root"))))
