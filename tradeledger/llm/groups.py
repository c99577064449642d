"""Connected groups of linked rows, and looking up the rows that take part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.session import checkpoint_dir

# Ids to look up are flagged by hash in a bitmap of half a megabyte, whatever their number.
FLAG_BITS = 22


def connected_groups(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b), the smallest id that links reach from it.

    Returns (id, group).  Every round points the larger neighbours of an id at its smallest
    one, then does the same with the smaller ones, until each group is a star.  The rounds
    grow with the logarithm of a group's longest path; minima are summed up before they are
    shuffled, so one large group does not gather in a task.  Links to oneself and repeated
    links do no harm.
    """
    checkpoint_dir(links.sparkSession)
    pair = lambda u, v: [F.greatest(u, v).alias("u"), F.least(u, v).alias("v")]
    edges = links.where("a <> b").select(*pair("a", "b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(*pair("v", "m")).where("u <> v")
        edges = small.unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("group")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("group")).distinct())


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def flagged(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` may be among ``ids`` (id).

    It spares the exact join that follows from shuffling rows that cannot match.
    """
    slot = lambda c: F.xxhash64(c).bitwiseAND(F.lit((1 << FLAG_BITS) - 1))
    flags = ids.groupBy(F.bitmap_bucket_number(slot("id")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("id"))).alias("flags"))
    at = F.bitmap_bit_position(slot(column))
    byte = F.conv(F.hex(F.substring("flags", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(flags), F.bitmap_bucket_number(slot(column)) == F.col("bucket")).where(
        F.getbit(byte, (at % 8).cast("int")) == 1).drop("bucket", "flags")
