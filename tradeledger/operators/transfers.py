"""Stock transfers between the store and warehouses: post, reverse, and bin labels.

A transfer takes stock from one cell (the store or a warehouse, per product) and adds
it to another.  Posting and reversal must equal one-at-a-time replay, because a transfer
into a warehouse can make a later transfer out of it possible; only products whose
cells are over-subscribed by the batch are replayed (see ``admission``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.operators.admission import admit
from tradeledger.operators.posting import NewRows, Posted, allocate_ids, conform, first_failure
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot

STORE = "store"
# Bin label written when a transfer empties its source, and the label that means
# "leave the destination's bin as it is".
EMPTIED_BIN = "None"
KEEP_BIN = "N/A"


def in_store(loc: str) -> Column:
    """True where a transfer end is the store; a NULL end counts as a warehouse."""
    return F.col(loc).eqNullSafe(STORE)


def cell(loc: str, wh: str) -> Column:
    """Stock cell name of a transfer end: 'store' or 'w<warehouse id>'."""
    return F.when(in_store(loc), F.lit(STORE)).otherwise(
        F.concat(F.lit("w"), F.col(wh).cast("string")))


def stock_cells(snap: Snapshot) -> DataFrame:
    """Every known stock figure as ``(product_id, loc, avail)``."""
    store = snap["product"].select(F.col("id").alias("product_id"), F.lit(STORE).alias("loc"),
                                   F.col("store_qt").cast("bigint").alias("avail"))
    wh = snap["product_warehouse"].select(
        "product_id", F.concat(F.lit("w"), F.col("warehouse_id").cast("string")).alias("loc"),
        F.col("quantity").cast("bigint").alias("avail"))
    return store.unionByName(wh)


def apply_moves(snap: Snapshot, moves: DataFrame) -> dict[str, DataFrame]:
    """Applies ``moves(product_id, loc, delta)`` to store and warehouse stock; a moved-to
    warehouse without a row gets one (quantity from 0)."""
    per = moves.groupBy("product_id", "loc").agg(F.sum("delta").alias("_d"))
    store = per.where(F.col("loc") == STORE).select(F.col("product_id").alias("id"), "_d")
    p = snap["product"]
    product = (p.join(store, "id", "left")
               .withColumn("store_qt", F.when(F.col("_d").isNull(), F.col("store_qt"))
                           .otherwise((F.col("store_qt") + F.col("_d")).cast("int")))
               .select(*p.columns))
    wh = (per.where(F.col("loc") != STORE)
          .select("product_id", F.substring("loc", 2, 30).cast("bigint").alias("warehouse_id"), "_d"))
    pw = snap["product_warehouse"]
    merged = (pw.join(wh, ["product_id", "warehouse_id"], "full")
              .withColumn("quantity", F.when(F.col("_d").isNull(), F.col("quantity"))
                          .otherwise((F.coalesce(F.col("quantity"), F.lit(0)) + F.col("_d")).cast("int")))
              .select(*pw.columns))
    return {"product": product, "product_warehouse": merged}


def post_transfers(snap: Snapshot, requests: DataFrame) -> Posted:
    """Applies transfers in seq order, rejecting those the source cannot cover.

    ``requests``: ``seq, transfer_id, product_id, from_loc, from_warehouse_id, to_loc,
    to_warehouse_id, quantity, location (bin label for the destination), date``.
    Reasons, first failure wins: 'quantity' (NULL or not positive), 'product'
    (unknown), 'warehouse' (a warehouse end without a known warehouse), 'same' (both
    ends the same warehouse), 'stock' (source stock left is short or unknown).  A
    warehouse without a stock row holds 0.
    """
    known_wh = snap["warehouse"].select("id")
    products = snap["product"].select(F.col("id").alias("product_id"), F.lit(True).alias("_p"))
    fw = known_wh.select(F.col("id").alias("from_warehouse_id"), F.lit(True).alias("_fw"))
    tw = known_wh.select(F.col("id").alias("to_warehouse_id"), F.lit(True).alias("_tw"))
    req = (requests.cache().join(products, "product_id", "left")
           .join(F.broadcast(fw), "from_warehouse_id", "left")
           .join(F.broadcast(tw), "to_warehouse_id", "left"))
    bad_end = (~in_store("from_loc") & F.col("_fw").isNull()) | (~in_store("to_loc") & F.col("_tw").isNull())
    same = (~in_store("from_loc") & ~in_store("to_loc")
            & (F.col("from_warehouse_id") == F.col("to_warehouse_id")))
    req = req.withColumn("static_reason", first_failure(
        (F.col("quantity").isNull() | (F.col("quantity") <= 0), "quantity"),
        (F.col("_p").isNull(), "product"),
        (bad_end, "warehouse"),
        (F.coalesce(same, F.lit(False)), "same"))).cache()
    cand = req.where(F.col("static_reason").isNull())
    q = F.col("quantity").cast("bigint")
    legs = cand.select("seq", "product_id", cell("from_loc", "from_warehouse_id").alias("loc"),
                       (-q).alias("delta"), F.lit(True).alias("checked"),
                       F.lit(0).alias("check_order"), F.lit("stock").alias("reason")).unionByName(
        cand.select("seq", "product_id", cell("to_loc", "to_warehouse_id").alias("loc"),
                    q.alias("delta"), F.lit(False).alias("checked"), F.lit(1).alias("check_order"),
                    F.lit("stock").alias("reason")))
    decisions = admit(legs, stock_cells(snap), cand.select("seq", F.lit(True).alias("apply")),
                      missing_is_zero=True)
    out = cut_lineage(req.join(decisions.withColumnRenamed("reason", "stock_reason"), "seq", "left")
           .withColumn("reason", F.coalesce("static_reason", "stock_reason"))
           .withColumn("accepted", F.col("reason").isNull()))

    labels = bin_labels(snap, out.where("accepted"))

    def build() -> dict[str, DataFrame | NewRows]:
        accepted = out.where("accepted")
        moves = (legs.join(accepted.select("seq"), "seq", "left_semi")
                 .select("product_id", "loc", "delta"))
        tables = apply_moves(snap, moves)
        logged = (allocate_ids(accepted, snap["reallocation"], "new_id")
                  .withColumn("id", F.col("new_id")))
        tables["reallocation"] = NewRows(snap["reallocation"], conform(logged, "reallocation"))
        return with_bins(tables, labels)

    return Posted(out.select("seq", "transfer_id", "accepted", "reason"), build, {"bins": labels})


def bin_labels(snap: Snapshot, accepted: DataFrame) -> DataFrame:
    """Bin labels after accepted transfers (``seq``, ends, ``quantity``, ``location``).

    Replaying the transfers in order: a transfer that leaves its source at zero sets the
    source's bin to 'None'; the destination takes the given bin unless it is 'N/A'.  The
    last transfer to set a cell's bin wins.  Stock after each transfer is a running sum
    per cell over the accepted moves, started from the stock before the batch.
    """
    q = F.col("quantity").cast("bigint")
    moves = accepted.select("seq", "product_id", cell("from_loc", "from_warehouse_id").alias("loc"),
                            (-q).alias("delta"), F.lit(None).cast("string").alias("label")).unionByName(
        accepted.select("seq", "product_id", cell("to_loc", "to_warehouse_id").alias("loc"),
                        q.alias("delta"),
                        F.when(F.col("location") != KEEP_BIN, F.col("location")).alias("label")))
    start = stock_cells(snap)
    running = Window.partitionBy("product_id", "loc").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0)
    after = (moves.join(start, ["product_id", "loc"], "left")
             .withColumn("after", F.coalesce("avail", F.lit(0)) + F.sum("delta").over(running)))
    label = F.when((F.col("delta") < 0) & (F.col("after") == 0), F.lit(EMPTIED_BIN)).otherwise(
        F.when(F.col("delta") > 0, F.col("label")))
    return (after.withColumn("bin", label).where(F.col("bin").isNotNull())
            .groupBy("product_id", "loc").agg(F.max_by("bin", "seq").alias("bin")))


def with_bins(tables: dict[str, DataFrame], bins: DataFrame) -> dict[str, DataFrame]:
    """The stock tables with the new labels in place."""
    product, stock = tables["product"], tables["product_warehouse"]
    store = bins.where(F.col("loc") == STORE).select(F.col("product_id").alias("id"), "bin")
    wh = (bins.where(F.col("loc") != STORE)
          .select("product_id", F.substring("loc", 2, 30).cast("bigint").alias("warehouse_id"), "bin"))
    return tables | {
        "product": product.join(store, "id", "left").withColumn(
            "store_loc", F.coalesce("bin", "store_loc")).select(*product.columns),
        "product_warehouse": stock.join(wh, ["product_id", "warehouse_id"], "left").withColumn(
            "location", F.coalesce("bin", "location")).select(*stock.columns)}


def reverse_transfers(snap: Snapshot, requests: DataFrame) -> Posted:
    """Undoes logged transfers while the destination still holds the quantity.

    ``requests``: ``seq, transfer_id``.  Reasons: 'unknown' (no such log row, or one
    already reversed earlier in the batch); 'stock' (the destination's stock left is
    short or unknown, or the destination warehouse is NULL).  Bin labels are kept.
    """
    log = snap.clean("reallocation").select(
        F.col("id").alias("transfer_id"), "product_id", "quantity", "from_loc", "from_warehouse_id",
        "to_loc", "to_warehouse_id", F.lit(True).alias("_known"))
    req = requests.join(log, "transfer_id", "left")
    no_dest = ~in_store("to_loc") & F.col("to_warehouse_id").isNull()
    req = req.withColumn("static_reason", first_failure(
        (F.col("_known").isNull(), "unknown"),
        (no_dest | F.col("product_id").isNull()
         | F.col("quantity").isNull(), "stock"))).cache()
    cand = req.where(F.col("static_reason").isNull())
    q = F.col("quantity").cast("bigint")
    legs = (cand.select("seq", "product_id", cell("to_loc", "to_warehouse_id").alias("loc"),
                        (-q).alias("delta"), F.lit(True).alias("checked"), F.lit(1).alias("check_order"),
                        F.lit("stock").alias("reason"))
            .unionByName(cand.select("seq", "product_id", cell("from_loc", "from_warehouse_id").alias("loc"),
                                     q.alias("delta"), F.lit(False).alias("checked"),
                                     F.lit(2).alias("check_order"), F.lit("stock").alias("reason")))
            .unionByName(cand.select("seq", F.col("transfer_id").alias("product_id"),
                                     F.lit("log").alias("loc"), F.lit(-1).cast("bigint").alias("delta"),
                                     F.lit(True).alias("checked"), F.lit(0).alias("check_order"),
                                     F.lit("unknown").alias("reason"))))
    log_cells = cand.select(F.col("transfer_id").alias("product_id"), F.lit("log").alias("loc"),
                            F.lit(1).cast("bigint").alias("avail")).distinct()
    decisions = admit(legs, stock_cells(snap).unionByName(log_cells),
                      cand.select("seq", F.lit(True).alias("apply")), missing_is_zero=True)
    out = cut_lineage(req.join(decisions.withColumnRenamed("reason", "stock_reason"), "seq", "left")
           .withColumn("reason", F.coalesce("static_reason", "stock_reason"))
           .withColumn("accepted", F.col("reason").isNull()))
    accepted = out.where("accepted")
    moves = (legs.where(F.col("loc") != "log").join(accepted.select("seq"), "seq", "left_semi")
             .select("product_id", "loc", "delta"))
    tables = apply_moves(snap, moves)
    gone = accepted.select(F.col("transfer_id").alias("id"))
    tables["reallocation"] = snap["reallocation"].join(gone, "id", "left_anti")
    return Posted(out.select("seq", "transfer_id", "accepted", "reason"), tables)
