"""Payments on account: record, amend and delete, for either side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.operators.ledger import side_of
from tradeledger.operators.posting import NewRows, Posted, allocate_ids, conform, first_failure
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot


def post_payments(snap: Snapshot, side: str, requests: DataFrame) -> Posted:
    """Records payments.  ``requests``: ``seq, party_id, amount, date``.

    Reasons: the party is NULL or unknown (the side's name, 'customer' or 'supplier');
    the amount is NULL ('amount').  Zero, negative and overpaying amounts are accepted.
    Accepted payments get ids above the existing ones in seq order.
    """
    s = side_of(side)
    clients = snap["client"].select(F.col("id").alias("party_id"), F.lit(True).alias("_known"))
    out = cut_lineage(requests.join(clients, "party_id", "left")
           .withColumn("reason", first_failure((F.col("_known").isNull(), s.name),
                                               (F.col("amount").isNull(), "amount")))
           .withColumn("accepted", F.col("reason").isNull()))
    table = snap[s.payment]
    new = cut_lineage(allocate_ids(out.where("accepted"), table, "payment_id"))
    rows = new.select(F.col("payment_id").alias("id"), "date", "amount",
                      F.col("party_id").alias(s.party))
    outcomes = (out.join(new.select("seq", "payment_id"), "seq", "left")
                .select("seq", "payment_id", "accepted", "reason"))
    return Posted(outcomes, {s.payment: NewRows(table, conform(rows, s.payment))})


def amend_payments(snap: Snapshot, side: str, requests: DataFrame) -> Posted:
    """Replaces payment amounts.  ``requests``: ``seq, id, amount``.

    Per requested id the new amount is that of its latest request with a non-zero,
    non-NULL amount; zero or empty amounts leave the payment as it is.  Unknown ids are
    reported with ``found`` false.
    """
    s = side_of(side)
    table = snap[s.payment]
    stored = snap.clean(s.payment).select("id", F.col("amount").alias("amount_before"),
                                          F.lit(True).alias("_found"))
    valid = F.col("amount").isNotNull() & (F.col("amount") != 0)
    latest = requests.groupBy("id").agg(
        F.max_by(F.when(valid, F.col("amount")), F.when(valid, F.col("seq"))).alias("_new"))
    out = cut_lineage(latest.join(stored, "id", "left")
           .select("id", F.coalesce("_found", F.lit(False)).alias("found"), "amount_before",
                   F.when(F.col("_found").isNotNull(),
                          F.coalesce(F.col("_new").cast("decimal(18,2)"), F.col("amount_before")))
                   .alias("amount_after")))
    changes = out.where("found").select("id", F.col("amount_after").alias("_after"))
    amended = (table.join(changes, "id", "left")
               .withColumn("amount", F.when(F.col("_after").isNotNull(), F.col("_after"))
                           .otherwise(F.col("amount")))
               .select(*table.columns))
    return Posted(out, {s.payment: amended})


def delete_payments(snap: Snapshot, side: str, ids: DataFrame) -> Posted:
    """Removes payments by id (all copies).  ``ids``: ``id``.  Each distinct requested
    id reports whether it existed and how many distinct payment ids remain."""
    s = side_of(side)
    table = snap[s.payment]
    req = ids.select("id").distinct()
    present = snap.clean(s.payment).select("id", F.lit(True).alias("_hit"))
    kept = table.join(req, "id", "left_anti")
    remaining = kept.agg(F.countDistinct("id").cast("bigint").alias("remaining"))
    out = (req.join(present, "id", "left")
           .select("id", F.coalesce("_hit", F.lit(False)).alias("deleted"))
           .crossJoin(F.broadcast(remaining)))
    return Posted(out, {s.payment: kept})
