"""Order-dependent admission of requests against stock, exactly as if applied one by one.

A batch of requests (sales, reversals, transfers) must give the same result as applying
them one at a time in ``seq`` order, where a rejected request changes nothing.  A running
sum is wrong (with 5 in stock, requests for 4, 3 and 1 give accept, reject, accept), but it
gives bounds.  What is left at a request's turn is at least the stock if all open requests
before it took theirs, and at most the stock if none of them did.  A request that the lower
bound covers is accepted; one that the upper bound doesn't is rejected.  Each decision
narrows the bounds of later requests, so rounds go on until few requests are open, and those
are replayed in one small task.  Running sums are taken in blocks, so that a part that
everybody buys spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.running import sums_before
from tradeledger.session import cut_lineage

# So many open stock changes are replayed in one task.
REPLAY = 20_000


def components(edges: DataFrame) -> DataFrame:
    """``(seq, comp)``: connected components of requests linked by shared cells.

    ``edges`` holds ``(seq, product_id, loc)``.  Labels start at each request's own seq
    and repeatedly take the smallest label seen through a shared cell until stable.
    """
    edges = cut_lineage(edges.select("seq", "product_id", "loc").distinct())
    label = cut_lineage(edges.select("seq").distinct().withColumn("comp", F.col("seq")))
    while True:
        cell = (edges.join(label, "seq").groupBy("product_id", "loc")
                .agg(F.min("comp").alias("cell_comp")))
        nxt = (edges.join(cell, ["product_id", "loc"]).groupBy("seq")
               .agg(F.min("cell_comp").alias("comp")))
        nxt = cut_lineage(nxt)
        changed = (nxt.join(label.withColumnRenamed("comp", "old"), "seq")
                   .where(F.col("comp") != F.col("old")).limit(1).count())
        label = nxt
        if changed == 0:
            return label


def _decide(state: DataFrame) -> DataFrame:
    """One round: accepts and rejects all requests whose bounds allow it."""
    is_open = F.col("verdict") == "open"
    moved = F.when(F.col("apply"), F.col("net")).otherwise(0)
    bounded = sums_before(state, ["product_id", "loc"], "seq", {
        "sure": F.when(F.col("verdict") == "accept", moved).otherwise(0),
        "taken": F.when(is_open, F.least(moved, F.lit(0))).otherwise(0),
        "given": F.when(is_open, F.greatest(moved, F.lit(0))).otherwise(0)})
    left = F.col("avail") + F.col("sure") + F.col("drawn")
    checked = F.col("drawn").isNotNull()
    fails = checked & (F.col("avail").isNull() | (left + F.col("given") < 0))
    unsure = checked & ~fails & (left + F.col("taken") < 0)
    request = Window.partitionBy("seq")
    bounded = bounded.withColumns({
        "fails_at": F.min(F.when(fails, F.col("place"))).over(request),
        "unsure_at": F.min(F.when(unsure, F.col("place"))).over(request),
        "failure": F.min_by(F.when(fails, F.col("why")), F.when(fails, F.col("place"))).over(request)})
    rejected = F.col("fails_at") <= F.coalesce("unsure_at", "fails_at")
    verdict = (F.when(~is_open, F.col("verdict")).when(rejected, "reject")
               .when(F.col("unsure_at").isNull(), "accept").otherwise("open"))
    return cut_lineage(bounded.select(
        *(c for c in state.columns if c not in ("verdict", "reason")), verdict.alias("verdict"),
        F.when(is_open & (verdict == "reject"), F.col("failure")).otherwise(F.col("reason")).alias("reason")))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Applies open requests in order; ``left`` is the stock after all accepted ones before."""
    rows = pd.concat(list(batches)) if (batches := [b for b in batches if len(b)]) else pd.DataFrame()
    moved: dict = {}
    out = []
    for seq, legs in rows.groupby("seq", sort=True) if len(rows) else ():
        legs = list(legs.sort_values("place", kind="stable").itertuples(index=False))
        reason = next((r.why for r in legs if r.checked and r.left + moved.get(r.cell, 0) < 0), None)
        if reason is None and legs[0].apply:
            for r in legs:
                moved[r.cell] = moved.get(r.cell, 0) + r.net
        out.append((seq, reason is None, reason))
    yield pd.DataFrame(out, columns=["seq", "ok", "reason"]).astype({"seq": "int64", "ok": "bool"})


def admit(legs: DataFrame, stock: DataFrame, requests: DataFrame, *,
          missing_is_zero: bool = False) -> DataFrame:
    """Decides every request's stock checks as a one-at-a-time replay would.

    ``legs``: ``seq, product_id, loc, delta, checked, check_order, reason`` (a request's
    checks run in ``check_order``; the first failing leg names the reason).
    ``stock``: ``product_id, loc, avail`` (NULL = unknown, which fails every check).  A
    cell without a row is unknown, or 0 with ``missing_is_zero``.  ``requests``:
    ``seq, apply`` (``apply`` false: checked at its turn but never changes stock).
    Returns ``seq, ok, reason`` for every request in ``requests``.
    """
    place = F.when(F.col("checked"), F.col("check_order"))
    # Stock that a request itself brings to a cell doesn't cover what it draws there.
    cells = legs.groupBy("seq", "product_id", "loc").agg(
        F.sum("delta").cast("bigint").alias("net"), F.sum(F.when(F.col("checked"), F.col("delta"))).cast("bigint").alias("drawn"),
        F.min(place).alias("place"), F.min_by("reason", place).alias("why"))
    missing = F.lit(0 if missing_is_zero else None).cast("bigint")
    known = stock.select("product_id", "loc", F.col("avail").cast("bigint").alias("avail"), F.lit(True).alias("found"))
    state = cut_lineage(
        cells.join(requests.select("seq", "apply"), "seq").join(known, ["product_id", "loc"], "left")
        .withColumn("avail", F.when(F.col("found"), F.col("avail")).otherwise(missing)).drop("found")
        .withColumns({"verdict": F.lit("open"), "reason": F.lit(None).cast("string")}))
    n_open = None
    while n_open is None or n_open > REPLAY:
        state = _decide(state)
        n_open = state.where("verdict = 'open'").count()
    decided = state.where("verdict <> 'open'").select(
        "seq", (F.col("verdict") == "accept").alias("ok"), "reason").distinct()
    if n_open:
        rest = sums_before(state, ["product_id", "loc"], "seq", {
            "sure": F.when((F.col("verdict") == "accept") & F.col("apply"), F.col("net")).otherwise(0)})
        rest = rest.where("verdict = 'open'").select(
            "seq", F.struct("product_id", "loc").cast("string").alias("cell"), "net", "apply",
            F.coalesce("place", F.lit(0)).alias("place"), "why", F.col("drawn").isNotNull().alias("checked"),
            F.coalesce(F.col("avail") + F.col("sure") + F.col("drawn"), F.lit(0)).alias("left"))
        # Only the open rows move to the one task; coalesce would sum up all rows there too.
        decided = decided.unionByName(cut_lineage(
            rest.repartition(1).mapInPandas(_replay, "seq long, ok boolean, reason string")))
    return requests.select("seq").join(decided, "seq", "left").select(
        "seq", F.coalesce("ok", F.lit(True)).alias("ok"), "reason")
