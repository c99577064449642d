"""How many pieces of each part will sell next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.operators.ledger import active_sales
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot

# Months that the near and the far average cover, and months of past forecasts to learn from.
NEAR, FAR, LEARN = 12, 36, 12


def _month(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def demand_forecast(snap: Snapshot, first: dt.date, last: dt.date) -> DataFrame:
    """Pieces sold and expected of every part for each month from ``first`` to ``last``, the month to come.

    A forecast weighs the part's average over the last year against that over three years.  How
    much each counts is fitted, over all parts, to the forecasts of the year before, so only sales
    before a month ever decide its forecast.  ``sold`` is NULL for ``last``.
    """
    begin, end = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    dated = active_sales(snap).where("date is not null").select(F.col("id").alias("sale_id"), _month(F.col("date")).alias("m"))
    sold = cut_lineage(snap.clean("order_customer").where("quantity is not null and product_id is not null")
                       .join(dated, "sale_id").groupBy("product_id", "m").agg(F.sum("quantity").alias("n")))
    # Each month's sales count towards the averages of the months after it.
    low, high = F.greatest(F.col("m") + 1, F.lit(begin - LEARN)), F.least(F.col("m") + FAR, F.lit(end))
    reach = sold.where(low <= high).withColumn("target", F.explode(F.sequence(low, high)))
    means = reach.groupBy("product_id", F.col("target").alias("m")).agg(
        (F.sum(F.when(F.col("target") - F.col("m") <= NEAR, F.col("n")).otherwise(0)) / NEAR).alias("near"),
        (F.sum("n") / FAR).alias("far"))
    means = cut_lineage(means.join(sold, ["product_id", "m"], "left").withColumn("n", F.coalesce("n", F.lit(0))))
    total = lambda a, b: F.sum(F.col(a) * F.col(b)).cast("double").alias(f"{a}_{b}")
    pairs = [("near", "near"), ("near", "far"), ("far", "far"), ("near", "n"), ("far", "n")]
    # One row for each month, whatever the number of parts.
    past = Window.orderBy("m").rangeBetween(-LEARN, -1)
    sums = means.groupBy("m").agg(*(total(*p) for p in pairs)).select(
        "m", *(F.coalesce(F.sum(f"{a}_{b}").over(past), F.lit(0.0)).alias(f"{a}_{b}") for a, b in pairs))
    size = F.col("near_near") * F.col("far_far") - F.col("near_far") * F.col("near_far")
    solved = lambda c: F.when(size > 1e-9 * F.col("near_near") * F.col("far_far"), c / size)
    weights = sums.select(
        "m", F.coalesce(solved(F.col("near_n") * F.col("far_far") - F.col("far_n") * F.col("near_far")), F.lit(0.5)).alias("w_near"),
        F.coalesce(solved(F.col("far_n") * F.col("near_near") - F.col("near_n") * F.col("near_far")), F.lit(0.5)).alias("w_far"))
    expected = means.join(F.broadcast(weights), "m").select(
        "product_id", "m", F.greatest(F.col("w_near") * F.col("near") + F.col("w_far") * F.col("far"), F.lit(0.0)).alias("forecast"))
    months = snap["product"].select(F.col("id").alias("product_id"), F.explode(F.sequence(F.lit(begin), F.lit(end))).alias("m"))
    return (months.join(expected, ["product_id", "m"], "left").join(sold, ["product_id", "m"], "left").select(
        "product_id", F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
        F.when(F.col("m") < end, F.coalesce("n", F.lit(0))).cast("bigint").alias("sold"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast")))
