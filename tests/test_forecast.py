"""The forecast against the plain yearly average, and its blindness to what comes later."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tradeledger.functions.dates import ts
from tradeledger.operators.forecast import demand_forecast
from tradeledger.sources.tables import Snapshot

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2025, 1, 1)


def test_forecast_beats_the_yearly_average_and_sees_no_future(spark):
    snap = Snapshot(spark, sf_dir("sf0.01"))
    got = demand_forecast(snap, FIRST, LAST).collect()
    assert len(got) == 13 * snap["product"].count()
    assert all(r.forecast >= 0 and (r.sold is None) == (r.month == LAST) for r in got)
    sales = snap["sale"].where("is_active").select(F.col("id").alias("sale_id"), F.trunc(F.to_date("date"), "month").alias("month"))
    lines = snap["order_customer"].dropDuplicates().join(sales, "sale_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("n"))
    sold = defaultdict(int, {(r.product_id, r.month): r.n or 0 for r in lines.collect()})
    before = lambda m, k: dt.date(m.year - (m.month <= k), (m.month - k - 1) % 12 + 1, 1)
    ours = plain = 0
    for r in got:
        if r.sold is not None:
            assert r.sold == sold[r.product_id, r.month]
            ours += (r.forecast - r.sold) ** 2
            plain += (sum(sold[r.product_id, before(r.month, k)] for k in range(1, 13)) / 12 - r.sold) ** 2
    assert ours < plain
    cut = snap.replace(sale=snap["sale"].withColumn("is_active", F.col("is_active") & (F.col("date") < ts("2024-06-01"))))
    known = {(r.product_id, r.month): r.forecast for r in got}
    for r in demand_forecast(cut, FIRST, LAST).where("month <= date'2024-06-01'").collect():
        assert abs(r.forecast - known[r.product_id, r.month]) < 1e-9
