"""How old customers' debts are, and whether the invoice series are sound."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.dates import ts
from tradeledger.functions.running import sums_before
from tradeledger.operators.ledger import active_sales, money, zero_money
from tradeledger.session import cut_lineage
from tradeledger.sources.tables import Snapshot


def receivables_ageing(snap: Snapshot, as_of: dt.date, days: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """What each customer owes, by age, after payments on account settled the oldest debts.

    Unsettled parts of invoices and negative payments are debts; everything negative is credit.
    Credit goes to the oldest debts first whatever its own date, so it is enough to know the sums
    of each age: what a customer's credit leaves of an age is the credit left over by all older
    ones against that age's sum.  No customer's entries are sorted, so a walk-in customer with a
    tenth of them is summed like all others.  Entries from ``as_of`` on are left out, those
    without a date are the oldest.
    """
    start = [as_of - dt.timedelta(days=d) for d in days]
    names = [f"days_{a}_{b}" for a, b in zip((0, *(d + 1 for d in days)), days)] + [f"over_{days[-1]}"]
    due = lambda df, amount: df.select("customer_id", "date", money(amount).alias("due"))
    entries = due(active_sales(snap), F.col("total_price") - F.coalesce("paid", zero_money())).unionByName(
        due(snap.clean("payment_customer"), -F.col("amount")))
    entries = entries.where(F.col("due").isNotNull() & F.coalesce(F.col("date") < ts(as_of), F.lit(True)))
    age = F.lit(len(days))
    for i in reversed(range(len(days))):
        age = F.when(F.col("date") >= ts(start[i]), i).otherwise(age)
    debt = [F.coalesce(F.sum(F.when((F.col("due") > 0) & (age == i), F.col("due"))), F.lit(0)).alias(n)
            for i, n in enumerate(names)]
    credit = F.coalesce(-F.sum(F.when(F.col("due") < 0, F.col("due"))), F.lit(0)).alias("credit")
    left, out = F.col("credit"), {}
    for n in reversed(names):
        out[n] = money(F.greatest(F.col(n) - left, F.lit(0)))
        left = F.greatest(left - F.col(n), F.lit(0))
    unsettled = sum((F.col(n) for n in names), F.lit(0))
    return (entries.groupBy("customer_id").agg(*debt, credit)
            .join(snap["client"].select(F.col("id").alias("customer_id"), "name"), "customer_id")
            .select("customer_id", "name", *(out[n].alias(n) for n in names), money(left).alias("credit_left"),
                    money(unsettled - F.col("credit")).alias("outstanding")))


def invoice_series_audit(snap: Snapshot) -> DataFrame:
    """Missing numbers, numbers used twice, and invoices dated before one of a lower number.

    Each series is one long sequence, so what stands before a number comes from running maxima
    in blocks.  Cancelled sales count; sales without series or number are left out.
    """
    sale = snap["sale"]
    number = F.when(F.col("sale_type"), F.col("official_id")).otherwise(F.col("unofficial_id"))
    sales = sale.where(F.col("sale_type").isNotNull() & number.isNotNull()).select(
        F.when(F.col("sale_type"), "official").otherwise("unofficial").alias("series"), number.alias("number"), "date")
    used = cut_lineage(sales.groupBy("series", "number").agg(
        F.count(F.lit(1)).alias("sales"), F.max("date").alias("latest"), F.min("date").alias("earliest")))
    used = cut_lineage(sums_before(used, ["series"], "number", {}, {"last": F.col("number"), "newest": F.col("latest")}))
    row = lambda df, problem, first, last, n: df.select(
        "series", F.lit(problem).alias("problem"), first.alias("from_number"), last.alias("to_number"),
        n.cast("bigint").alias("sales"))
    at = F.col("number")
    gaps = row(used.where(at > F.col("last") + 1), "gap", F.col("last") + 1, at - 1, F.lit(0))
    repeats = row(used.where("sales > 1"), "repeat", at, at, F.col("sales"))
    late = used.where("earliest < newest").select("series", "number", "newest")
    early = sales.join(late, ["series", "number"]).where("date < newest").groupBy("series", "number").agg(
        F.count(F.lit(1)).alias("sales"))
    return gaps.unionByName(repeats).unionByName(row(early, "backdated", at, at, F.col("sales")))
