"""Searching registers, and reading only the months of a period."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradeledger.operators import paging
from tradeledger.plans import period_reports, registers
from tradeledger.sources import snapshot
from tradeledger.sources.tables import SCHEMAS

# Made-up parties; the second holds a character that search patterns could take for a wildcard.
NAMES = {1: "Café Luna", 2: "100% Parts", 3: "CAFE SOL", 4: None}


@pytest.fixture(scope="module")
def by_month(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("months"))
    clients = spark.createDataFrame([(i, n, None, "customer", None, None, None) for i, n in NAMES.items()], SCHEMAS["client"])
    sales = spark.range(40).select(
        "id", F.expr("timestamp_ntz'2024-01-15 10:00:00' + make_ym_interval(0, int(id % 5))").alias("date"),
        (F.col("id") % 2 == 0).alias("sale_type"), F.lit(True).alias("is_active"), (F.col("id") % 4 + 1).alias("customer_id"))
    full = sales.select(*(F.col(f.name) if f.name in sales.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS["sale"].fields))
    links = spark.createDataFrame([], SCHEMAS["sale_employee_association"])
    return snapshot.write_snapshot(spark, {"client": clients, "sale": full, "sale_employee_association": links},
                                   root, partition_by_month=True)


def test_a_period_reads_its_months_only(spark, by_month):
    assert {d for d in os.listdir(os.path.join(by_month, "sale")) if d.startswith("month=")} == {
        f"month=2024-0{m}-01" for m in range(1, 6)}
    report = period_reports.daily_sale_counts(spark, by_month, "2024-02-01", "2024-04-01")
    assert sum(r.sales for r in report.collect()) == 16
    plan = report._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "month" in filters
    assert "GreaterThanOrEqual(date" in plan


def test_search_ignores_case_and_accents(spark, by_month):
    ids = lambda **how: {r.customer_id for r in registers.sales_register(spark, by_month, "2024-01-01", "2025-01-01", **how).collect()}
    assert ids(keyword="cafe") == {1, 3}
    assert ids(keyword="%") == {2}
    assert ids(sale_type=True) == {1, 3}
    assert ids() == {1, 2, 3, 4}


def test_pages_of_a_search(spark, by_month):
    page = lambda n: registers.sales_register(spark, by_month, "2024-01-01", "2025-01-01", keyword="CAFÉ", page=n, per_page=15).collect()
    first, second = page(1), page(2)
    assert [len(first), len(second), len(page(3))] == [15, 5, 0]
    assert first[0].total_count == 20
    order = [(r.date, r.id) for r in first + second]
    assert order == sorted(order, reverse=True)
    with pytest.raises(ValueError):
        paging.search(registers.sales_register(spark, by_month), page=0)
