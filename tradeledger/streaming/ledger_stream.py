"""Standing ledger figures kept current as invoices and receipts arrive.

Sales and receipts are read as append-only streams.  Late and backdated rows always
count, so no watermark drops anything; exact repeats are removed by keyed
de-duplication held in the query's checkpoint (its state grows with the number of
distinct entries, which is what "a repeat arriving later still counts once" requires).
Per-key results are upserted into a keyed output table at every micro-batch; the batch
id is recorded with each published version so a restarted query never applies a batch
twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeledger.sources import log
from tradeledger.sources.tables import MONEY, SCHEMAS


def _state(spark: SparkSession, root: str) -> dict | None:
    found = log.latest(spark, root)
    return found and found[1]


def upsert_table(spark: SparkSession, root: str, changed: DataFrame, keys: list[str],
                 batch_id: int) -> None:
    """Replaces the rows of ``changed`` keys in the table published under ``root``.

    A batch id at or below the last one applied is skipped (replay after restart).
    """
    state = _state(spark, root)
    if state is not None and batch_id <= state["batch"]:
        return
    target = os.path.join(root, f"v-{uuid.uuid4().hex[:12]}")
    if state is None:
        merged = changed
    else:
        merged = spark.read.parquet(state["path"]).join(changed.select(*keys), keys, "left_anti") \
            .unionByName(changed)
    merged.write.mode("errorifexists").parquet(target)
    log.append(spark, root, {"path": target, "batch": batch_id})


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    state = _state(spark, root)
    return None if state is None else spark.read.parquet(state["path"])


def customer_entries(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Streaming customer ledger entries, each exact repeat counted once."""
    s = (sales.where(F.col("is_active"))
         .select(F.lit("sale").alias("type"), "id", "customer_id", "date", "total_price",
                 F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid")))
    p = payments.select(F.lit("payment").alias("type"), "id", "customer_id", "date",
                        F.lit(0).cast(MONEY).alias("total_price"), F.col("amount").alias("paid"))
    return s.unionByName(p).dropDuplicates(["type", "id"])


def start_customer_outstanding(spark: SparkSession, sale_dir: str, payment_dir: str,
                               out_root: str, checkpoint: str, *, available_now: bool = True,
                               max_files: int | None = None) -> StreamingQuery:
    """Keeps ``(id, outstanding, latest_date, entries)`` per customer up to date.

    Customers with no client row are dropped when the table is read (see
    :func:`customer_outstanding`), so a late client row still brings its customer in.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    sales = reader.schema(SCHEMAS["sale"]).parquet(sale_dir)
    pays = reader.schema(SCHEMAS["payment_customer"]).parquet(payment_dir)
    net = F.when(F.col("total_price").isNotNull() & F.col("paid").isNotNull(),
                 F.col("total_price") - F.col("paid"))
    agg = (customer_entries(sales, pays).where(F.col("customer_id").isNotNull())
           .groupBy(F.col("customer_id").alias("id"))
           .agg(F.sum(net).alias("_net"), F.max("date").alias("latest_date"),
                F.count(F.lit(1)).alias("entries")))
    out = agg.select("id", F.round(F.coalesce("_net", F.lit(0)), 2).cast(MONEY).alias("outstanding"),
                     "latest_date", F.col("entries").cast("bigint").alias("entries"))
    writer = (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert_table(spark, out_root, df, ["id"], bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def customer_outstanding(spark: SparkSession, out_root: str, clients: DataFrame) -> DataFrame:
    """The maintained table restricted to customers present in ``clients``."""
    table = read_table(spark, out_root)
    return table.join(clients.select("id"), "id", "left_semi")


def start_daily_sales(spark: SparkSession, sale_dir: str, out_root: str, checkpoint: str, *,
                      available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keeps ``(day, sales)``: active sales per calendar day, late rows included."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    sales = reader.schema(SCHEMAS["sale"]).parquet(sale_dir)
    counts = (sales.where(F.col("is_active") & F.col("date").isNotNull())
              .dropDuplicates(["id"])
              .groupBy(F.to_date("date").alias("day")).agg(F.count(F.lit(1)).cast("bigint").alias("sales")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert_table(spark, out_root, df, ["day"], bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
