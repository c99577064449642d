"""Snapshot folders: publish several tables together, ingest raw extracts, month
partitions.

Parquet has no multi-table transactions, so a snapshot is published by writing every
table under a fresh folder and, only after all of them are written, naming that folder in
the log of its root.  Readers follow the log, so they never see a half
written snapshot; a job stopped midway leaves an unpublished folder behind and a rerun
starts a fresh one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.session import cut_lineage
from tradeledger.sources import log
from tradeledger.sources.tables import DATE_COLUMNS, KEYS, SCHEMAS, check_schema, table_path

# Tables of the raw extracts.
EXTRACTS = ("client", "product", "warehouse", "product_warehouse", "reallocation", "sale", "order_customer",
            "sale_employee_association", "payment_customer", "purchase", "order_supplier", "payment_supplier")
# Keys to look up are flagged by hash in a bitmap of half a megabyte, whatever their number.
FLAG_BITS = 22


def new_run_dir(root: str, prefix: str = "snapshot") -> str:
    """A folder name no earlier run used."""
    return os.path.join(root, f"{prefix}-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, root: str, run_dir: str) -> None:
    """Puts ``run_dir`` in force as the published folder of ``root``."""
    log.append(spark, root, {"path": run_dir})


def current(spark: SparkSession, root: str) -> str | None:
    """The published folder under ``root``, or None before the first publish."""
    found = log.latest(spark, root)
    return found and found[1]["path"]


def write_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, *,
                   partition_by_month: bool = False) -> str:
    """Writes every table under a fresh folder, then publishes it; returns the folder.

    With ``partition_by_month`` dated tables are partitioned by the first day of the
    month of their date column, so period reports read only their months.
    """
    run_dir = new_run_dir(root)
    for name, df in tables.items():
        writer = df
        if partition_by_month and name in DATE_COLUMNS:
            writer = df.withColumn("month", F.trunc(F.col(DATE_COLUMNS[name]).cast("date"), "month"))
            writer.write.mode("errorifexists").partitionBy("month").parquet(os.path.join(run_dir, name))
        else:
            writer.write.mode("errorifexists").parquet(os.path.join(run_dir, name))
    publish(spark, root, run_dir)
    return run_dir


def _comparable(df: DataFrame) -> DataFrame:
    """Maps become sorted entry arrays so rows compare by content."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "map":
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _may_repeat(rows: DataFrame, keys: list[str], repeated: DataFrame) -> DataFrame:
    """Adds ``_again``: false only where the key is certainly not among ``repeated``."""
    slot = F.xxhash64(*keys).bitwiseAND(F.lit((1 << FLAG_BITS) - 1))
    bucket, at = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    flags = repeated.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_flags"))
    byte = F.conv(F.hex(F.substring("_flags", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    again = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(flags), bucket == F.col("_bucket"), "left").withColumn("_again", again).drop(
        "_bucket", "_flags")


def ingest(spark: SparkSession, raw_dir: str, root: str,
           names: tuple[str, ...] = EXTRACTS) -> tuple[DataFrame, str]:
    """Loads raw extracts with their declared schemas and publishes a clean snapshot.

    A file whose columns or types differ from the declaration fails the job.  Exact
    repeats are dropped; rows whose key is NULL or carried by two different rows are
    set aside under ``_quarantine``.  Whole rows are compared only where their key is NULL or
    repeats, so of all others just the keys are shuffled.  Returns the per-table report
    ``(table_name, rows_read, rows_kept, repeats_dropped, null_keys, key_conflicts)``
    and the published folder.
    """
    run_dir = new_run_dir(root)
    reports = []
    for name in names:
        path = table_path(spark, raw_dir, name)
        check_schema(name, spark.read.parquet(path).schema)
        raw = spark.read.schema(SCHEMAS[name]).parquet(path)
        keys = list(KEYS[name])
        comparable = _comparable(raw)
        null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
        several = lambda rows: (rows.where(~null_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                                .where(F.col("_n") > 1).select(*keys))
        marked = _may_repeat(comparable, keys, cut_lineage(several(raw)))
        once = marked.where(~F.col("_again") & ~null_key).drop("_again")
        compared = cut_lineage(marked.where(F.col("_again") | null_key).drop("_again").dropDuplicates())
        conflicts = several(compared)
        bad = compared.where(null_key).unionByName(compared.join(conflicts, keys, "left_semi"))
        good = once.unionByName(compared.where(~null_key).join(conflicts, keys, "left_anti"))
        restore = [F.map_from_entries(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "map"
                   else F.col(f.name) for f in SCHEMAS[name].fields]
        folders = [os.path.join(run_dir, name), os.path.join(run_dir, "_quarantine", name)]
        for rows, folder in zip((good, bad), folders):
            rows.select(*restore).write.mode("errorifexists").parquet(folder)
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        kept = spark.read.schema(SCHEMAS[name]).parquet(*folders)
        stats = kept.agg(F.count(F.lit(1)).alias("rows_kept")).crossJoin(
            compared.agg(F.count_if(null_key).alias("null_keys")))
        nconf = conflicts.agg(F.count(F.lit(1)).alias("key_conflicts"))
        reports.append(read.crossJoin(stats).crossJoin(nconf).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_kept",
            (F.col("rows_read") - F.col("rows_kept")).alias("repeats_dropped"), "null_keys",
            "key_conflicts"))
    publish(spark, root, run_dir)
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report, run_dir


def month_partition_counts(spark: SparkSession, snapshot_dir: str, root: str,
                           names: tuple[str, ...] = ("sale", "order_customer", "purchase",
                                                     "order_supplier", "payment_customer",
                                                     "payment_supplier", "reallocation")) -> DataFrame:
    """Writes the fact tables partitioned by month under a fresh published folder and
    returns ``(table_name, month, rows)`` read back from what was written."""
    from tradeledger.sources.tables import load_table
    tables = {n: load_table(spark, snapshot_dir, n) for n in names}
    run_dir = write_snapshot(spark, tables, root, partition_by_month=True)
    parts = []
    for n in names:
        written = spark.read.parquet(os.path.join(run_dir, n))
        parts.append(written.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(n).alias("table_name"), F.col("month").cast("date").alias("month"),
                             "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
