"""Relational source and sink: parallel extraction by key ranges, and write-back.

Reading a table through one JDBC connection serialises the extract.  Splitting the key
column into ranges lets each task read one range over its own connection; the bounds
come from one ``min``/``max`` query so the ranges cover every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.sources.tables import SCHEMAS
from tradeledger.sources.upgrade import upgrade


def key_bounds(spark: SparkSession, url: str, table: str, key: str = "id",
               properties: dict[str, str] | None = None) -> tuple[int, int] | None:
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties or {}).collect()[0]
    return None if row[0] is None else (int(row[0]), int(row[1]))


def read_table(spark: SparkSession, url: str, table: str, *, key: str = "id",
               partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Reads one table in ``partitions`` parallel key ranges, typed as declared."""
    props = dict(properties or {})
    bounds = key_bounds(spark, url, table, key, props)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                             numPartitions=max(1, partitions), properties=props)
    df = df.toDF(*[c.lower() for c in df.columns])
    return upgrade(df, table) if table in SCHEMAS else df


def write_table(df: DataFrame, url: str, table: str, *, mode: str = "append",
                properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Writes rows back; each task inserts its partition in batches."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)
