"""Nested JSON documents: export sales as documents and read documents back.

Reading always uses a declared schema (never inference) and keeps the raw text of rows
that fail to parse, so invalid documents can be set aside with a reason instead of
silently becoming NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.sources.tables import MONEY

SALE_LINE = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("price_per_item", MONEY),
    T.StructField("description", T.StringType()),
])

SALE_DOCUMENT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("date", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()), T.StructField("total_price", MONEY),
    T.StructField("paid", MONEY), T.StructField("is_active", T.BooleanType()),
    T.StructField("sale_type", T.BooleanType()),
    T.StructField("lines", T.ArrayType(SALE_LINE)),
    T.StructField("employee_ids", T.ArrayType(T.LongType())),
])

# Incoming sale document: header fields and lines of (product, quantity, price).
INCOMING_SALE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()), T.StructField("total_price", MONEY),
    T.StructField("lines", T.ArrayType(T.StructType([
        T.StructField("product_id", T.LongType()), T.StructField("quantity", T.IntegerType()),
        T.StructField("price_per_item", MONEY)]))),
])

CORRUPT = "_corrupt_record"


def export_json(df: DataFrame, path: str) -> None:
    """Writes one JSON object per row into a new folder."""
    df.write.mode("errorifexists").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads JSON objects with a declared schema."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path))


def read_documents(spark: SparkSession, path: str, reject_path: str | None = None,
                   schema: T.StructType = INCOMING_SALE,
                   required: tuple[str, ...] = ("id", "customer_id", "lines")) -> tuple[DataFrame, DataFrame]:
    """Parses documents with ``schema``; returns ``(valid, rejects)``.

    A document is invalid when its text does not parse or a required field is missing;
    ``rejects`` holds its raw text and the reason ('parse' or 'missing <field>'), and is
    written to ``reject_path`` when given.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT)
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
              .json(path).cache())
    missing = None
    for f in reversed(required):
        missing = F.when(F.col(f).isNull(), F.lit(f"missing {f}")).otherwise(
            missing if missing is not None else F.lit(None).cast("string"))
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("parse")).otherwise(missing)
    flagged = parsed.withColumn("_reason", reason)
    valid = flagged.where(F.col("_reason").isNull()).drop("_reason", CORRUPT)
    rejects = flagged.where(F.col("_reason").isNotNull()).select(
        F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*[f.name for f in schema.fields]))).alias("text"),
        F.col("_reason").alias("reason"))
    if reject_path:
        rejects.write.mode("errorifexists").json(reject_path)
    return valid, rejects


def flatten_lines(docs: DataFrame, key: str = "id", out_key: str = "sale_id") -> DataFrame:
    """One row per line with its 0-based position in the document."""
    return (docs.select(F.col(key).alias(out_key), F.posexplode("lines").alias("pos", "line"))
            .select(out_key, F.col("pos").cast("int").alias("pos"), "line.*"))
