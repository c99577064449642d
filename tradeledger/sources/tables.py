"""Declared schemas and typed loading of the operational tables.

Every table is read with its declared ``StructType``; nothing is inferred.  A file whose
columns or types differ from the declaration fails the read instead of being coerced, so
a drifted extract is caught at the boundary rather than deep inside a report.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.functions.dates import period
from tradeledger.sources.log import exists

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "client": _struct(
        ("id", L), ("name", S), ("created_at", TS), ("role", S), ("email", S),
        ("phone_number", S), ("address", S)),
    "product": _struct(
        ("id", L), ("description", S), ("part_number", S), ("store_qt", I), ("store_loc", S),
        ("preorder_level", I), ("notes", S), ("replaces_id", L), ("root_replacement_id", L),
        ("subcategory_id", L), ("brand_id", L), ("attributes", T.MapType(S, S, True))),
    "warehouse": _struct(("id", L), ("name", S), ("address", S)),
    "product_warehouse": _struct(
        ("product_id", L), ("warehouse_id", L), ("quantity", I), ("location", S)),
    "reallocation": _struct(
        ("id", L), ("date", TS), ("quantity", I), ("from_loc", S), ("to_loc", S),
        ("from_warehouse_id", L), ("to_warehouse_id", L), ("product_id", L)),
    "sale": _struct(
        ("id", L), ("date", TS), ("paid", MONEY), ("total_price", MONEY), ("sale_type", B),
        ("taxes_add", B), ("reduction_add", B), ("official_id", L), ("unofficial_id", L),
        ("representative_name", S), ("representative_number", S), ("representative_email", S),
        ("is_active", B), ("customer_id", L)),
    "order_customer": _struct(
        ("id", L), ("date", TS), ("quantity", I), ("price_per_item", MONEY), ("product_id", L),
        ("description", S), ("sale_id", L), ("customer_id", L)),
    "sale_employee_association": _struct(("sale_id", L), ("employee_id", L)),
    "payment_customer": _struct(("id", L), ("date", TS), ("amount", MONEY), ("customer_id", L)),
    "purchase": _struct(
        ("id", L), ("taxes_included", B), ("date", TS), ("paid", MONEY), ("total_price", MONEY),
        ("representative_name", S), ("representative_number", S), ("representative_email", S),
        ("supplier_id", L)),
    "order_supplier": _struct(
        ("id", L), ("date", TS), ("quantity", I), ("price_per_item", MONEY), ("product_id", L),
        ("purchase_id", L), ("supplier_id", L)),
    "payment_supplier": _struct(("id", L), ("date", TS), ("amount", MONEY), ("supplier_id", L)),
    "price_quotas": _struct(
        ("id", L), ("date", TS), ("total_price", MONEY), ("representative_name", S),
        ("representative_number", S), ("representative_email", S), ("payment", S),
        ("supply_period", S), ("supply_place", S), ("attachment_period", S), ("customer_id", L),
        ("lines", T.ArrayType(_struct(
            ("product_id", L), ("quantity", I), ("price_per_item", MONEY), ("description", S))))),
    "sale_draft": _struct(
        ("id", L), ("date", TS), ("total_price", MONEY), ("official", B), ("taxes_add", B),
        ("reduction_add", B), ("representative_name", S), ("representative_number", S),
        ("representative_email", S), ("customer_id", S),
        ("orders", T.ArrayType(_struct(
            ("product_id", S), ("quantity", S), ("price_per_item", S), ("product_description", S)))),
        ("employees_belong", T.ArrayType(L))),
    "employee": _struct(
        ("id", L), ("fullname", S), ("address", S), ("phone", S), ("id_number", S), ("title", S),
        ("insurance_number", S), ("employment_date", TS), ("fixed_salary", I),
        ("variable_salary", I), ("is_employee", B)),
    "dimension": _struct(
        ("id", L), ("kind", S), ("name", S), ("category_id", L), ("supplier_id", L)),
}

# Key columns of each table.  Tables whose extracts may deliver a row twice are
# de-duplicated on these keys: two rows with the same key are exact copies.
KEYS: dict[str, tuple[str, ...]] = {
    "client": ("id",),
    "product": ("id",),
    "warehouse": ("id",),
    "product_warehouse": ("product_id", "warehouse_id"),
    "reallocation": ("id",),
    "sale": ("id",),
    "order_customer": ("id",),
    "sale_employee_association": ("sale_id", "employee_id"),
    "payment_customer": ("id",),
    "purchase": ("id",),
    "order_supplier": ("id",),
    "payment_supplier": ("id",),
    "price_quotas": ("id",),
    "sale_draft": ("id",),
    "employee": ("id",),
    "dimension": ("kind", "id"),
}

# Tables whose raw extracts can carry exact repeated rows.
REPEATING = ("reallocation", "order_customer", "payment_customer", "payment_supplier")

# Date column of each dated fact table.
DATE_COLUMNS: dict[str, str] = {
    "sale": "date", "purchase": "date", "payment_customer": "date", "payment_supplier": "date",
    "order_customer": "date", "order_supplier": "date", "reallocation": "date", "price_quotas": "date",
}


# Partition column of tables stored by month.
MONTH = "month"


def without_month(df: DataFrame) -> DataFrame:
    return df.drop(MONTH)


class SchemaMismatch(ValueError):
    """Raised when a file's columns or types differ from the declared schema."""


def table_path(spark: SparkSession, snapshot_dir: str, name: str) -> str:
    """Location of one table inside a snapshot folder: ``name.parquet`` or a folder ``name``."""
    base = os.path.join(snapshot_dir, name)
    return base if exists(spark, base) else base + ".parquet"


def check_schema(name: str, actual: T.StructType) -> None:
    """Fail when a file's physical schema does not match the declaration."""
    want = {f.name: f.dataType for f in SCHEMAS[name].fields}
    got = {f.name: f.dataType for f in actual.fields}
    if set(want) != set(got):
        raise SchemaMismatch(
            f"{name}: columns {sorted(got)} differ from declared {sorted(want)}")
    for col, typ in want.items():
        g = got[col]
        if isinstance(typ, T.MapType) and isinstance(g, T.MapType):
            if (g.keyType, g.valueType) == (typ.keyType, typ.valueType):
                continue
        if g != typ:
            raise SchemaMismatch(f"{name}.{col}: type {g.simpleString()} is not "
                                 f"{typ.simpleString()}")


def load_table(spark: SparkSession, snapshot_dir: str, name: str, *,
               verify: bool = False) -> DataFrame:
    """Typed scan of one table.  With ``verify`` the file footer is checked first."""
    path = table_path(spark, snapshot_dir, name)
    if verify:
        check_schema(name, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drops exact repeats of a table whose copies share their key.

    Hashing on the key alone (rather than on every column) keeps the shuffle narrow and
    evenly spread: keys are near-unique, so no partition receives a hot value.
    """
    if name in REPEATING:
        return df.dropDuplicates(list(KEYS[name]))
    return df


class Snapshot(Mapping[str, DataFrame]):
    """Lazy mapping of table name to typed DataFrame over one snapshot folder.

    ``snapshot["sale"]`` is the raw typed table; ``snapshot.clean("order_customer")`` has
    exact repeats removed.  DataFrames are built once and reused, so a job that touches a
    table several times shares one scan definition.
    """

    def __init__(self, spark: SparkSession, snapshot_dir: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.snapshot_dir = snapshot_dir
        self._stored: dict[str, DataFrame] = dict(tables or {})
        self._raw: dict[str, DataFrame] = {n: without_month(df) for n, df in self._stored.items()}
        self._clean: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.snapshot_dir is None or name not in SCHEMAS:
                raise KeyError(name)
            self._stored[name] = load_table(self.spark, self.snapshot_dir, name)
            self._raw[name] = without_month(self._stored[name])
        return self._raw[name]

    def __iter__(self):
        return iter(SCHEMAS if self.snapshot_dir else self._raw)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def within(self, name: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
        """The rows dated in ``[start, end)``.  Of a table stored by month, only those months are read."""
        self[name]
        rows = self._stored[name]
        if MONTH in rows.columns:
            first, last = (F.trunc(F.lit(str(d)[:10]).cast("date"), "month") for d in (start, end))
            rows = rows.where((F.col(MONTH) >= first) & (F.col(MONTH) <= last))
        return without_month(rows).where(period(DATE_COLUMNS[name], start, end))

    def clean(self, name: str, where: Column | None = None,
              dated: tuple[str | dt.date, str | dt.date] | None = None) -> DataFrame:
        """The table without exact repeats, optionally restricted by ``where`` and to a period.

        The restriction is applied before de-duplication (copies are identical, so this
        is equivalent) so that it reaches the Parquet scan as a pushed filter and only
        the matching rows are shuffled.
        """
        if where is not None or dated is not None:
            rows = self.within(name, *dated) if dated else self[name]
            return distinct_rows(rows if where is None else rows.where(where), name)
        if name not in self._clean:
            self._clean[name] = distinct_rows(self[name], name)
        return self._clean[name]

    def replace(self, **tables: DataFrame) -> "Snapshot":
        """A new snapshot with some tables swapped for changed versions."""
        merged = {n: self[n] for n in self._raw}
        merged.update(tables)
        return Snapshot(self.spark, self.snapshot_dir, merged)


def open_snapshot(spark: SparkSession, snapshot_dir: str,
                  names: Iterable[str] | None = None) -> Snapshot:
    snap = Snapshot(spark, snapshot_dir)
    for n in names or ():
        snap[n]
    return snap
