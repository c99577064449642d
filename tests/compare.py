"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("client", "product", "warehouse", "product_warehouse", "reallocation", "sale",
          "order_customer", "sale_employee_association", "payment_customer", "purchase",
          "order_supplier", "payment_supplier", "price_quotas", "sale_draft", "employee", "dimension")


def duck(sf_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(sf_path, t + ".parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("dt", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    return ("s", v)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql):
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
