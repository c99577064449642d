"""Sorting, paging and page counts over report DataFrames.

A page is ``orderBy(keys).limit(offset + size)``, which Spark plans as a distributed
top-k (``TakeOrderedAndProject``): each task keeps its best ``offset + size`` rows, so
no full sort or single-partition window over the whole report is needed.  Only the
bounded page is numbered.  The total row count comes from a one-row aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.text import contains_ci_ai


def _order(keys: Sequence[str | Column]) -> list[Column]:
    out = []
    for k in keys:
        if isinstance(k, Column):
            out.append(k)
        elif k.startswith("-"):
            out.append(F.col(k[1:]).desc_nulls_last())
        else:
            out.append(F.col(k).asc_nulls_first())
    return out


def with_total_count(df: DataFrame, out: str = "total_count") -> DataFrame:
    """Adds the row count of ``df`` to every row (one-row aggregate, broadcast)."""
    total = df.agg(F.count(F.lit(1)).alias(out))
    return df.crossJoin(F.broadcast(total))


def sort_page(df: DataFrame, keys: Sequence[str | Column], page: int, per_page: int, *,
              row_no: str = "row_no", total: str | None = "total_count") -> DataFrame:
    """Rows ``(page-1)*per_page + 1 .. page*per_page`` of ``df`` sorted by ``keys``.

    Keys prefixed with ``-`` sort descending (NULLs last); others ascending (NULLs
    first).  ``keys`` should end with a unique column; rows equal on every key must be
    interchangeable.  A page past the end is empty.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page start at 1")
    order = _order(keys)
    upto = page * per_page
    top = df.orderBy(*order).limit(upto)
    numbered = top.withColumn(row_no, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    result = numbered.where(F.col(row_no) > (page - 1) * per_page)
    if total:
        count = df.agg(F.count(F.lit(1)).cast("bigint").alias(total))
        result = result.crossJoin(F.broadcast(count))
    return result


def search(register: DataFrame, keyword: str | None = None, columns: Sequence[str] = (), *,
           page: int | None = None, per_page: int = 50) -> DataFrame:
    """The rows of a register that hold ``keyword`` in one of ``columns``, ignoring case and accents.

    With ``page`` only that page, the latest first, with row numbers and the number of all rows found.
    """
    if keyword:
        hit = F.lit(False)
        for c in columns:
            hit = hit | contains_ci_ai(c, keyword)
        register = register.where(hit)
    return register if page is None else sort_page(register, ["-date", "-id"], page, per_page)


def page_count(df: DataFrame, per_page: int, count_col: str = "rows") -> DataFrame:
    """One row: the number of rows and the pages needed at ``per_page`` rows a page."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).withColumn(
        "pages", F.ceil(F.col(count_col) / F.lit(per_page)).cast("bigint"))
