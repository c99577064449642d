"""Period bounds as TIMESTAMP_NTZ literals.

Periods are half-open ``[start, end)`` ranges on the raw timestamp, so a range predicate
reaches the Parquet scan as a pushed filter and a whole day's last second is kept.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str | _dt.date | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (naive UTC), e.g. ``ts('2024-01-01')``."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value if len(value) > 10 else value + " 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def month_start(year: int, month: int) -> _dt.date:
    return _dt.date(year, month, 1)


def next_month(day: _dt.date) -> _dt.date:
    return _dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)


def period(c: str | Column, start: str | _dt.date, end: str | _dt.date) -> Column:
    """``start <= c < end``; NULL dates are outside every period."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= ts(start)) & (c < ts(end))


def month_period(year: int, month: int) -> tuple[_dt.date, _dt.date]:
    start = month_start(year, month)
    return start, next_month(start)
