"""Bringing older extracts to the current schema.

Older sale extracts carry money as text and lack later columns.  Text money becomes
``decimal(18,2)`` (empty or unparsable text becomes NULL rather than failing the job),
missing columns are added as NULL, and the columns are put in declared order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.sources.tables import SCHEMAS


def upgrade(df: DataFrame, table: str) -> DataFrame:
    """Casts every present column to its declared type with ``try_cast`` semantics and
    adds missing ones as NULL; stored balances and other retired columns are dropped."""
    cols = []
    present = set(df.columns)
    for f in SCHEMAS[table].fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(df.schema[f.name].dataType, T.StringType) and not isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)
