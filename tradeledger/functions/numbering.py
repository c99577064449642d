"""Gap-free consecutive numbering without funnelling the input through one partition.

``row_number()`` over a window without ``partitionBy`` moves every row to a single task.  Here
the rows are dealt into ranges of their whole order key instead, each range is numbered by
itself, and its numbers are shifted by the rows in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.session import cut_lineage


def consecutive_numbers(df: DataFrame, order_by: Sequence[str], out: str = "number", *,
                        start: int | str | Column = 1, group_by: Sequence[str] = ()) -> DataFrame:
    """Adds ``out`` numbering rows ``start, start+1, ...`` in ``order_by`` order.

    With ``group_by`` each group has its own series.  ``start`` may be a constant or a
    column holding each group's first number.  ``order_by`` must be a total order within
    a group (include a unique column) for the numbering to be deterministic; NULL order
    keys sort first.
    """
    group_by = list(group_by)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    first = start if isinstance(start, Column) else (F.col(start) if isinstance(start, str)
                                                       else F.lit(start))
    # The checkpoint fixes the range of each row, which sampling could choose anew.
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.col(c).alias(f"_key_{i}") for i, c in enumerate(group_by)]
    offsets = (ranged.groupBy(*group_by, "_range").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(*keys, F.col("_range").alias("_of"), "_offset"))
    same = F.col("_range") == F.col("_of")
    for i, c in enumerate(group_by):
        same &= F.col(c).eqNullSafe(F.col(f"_key_{i}"))
    within = Window.partitionBy(*group_by, "_range").orderBy(*order)
    number = (first + F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    return ranged.join(offsets, same).withColumn(out, number).select(*dict.fromkeys([*df.columns, out]))
