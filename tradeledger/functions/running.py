"""Running sums and maxima that a large group doesn't force into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Numbers of one block.  Since no number repeats within a group, a block has no more rows.
BLOCK = 1 << 16


def sums_before(df: DataFrame, group_by: Sequence[str], number: str, sums: Mapping[str, Column],
                maxima: Mapping[str, Column] | None = None) -> DataFrame:
    """Adds, over the rows of the group with a smaller ``number``, the sum of each of ``sums`` and
    the greatest of each of ``maxima`` (NULL if there is none).

    ``number`` is an integer that no two rows of a group share.  Each block of numbers is summed
    by itself, then joined with what the blocks before it come to.  ``df`` is read twice, so it
    should be a table or a checkpoint.  NULL keys are one group.
    """
    values = {**sums, **(maxima or {})}
    over = {name: F.sum if name in sums else F.max for name in values}
    blocked = df.withColumns({"_block": F.floor(F.col(number) / BLOCK), **{f"_{n}": c for n, c in values.items()}})
    earlier = Window.partitionBy(*group_by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocked.groupBy(*group_by, "_block").agg(*(over[n](f"_{n}").alias(f"_{n}") for n in values))
    offsets = totals.select(F.col("_block").alias("_at"), *(F.col(c).alias(f"_key_{i}") for i, c in enumerate(group_by)),
                            *(over[n](f"_{n}").over(earlier).alias(f"_before_{n}") for n in values))
    # Most groups lie within one block and need nothing from before.
    offsets = offsets.where(F.coalesce(*(F.col(f"_before_{n}").cast("string") for n in values)).isNotNull())
    same = F.col("_block") == F.col("_at")
    for i, c in enumerate(group_by):
        same &= F.col(c).eqNullSafe(F.col(f"_key_{i}"))
    inside = Window.partitionBy(*group_by, "_block").orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    joined = blocked.withColumns({f"_inside_{n}": over[n](f"_{n}").over(inside) for n in values}).join(
        offsets, same, "left")
    return joined.select(*df.columns, *(
        (F.coalesce(f"_inside_{n}", zero) + F.coalesce(f"_before_{n}", zero) if n in sums
         else F.greatest(f"_inside_{n}", f"_before_{n}")).alias(n) for n in values))
