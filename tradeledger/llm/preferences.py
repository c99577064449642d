"""Formatting pairs of conversations for preference training.

A chosen and a rejected conversation mostly begin alike.  Their longest common run of turns is
rendered once, as the prompt; what follows in each is its completion, with the parts that a
model should learn, the assistant's own words, given as a mask of character ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
LEARNED = "assistant"
MASK = "array<struct<start:int,end:int>>"


def head(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), turn["role"], F.lit("\n"))


def render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(head(t), t["text"], F.lit(END))), "")


def mask(turns: Column) -> Column:
    """Character ranges (end exclusive) of the assistant's words and their end marks."""
    def step(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.length(head(t))
        end = start + F.length(t["text"]) + len(END)
        own = F.when(t["role"] == LEARNED, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(
            F.array().cast(MASK))
        return F.struct(end.alias("at"), F.concat(acc["out"], own).alias("out"))
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(MASK).alias("out")), step,
                       lambda acc: acc["out"])


def _turns(side: DataFrame, name: str) -> DataFrame:
    """One conversation in a row, which is also the size of what is rendered from it."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return side.groupBy("pair_id").agg(F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair: common_turns, prompt, chosen, rejected, chosen_mask, rejected_mask.

    Both tables have pair_id, turn, role and text; other columns are ignored.  Turns stand in
    order of their number, NULL first, and those with one number in order of role and text.  A
    NULL role or text is empty.  A pair that only one table has, or a side that ends with the
    common turns, has an empty completion there.  Rows with a NULL pair_id are left out.
    """
    both = _turns(chosen.where("pair_id is not null"), "c").join(
        _turns(rejected.where("pair_id is not null"), "r"), "pair_id", "full")
    none = F.array().cast("array<struct<role:string,text:string>>")
    both = both.select("pair_id", F.coalesce("c", none).alias("c"), F.coalesce("r", none).alias("r"))
    # Beyond the shorter side zip_with pairs a turn with NULL, which ends the common run.
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False)
    both = both.withColumn("common", F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int"))
    rest = lambda side: F.slice(side, F.col("common") + 1, F.size(side))
    return both.select(
        "pair_id", F.col("common").alias("common_turns"), render(F.slice("c", F.lit(1), F.col("common"))).alias("prompt"),
        render(rest("c")).alias("chosen"), render(rest("r")).alias("rejected"),
        mask(rest("c")).alias("chosen_mask"), mask(rest("r")).alias("rejected_mask"))
