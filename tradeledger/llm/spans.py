"""Finding pattern matches in texts with their positions, as column expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``rank`` (the
order of its kind among spans with one start), ``kind``, ``value`` (the matched text) and
``score``.  Everything here stays inside Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches whose spans are gathered at a time.
BLOCK = 256
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,score:double>"


def spans_of(text: Column, pattern: str, kind: str, rank: int, score: float = 1.0,
             possible: Column | None = None) -> Column:
    """All matches of ``pattern`` in ``text``, left to right without overlap.

    The pieces between the matches give the positions.  ``possible`` is a cheap test that
    spares the pattern search on texts that cannot match.  NULL text gives no span.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def placed(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        pairs = F.zip_with(gaps, hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
        return _bound(pairs, lambda p: _positions(p, kind, rank, score))

    found = _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(possible if possible is not None else text.isNotNull(), found).otherwise(none)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _positions(pairs: Column, kind: str, rank: int, score: float) -> Column:
    """Spans from pairs of a match and the text before it.

    Adding to an array copies it, so spans are gathered in blocks, and a text with very many
    matches copies only short arrays.
    """
    spans = f"array<{SPAN}>"

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["hit"].alias("value"),
                        F.lit(score).alias("score"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).cast(spans).alias("out"))

    def block(acc: Column, number: Column) -> Column:
        start = F.struct(acc["at"].alias("at"), F.array().cast(spans).alias("out"))
        part = F.aggregate(F.slice(pairs, number * BLOCK + 1, F.lit(BLOCK)), start, step)
        return _bound(part, lambda p: F.struct(
            p["at"].alias("at"), F.concat(acc["out"], F.array(p["out"])).cast(f"array<{spans}>").alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("out"))
    numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / BLOCK).cast("int"))
    return F.aggregate(numbers, start, block, lambda acc: F.flatten(acc["out"]))


def ordered(*groups: Column) -> Column:
    """Joins span arrays into one, by start and then by rank of the kind."""
    return F.array_sort(F.concat(*groups))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def before(text: Column, span: Column, width: int) -> Column:
    """The lower-cased text up to ``width`` characters before a span."""
    first = F.greatest(span["start"] - width, F.lit(0))
    return F.lower(F.substring(text, first + 1, span["start"] - first))
