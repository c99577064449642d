"""Mixing documents of several sources to target weights.

Each source gets a share of the words.  A document is then repeated so often that its source
meets its share: the whole copies first, and the fractions that remain by pivotal rounding.
That pairs two fractions and moves words from one to the other, at random but without changing
the expected copies of either, until one of them is a whole copy or none.  One fraction is left
of each small group; those residuals are rounded among themselves, group by group, up a tree.
So a source ends within half a document of its target, whatever the random draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.groups import free_name
from tradeledger.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
FAN_IN = 128
DIGITS = 1e-9


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Word targets per source, from rows of source and size.

    Sources in code-point order, NULL last, take the ``weights`` in turn.  No target passes
    ``MOST_COPIES`` times its source's size; what is above is shared by weight among the
    others.  The sources whose cap binds are those with the least cap per weight, so one
    ordered pass over the sources finds the level that the rest reach.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    share = total.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    share = share.withColumn("cap", F.col("source_size") * float(MOST_COPIES))
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # The level of all that are not capped, if every earlier source is.
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    share = share.withColumn("level", level).withColumn("place", F.row_number().over(order))
    reached = F.min(F.when(F.col("cap") >= F.col("weight") * F.col("level"),
                           F.struct("place", "level"))).over(everyone)["level"]
    return share.select("source", "source_size", F.least(
        "cap", F.col("weight") * F.coalesce(reached, F.lit(0.0))).alias("target"))


def _draw(seed: int, a: Column, b: Column) -> Column:
    """A number in [0, 1) that depends on the two documents alone, so reruns agree."""
    return F.pmod(F.xxhash64(F.lit(seed), a, b), F.lit(1 << 40)) / float(1 << 40)


def _round_group(items: Column, seed: int) -> Column:
    """Pivotal rounding along an array of (id, size, part): one part at most stays open.

    Returns (done, open): the ids that get one more copy, and the array of what is left.
    """
    def step(acc: Column, x: Column) -> Column:
        h = acc["held"]
        u, v = h["part"] * h["size"], x["part"] * x["size"]
        # One step up for the held document and down for the other, or the other way round.
        up = F.least(h["size"] - u, v)
        down = F.least(u, x["size"] - v)
        rises = _draw(seed, h["id"], x["id"]) * (up + down) < down
        held, other = (F.when(rises, u + up).otherwise(u - down) / h["size"],
                       F.when(rises, v - up).otherwise(v + down) / x["size"])
        held_open = (held > DIGITS) & (held < 1 - DIGITS)
        left = F.when(held_open, h.withField("part", held)).otherwise(x.withField("part", other))
        settled = F.when(held_open, F.when(other >= 1 - DIGITS, x["id"])).when(
            held >= 1 - DIGITS, h["id"])
        is_open = (h["part"] > DIGITS) & (h["part"] < 1 - DIGITS)
        late = F.when(~is_open & (h["part"] >= 1 - DIGITS), h["id"])
        gained = F.when(is_open, settled).otherwise(late)
        return F.struct(F.when(is_open, left).otherwise(x).alias("held"),
                        F.when(gained.isNull(), acc["done"]).otherwise(
                            F.concat(acc["done"], F.array(gained))).alias("done"))

    nobody = F.struct(F.lit(0).cast("long").alias("id"), F.lit(1.0).alias("size"),
                      F.lit(0.0).alias("part"))
    start = F.struct(nobody.alias("held"), F.array().cast("array<bigint>").alias("done"))
    return F.aggregate(items, start, step)


def extra_copies(parts: DataFrame, seed: int = 0) -> DataFrame:
    """Rounds fractions of copies: the ids (with source) that get one copy more.

    ``parts`` has id, source, size and part in [0, 1).  Every level of the tree groups about
    ``FAN_IN`` open fractions of a source and hands on one of each group, so no task sees a
    whole source.  The last open fraction of a source goes to its nearer side.
    """
    open_parts, done, level = parts, [], 0
    while True:
        counts = open_parts.groupBy(F.col("source").alias("of")).agg(F.count(F.lit(1)).alias("n"))
        groups = F.ceil(F.col("n") / FAN_IN)
        keyed = open_parts.join(counts, F.col("source").eqNullSafe(F.col("of"))).select(
            "source", "id", "size", "part",
            F.pmod(F.xxhash64(F.lit(seed + level), "id"), groups).alias("at"))
        rounded = (keyed.groupBy("source", "at")
                   .agg(F.array_sort(F.collect_list(F.struct("id", "size", "part"))).alias("items"))
                   .select("source", _round_group(F.col("items"), seed + level).alias("r"))
                   .checkpoint())
        done.append(rounded.select("source", F.explode("r.done").alias("id")))
        open_parts = rounded.select("source", "r.held.*")
        level += 1
        most = open_parts.groupBy("source").count().agg(F.max("count")).first()[0]
        if (most or 0) <= 1:
            break
    chosen = open_parts.where(F.col("part") >= 0.5)
    for part in done:
        chosen = chosen.select("source", "id").unionByName(part)
    return chosen.select("source", "id")


def mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: adds source_size, target and copies.

    ``sizes`` has doc_id, source and size (words).  Rows of size zero are taken zero times.
    A NULL source is a source of its own.  Repeated ids are rounded one by one and share
    what they gain.  An empty table gives an empty result.
    """
    checkpoint_dir(sizes.sparkSession)
    sizes = sizes.checkpoint()  # counted once, though read at every level
    targets = source_targets(sizes, weights).withColumnRenamed("source", "of")
    # One row for each source, joined by value; Spark broadcasts it only if it is small.
    rate = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        *sizes.columns, "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(
            F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES)))).otherwise(0.0).alias("rate"))
    part = F.col("rate") - F.floor("rate")
    extra = extra_copies(rate.where((F.col("size") > 0) & (part > DIGITS)).select(
        F.col("doc_id").alias("id"), "source", F.col("size").cast("double").alias("size"),
        part.alias("part")), seed).select(F.col("id").alias("doc_id")).distinct().withColumn("more", F.lit(1))
    return rate.join(extra, "doc_id", "left").select(
        *sizes.columns, "source_size", "target",
        F.when(F.col("size") > 0, F.floor("rate") + F.coalesce("more", F.lit(0)))
        .otherwise(0).cast("int").alias("copies"))


def mixture_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, its source's words and target, and the words taken."""
    sizes = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    return mix(sizes).select("doc_id", "size", "source_size", "target",
                             (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document once for every copy, numbered by ``copy``.

    A column of that name is replaced.  Rows that share doc_id and source are taken equally often,
    and rows without a doc_id count like all others, but get no extra copy by rounding.
    """
    sizes = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    of, by, times = (free_name(docs, n) for n in ("taken_id", "taken_source", "taken_times"))
    copies = mix(sizes).where(F.col("copies") > 0).groupBy(F.col("doc_id").alias(of), F.col("source").alias(by)).agg(
        F.max("copies").alias(times))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col(of)) & F.col("source").eqNullSafe(F.col(by)))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(times)))).drop(of, by, times))
