"""Removing lines that repeat, exactly or nearly, within and across documents.

Lines are compared in lower case, with white space as single blanks and none around them.  A line is signed by the ``GRAM``
characters from the beginning of each of its words on: their hashes fall into 16 ranges, and the
least of each range is a mark.  Near copies have most marks in common, whether whole words or
single letters differ.  Lines with two marks in common that are neighbours, or have one mark
between them, are candidates, and all candidates are verified by their edit similarity.  Links join lines into groups, and of each group
only the occurrence in the smallest document id, there the first, stays.  Lines of fewer than
``LEAST_WORDS`` words are left alone, since short lines repeat without being copies.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.groups import connected_groups, flagged, free_name
from tradeledger.session import checkpoint_dir, short_lived_shuffles

LEAST_WORDS = 5
ALIKE = 0.8
GRAM = 8
# A mark is a 32-bit hash, of which the upper 4 bits name the range.
RANGE_AT = 28


def plain_line(raw: Column) -> Column:
    """A line as it is compared: in lower case, each run of white space as one blank."""
    return F.trim(F.regexp_replace(F.lower(raw), r"[\s\x{A0}]+", " "))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, line_no, plain, line) of all lines with enough words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    enough = F.length(F.substring_index("plain", " ", LEAST_WORDS - 1)) < F.length("plain")
    return lines.select("doc_id", "line_no", plain_line(F.col("raw")).alias("plain")).where(enough).withColumn(
        "line", F.xxhash64("plain"))


def signed_lines(lines: DataFrame) -> DataFrame:
    """Adds ``marks``, the ascending marks of each line, and ``size``, its number of characters."""
    grams = F.regexp_extract_all("plain", F.lit(rf"(?s)(?:^| )(?=(.{{1,{GRAM}}}))"), F.lit(1))
    hashed = lines.withColumn("hashes", F.sort_array(F.transform(grams, lambda g: F.hash(g))))
    part = lambda h: F.shiftright(h, RANGE_AT)
    least = F.filter("hashes", lambda h, i: (i == 0) | (part(h) != part(F.get("hashes", i - 1))))
    return hashed.withColumn("marks", least).withColumn("size", F.length("plain")).drop("hashes")


def mark_keys(marks: Column) -> Column:
    """Keys for each mark with the next and with the one after it; the first follows the last."""
    pairs = lambda step: F.transform(marks, lambda m, i: F.shiftleft(m.cast("long"), 32).bitwiseOR(
        F.get(marks, (i + step) % F.size(marks)).cast("long").bitwiseAND(F.lit((1 << 32) - 1))))
    return F.array_union(pairs(1), pairs(2))


def _candidates(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) of different lines, from rows (line, size, other, other_size).

    Lines whose lengths differ by more than the edits allowed are no near copies.
    """
    most = F.floor(F.greatest("size", "other_size") * (1 - ALIKE) + 1e-9)
    return pairs.where((F.col("line") != F.col("other")) & (F.abs(F.col("size") - F.col("other_size")) <= most)).select(
        F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).distinct()


def _word_marks(plain: Column) -> Column:
    """A line with one character in place of each word, taken from its hash."""
    marks = F.transform(F.split(plain, " "), lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(1 << 15)) + (1 << 14)))
    return F.decode(F.unhex(F.array_join(marks, "")), "UTF-16BE")


def _passes(pairs: DataFrame, at_once: int) -> list[DataFrame]:
    """All ``pairs``, dealt into parts of about ``at_once``.

    A line can be in many pairs, and each takes a copy of it along.  One part after the other, the
    copies on disk are never many more than the lines.
    """
    n = max(1, ceil(pairs.count() / max(1, at_once)))
    return [pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(n)) == i) for i in range(n)]


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` with enough edit similarity.  Only documents that hold such a line are read.

    Words that differ cost no more edits than their letters and a blank.  Where that bound is
    within what is allowed, as for most near copies, the letters need not be compared.
    """
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    at = flagged(classes, "line", ids).join(ids, F.col("line") == F.col("id"), "left_semi").select(
        "line", "first.doc_id", "first.line_no").checkpoint()
    places = at.groupBy("doc_id").agg(F.collect_set("line_no").alias("places"))
    holding = flagged(docs, "doc_id", places.select(F.col("doc_id").alias("id"))).join(places, "doc_id")
    texts = (holding.select("places", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
             .where(F.array_contains("places", F.col("line_no")))
             .select(plain_line(F.col("raw")).alias("plain")).withColumn("line", F.xxhash64("plain"))
             .dropDuplicates(["line"])
             .select("line", "plain", _word_marks(F.col("plain")).alias("marks"),
                     F.array_max(F.transform(F.split("plain", " "), F.length)).alias("longest")).checkpoint())
    side = lambda key, name: texts.select(F.col("line").alias(key), F.struct("plain", "marks", "longest").alias(name))
    long = [F.length("x.plain"), F.length("y.plain")]
    most = F.floor(F.greatest(*long) * (1 - ALIKE) + 1e-9).cast("int")
    within = lambda of, edits: F.call_function("levenshtein", F.col(f"x.{of}"), F.col(f"y.{of}"), edits.cast("int")) >= 0
    few_words = within("marks", F.floor(most / (F.greatest("x.longest", "y.longest") + 1)))
    # The time grows with the edits allowed, and most near copies need few.
    alike = F.when(few_words, True).when(within("plain", most / 4), True).otherwise(within("plain", most))
    found = []
    for part in _passes(pairs, texts.count()):
        both = part.join(side("a", "x"), "a").join(side("b", "y"), "b")
        found.append(both.where(F.abs(long[0] - long[1]) <= most).where(alike).select("a", "b").checkpoint())
    return reduce(DataFrame.unionByName, found)


def lines_sharing_keys(classes: DataFrame) -> DataFrame:
    """Rows (line, size, key, lo, hi) of keys with several lines, of which lo is the least and hi the greatest.

    All keys are shuffled once; few of them have more than one line.
    """
    same = Window.partitionBy("key")
    return classes.select("line", "size", F.explode(mark_keys(F.col("marks"))).alias("key")).withColumns({
        "lo": F.min("line").over(same), "hi": F.max("line").over(same)}).where("lo < hi")


def near_lines(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join all lines which candidates with enough edit similarity connect.

    ``classes`` has line, marks, size and first, the struct of doc_id and line_no where the line
    stands.  Of the lines under one key each is first compared to the least and to the greatest,
    which joins a large group of near copies at once.  Then the rest outside the least one's group
    are compared to all that are in another group.
    """
    members = lines_sharing_keys(classes).checkpoint()
    other = [F.col("line").alias("other"), F.col("size").alias("other_size")]
    links = _verified(_candidates(members.select("key", "line", "size").join(
        members.where("line in (lo, hi)").select("key", *other), "key")), classes, docs)

    groups = connected_groups(links)
    placed = members.join(groups, F.col("line") == F.col("id"), "left").withColumn(
        "group", F.coalesce("group", "line")).drop("id")
    main = placed.where("line = lo").select("key", F.col("group").alias("main"))
    rest = placed.where("line not in (lo, hi)").select("key", "line", "size", "group")
    others = rest.join(main, "key").where("group <> main").select("key", *other, F.col("group").alias("other_group"))
    apart = rest.join(others, "key").where("group <> other_group")
    return links.unionByName(_verified(_candidates(apart), classes, docs))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, line_no) of the lines that go, numbered from 0.

    ``docs`` has doc_id and text.  NULL and empty texts have no lines to remove.  Rows with one
    doc_id are taken as one document: where they repeat a line at one place, it stays.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    found = numbered_lines(docs)
    with short_lived_shuffles(docs.sparkSession):
        classes = signed_lines(found).groupBy("line").agg(
            F.first("marks").alias("marks"), F.first("size").alias("size"), F.count(F.lit(1)).alias("n"),
            F.min(F.struct("doc_id", "line_no")).alias("first")).checkpoint()
        groups = connected_groups(near_lines(classes, docs))
    placed = classes.join(groups, F.col("line") == F.col("id"), "left").where("n > 1 or id is not null").select(
        "line", "first", F.coalesce("group", "line").alias("group"))
    kept = placed.groupBy("group").agg(F.min("first").alias("kept"))
    return (found.join(placed.join(kept, "group").select("line", "kept"), "line")
            .where((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("line_no") != F.col("kept.line_no")))
            .select("doc_id", "line_no"))


def repeats_report(docs: DataFrame) -> DataFrame:
    """One row per document: its lines, how many go, and their numbers."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    n_lines = F.when(F.length("text") > 0, F.size(F.split("text", "\n"))).otherwise(0)
    return docs.select("doc_id", n_lines.alias("n_lines")).join(gone, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines; those with nothing left go.

    A column n_chars, if there is one, follows the text.  Other columns stay as they are,
    and so do NULL and empty texts.
    """
    name = free_name(docs, "removed")
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias(name))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(name, i))
    new = docs.join(gone, "doc_id", "left").withColumn(
        "text", F.when(F.col(name).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return new.where(F.col(name).isNull() | (F.length(F.trim("text")) > 0)).select(docs.columns)
