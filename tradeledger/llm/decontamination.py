"""Finding passages of a benchmark in training documents.

Both sides are winnowed: of every ``WINDOW`` consecutive words the ``GRAM``-word sequence with
the least hash is a fingerprint.  Equal windows choose the same sequence, so two texts that
share ``WINDOW`` words share a fingerprint.  Fingerprints that meet in the join are extended
word by word in both directions, and count if the common passage is long enough.  A benchmark
item shorter than a window is looked for as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.llm.words import LETTERS, mix, run_hashes, slices, word_hashes
from tradeledger.session import checkpoint_dir

WINDOW = 10
GRAM = 5
REACH = WINDOW - GRAM
# Hash prefixes of the benchmark's fingerprints, as one flag each: 4 MB whatever its size.
FILTER_BITS = 22

FOUND = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("print", pa.int64()),
                   ("at", pa.int32()), ("size", pa.int32()), ("around", pa.list_(pa.int64()))])
FOUND_SQL = "n_words long, print long, at int, size int, around array<long>"


def winnow(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``GRAM`` words, and which are fingerprints of their text.

    ``first`` has the place of each text's first word, and the number of words at its end.
    """
    grams, n = run_hashes(words, GRAM), len(words) - WINDOW + 1
    chosen = np.zeros(len(grams), dtype=bool)
    if n > 0:
        least, place = grams[:n].copy(), np.arange(n)
        for j in range(1, REACH + 1):
            less = grams[j:j + n] < least
            np.copyto(least, grams[j:j + n], where=less)
            np.copyto(place, np.arange(j, j + n), where=less)
        ends = np.repeat(first[1:], np.diff(first))[:n]
        chosen[place[np.arange(n) + WINDOW <= ends]] = True
    return grams, chosen


def _surroundings(words: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray,
                  outside: int) -> np.ndarray:
    """The words around each fingerprint, ``outside`` standing for places beyond its text."""
    places = at[:, None] + np.arange(-REACH, GRAM + REACH)
    within = (places >= low[:, None]) & (places < high[:, None])
    found = words[np.clip(places, 0, len(words) - 1)].view(np.int64)
    return np.where(within, found, outside)


def fingerprint_batches(batches: Iterator[pa.RecordBatch], lengths: list[int] | None,
                        known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One row for each text with its word count, and one for each fingerprint.

    For documents, ``known`` flags the benchmark's fingerprints, others are left out, and all
    sequences of each of the short ``lengths`` are looked up too.  For the benchmark both are
    None, and an item shorter than a window is a fingerprint by itself.
    """
    shift = np.uint64(64 - FILTER_BITS)
    for batch in batches:
        for begin, end, raw, bounds in slices(batch.column(1)):
            words, first = word_hashes(raw, bounds, LETTERS)
            counts = np.diff(first)
            keys = batch.column(0).slice(begin, end - begin)
            grams, chosen = winnow(words, first)
            if known is not None:
                chosen &= known[grams >> shift]
            found = [(np.flatnonzero(chosen), grams, 0)]
            if known is None:
                for n in np.unique(counts[(counts > 0) & (counts < WINDOW)]):
                    found.append((first[:-1][counts == n], _short(words, n), n))
            for n in lengths or ():
                short = _short(words, n)
                ends = np.repeat(first[1:], counts)[:len(short)]
                found.append((np.flatnonzero(known[short >> shift]
                                             & (np.arange(len(short)) + n <= ends)), short, n))
            empty = pa.nulls(end - begin)
            yield pa.record_batch([keys, pa.array(counts), empty.cast(pa.int64()), empty.cast(pa.int32()),
                                   empty.cast(pa.int32()), empty.cast(pa.list_(pa.int64()))], schema=FOUND)
            for at, hashes, n in found:
                if not len(at):
                    continue
                text = np.searchsorted(first, at, "right") - 1
                near = _surroundings(words, at, first[text], first[text + 1], -1 if known is None else -2)
                offsets = np.arange(0, near.size + 1, near.shape[1], dtype=np.int32)
                yield pa.record_batch([
                    keys.take(pa.array(text)), pa.nulls(len(at), pa.int64()),
                    pa.array(hashes[at].view(np.int64)), pa.array((at - first[text]).astype(np.int32)),
                    pa.array(np.full(len(at), n, np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(near.ravel()))], schema=FOUND)


def _short(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of sequences of ``n`` words, apart from those of other lengths."""
    return mix(run_hashes(words, int(n)) + np.uint64(n))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word counts of the documents, and the passages they share with benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns (doc_id, n_words)
    with a row for each document, and (doc_id, item_id, first, end) in words, end exclusive.
    NULL and empty texts have no words and share nothing.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    numbered = benchmark.select("item_id", "text").withColumn("key", F.xxhash64("item_id", "text"))
    prints = numbered.select("key", "text").mapInArrow(
        lambda b: fingerprint_batches(b, None, None), "key long, " + FOUND_SQL).where(
        "print is not null").distinct().checkpoint()
    lengths = [r[0] for r in prints.where("size > 0").select("size").distinct().collect()]
    flags = prints.select(F.shiftrightunsigned("print", 64 - FILTER_BITS).alias("p")).distinct()
    known = np.zeros(1 << FILTER_BITS, dtype=bool)
    known[[r.p for r in flags.toLocalIterator()]] = True
    shared = spark.sparkContext.broadcast(known)
    found = docs.select("doc_id", "text").mapInArrow(
        lambda b: fingerprint_batches(b, lengths, shared.value), "doc_id long, " + FOUND_SQL).checkpoint()

    items = prints.join(numbered.select("key", "item_id").distinct(), "key").select(
        "item_id", "print", "size", F.col("around").alias("item_around"))
    same = F.zip_with("around", "item_around", lambda a, b: a == b)
    run = lambda flags: F.coalesce(F.nullif(F.array_position(flags, False), F.lit(0)),
                                   F.lit(REACH + 1)).cast("int") - 1
    met = (found.where("print is not null").join(items, ["print", "size"])
           .withColumn("same", same)
           .withColumn("left", run(F.reverse(F.slice("same", 1, REACH))))
           .withColumn("right", run(F.slice("same", REACH + GRAM + 1, REACH))))
    whole = F.col("size") > 0
    passages = met.where(whole | (F.col("left") + F.col("right") + GRAM >= WINDOW)).select(
        "doc_id", "item_id",
        F.when(whole, F.col("at")).otherwise(F.col("at") - F.col("left")).alias("first"),
        F.when(whole, F.col("at") + F.col("size")).otherwise(
            F.col("at") + GRAM + F.col("right")).alias("end")).distinct()
    return found.where("print is null").select("doc_id", "n_words"), passages


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those inside benchmark passages, and the items met.

    Documents that share an id are taken as one when passages are counted.
    """
    counts, passages = contaminated_passages(docs, benchmark)
    earlier = Window.partitionBy("doc_id").orderBy("first", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    hits = (passages.select("doc_id", "first", "end").distinct()
            .withColumn("seen", F.coalesce(F.max("end").over(earlier), F.lit(0)))
            .groupBy("doc_id").agg(F.sum(F.greatest(
                F.lit(0), F.col("end") - F.greatest("first", "seen"))).alias("n_hit")))
    items = passages.groupBy("doc_id").agg(F.array_sort(F.collect_set(
        F.col("item_id").cast("string"))).alias("items"))
    none = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counts.join(hits.join(items, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(none).cast("long").alias("n_items"),
        F.sha2(F.array_join(none, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns.

    NULL and empty texts share none and stay.
    """
    _, passages = contaminated_passages(docs, benchmark)
    return docs.join(passages.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
