"""Document fingerprints that tell how near two texts are in edit distance (Order MinHash).

A text's sequences of ``K`` bytes are numbered by occurrence and hashed.  In each of ``SIZE``
ranges of hash values the ``PICK`` least are kept, put back into text order and hashed
together.  So a place of two fingerprints is equal if both texts have the same sequences there
in the same order, and the share of equal places falls as edits change or move text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.words import mix

K = 12
SIZE = 64
PICK = 2
_MUL = np.uint64(0x9E3779B97F4A7C15)
# Places in a text, which an Arrow string keeps under 2 GB, take the low bits of a number, and the
# hash the others.  The split is the same for every text, so equal sequences have equal hashes.
_PLACE = np.uint64((1 << 31) - 1)
_EDGES = np.arange(SIZE, dtype=np.uint64) << np.uint64(64 - SIZE.bit_length() + 1)

REPORT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def fingerprint(text: str) -> np.ndarray:
    """``SIZE`` numbers of 16 bits; 0 where a short text has no sequence in the range.

    A text shorter than ``K`` bytes is one sequence; an empty text has none.
    """
    raw = text.encode("utf-8", "replace")
    if not raw:
        return np.zeros(SIZE, np.uint16)
    raw = raw.ljust(K, b"\0")
    n = len(raw) - K + 1
    eight = lambda first: np.ndarray((n,), "<u8", raw, first, (1,))
    place = np.arange(n, dtype=np.uint64)
    # The place stands in the low bits, so that one sort orders equal sequences by place.
    found = np.sort((mix(eight(0) * _MUL + eight(K - 8)) & ~_PLACE) | place)
    again = np.flatnonzero((found[1:] ^ found[:-1]) <= _PLACE) + 1
    if len(again):
        run = np.ones(n, np.int64)
        run[again] = 0
        start = np.maximum.accumulate(np.where(run > 0, np.arange(n), 0))
        number = (again - start[again]).astype(np.uint64)
        at = found[again] & _PLACE
        found[again] = (mix((found[again] & ~_PLACE) + number * _MUL) & ~_PLACE) | at
        found.sort()
    first = np.searchsorted(found, _EDGES)
    end = np.append(first[1:], n)
    kept = np.minimum(first[:, None] + np.arange(PICK), n - 1)
    valid = first[:, None] + np.arange(PICK) < end[:, None]
    picked = np.where(valid, found[kept], 0)
    order = np.argsort(np.where(valid, picked & _PLACE, ~np.uint64(0)), axis=1, kind="stable")
    picked = np.take_along_axis(picked & ~_PLACE, order, axis=1)
    total = np.zeros(SIZE, np.uint64)
    for j in range(PICK):
        total = mix(total * _MUL + picked[:, j])
    return np.where(valid[:, 0], total % np.uint64(65535) + np.uint64(1), 0).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places among those that either text has; 1 for two empty texts."""
    used = (a > 0) | (b > 0)
    return float((a == b)[used].mean()) if used.any() else 1.0


def edited(text: str, other: str) -> str:
    """A text whose second half gives way to the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def _written(prints: np.ndarray) -> str:
    return prints.astype(">u2").tobytes().hex()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document with the next of its range; rows come in order."""
    part, last, out = None, None, []
    names = [x.split()[0] for x in REPORT.split(", ")]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
    for batch in batches:
        for key, turn, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            text = text or ""
            prints = fingerprint(text)
            if last and part == key:
                before, old, old_prints = last
                new = edited(old, text)
                new_prints = old_prints if new == old else fingerprint(new)
                out.append((before, len(old), hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(),
                            _written(old_prints), _written(new_prints),
                            likeness(old_prints, new_prints), likeness(old_prints, prints)))
            part, last = key, None if turn else (doc_id, text, prints)
        yield pa.record_batch([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds)], names=names)
        out = []


def _ranges(bounds: np.ndarray, firsts: np.ndarray | None):
    """Deals rows (doc_id, text) to ranges of ids; a range also gets the next one's first row."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            part = np.searchsorted(bounds, ids, "right")
            if firsts is None:
                found, at = np.unique(part, return_inverse=True)
                least = np.full(len(found), np.iinfo(np.int64).max)
                np.minimum.at(least, at, ids)
                yield pa.record_batch([pa.array(found, pa.int64()), pa.array(least)], names=["part", "first"])
                continue
            place = np.minimum(np.searchsorted(firsts, ids), len(firsts) - 1)
            copied = np.flatnonzero(firsts[place] == ids)
            rows = np.concatenate([np.arange(len(ids)), copied])
            part = np.concatenate([np.searchsorted(firsts, ids, "right") - 1,
                                   (place[copied] - 1) % len(firsts)])
            turn = np.repeat([0, 1], [len(ids), len(copied)])
            for low in range(0, len(rows), len(ids)):
                pick = slice(low, low + len(ids))
                taken = batch.take(pa.array(rows[pick])) if low else batch
                yield pa.record_batch([pa.array(part[pick], pa.int64()), pa.array(turn[pick], pa.int32()),
                                       taken.column(0), taken.column(1)],
                                      names=["part", "turn", "doc_id", "text"])
    return deal


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are.

    The next document by ascending doc_id gives the edit; the first follows the last.  A NULL
    text is empty, a NULL id comes first, and rows with one id are in order of their text.
    The texts are shuffled once, into ranges of ids; where a range ends, the first row of the
    next is sent along.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / (4 * parts) for i in range(1, 4 * parts)]
    bounds = docs.agg(F.percentile_approx("doc_id", cuts, 10000)).first()[0] or []
    bounds = np.unique(np.array(bounds, np.int64))
    firsts = np.array(sorted(r[0] for r in docs.select("doc_id").mapInArrow(
        _ranges(bounds, None), "part long, first long").groupBy("part").agg(F.min("first").alias("first"))
        .select("first").collect()), np.int64)
    return (docs.mapInArrow(_ranges(bounds, firsts), "part long, turn int, doc_id long, text string")
            .repartition(parts, "part").sortWithinPartitions("part", "turn", "doc_id", "text")
            .mapInArrow(_compare, REPORT))
