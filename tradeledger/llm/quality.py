"""A quality classifier: boosted trees over statistics of a document's text.

The statistics are counts and shares of characters, words and lines.  Their values fall into
histogram bins, on which gradient boosting grows small trees.  All trees of a model lie in flat
arrays of one shape, so a batch of documents walks every tree by array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.words import NOT_SPACE, slices, word_hashes

TRAIN_ROWS = 20_000
KEEP = 0.7

DEPTH, TREES, RATE, BINS = 4, 60, 0.15, 64
SMOOTH, LEAST = 1.0, 5.0

# Byte classes whose share of a text is a statistic.
CLASSES = [np.isin(np.arange(256), list(x)) for x in (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:",
    b"!?", b"#$%&*@^~", b"|<>{}[]\\/_=+", b"\"'()-", bytes(range(128, 256)))]
NOT_NEWLINE = np.arange(256) != 10
STATISTICS = len(CLASSES) + 9


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers for each text; zeros for an empty or NULL one."""
    out = np.zeros((len(texts), STATISTICS))
    for begin, end, raw, bounds in slices(texts):
        size = np.maximum(np.diff(bounds), 1)
        part = out[begin:end]
        for i, of in enumerate(CLASSES):
            part[:, i] = np.diff(np.concatenate(([0], np.cumsum(of[raw])))[bounds]) / size
        part[:, -9] = np.log1p(np.diff(bounds))
        words, first = word_hashes(raw, bounds, NOT_SPACE)
        lines, line = word_hashes(raw, bounds, NOT_NEWLINE)
        n = np.diff(first)
        part[:, -8] = np.log1p(n)
        part[:, -7] = size / np.maximum(n, 1)
        part[:, -6] = np.log1p(np.diff(line))
        for i in range(end - begin):
            if n[i]:
                times = _repeats(words[first[i]:first[i + 1]])
                part[i, -5:-3] = len(times) / n[i], times.max() / n[i]
                part[i, -3] = len(times) / np.sqrt(n[i])
                times = _repeats(lines[line[i]:line[i + 1]])
                part[i, -2:] = len(times) / times.sum(), times.max() / times.sum()
    return out


def _repeats(values: np.ndarray) -> np.ndarray:
    """How often each distinct value occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))
    return np.diff(first)


@dataclass
class Trees:
    """Complete trees of one depth: node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray  # (trees, inner nodes)
    above: np.ndarray    # the right child takes what is above
    value: np.ndarray    # (trees, leaves)
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, above, value in zip(self.feature, self.above, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > above[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosts trees for the logistic loss; without rows the score is 0.5 everywhere."""
    inner = 2 ** DEPTH - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                  np.zeros((TREES, inner + 1)), float(np.log(share / (1 - share))))
    if not len(rows):
        return model
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    bins = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T)])
    total = np.full(len(rows), model.base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for depth in range(DEPTH):
            low, width = 2 ** depth - 1, 2 ** depth
            best = np.full(width, 1e-9)
            split = np.full(width, BINS)
            for j, of in enumerate(bins):
                place = (node - low) * BINS + of
                g = np.bincount(place, slope, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(place, bend, width * BINS).reshape(width, BINS).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g ** 2 / (h + SMOOTH) + rest_g ** 2 / (rest_h + SMOOTH)
                        - g[:, -1:] ** 2 / (h[:, -1:] + SMOOTH))
                gain[(np.minimum(h, rest_h) < LEAST / 10)] = 0
                gain[:, len(cuts[j]):] = 0
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best[better], split[better] = gain[np.arange(width), at][better], at[better]
                model.feature[t, low:low + width][better] = j
                model.above[t, low:low + width][better] = cuts[j][at[better]]
            right = bins[model.feature[t, node], np.arange(len(rows))] > split[node - low]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        model.value[t] = RATE * g / (h + SMOOTH)
        total += model.value[t][leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """The fourth of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, most: int = TRAIN_ROWS) -> Trees:
    """Fits the classifier to ``labels`` (doc_id, quality) of documents that are not held out.

    ``most`` bounds the labelled rows, picked by a hash of their id; only those are sent to the
    tasks that read the texts, and only their statistics come back.
    """
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                           & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).dropDuplicates(["doc_id"]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(list(statistics(batch.column(1))),
                                                             pa.list_(pa.float64()))], names=["label", "row"])
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
            .mapInArrow(describe, "label double, row array<double>").collect())
    rows.sort()
    return fit(np.array([r.row for r in rows]).reshape(len(rows), STATISTICS), np.array([r.label for r in rows]))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether its label was held out, its score and the decision.

    Only the text is scored; NULL and empty texts get the score of a text without content.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.value.score(
                statistics(batch.column(1))))], names=["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.score(statistics(batch.column(at))) >= KEEP))
    return docs.mapInArrow(keep, docs.schema)
