"""Quality rules: plain counts with fixed limits, then a classifier of words and letters.

Texts that are too short or mostly repeat themselves fail by count alone.  For the others, a
logistic regression over hashed words, pairs of words and character sequences gives the
probability of good text.  It is trained on labelled documents, and its scores are calibrated on
labelled documents that it was not fitted to, so that ``KEEP`` means the same share of good texts
whatever the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.words import NOT_SPACE, mix, slices, word_hashes

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
KEEP = 0.5

TRAIN_ROWS = 3_000
CALIBRATE = 5       # one labelled row of so many is kept for calibration
TABLE = 1 << 13     # weights for each kind of feature
STEPS, RATE, SHRINK = 100, 1.0, 1e-6
LETTERS = 4

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
_ODD = np.uint64(0x9E3779B97F4A7C15)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of three that the text holds twice or more."""
    n = len(words) - 2
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (h[:-2] * _ODD + h[1:-1]) * _ODD + h[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    inside = np.zeros(len(words), dtype=bool)
    for first in (order[1:][same], order[:-1][same]):
        for j in range(3):
            inside[first + j] = True
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; zeros if it is NULL."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def features(raw: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature: hashed indices, and where those of each text begin."""
    words, first = word_hashes(raw, bounds, NOT_SPACE)
    yield (words % np.uint64(TABLE)).astype(np.int64), first
    # A pair belongs to the text of its first word; the last word of a text pairs with nothing.
    paired = np.ones(len(words), dtype=bool)
    paired[first[1:][np.diff(first) > 0] - 1] = False
    follower = np.concatenate((words[1:], words[:1]))
    pairs = mix(words * _ODD + follower)[paired]
    yield (pairs % np.uint64(TABLE)).astype(np.int64), np.concatenate(([0], np.cumsum(paired)))[first]
    codes = raw.astype(np.uint64)
    n = max(len(codes) - LETTERS + 1, 0)
    grams = np.zeros(n, np.uint64)
    for j in range(LETTERS):
        grams = (grams << np.uint64(8)) | codes[j:j + n]
    whole = np.zeros(len(codes) + 1, np.int64)
    whole[bounds[1:]] = 1
    crossing = np.cumsum(whole)  # texts that ended up to here
    inside = crossing[:n] == crossing[LETTERS - 1:LETTERS - 1 + n]
    index = ((grams * _ODD) >> np.uint64(40))[inside] % np.uint64(TABLE)
    yield index.astype(np.int64), np.concatenate(([0], np.cumsum(inside)))[np.minimum(bounds, n)]


@dataclass
class Model:
    weights: np.ndarray  # one row of TABLE for each kind of feature
    base: float
    scale: float = 1.0
    shift: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of good text; a text counts by the mean weight of its features."""
        total = np.full(len(texts), self.base)
        for begin, end, raw, bounds in slices(texts):
            for weights, (index, first) in zip(self.weights, features(raw, bounds)):
                sums = np.concatenate(([0.0], np.cumsum(weights[index])))[first]
                total[begin:end] += np.diff(sums) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(self.scale * total + self.shift, -30, 30)))


def _rows(texts: pa.Array) -> Iterator[tuple[bytes, bytes]]:
    """Each text's features as sparse rows: indices over all kinds, and shares within each kind."""
    for begin, end, raw, bounds in slices(texts):
        kinds = list(features(raw, bounds))
        for i in range(end - begin):
            counts = np.concatenate([np.bincount(index[first[i]:first[i + 1]], minlength=TABLE)
                                     / max(first[i + 1] - first[i], 1) for index, first in kinds])
            at = np.flatnonzero(counts)
            yield at.astype(np.int32).tobytes(), counts[at].astype(np.float32).tobytes()


def fit(rows: list[tuple[bytes, bytes]], labels: np.ndarray) -> Model:
    """Logistic regression by steps that shrink for often used weights, then calibration."""
    kinds = 3
    held = np.arange(len(labels)) % CALIBRATE == 0
    good = labels[~held].sum()
    base = float(np.log((good + 1) / ((~held).sum() - good + 1)))
    index = [np.frombuffer(r[0], np.int32) for r in rows]
    share = [np.frombuffer(r[1], np.float32) for r in rows]
    weights = np.zeros(kinds * TABLE)
    if 0 < good < (~held).sum():
        mine = np.flatnonzero(~held)
        at, x = np.concatenate([index[i] for i in mine]), np.concatenate([share[i] for i in mine])
        of = np.repeat(np.arange(len(mine)), [len(index[i]) for i in mine])
        past = np.full(len(weights), 1e-12)
        for _ in range(STEPS):
            z = base + np.bincount(of, x * weights[at], len(mine))
            miss = 1 / (1 + np.exp(-z)) - labels[mine]
            slope = np.bincount(at, x * miss[of], len(weights)) / len(mine) + SHRINK * weights
            past += slope ** 2
            weights -= RATE * slope / np.sqrt(past)
    model = Model(weights.reshape(kinds, TABLE), base)
    _calibrate(model, np.array([base + weights[index[i]] @ share[i] for i in np.flatnonzero(held)]), labels[held])
    return model


def _calibrate(model: Model, scores: np.ndarray, labels: np.ndarray) -> None:
    """Fits scale and shift of the scores to labels, with targets just short of 0 and 1."""
    good = labels.sum()
    if not 0 < good < len(labels):
        return
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.stack([scores, np.ones(len(scores))], 1)
    spread = max(float(scores.std()), 1e-6)
    theta = np.array([1 / spread, -float(scores.mean()) / spread])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (p - target))
        theta -= step * min(1, 5 / max(float(np.abs(step).max()), 1e-9))
    if theta[0] > 0:
        model.scale, model.shift = float(theta[0]), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, most: int = TRAIN_ROWS) -> Model:
    """Fits the classifier to ``labels`` (doc_id, quality 0 or 1).

    ``most`` bounds the labelled rows, picked by a hash of their id.  Without labels of both
    kinds, every text gets the share of good labels, or 0.5 if there are none.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).dropDuplicates(["doc_id"]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, share = zip(*_rows(batch.column(2))) if batch.num_rows else ((), ())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(index, pa.binary()),
                                   pa.array(share, pa.binary())], names=["place", "label", "at", "share"])
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select(F.xxhash64("doc_id", "text").alias("place"), "label", "text")
            .mapInArrow(describe, "place long, label double, at binary, share binary").collect())
    rows.sort(key=lambda r: (r.place, r.label))
    return fit([(bytes(r.at), bytes(r.share)) for r in rows], np.array([r.label for r in rows]))


def rules_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, whether they fail it, its score and whether it is kept.

    Only the text is judged.  NULL and empty texts have no words and fail.  Repeated rows of
    ``docs`` give repeated rows, and its other columns are not used.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.record_batch([batch.column(0), *map(pa.array, counts.T),
                                   pa.array(model.value.score(batch.column(1)))], names=["doc_id", *COUNTS, "score"])
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "score double"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return docs.select("doc_id", "text").mapInArrow(judge, schema).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= KEEP)).select(
        "doc_id", *COUNTS, "base_failed", "kept", "score")
