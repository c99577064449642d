"""Language identification by the pieces that a text's words can be made of.

Every language has a probability for each piece of a fixed public vocabulary.  A word's
probability is the sum over all its segmentations into pieces, which a forward pass gives
without listing them.  The text is in the language that makes its words likeliest.  The
probabilities come from labelled texts by expectation-maximisation over the same segmentations.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.words import LETTERS, mix, slices
from tradeledger.session import checkpoint_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAIN_DOCS = 1500  # of each language, about
STEPS = 2
SMOOTH = 1e-3
# A longer run of letters is scored in parts of so many bytes.
LONGEST = 40
IN_WORD = LETTERS.copy()
IN_WORD[48:58] = False
_MUL = np.uint64(0x9E3779B97F4A7C15)
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _MUL)
_TABLE = 20


class Pieces:
    """The pieces that can stand in a lower-case word with a blank before it."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            pieces = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
        fits = lambda p: p and len(p) <= LONGEST + 1 and all(IN_WORD[c] for c in p.removeprefix(b" "))
        self.pieces = [b""] + [p for p in pieces if fits(p)]
        self.longest = max(map(len, self.pieces))
        keys = np.zeros(len(self.pieces), np.uint64)
        for i, p in enumerate(self.pieces):
            for c in p:
                keys[i:i + 1] = keys[i:i + 1] * _MUL + _CODE[c]
        self.keys = keys
        # Pieces by hash prefix; those that share a prefix stand one after the other.
        order = np.argsort(keys[1:]) + 1
        prefix = keys[order] >> np.uint64(64 - _TABLE)
        self.order = np.append(order, 0)
        self.first = np.searchsorted(prefix, np.arange(1 << _TABLE, dtype=np.uint64)).astype(np.int32)
        self.chain = int(np.unique(prefix, return_counts=True)[1].max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, 0 if there is none."""
        at, out = self.first[hashes >> np.uint64(64 - _TABLE)], np.zeros(hashes.shape, np.int32)
        for j in range(self.chain):
            piece = self.order[np.minimum(at + j, len(self.order) - 1)]
            np.copyto(out, piece, where=self.keys[piece] == hashes, casting="unsafe")
        return out


def word_table(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of the words of some texts, long ones in parts."""
    inside = IN_WORD[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False]))[:len(raw)] & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    parts = (ends - starts + LONGEST - 1) // LONGEST
    if len(parts) and parts.max() > 1:
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.minimum(np.repeat(starts, parts) + (step + 1) * LONGEST, np.repeat(ends, parts))
        starts = np.repeat(starts, parts) + step * LONGEST
    return starts, ends - starts


def words_by_length(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """For each length: which words have it, the distinct ones as bytes, and each word's place."""
    order = np.argsort(lengths, kind="stable")
    cuts = np.searchsorted(lengths[order], np.arange(1, LONGEST + 2))
    for n in range(1, LONGEST + 1):
        which = order[cuts[n - 1]:cuts[n]]
        if len(which):
            spelled = raw[starts[which][:, None] + np.arange(n)]
            total = np.zeros(len(which), np.uint64)
            for j in range(n):
                total = total * _MUL + _CODE[spelled[:, j]]
            _, first, place = np.unique(total, return_index=True, return_inverse=True)
            spaced = np.full((len(first), n + 1), 32, np.uint8)
            spaced[:, 1:] = spelled[first]
            yield which, spaced, place


def forward(spaced: np.ndarray, pieces: Pieces, chance: np.ndarray):
    """Probability of each word by language up to each byte, and the pieces from each byte on."""
    m, n = spaced.shape
    codes, hashes, found = _CODE[spaced], np.zeros((m, n), np.uint64), []
    for size in range(1, min(n, pieces.longest) + 1):
        hashes = hashes[:, :n - size + 1] * _MUL + codes[:, size - 1:]
        found.append(pieces.find(hashes))
    reach = np.zeros((n + 1, m, chance.shape[1]))
    reach[0] = 1
    for end in range(1, n + 1):
        for size in range(1, min(end, len(found)) + 1):
            piece = found[size - 1][:, end - size]
            some = np.flatnonzero(piece)
            if len(some):
                reach[end][some] += reach[end - size][some] * chance[piece[some]]
    return reach, found


def expected_pieces(spaced: np.ndarray, times: np.ndarray, pieces: Pieces, chance: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``times`` in each language."""
    reach, found = forward(spaced, pieces, chance)
    n, out = spaced.shape[1], np.zeros_like(chance)
    rest = np.zeros_like(reach)
    rest[n] = times / np.maximum(reach[n], 1e-300)
    for start in range(n - 1, -1, -1):
        for size in range(1, min(n - start, len(found)) + 1):
            piece = found[size - 1][:, start]
            some = np.flatnonzero(piece)
            if len(some):
                share = chance[piece[some]] * rest[start + size][some]
                rest[start][some] += share
                np.add.at(out, piece[some], share * reach[start][some])
    return out


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose language is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, pieces, most: int = TRAIN_DOCS) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and the probability of every piece in each.

    About ``most`` documents of a language are used, picked by a hash of their id.  Tasks count
    the expected pieces; the driver gets one number for each piece and language.
    """
    checkpoint_dir(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((len(pieces.value.pieces), 0))
    share = F.element_at(F.create_map(*(F.lit(y) for x in languages for y in (x, most / sizes[x]))), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select(
        "lang", "text").checkpoint()
    chance = np.full((len(pieces.value.pieces), len(languages)), 1 / len(pieces.value.pieces))
    for _ in range(STEPS):
        def count(batches: Iterator[pa.RecordBatch], chance=chance) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(chance)
            for batch in batches:
                of = np.searchsorted(languages, np.array(batch.column(0).to_pylist(), object))
                for begin, end, raw, bounds in slices(pc.utf8_lower(batch.column(1))):
                    starts, lengths = word_table(raw, bounds)
                    lang = of[begin:end][np.searchsorted(bounds, starts, "right") - 1]
                    for which, spaced, place in words_by_length(raw, starts, lengths):
                        times = np.zeros((len(spaced), len(languages)))
                        np.add.at(times, (place, lang[which]), 1)
                        total += expected_pieces(spaced, times, pieces.value, chance)
            piece, language = np.nonzero(total)
            yield pa.record_batch([pa.array(piece), pa.array(language), pa.array(total[piece, language])],
                                  names=["piece", "language", "times"])
        times = np.full_like(chance, SMOOTH)
        for r in (sample.mapInArrow(count, "piece long, language long, times double")
                  .groupBy("piece", "language").agg(F.sum("times").alias("times")).collect()):
            times[r.piece, r.language] += r.times
        times[0] = 0
        chance = times / times.sum(0)
    return languages, chance


def likelihoods(texts: pa.Array, pieces: Pieces, chance: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text in each language."""
    out = np.zeros((len(texts), chance.shape[1]))
    for begin, end, raw, bounds in slices(pc.utf8_lower(texts), 1 << 23):
        starts, lengths = word_table(raw, bounds)
        text = np.searchsorted(bounds, starts, "right") - 1
        for which, spaced, place in words_by_length(raw, starts, lengths):
            for low in range(0, len(spaced), 1 << 14):
                reach, _ = forward(spaced[low:low + (1 << 14)], pieces, chance)
                logs = np.log(np.maximum(reach[-1], 1e-300))
                mine = (place >= low) & (place < low + (1 << 14))
                for j in range(chance.shape[1]):
                    out[begin:end, j] += np.bincount(text[which[mine]], logs[place[mine] - low, j], end - begin)
    return out


def language_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: its likeliest language and the probability of it.

    ``folder`` holds the vocabulary file and defaults to TOKENIZER_DIR.  A NULL text and one
    without a letter are ``und`` with score 0, and so is every text if no language is labelled.
    """
    sc = docs.sparkSession.sparkContext
    pieces = sc.broadcast(Pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)))
    languages, chance = train(docs, pieces)
    model = sc.broadcast(chance)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            if not languages:
                lettered = np.zeros(len(texts), bool)
            found, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            if lettered.any():
                logs = likelihoods(texts, pieces.value, model.value)
                best = logs.argmax(1)
                sure = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
                found[lettered] = np.array(languages, object)[best[lettered]]
                score[lettered] = sure[lettered]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string()), pa.array(score)],
                                  names=["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(name, "doc_id long, lang_pred string, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
