"""Finding stretches of a text that repeat a short sequence of words over and over.

A run is a stretch of words with smallest period ``q`` that is at least ``TIMES`` periods and
``LEAST`` words long and cannot be made longer on either side.  Such loops come from broken page
templates and from language models that got stuck.

The first phase of Baier's suffix sorter gathers suffixes into groups by the Lyndon word that each
begins with.  It is run for both orders of the words: under one of them, the repeated sequence of
any run begins with such a Lyndon word at each period.  Those are extended to both sides as far as
words one period apart agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LEAST = 6
TIMES = 4
# In a run, any five words in a row stand at least twice: there are at least 2 * period places
# for them, given LEAST and TIMES.  Texts are searched only where that holds.
GRAM = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)

COLUMNS = ("n_runs long, start long, length long, period long, exponent_milli long, "
           "runs_sha256 string, collapsed_sha256 string, collapsed string")


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place, in linear time.

    Suffixes with one known beginning form a group, and groups lie in ascending order in
    ``slots``.  From the greatest group down, each member is appended to the nearest suffix
    before it from a lower group, whose beginning thereby grows; it moves to a group of its own
    right above its old one.
    """
    n = len(codes)
    slots = sorted(range(n), key=codes.__getitem__)
    slot, group, end = [0] * n, [0] * n, [0] * (n + 1)
    first = 0
    for k, i in enumerate(slots):
        if codes[i] != codes[slots[first]]:
            first = k
        slot[i], group[i], end[first] = k, first, k + 1
    length, before = [1] * n, [-1] * n
    stop = n
    while stop:
        start = group[slots[stop - 1]]
        grown: dict[int, int] = {}
        for i in sorted(slots[start:stop]):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = before[p]
            before[i] = p
            if p >= 0:
                grown[p] = grown.get(p, 0) + 1
                length[p] = i + length[i] - p
        # Those that grew by more copies of the member are greater.
        parts: dict[tuple[int, int], list[int]] = {}
        for p, times in grown.items():
            parts.setdefault((-times, group[p]), []).append(p)
        for (_, old), members in sorted(parts.items()) if len(parts) > 1 else parts.items():
            top = free = end[old]
            for p in members:
                free -= 1
                other, hole = slots[free], slot[p]
                slots[hole], slot[other] = other, hole
                slots[free], slot[p] = p, free
            for p in members:
                group[p] = free
            end[old], end[free] = free, top
        stop = start
    return length


def _agreeing(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on equal the word one period earlier; ``step`` -1 goes left."""
    found, size = 0, 16
    while True:
        place = at + step * found
        size = min(size, len(codes) - place if step > 0 else place - period + 1)
        if size <= 0:
            return found
        low = place if step > 0 else place - size + 1
        differs = codes[low:low + size] != codes[low - period:low - period + size]
        if differs.any():
            return found + int((differs if step > 0 else differs[::-1]).argmax())
        found, size = found + size, size * 2


def runs_of(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of numbers, in ascending order."""
    found = set()
    for ordered in (codes, codes.max(initial=0) - codes):
        root = np.array(lyndon_lengths(ordered.tolist()), dtype=np.int64)
        # At least three whole periods follow each other from the first Lyndon word of a run.
        at = np.flatnonzero(np.arange(len(root)) + 3 * root <= len(root))
        at = at[(root[at] == root[at + root[at]]) & (root[at] == root[at + 2 * root[at]])]
        reached: dict[int, int] = {}
        for i, period in zip(at.tolist(), root[at].tolist()):
            if i + period <= reached.get(period, 0):
                continue
            stop = i + period + _agreeing(codes, i + period, period, 1)
            begin = i - _agreeing(codes, i + period - 1, period, -1) if i else 0
            if stop - begin >= max(LEAST, TIMES * period):
                reached[period] = stop
                found.add((begin, stop - begin, period))
    return sorted(found)


def _repeating(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) that may hold runs: their words stand in repeated sequences."""
    n = len(words) - GRAM + 1
    if n < 2:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(n, np.uint64)
    for j in range(GRAM):
        grams = grams * _ODD + hashes[j:j + n]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(n + 2, dtype=bool)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = True
    edges = np.flatnonzero(again[1:] != again[:-1]).reshape(-1, 2)
    for start, end in edges.tolist():
        if end + GRAM - 1 - start >= LEAST:
            yield start, end + GRAM - 1


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, by start and then period."""
    found = []
    for start, end in _repeating(words):
        part = words[start:end]
        number = {w: i for i, w in enumerate(dict.fromkeys(part))}
        codes = np.fromiter(map(number.__getitem__, part), np.int64, len(part))
        found += [(start + s, length, period) for s, length, period in runs_of(codes)]
    return sorted(set(found), key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat the first period of a run."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, parted by ASCII white space; none if it is NULL."""
    return [] if text is None else text.encode().split()


def _described(text: str | None) -> tuple:
    words = words_of(text)
    runs = text_runs(words)
    best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    short = b" ".join(collapsed(words, runs))
    listed = "".join(f"{s},{length},{period}\n" for s, length, period in runs)
    return (len(runs), *best, best[1] and 1000 * best[1] // best[2],
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(short).hexdigest(), short.decode())


def run_report(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per document: its runs, the longest one, and digests of all and of what is left.

    ``docs`` has doc_id and text; other columns are not used, and repeated rows give repeated
    rows.  NULL, empty and very short texts have no runs: ``n_runs`` is 0 and the longest run is
    NULL.  Of runs of one length the first counts as the longest, then that of the smaller period.
    With ``with_text`` the column ``collapsed`` holds the text without the repeated periods, its
    words joined by one blank.  Every text is read whole, by one task.
    """
    names = [c.split(" ")[0] for c in COLUMNS.split(", ")][:None if with_text else -1]
    schema = ", ".join(["doc_id long", *COLUMNS.split(", ")[:len(names)]])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_described(t.as_py())[:len(names)] for t in batch.column(1)]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.record_batch([batch.column(0), *(
                pa.array(c, pa.string() if n.endswith("sha256") or n == "collapsed" else pa.int64())
                for n, c in zip(names, columns))], names=["doc_id", *names])
    return docs.select("doc_id", "text").mapInArrow(describe, schema)
