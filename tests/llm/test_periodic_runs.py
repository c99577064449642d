"""Runs of repeated words against a search of every start and period; all texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tradeledger.llm import periodic_runs as runs


def every_run(words):
    """All runs by trying each period and each stretch of agreeing words."""
    found, n = {}, len(words)
    for period in range(1, n // runs.TIMES + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(runs.LEAST, runs.TIMES * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def longest_lyndon(codes, i):
    best = 1
    for j in range(i + 2, len(codes) + 1):
        w = codes[i:j]
        if all(w < w[k:] for k in range(1, len(w))):
            best = j - i
    return best


def sequences():
    rng = random.Random(7)
    for _ in range(600):
        n, letters = rng.randint(0, 40), rng.randint(1, 4)
        yield [rng.randrange(letters) for _ in range(n)]
        block = [rng.randrange(letters) for _ in range(rng.randint(1, 7))]
        yield ([rng.randrange(letters) for _ in range(rng.randint(0, 9))] + block * rng.randint(2, 9)
               + block[:rng.randint(0, 6)] + [rng.randrange(letters) for _ in range(rng.randint(0, 9))])


def test_lyndon_words_are_the_longest():
    for codes in sequences():
        assert runs.lyndon_lengths(codes) == [longest_lyndon(codes, i) for i in range(len(codes))]


def test_runs_equal_a_full_search():
    for codes in sequences():
        words = [b"w%d" % c for c in codes]
        assert runs.runs_of(np.array(codes, dtype=np.int64)) == every_run(codes)
        assert runs.text_runs(words) == every_run(codes)


def test_long_loops_take_linear_time():
    assert runs.text_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    steps = [b"%d" % i for i in range(40_000)]
    assert runs.text_runs([b"x", *steps * 5]) == [(1, 200_000, 40_000)]


def test_report_covers_odd_texts(spark):
    loop = "so " + "on and " * 4 + "on end"
    rows = [(1, loop, "x"), (1, loop, "x"), (2, None, "x"), (3, "", None), (4, " \n\t ", "x"), (5, "a a a a a", "x"),
            (6, "a b " * 6, "x"), (7, "ha\tha\nha ha ha  ha", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, period string")
    got = {r.doc_id: r for r in runs.run_report(frame, with_text=True).collect()}
    assert runs.run_report(frame).count() == len(rows)
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (1, 1, 9, 2, 4500)
    assert got[1].collapsed == "so on and end"
    assert got[1].runs_sha256 == hashlib.sha256(b"1,9,2\n").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    for i in (2, 3, 4):
        assert (got[i].n_runs, got[i].start, got[i].runs_sha256, got[i].collapsed_sha256) == (0, None, empty, empty)
    assert (got[5].n_runs, got[5].collapsed) == (0, "a a a a a")
    assert (got[6].length, got[6].collapsed) == (6, "a b")
    assert (got[7].length, got[7].collapsed) == (6, "ha")
    assert runs.run_report(frame.limit(0)).count() == 0
