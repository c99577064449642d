"""Quality counts against a plain count, and the classifier on labels it has not seen; all texts are made up."""

from __future__ import annotations

import random
import re

from tradeledger.llm import quality_rules as rules


def plain_counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


def test_counts_equal_a_plain_count():
    rng = random.Random(3)
    pieces = ["a", "b", "é", "A", "#", "\U0001f600", " ", " ", "\n", "\t", "\xa0", "\x1f", "\r\n", "%b"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(800)]
    for text in [None, "", " \n ", "a b c", "a a a a", *texts]:
        assert rules.text_counts(text) == plain_counts(text)


def made_up(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
    return " ".join(words if good else [w.upper() + rng.choice(["!!", "$$$", "***"]) for w in words])


def test_classifier_tells_unseen_texts_apart(spark):
    rng = random.Random(5)
    truth = {i: int(rng.random() < 0.7) for i in range(400)}
    rows = [(i, made_up(rng, q), 0.5, i) for i, q in truth.items()]
    odd = [(1000, None, 0.1, 1), (1001, "", None, 1), (1002, "few words", 0.1, 1), (1003, "one two three " * 40, 1.0, 1),
           (1, rows[1][1], 0.5, 1), (None, rows[2][1], 0.5, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score double, n_words long")
    known = [(i, q, 0) for i, q in truth.items() if i % 2] + [(1001, None, 0), (None, 1, 0), (7777, 1, 1)]
    labels = spark.createDataFrame(known, "doc_id long, quality long, toxic long")
    got = [r for r in rules.rules_report(docs, labels).collect()]
    assert len(got) == len(rows) + len(odd)
    unseen = [r for r in got if r.doc_id in truth and r.doc_id % 2 == 0]
    assert sum(r.kept == bool(truth[r.doc_id]) for r in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got)
    by = {r.doc_id: r for r in got}
    assert all(by[i].base_failed and not by[i].kept for i in (1000, 1001, 1002, 1003))
    assert rules.rules_report(docs.limit(0), labels.limit(0)).count() == 0
    assert {r.score for r in rules.rules_report(docs, labels.limit(0)).collect()} == {0.5}
