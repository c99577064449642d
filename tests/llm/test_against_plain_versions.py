"""Corpus jobs over a folder of odd documents against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tests.conftest import sf_dir
from tradeledger.llm import (decontamination, language, line_dedup, mixing, personal_data, secret_scan,
                             shingle_join)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(sf_dir("odd") + "/documents.parquet")


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m.group())


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
SECRET = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     lambda m: len(m.group(1)) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m.group()) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m.group()) >= 24)]


@pytest.mark.parametrize("report, kinds", [(personal_data.personal_data_report, PERSONAL), (secret_scan.secrets_report, SECRET)])
def test_known_forms_are_all_found(docs, texts, report, kinds):
    want = {}
    for i, text in texts:
        found = sorted((m.start(), k, kind, m.end()) for k, (kind, pattern, valid) in enumerate(kinds)
                       for m in re.finditer(pattern, text) if valid(m))
        want[i] = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found).encode()).hexdigest()
    assert {r.doc_id: r.base_sha256 for r in report(docs).collect()} == want


def test_alike_documents_are_linked(docs, texts):
    sets, holders = {}, defaultdict(list)
    for i, text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text)) if w]
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
        for s in sets[i]:
            holders[s].append(i)
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, own in sets.items():
        common = defaultdict(int)
        for s in own:
            for j in holders[s]:
                common[j] += 1
        for j, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.alike_documents(docs).collect()}
    assert got == {i: (len(sets[i]), top(i)) for i in sets}


def test_benchmark_words_are_hit(spark, docs, texts):
    items = [(r.item_id, r.text or "") for r in spark.read.parquet(sf_dir("odd") + "/benchmark.parquet").collect()]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for j in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[j:j + 10])].add(item)
    sizes = {len(w) for w in windows}
    want = {}
    for i, text in texts:
        words, hit, seen = split(text), set(), set()
        for n in sizes:
            for j in range(len(words) - n + 1):
                found = windows.get(tuple(words[j:j + n]))
                if found:
                    hit.update(range(j, j + n))
                    seen |= found
        want[i] = (len(words), len(hit), len(seen))
    got = decontamination.contamination_report(docs, spark.read.parquet(sf_dir("odd") + "/benchmark.parquet"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in got.collect()} == want


def test_language_of_unseen_documents(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.where("lang is not null").collect()}
    got = [r for r in language.language_report(docs).collect() if r.doc_id in truth]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    unseen = [r for r in got if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)


def test_odd_ids_and_columns_survive(spark):
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(1, words, "a", 1, 1, 1), (2, words, "a", 2, 2, 2), (None, "one two three", "a", 3, 3, 3), (None, "four five six", None, 4, 4, 4),
            (5, "seven eight nine", "b", 5, 5, 5), (5, "ten eleven twelve", "b", 6, 6, 6), (5, "ten eleven twelve", "b", 6, 6, 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, removed int, copies int, copy int")
    kept = shingle_join.one_of_each_group(frame)
    assert sorted(r.removed for r in kept.collect()) == [1, 3, 4, 5, 6]
    cleaned = line_dedup.without_repeats(frame.withColumn("text", F.replace("text", F.lit("word5 "), F.when(
        F.col("doc_id") == 2, F.lit("word5\t  ")).otherwise("word5 "))))
    assert sorted(r.removed for r in cleaned.collect()) == [1, 3, 4, 5, 6, 6]
    mixed = mixing.mixed_documents(frame).collect()
    assert {r.copies for r in mixed} <= set(range(1, 7)) and mixed[0].copy >= 1
    assert len(mixed) == len({(r.doc_id, r.copies, r.copy) for r in mixed if r.copies != 6}) + sum(r.copies == 6 for r in mixed)
