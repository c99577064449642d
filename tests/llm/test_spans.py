"""Spans of pattern matches against Python's own search, in odd texts and with very many matches."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from tradeledger.llm import personal_data, spans


def test_spans_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(spans, "BLOCK", 3)
    rng = random.Random(2)
    texts = [None, "", "7", "no digits", *("".join(rng.choices("a1é2\U0001f600 \n", k=rng.randint(0, 60))) for _ in range(200))]
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = frame.select("id", spans.spans_of(F.col("text"), "[0-9]+", "n", 1).alias("s")).collect()
    assert {r.id: [(s.start, s.end, s.value) for s in r.s] for r in found} == {
        i: [(*m.span(), m.group()) for m in re.finditer("[0-9]+", t or "")] for i, t in enumerate(texts)}


def test_a_text_with_very_many_matches(spark):
    # Made-up addresses.
    frame = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("10.0.0.7 "), 100_000).alias("text"))
    began = time.time()
    row = personal_data.personal_data_report(frame).first()
    assert row.n_ip == 100_000 and row.spans.endswith("ip:899991:899999")
    assert time.time() - began < 60
