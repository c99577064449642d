"""Secrets in texts: known forms, and random-looking strings by character statistics.

Assigned passwords and tokens, access key ids and long hexadecimal strings are recognised by
their form.  Any other token of 12 or more characters is scored by two first-order Markov models
over characters, one of random strings and one of ordinary words and identifiers; it counts
as a secret where the log-likelihood ratio reaches ``RATIO``.  The models are trained on
labelled samples, by default those that the corpus itself offers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm import spans as sp

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+"""
          r"([A-Za-z0-9+/_.=-]++)")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
BASE_KINDS = ("assign", "access", "hex")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Tokens with a letter, long enough for the models; the look-behind lets each run be tried once, from its start.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{12,}+"
WORD = r"(?<![A-Za-z0-9_])[A-Za-z_][A-Za-z0-9_]{11,}+"
SMOOTHING = 0.5
RATIO = 12.0


def base_spans(text: Column) -> Column:
    """Spans of the known forms, ordered by start."""
    assign = F.filter(sp.spans_of(text, ASSIGN, "assign", 1), lambda s: F.length(
        F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    access = sp.spans_of(text, ACCESS, "access", 2, possible=F.contains(text, F.lit("AKIA")))
    return sp.ordered(assign, access, sp.spans_of(text, HEX, "hex", 3))


def sample_strings(docs: DataFrame) -> DataFrame:
    """Labelled samples (value, random) from a corpus with columns text and base.

    The values of recognised keys are random strings; long words outside them are ordinary.
    """
    keys = F.transform("base", lambda s: F.when(s["kind"] == "assign", F.regexp_extract(
        s["value"], ASSIGN, 1)).otherwise(s["value"]))
    random = F.filter(keys, lambda v: (F.length(v) >= 16) & v.rlike("[0-9]"))
    ordinary = F.filter(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
                        lambda v: ~v.rlike("[0-9]"))
    as_rows = lambda values, label: F.transform(values, lambda v: F.struct(
        v.alias("value"), F.lit(label).alias("random")))
    return docs.select(F.inline(F.concat(as_rows(random, True), as_rows(ordinary, False))))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of neighbouring characters.

    ``samples`` has columns value and random.  The counts cover every sample; at most two
    numbers for each pair of alphabet characters reach the driver.  Without samples of a
    label its model is uniform, so with none at all every ratio is zero.
    """
    pairs = (samples.where(F.length("value") > 1)
             .select("random", F.explode(F.transform(
                 F.sequence(F.lit(1), F.length("value") - 1),
                 lambda i: F.col("value").substr(i, F.lit(2)))).alias("pair"))
             .groupBy("random", "pair").count())
    size = len(ALPHABET)
    counts = {label: [[SMOOTHING] * size for _ in range(size)] for label in (True, False)}
    for row in pairs.collect():
        a, b = ALPHABET.find(row.pair[0]), ALPHABET.find(row.pair[1])
        if a >= 0 and b >= 0:
            counts[row.random][a][b] += row["count"]
    return [math.log(r / sum(random)) - math.log(o / sum(ordinary))
            for random, ordinary in zip(counts[True], counts[False])
            for r, o in zip(random, ordinary)]


def likelihood_ratio(value: Column, model: list[float]) -> Column:
    """Sum of the pair ratios over a token of alphabet characters."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    chars = F.transform(F.split(value, ""), lambda c: F.call_function(
        "instr", F.lit(ALPHABET), c))
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(chars, start, lambda acc, c: F.struct(
        c.alias("last"),
        (acc["sum"] + F.when((acc["last"] > 0) & (c > 0), F.get(
            table, (acc["last"] - 1) * len(ALPHABET) + c - 1)).otherwise(0.0)).alias("sum")),
        lambda acc: acc["sum"])


def random_spans(candidates: Column, base: Column, model: list[float]) -> Column:
    """The candidate tokens that the models call random and no base span overlaps."""
    scored = F.transform(candidates, lambda s: s.withField(
        "score", likelihood_ratio(s["value"], model)))
    return F.filter(scored, lambda s: (s["score"] >= RATIO) & ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, text: str = "text",
                 out: str = "secrets") -> DataFrame:
    """Adds a column of secret spans to ``docs``.

    ``samples`` (value, random) trains the models; without it they learn from ``docs``.  A
    NULL or empty text has an empty list.  Other columns and repeated rows stay as they are;
    an existing column named ``out`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    if samples is None:
        samples = sample_strings(docs.select(whole.alias("text"), base_spans(whole).alias("base")))
    model = train(samples)
    base = base_spans(whole)
    tokens = sp.spans_of(whole, TOKEN, "random", 4)
    return docs.withColumn(out, sp.ordered(base, random_spans(tokens, base, model)))


def secrets_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts by known form, a digest of those spans, and all spans."""
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(sp.count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(sp.written(base), 256).alias("base_sha256"),
        sp.written(F.col("secrets")).alias("spans"))
