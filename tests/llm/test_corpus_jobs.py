"""The corpus jobs on small tables built here; all names, keys and numbers in them are made up."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tradeledger.llm import (decontamination, fingerprints, groups, line_dedup, mixing, personal_data,
                             preferences, quality, secret_scan, shingle_join)

SCHEMA = "doc_id long, text string, lang string, source string, id long, `group` string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


LONG = prose(1, 300)
WORDS = LONG.split(" ")
NEAR = " ".join(["changed", *WORDS[1:]])


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, empty and odd texts, with columns that the jobs use inside."""
    rows = [(1, LONG), (2, LONG), (3, NEAR), (4, None), (5, ""), (6, "one two"), (7, "one two"),
            (8, prose(2, 40)), (9, "\n \n"), (10, prose(3, 2000)),
            (11, "Mail ann@example.org, call +44 20 7946 0000, card 4111 1111 1111 1111 from 10.0.0.7"),
            (12, 'password = "hunter2hunter2"\n' + prose(4, 30))]
    return spark.createDataFrame([(i, t, "en", None if i % 3 else "a", i, "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_connected_groups_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(30, 31), (31, 30), (5, 5)], "a long, b long")
    found = {r.id: r.group for r in groups.connected_groups(links).collect()}
    assert found == {**{i: 1 for i in range(1, 21)}, 30: 30, 31: 30}


def test_near_copies_form_groups(docs, empty):
    got = by_id(shingle_join.alike_documents(docs))
    assert [got[i].component_id for i in range(1, 10)] == [1, 1, 1, 4, 5, 6, 6, 8, 9]
    assert [got[i].n_shingles for i in (1, 4, 5, 6)] == [296, 0, 0, 1]
    assert shingle_join.alike_documents(empty).count() == 0


def test_eight_words_are_near_the_same_with_a_ninth(spark):
    texts = [" ".join(WORDS[:8]), " ".join(WORDS[:9]), " ".join(WORDS[20:28]), " ".join(WORDS[19:28]),
             " ".join(WORDS[40:47]), " ".join(WORDS[40:48])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(shingle_join.alike_documents(frame))
    assert [got[i].component_id for i in range(6)] == [0, 0, 2, 2, 4, 5]


def test_personal_data_by_form_and_checksum(docs):
    row = by_id(personal_data.personal_data_report(docs))
    text = docs.where("doc_id = 11").first().text
    found = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in row[11].spans.split(","))]
    assert found == [("email", "ann@example.org"), ("phone", "+44 20 7946 0000"),
                     ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.7")]
    assert row[4].spans == "" and row[5].n_email == 0


def test_weak_forms_need_a_checksum_or_a_word_nearby(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32", "IBAN GB83 WEST 1234 5698 7654 32", "phone 020 7946 0000",
             "part 020 7946 0000"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = by_id(personal_data.find_personal_data(frame))
    assert [[s.kind for s in got[i].personal] for i in range(4)] == [["iban"], [], ["national_phone"], []]


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers from the standard's own documentation, not real accounts.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    texts = [f"{n}{after}" for n in (german, british) for after in ("", " Bitte", " BIC", " 100 EUR", ", 5", " " + german)]
    frame = spark.createDataFrame(list(enumerate(texts + [german + "1", german[:-1]])), "doc_id int, text string")
    got = by_id(personal_data.find_personal_data(frame))
    found = [[s.value for s in got[i].personal if s.kind == "iban"] for i in range(len(got))]
    assert found == [[n] + [german] * (i == 5) for n in (german, british) for i in range(6)] + [[], []]


def test_secrets_by_form_and_by_character_statistics(spark, docs):
    assert by_id(secret_scan.secrets_report(docs))[12].n_assign == 1
    rng = random.Random(5)
    key = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz0123456789", k=32))
    samples = spark.createDataFrame([(key(), True) for _ in range(200)]
                                    + [(f"customer_order_number_{i}", False) for i in range(200)], "value string, random boolean")
    frame = spark.createDataFrame([(1, f"x {key()}7 y"), (2, "x customer_order_number_12 y")], "doc_id int, text string")
    got = by_id(secret_scan.find_secrets(frame, samples))
    assert [len(got[i].secrets) for i in (1, 2)] == [1, 0]


def test_mix_meets_targets_and_reruns_agree(spark, empty):
    rng = random.Random(7)
    rows = [(i, rng.randint(1, 60), rng.choice(["a", "b", "c", None])) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, size long, source string")
    got = mixing.mix(sizes).collect()
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 60
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(sizes.repartition(7)).collect()))
    assert mixing.mixture_report(empty).count() == 0


def test_benchmark_passages_are_found_whole(spark, docs, empty):
    bench = spark.createDataFrame([(1, "new " + " ".join(WORDS[50:75]) + " end"), (2, "One, TWO!"), (3, None),
                                   (4, prose(9, 30))], "item_id long, text string")
    got = by_id(decontamination.contamination_report(docs, bench))
    assert [(got[i].n_hit, got[i].n_items) for i in (1, 3, 4, 5, 6, 8)] == [(25, 1), (25, 1), (0, 0), (0, 0), (2, 1), (0, 0)]
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, bench).collect()) == [4, 5, 8, 9, 10, 11, 12]
    assert decontamination.contamination_report(docs, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 12


def test_fingerprints_fall_with_edits(docs):
    got = by_id(fingerprints.edit_report(docs))
    assert len(got) == 12 and got[1].near_next == 1 and 0.8 < got[2].near_next < 1
    near = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    half = len(LONG) // 2
    assert near(LONG, LONG[half:] + LONG[:half]) < near(LONG, NEAR)
    assert near("", "") == 1 and near("", LONG) == 0


def test_fingerprints_of_near_copies_agree_at_every_length():
    near = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    text = prose(31, 1000)
    for size in (512, 1024, 2048, 4096):
        assert near(text[:size], text[:size + 20]) > 0.8


def test_repeated_lines_stay_once(spark, empty):
    line, other = prose(11, 40), prose(12, 40)
    rows = [(1, f"{line}\n{other}\nshort"), (2, f"{line.upper()}\nshort"), (3, line), (4, None), (5, ""),
            (6, other[:-1] + "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(line_dedup.repeats_report(frame))
    assert [got[i].removed for i in range(1, 7)] == [[], [0], [0], [], [], [0]]
    kept = by_id(line_dedup.without_repeats(frame))
    assert kept[2].text == "short" and sorted(kept) == [1, 2, 4, 5]
    assert line_dedup.repeats_report(empty).count() == 0


def test_long_lines_are_signed_by_all_their_words(spark):
    long = prose(21, 1500)
    words = long.split(" ")
    near = " ".join(words[:700] + ["changed"] + words[701:])
    frame = spark.createDataFrame([(1, long), (2, near), (3, long), (4, prose(22, 1500)), (5, "a b c d e f")],
                                  "doc_id long, text string")
    marks = {r.doc_id: set(r.marks) for r in line_dedup.signed_lines(line_dedup.numbered_lines(frame)).collect()}
    assert marks[1] == marks[3] and len(marks[1]) == 16 and len(marks[1] & marks[2]) >= 14
    assert not marks[1] & marks[4] and marks[5]
    assert {r.doc_id for r in line_dedup.repeated_lines(frame).collect()} == {2, 3}


def test_short_lines_with_a_changed_word_are_near_copies(spark):
    rows = []
    for i in range(100):
        words = prose(100 + i, 12).split(" ")
        words[5] = "before"
        rows += [(i, " ".join(words)), (1000 + i, " ".join(words[:5] + ["after"] + words[6:]))]
    rows += [(5000, "so it is as we do it on my own up to now"), (5001, "so it is as we do it on my own up at now")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(frame).collect()} == {*range(1000, 1100), 5001}


def test_long_lines_with_letters_changed_in_many_words_are_near_copies(spark):
    words = prose(41, 200).split(" ")
    changed = " ".join(w[:-1] + "q" if i % 3 == 0 else w for i, w in enumerate(words))
    # The last line begins like the first one and goes on with other words.
    mixed = " ".join(words[:20] + prose(42, 180).split(" "))
    frame = spark.createDataFrame([(1, " ".join(words)), (2, changed), (3, mixed)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(frame).collect()} == {2}


def test_keys_of_lines_are_shuffled_once(spark):
    classes = spark.createDataFrame([(1, 50, [1, 2, 3, 4]), (2, 50, [1, 2, 3, 9]), (3, 50, [5, 6, 7, 8])],
                                    "line long, size int, marks array<int>")
    found = line_dedup.lines_sharing_keys(classes)
    assert {(r.line, r.lo, r.hi) for r in found.collect()} == {(1, 1, 2), (2, 1, 2)}
    assert found._jdf.queryExecution().sparkPlan().toString().count("Window ") == 1
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1


def test_pairs_of_lines_are_dealt_into_passes_whole(spark):
    pairs = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    parts = [{r.a for r in part.collect()} for part in line_dedup._passes(pairs, 300)]
    assert len(parts) == 4 and max(map(len, parts)) < 350
    assert sorted(a for part in parts for a in part) == list(range(1000))
    assert [part.count() for part in line_dedup._passes(pairs.limit(0), 0)] == [0]


@pytest.mark.parametrize("job", [line_dedup.repeats_report, shingle_join.alike_documents])
def test_finished_steps_leave_no_shuffle_files(spark, docs, job):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = files()
    result = job(docs)
    end = time.monotonic() + 20
    while files() - before and time.monotonic() < end:  # Spark removes them in the background
        time.sleep(0.2)
    assert not files() - before
    assert result.count() == 12


def test_quality_is_learned_from_labels(spark, empty):
    texts = [(i, prose(i, 60) if i % 2 else re.sub(" ", "### ", prose(i, 60))) for i in range(400)]
    frame = spark.createDataFrame(texts + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    got = by_id(quality.quality_report(frame, labels))
    held = [r for i, r in got.items() if r.held_out and i < 1000]
    assert len(held) > 50 and all(r.predicted == r.doc_id % 2 for r in held) and 0 <= got[1000].score <= 1
    assert quality.quality_report(frame, labels.limit(0)).where("score = 0.5").count() == 401


def test_preference_pairs_share_their_prompt(spark):
    turns = lambda last: spark.createDataFrame(
        [(1, 0, "user", "hi"), (1, 1, "assistant", last), (2, 0, None, None)], "pair_id long, turn int, role string, text string")
    got = by_id(preferences.preference_pairs(turns("yes"), turns("no")), "pair_id")
    assert got[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and got[1].common_turns == 1
    (span,) = got[1].chosen_mask
    assert got[1].chosen[span.start:span.end] == "yes<|im_end|>\n" and got[2].chosen == ""
