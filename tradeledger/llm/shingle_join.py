"""Joining documents whose sets of five-word shingles are alike (Jaccard 0.8 or more).

A size-aware join.  Sets are ordered from rare to frequent shingles, so that passages which many
documents share come last.  Alike sets then have common shingles among their first ones:

* a *large* set is listed under each of its first shingles, and those inverted lists are scanned;
* a *small* set is listed under every pair of its first shingles, of which there are few, and
  which unalike sets hardly ever share.  Small sets near the boundary also enter the lists, for
  the large sets they can still be alike to.

The boundary is the set size with the least total of list entries and expected meetings.  Sets
that meet are compared exactly.  Equal sets are one class from the start, and a list first
compares all its sets to one of them; only sets that are then still in different groups are
compared among themselves.  So a large group of near copies costs about as many comparisons as
it has members, and no link that joins two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.groups import connected_groups, flagged
from tradeledger.llm.words import NOT_SPACE, mix, run_hashes, slices, word_hashes
from tradeledger.session import checkpoint_dir, short_lived_shuffles

SHINGLE = 5
ALIKE = 80  # percent
# A smaller set is only alike to equal ones; four shingles can be alike to five.
LEAST = 4
# Shingle counts are kept by hash prefix: 4 MB for the whole corpus, however large.
COUNT_BITS = 19
BLOCK = 1 << 14
# Sets of up to so many shingles may be handled by pairs.
SMALL = 64
# Longer lists are compared in blocks of so many sets, shorter ones pair by pair.
LONG = 128

_MUL = np.uint64(0xD6E8FEB86659FD93)
PROFILE = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set", pa.int64()),
                     ("small", pa.list_(pa.int64())), ("block", pa.int32()), ("counts", pa.binary())])
PROFILE_SQL = "doc_id long, n long, set long, small array<long>, block int, counts binary"
ENTRY = pa.schema([("entry", pa.int64()), ("n", pa.int64()), ("set", pa.int64()), ("doc_id", pa.int64()),
                   ("place", pa.int64())])
ENTRY_SQL = "entry long, n long, set long, doc_id long, place long"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text; fewer words are one shingle."""
    for begin, end, raw, bounds in slices(texts):
        words, first = word_hashes(raw, bounds, NOT_SPACE)
        runs = run_hashes(words, SHINGLE)
        for i in range(end - begin):
            a, b = first[i], first[i + 1]
            if b - a >= SHINGLE:
                found = np.sort(runs[a:b - SHINGLE + 1])
                yield begin + i, found[np.concatenate(([True], found[1:] != found[:-1]))]
            else:
                yield begin + i, run_hashes(words[a:b], b - a) if b > a else words[a:b]


def set_key(found: np.ndarray) -> int:
    """One value for a whole set."""
    both = np.array([found.sum(), np.bitwise_xor.reduce(found) if len(found) else 0], dtype=np.uint64)
    return int(mix(both * _MUL + np.array([len(found), 1], np.uint64)).sum(dtype=np.uint64).view(np.int64))


def common_needed(n: int) -> int:
    """Shingles that a set of ``n`` must share with any set that is alike."""
    return (ALIKE * n + 99) // 100


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        n, keys, small = [], [], []
        for _, found in shingle_sets(batch.column(1)):
            places, times = np.unique(found >> np.uint64(64 - COUNT_BITS), return_counts=True)
            counts[places] += times
            n.append(len(found))
            keys.append(set_key(found))
            small.append(found.view(np.int64) if LEAST <= len(found) <= SMALL else None)
        nothing = pa.nulls(len(n))
        yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                               pa.array(small, pa.list_(pa.int64())), nothing.cast(pa.int32()),
                               nothing.cast(pa.binary())], schema=PROFILE)
    blocks = counts.reshape(-1, BLOCK)
    nothing = pa.nulls(len(blocks))
    yield pa.record_batch([*(nothing.cast(PROFILE.field(i).type) for i in range(4)),
                           pa.array(range(len(blocks)), pa.int32()),
                           pa.array([b.astype(np.uint32).tobytes() for b in blocks])], schema=PROFILE)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            got = np.frombuffer(counts, np.uint32 if len(counts) == 4 * BLOCK else np.int64)
            totals[block] = totals.get(block, 0) + got.astype(np.int64)
    yield pa.record_batch([pa.array(list(totals), pa.int32()),
                           pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                          names=["block", "counts"])


def shingle_counts(profile: DataFrame) -> np.ndarray:
    """How many sets have a shingle of each hash prefix."""
    parts = profile.where("block is not null").select("block", "counts")
    total = np.zeros(1 << COUNT_BITS, np.int64)
    for row in parts.repartition("block").mapInArrow(_sum_blocks, "block int, counts binary").collect():
        total[row.block * BLOCK:(row.block + 1) * BLOCK] += np.frombuffer(row.counts, np.int64)
    return total


def rare_first(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A set from rare to frequent shingles, ties by hash; the same order for every set."""
    often = counts[found >> np.uint64(64 - COUNT_BITS)]
    return found[np.argsort(often, kind="stable")]


def choose_boundary(profile: DataFrame, counts) -> int:
    """The size up to which sets are handled by pairs, by the cost of both ways."""
    def cost(batches):
        usual, total = np.median(counts.value), np.zeros((SMALL + 1, 2))
        for batch in batches:
            for found in batch.column(0).to_pylist():
                n = len(found)
                head = np.sort(counts.value[np.array(found).view(np.uint64) >> np.uint64(64 - COUNT_BITS)])
                head = head[:n - common_needed(n) + 1]
                total[n] += (len(head) + np.maximum(head - usual, 0).sum(),
                             len(head) * (len(head) + 1) / 2)
        yield pa.record_batch([pa.array(range(SMALL + 1), pa.int32()), pa.array(total[:, 0]),
                               pa.array(total[:, 1])], names=["n", "lists", "pairs"])
    rows = (profile.where("small is not null").select("small")
            .mapInArrow(cost, "n int, lists double, pairs double")
            .groupBy("n").agg(F.sum("lists"), F.sum("pairs")).collect())
    lists, pairs = np.zeros(SMALL + 1), np.zeros(SMALL + 1)
    for n, a, b in rows:
        lists[n], pairs[n] = a, b
    total = [pairs[:x + 1].sum() + lists[x * ALIKE // 100 + 1:].sum() for x in range(LEAST - 1, SMALL + 1)]
    return LEAST - 1 + int(np.argmin(total))


def set_entries(found: np.ndarray, counts: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set is listed under: its first shingles, pairs of them, or both.

    Returns the entries and the place in the set's order of the (first) shingle of each.
    """
    n = len(found)
    head = rare_first(found, counts)[:n - common_needed(n) + 2]
    entries, places = [], []
    if 100 * n > ALIKE * boundary:
        entries.append(head[:-1])
        places.append(np.arange(len(head) - 1))
    if n <= boundary:
        i, j = np.triu_indices(len(head), 1)
        entries.append(mix(head[i] * _MUL + head[j]))
        places.append(i)
    return np.concatenate(entries), np.concatenate(places)


def _entries(batches: Iterator[pa.RecordBatch], counts: np.ndarray, boundary: int) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()  # equal sets are listed once by a task
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        found = shingle_sets(batch.column(1))
        while part := list(islice(found, 512)):
            rows = []
            for row, one in part:
                key = set_key(one)
                if len(one) >= LEAST and key not in seen:
                    seen.add(key)
                    rows.append((*set_entries(one, counts, boundary), len(one), key, ids[row]))
            if rows:
                sizes = [len(r[0]) for r in rows]
                spread = lambda i: pa.array(np.repeat(np.array([r[i] for r in rows], np.int64), sizes))
                yield pa.record_batch([pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)),
                                       spread(2), spread(3), spread(4),
                                       pa.array(np.concatenate([r[1] for r in rows]))], schema=ENTRY)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the entries that two different sets have; rows come sorted by entry and set."""
    last, linked = None, False
    for batch in batches:
        table = np.stack([batch.column(i).to_numpy() for i in range(batch.num_columns)])
        if last is not None:
            table = np.concatenate([last, table], axis=1)
        new = np.ones(table.shape[1], bool)
        new[1:] = (table[0, 1:] != table[0, :-1]) | (table[2, 1:] != table[2, :-1])
        table = table[:, new]
        same = np.zeros(table.shape[1] + 1, bool)
        same[1:-1] = table[0, 1:] == table[0, :-1]
        same[0] = linked
        keep = same[:-1] | same[1:]
        last, linked = table[:, -1:], bool(same[-2])
        out = table[:, :-1][:, keep[:-1]]
        if out.shape[1]:
            yield pa.record_batch([pa.array(c) for c in out], schema=ENTRY)
    if last is not None and linked:
        yield pa.record_batch([pa.array(c) for c in last], schema=ENTRY)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are alike, of rows (a, b, text of a, text of b)."""
    for batch in batches:
        keep = []
        for (_, x), (_, y) in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
            common = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * common >= ALIKE * (len(x) + len(y) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents that may be among ``ids`` (id), one row for each."""
    return flagged(docs, "doc_id", ids).dropDuplicates(["doc_id"])


def alike_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Of pairs (a, b, doc_a, doc_b) the links (a, b), by comparing the whole sets."""
    pairs = pairs.checkpoint()
    texts = texts_of(docs, pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("id")).distinct())
    left = texts.select(F.col("doc_id").alias("doc_a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("doc_b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "doc_a").join(right, "doc_b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_alike, "a long, b long"))


def _compare_block(rows: list[tuple[int, int]], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between sets of different groups, from the sizes of all intersections at once."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    owner, token = owner[shared], np.unique(token[shared], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        part = slice(*np.searchsorted(token, [low, low + 4096]))
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[part], token[part] - low] = 1
        common += table @ table.T
    size, group = np.array([len(x) for x in sets]), np.array([r[1] for r in rows])
    union = size[:, None] + size[None, :] - common
    linked = (100 * common >= ALIKE * union) & (group[:, None] != group[None, :])
    return [(rows[i][0], rows[j][0]) for i, j in zip(*np.nonzero(np.triu(linked, 1)))]


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each unit; rows (unit, set, group, text) come sorted by unit."""
    unit, rows, sets = None, [], []
    def links():
        found = _compare_block(rows, sets) if rows else []
        return pa.record_batch([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(3)]
        for row, found in shingle_sets(batch.column(3)):
            if columns[0][row] != unit:
                yield links()
                unit, rows, sets = columns[0][row], [], []
            rows.append((columns[1][row], columns[2][row]))
            sets.append(found)
    yield links()


def alike_in_long_lists(lists: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between sets of one list that are in different groups.

    A list is dealt into blocks of about ``LONG`` sets, and a task compares two blocks, so that
    neither the list nor its pairs ever stand in one place.
    """
    blocks = F.ceil(F.col("length") / LONG)
    own = F.pmod(F.xxhash64("set"), blocks)
    units = (lists.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("set", "group", "doc_id", F.xxhash64("entry", F.least("own", "other"),
                                                          F.greatest("own", "other")).alias("unit")))
    texts = texts_of(docs, lists.select(F.col("doc_id").alias("id")).distinct())
    return (units.join(texts, "doc_id").select("unit", "set", "group", "text")
            .repartition("unit").sortWithinPartitions("unit").mapInArrow(_compare_blocks, "a long, b long"))


def _fit(pairs: DataFrame) -> DataFrame:
    """One row for each pair of sets that can be alike.

    The sizes of both say how many shingles must be common.  The first common one then stands
    before so many others in either set's order, which few entries of unalike sets meet.
    """
    needed = F.ceil((F.col("n_a") + F.col("n_b")) * ALIKE / (100 + ALIKE) - 1e-9)
    return (pairs.where((F.col("n_a") - F.col("place_a") >= needed) & (F.col("n_b") - F.col("place_b") >= needed))
            .groupBy("a", "b").agg(F.min("doc_id_a").alias("doc_a"), F.min("doc_id_b").alias("doc_b")))


def _member(side: str) -> list:
    return [F.col(c).alias(f"{c}_{side}" if c != "set" else side) for c in ("set", "n", "place", "doc_id", "group")]


def _to_one(lists: DataFrame, order) -> DataFrame:
    """Pairs of each list's first set, by ``order``, with each of its other sets."""
    if "group" not in lists.columns:
        lists = lists.withColumn("group", F.col("set"))
    first = (lists.groupBy("entry").agg(F.min(F.struct(order.alias("order"), "set", "n", "place", "doc_id", "group"))
                                        .alias("f")).select("entry", "f.*"))
    return first.select("entry", *_member("a")).join(
        lists.select("entry", *_member("b")), "entry").where("a <> b")


def _several_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists whose sets are in more than one group, with the group of each set."""
    placed = lists.join(groups, F.col("set") == F.col("id"), "left").withColumn(
        "group", F.coalesce("group", "set")).drop("id")
    several = placed.groupBy("entry").agg(
        F.min("group").alias("g"), F.max("group").alias("h"), F.count(F.lit(1)).alias("length")).where(
        "g <> h").select("entry", "length")
    return placed.join(several, "entry").checkpoint()


def alike_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents that links between alike shingle sets connect.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group.  A document
    without words has an empty set and is a group by itself; one of fewer than five words has
    its whole word sequence as only shingle.  Repeated rows are equal sets.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select("doc_id", "text")
    with short_lived_shuffles(spark):
        profile = docs.mapInArrow(_profile, PROFILE_SQL).checkpoint()
        counts = spark.sparkContext.broadcast(shingle_counts(profile))
        boundary = choose_boundary(profile, counts)
        entries = docs.mapInArrow(lambda b: _entries(b, counts.value, boundary), ENTRY_SQL)
        lists = (entries.repartition("entry").sortWithinPartitions("entry", "set")
                 .mapInArrow(_shared, ENTRY_SQL).checkpoint())
        # First all sets of a list are compared to its least one, which the lists of a group of near
        # copies mostly have in common; then, in lists that still hold several groups, to one that
        # the list picks by itself; and last all sets of a list that are still in different groups.
        links = alike_pairs(_fit(_to_one(lists, F.col("set"))), docs).checkpoint()
        groups = connected_groups(links)
        mixed = _several_groups(lists, groups)
        links = links.unionByName(alike_pairs(_fit(_to_one(
            mixed, F.xxhash64("entry", "set")).where("group_a <> group_b")), docs)).checkpoint()
        groups = connected_groups(links)
        mixed = _several_groups(lists, groups)
        short, long = mixed.where(F.col("length") <= LONG), mixed.where(F.col("length") > LONG)
        apart = short.select("entry", *_member("a")).join(
            short.select("entry", *_member("b")), "entry").where("a < b and group_a <> group_b")
        groups = connected_groups(links.unionByName(alike_pairs(_fit(apart), docs)).unionByName(
            alike_in_long_lists(long, docs)))

    classes = profile.where("block is null").select("doc_id", "n", "set")
    named = classes.join(groups, F.col("set") == F.col("id"), "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.coalesce("group", "set")).alias("group"))
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near copies: the smallest doc_id of each group stays.

    Of rows with one doc_id and text one stays; different texts under one id stay or go together.
    Rows without a doc_id stay.
    """
    gone = alike_documents(docs).groupBy("doc_id").agg(F.min("component_id").alias("least"), F.max("component_id").alias("most"))
    gone = gone.where("least <> doc_id and most <> doc_id").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    return left.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(left.where("doc_id is null"))
