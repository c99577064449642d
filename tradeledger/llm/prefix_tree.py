"""The tree of common beginnings of conversations.

Conversations that begin with the same turns share a node for each such turn, so the tree shows
how much work a model can save by processing shared beginnings once.

A turn is known by two hashes of its role and text.  Conversations of the same turns are counted
together, and the rest are dealt into ranges of their order, so that a popular beginning spreads
over many tasks.  Each task sorts its range as padded matrices of turn numbers and sums up every
depth at once.  Nodes that reach over the edge of a range come out in parts, which are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.session import cut_lineage

# Columns of one matrix.  Longer conversations continue in further ones, so that a long
# conversation doesn't widen the rows of all others.
BAND = 64
# Conversation ids that are written into one text before hashing.
BLOCK = 4096
NO_ID = np.iinfo(np.int64).max
EMPTY = hashlib.sha256(b"").hexdigest()

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PART = ("depth long, start int, up int, conv_id long, parent_conv_id long, "
        + ", ".join(f"{c} long" for c in SUMS) + ", ends_sha256 string")


def conversation_turns(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Rows (conv_id, turns): the hashes and text length of each conversation's turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    half = lambda salt: F.shiftright(F.xxhash64(F.lit(salt), role, text), 1)
    each = turns.select("conv_id", F.struct(
        F.col("turn"), half(1).alias("a"), half(2).alias("b"), F.length(text).alias("chars")).alias("t"))
    if ids is not None:
        each = each.unionByName(ids.select("conv_id", F.lit(None).cast(each.schema["t"].dataType).alias("t")))
    lists = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return lists.select("conv_id", F.transform("t", lambda t: F.struct(t["a"], t["b"], t["chars"])).alias("turns"))


def _digests(lists: DataFrame) -> DataFrame:
    """Rows (x, y, ends_sha256): the ids of all conversations with the same turns, hashed in order.

    Ids come in blocks of ascending ranges, so a much repeated conversation is hashed piece by
    piece and never held as a whole.
    """
    blocks = (lists.where("conv_id is not null").groupBy("x", "y", F.floor(F.col("conv_id") / BLOCK).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (x, y) != key:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = (x, y), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _batch(done, schema)
        if key is not None:
            yield _batch([(*key, state.hexdigest())], schema)
    schema = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
    return (blocks.repartition("x", "y").sortWithinPartitions("x", "y", "block").select("x", "y", "ids")
            .mapInArrow(digest, "x long, y long, ends_sha256 string"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class Range:
    """The different conversations of one range, sorted, with what each shares with the last."""

    def __init__(self, table: pa.Table, shared: int, shared_after: int):
        lists = table.column("turns").combine_chunks()
        cells = lists.flatten()
        size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(size) - size
        a, b = (cells.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        by = np.lexsort((b, a))
        new = np.ones(len(by), np.int64)
        new[1:] = (a[by][1:] != a[by][:-1]) | (b[by][1:] != b[by][:-1])
        self.code = np.zeros(len(by), np.int64)
        self.code[by] = np.cumsum(new)
        order = np.arange(len(size))
        for start in reversed(range(0, int(size.max(initial=0)), BAND)):
            longer = size[order] > start
            part = order[longer]
            part = part[np.lexsort(self._matrix(first[part], size[part], start).T[::-1])]
            order = np.concatenate((order[~longer], part))
        self.first, self.size = first[order], size[order]
        self.times = table.column("n").to_numpy()[order]
        self.least = pc.fill_null(table.column("conv_id"), NO_ID).to_numpy()[order]
        self.ends = np.array(table.column("ends_sha256").to_pylist(), dtype=object)[order]
        chars = cells.field(2).to_numpy(zero_copy_only=False).astype(np.int64)
        self.chars = np.concatenate(([0], np.cumsum(chars)))  # up to each cell
        self.shared = self._shared(shared)
        self.after = np.append(self.shared[1:], shared_after)

    def _matrix(self, first: np.ndarray, size: np.ndarray, start: int) -> np.ndarray:
        """Turn numbers from depth ``start`` on, one row each, padded with zeros."""
        width = min(BAND, int(size.max(initial=0)) - start)
        place = start + np.arange(max(width, 0))
        inside = place < size[:, None]
        return np.where(inside, self.code[np.where(inside, first[:, None] + place, 0)], 0)

    def _shared(self, before: int) -> np.ndarray:
        """How many first turns each conversation has in common with the one before it."""
        out = np.zeros(len(self.size), np.int64)
        same = np.arange(1, len(self.size))  # those that agree with the one before so far
        for start in range(0, int(self.size.max(initial=0)), BAND):
            same = same[np.minimum(self.size[same], self.size[same - 1]) > start]
            if not len(same):
                break
            rows = [self._matrix(self.first[i], np.minimum(self.size[i], start + BAND), start) for i in (same - 1, same)]
            width = min(r.shape[1] for r in rows)
            changed = (rows[0][:, :width] != rows[1][:, :width]) | (rows[0][:, :width] == 0)
            changed = np.logical_or.accumulate(changed, axis=1)
            out[same] += (~changed).sum(1)
            same = same[~changed[:, -1]]
        out[:1] = before
        return out

    def nodes(self, number: int, through: list[int]) -> Iterator[pa.RecordBatch]:
        """The nodes of each depth.  ``through`` has the depth down to which nodes go on from the
        range before to the one after, for each range."""
        total = self.chars[self.first + self.size]
        leaf = (self.after < self.size).astype(np.int64)
        rows = np.arange(len(self.size))
        above = None
        for depth in range(int(self.size.max(initial=0)) + 1):
            rows = rows[self.size[rows] >= depth]
            begins = self.shared[rows] < depth
            begins[0] = True
            at = np.flatnonzero(begins)
            add = lambda values: np.add.reduceat(values, at)
            head, tail = rows[at], rows[np.append(at[1:], len(rows)) - 1]
            done = self.chars[self.first[rows] + max(depth - 1, 0)]
            counted = self.chars[self.first[rows] + np.maximum(self.shared[rows], max(depth - 1, 0))]
            saved = self.times[rows] * (total[rows] - done) - (total[rows] - counted)
            least = np.minimum.reduceat(self.least[rows], at)
            ids = np.where(least == NO_ID, None, least)
            # Where a node that reaches over an edge of the range began; -1 for all others.
            start = np.full(len(at), -1)
            if depth <= self.after[-1] and tail[-1] == len(self.size) - 1:
                start[-1] = number
            if depth <= self.shared[0] and head[0] == 0:
                start[0] = next(i for i in reversed(range(number)) if through[i] < depth)
            ends = np.where(self.size[head] == depth, self.ends[head], None)
            if above is None:
                up, parent = np.full(len(at), -1), np.full(len(at), None, object)
            else:
                of = np.searchsorted(above[0], head, "right") - 1
                up, parent = above[1][of], above[2][of]
            yield pa.record_batch([
                pa.array(np.full(len(at), depth)), pa.array(start.astype(np.int32)), pa.array(up.astype(np.int32)),
                pa.array(ids, pa.int64()), pa.array(parent, pa.int64()), pa.array(add(self.times[rows])),
                pa.array(add(((self.shared[rows] <= depth) & (self.size[rows] > depth)).astype(np.int64))),
                pa.array(add(leaf[rows])), pa.array(add(saved)), pa.array(ends, pa.string())],
                names=[c.split(" ")[0] for c in PART.split(", ")])
            above = head, start, ids


def _common(a: list, b: list) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of a conversation, the empty one (depth 0) included.

    ``turns`` has conv_id, turn, role and text; turns follow each other by ``turn``, NULL first,
    and those of one number in a fixed order.  A NULL role or text is an empty one.  ``ids`` may
    name conversations (conv_id) that have no turns.  Turns without conv_id are one conversation,
    which is counted but has no id to show.  Without any conversation there is no node.

    Columns: conv_id, the smallest id of a conversation that begins so; depth; parent_conv_id, that
    of the node above; n_convs, how many begin so; n_children and n_leaves, the nodes right below
    and the childless ones in the whole branch; saved_tokens, the characters that need no second
    processing in the branch; ends_sha256, a digest of the ids of those that end here.
    One conversation must fit into a task's memory; how many are alike doesn't matter.
    """
    x, y = F.xxhash64(F.lit(1), "turns"), F.xxhash64(F.lit(2), "turns")
    lists = cut_lineage(conversation_turns(turns, ids).withColumn("x", x).withColumn("y", y))
    alike = lists.groupBy("x", "y", "turns").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    ranged = cut_lineage(alike.join(_digests(lists), ["x", "y"], "left").select("turns", "n", "conv_id", "ends_sha256")
                         .repartitionByRange("turns").withColumn("range", F.spark_partition_id()))
    # The first and last conversation of each range, which is two for each task.
    ends = sorted(ranged.groupBy("range").agg(F.min("turns").alias("lo"), F.max("turns").alias("hi")).collect())
    number = {r.range: i for i, r in enumerate(ends)}
    edges = [_common(a.hi, b.lo) if a else -1 for a, b in zip([None, *ends[:-1]], ends)] + [-1]
    through = [min(e, _common(r.lo, r.hi)) for e, r in zip(edges, ends)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if table:
            i = number[table[0].column("range")[0].as_py()]
            yield from Range(pa.Table.from_batches(table), edges[i], edges[i + 1]).nodes(i, through)
    parts = cut_lineage(ranged.mapInArrow(summed, PART))
    broken = parts.where("start >= 0").groupBy("depth", "start").agg(
        F.max("up").alias("up"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in SUMS), F.max("ends_sha256").alias("ends_sha256"))
    nodes = parts.where("start < 0").unionByName(broken.select(parts.columns))
    above = broken.select((F.col("depth") + 1).alias("depth"), F.col("start").alias("up"),
                          F.col("conv_id").alias("whole"))
    return nodes.join(above, ["depth", "up"], "left").select(
        "conv_id", "depth", F.when(F.col("up") >= 0, F.col("whole")).otherwise(F.col("parent_conv_id"))
        .alias("parent_conv_id"), *SUMS, F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256"))
