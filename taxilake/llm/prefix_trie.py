"""The trie of conversation prefixes, with totals of every subtree.

A node stands for the distinct sequence of a conversation's first turns. Totals flow from the
leaves to the root by time-forward processing: nodes are sorted by depth, deepest first, and
each one leaves its totals in a priority queue, from which its parent takes them when its turn
comes. The queue spills, so a task's memory does not grow with its share of the trie.

Shards are whole subtrees. A node that many turns follow is not part of a shard, however common
its prefix is; such nodes are few and are processed last, on top of the sums of their shards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush, heapreplace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.scratch import Scratch
from taxilake.operators.joins import size_checked_join

#: A subtree with more turns than this is divided among shards.
SUBTREE_TURNS = 100_000
#: Turns of the subtrees that one task processes, about.
SHARD_TURNS = 500_000
#: Conversation ids that are joined into one text at most.
CHUNK = 100_000
_KEY = ["k1", "k2"]
_NODE = "k1 long, k2 long, p1 long, p2 long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue of tuples that keeps the larger half in temporary files when it gets long.

    The files have no name and end with the task, like Spark's own spills.
    """

    def __init__(self, held: int = 100_000):
        self.held, self.heap, self.files, self.heads = held, [], [], []

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.held:
            self.heap.sort()
            file = tempfile.TemporaryFile()
            for later in self.heap[self.held // 2 :]:
                pickle.dump(later, file)
            file.seek(0)
            del self.heap[self.held // 2 :]
            self.files.append(file)
            heappush(self.heads, (pickle.load(file), len(self.files) - 1))

    def _first(self) -> tuple | None:
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            return self.heads[0][0]
        return self.heap[0] if self.heap else None

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and yield all items that begin with ``key``, if they are the smallest."""
        while (item := self._first()) is not None and item[: len(key)] == key:
            if self.heap and self.heap[0] is item:
                heappop(self.heap)
            else:
                number = self.heads[0][1]
                try:
                    heapreplace(self.heads, (pickle.load(self.files[number]), number))
                except EOFError:
                    heappop(self.heads)
                    self.files[number].close()
            yield item


def _forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up subtrees; the rows of ``_NODE`` and ``top`` come by falling depth, then key.

    A node is given out by its parent, which adds its own ``conv_id``. The nodes marked
    ``top`` have no parent here and are given out with a null one.
    """
    names = [field.split()[0] for field in _NODE.split(", ")] + ["top", "parent_conv_id"]
    kinds = [pa.int64()] * 10 + [pa.bool_(), pa.int64()]
    queue, out = SpillingQueue(), []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, names)

    for rows in batches:
        for k1, k2, p1, p2, depth, conv_id, n_convs, n_children, n_leaves, saved, top in zip(*(c.to_pylist() for c in rows.columns)):
            for _, _, _, *child in queue.take((-depth - 1, k1, k2)):
                out.append((*child[:2], k1, k2, depth + 1, *child[2:], False, conv_id))
                n_children, n_leaves, saved = n_children + 1, n_leaves + child[-2], saved + child[-1]
            n_leaves = n_leaves if n_children else 1
            if top:
                out.append((k1, k2, p1, p2, depth, conv_id, n_convs, n_children, n_leaves, saved, True, None))
            else:
                queue.push((-depth, p1, p2, k1, k2, conv_id, n_convs, n_children, n_leaves, saved))
            if len(out) >= 10_000:
                yield batch()
    if out:
        yield batch()


def _add_up(nodes: DataFrame) -> DataFrame:
    """Run ``_forward`` over each partition."""
    ordered = nodes.sortWithinPartitions(F.desc("depth"), *_KEY)
    names = [field.split()[0] for field in _NODE.split(", ")]
    return ordered.select(*names, "top").mapInArrow(_forward, f"{_NODE}, top boolean, parent_conv_id long")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's texts, joined by commas; rows come by key and in order."""
    key, digest = None, None
    for rows in batches:
        out = []
        for k1, k2, text in zip(*(rows.column(name).to_pylist() for name in (*_KEY, "text"))):
            if (k1, k2) == key:
                digest.update(b",")
            else:
                if key:
                    out.append((*key, digest.hexdigest()))
                key, digest = (k1, k2), hashlib.sha256()
            digest.update(text.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [*_KEY, "ends_sha256"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, digest.hexdigest())], [*_KEY, "ends_sha256"])


def _prefix(seed: int, window) -> Column:
    """One of two 64-bit values that name a prefix: all its turns' hashes, each with its depth."""
    return F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(window)


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, subtree_turns: int = SUBTREE_TURNS, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, then role and text where turns repeat (nulls first); repeated
    rows are turns of their own. A null role or text counts as empty, and rows without a
    ``conv_id`` are left out. ``conversations`` may list ids (``conv_id``) that have no turns:
    they end at the root, which has depth 0 and no text. Without any conversation there are no
    nodes. Other columns are ignored.

    Returns, per node, ``conv_id`` (the smallest of its conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of its
    subtree), ``saved_tokens`` (code points that its subtree holds once instead of once a
    conversation) and ``ends_sha256``, a digest of the ids of the conversations that end there.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    texts = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # One narrow row per turn: the prefix that ends with it, the prefix before, and the turns after.
    steps = scratch.keep(
        texts.withColumn("depth", F.row_number().over(order).cast("long"))
        .withColumn("after", F.count("*").over(whole) - F.col("depth"))
        .withColumns({"k1": _prefix(1, so_far), "k2": _prefix(2, so_far)})
        .select("conv_id", "depth", "after", *_KEY, F.char_length("text").cast("long").alias("chars"),
                F.coalesce(F.lag("k1").over(order), F.lit(0)).alias("p1"), F.coalesce(F.lag("k2").over(order), F.lit(0)).alias("p2"))
    )
    ids = steps.select("conv_id")
    ids = ids if conversations is None else ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    root = ids.distinct().join(steps.where("depth = 1").select("conv_id", "after"), "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.coalesce(F.col("after") + 1, F.lit(0)).alias("after"),
        *(F.lit(0).cast("long").alias(name) for name in ("k1", "k2", "chars")), *(F.lit(None).cast("long").alias(name) for name in ("p1", "p2")),
    )
    members = steps.unionByName(root)
    nodes = scratch.keep(
        members.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("after").alias("below"),
            *(F.max(name).alias(name) for name in ("p1", "p2", "depth", "chars")),
        )
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars"))
        .withColumns({"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")})
    )
    upper = F.col("below") > subtree_turns
    uppers = nodes.where(upper | (F.col("depth") == 0))
    n_uppers = uppers.count()

    # The highest node of a conversation's path that is small enough names its shard.
    tops = (
        size_checked_join(steps, uppers.select(*_KEY), _KEY, "left_anti", dim_rows=n_uppers)
        .groupBy("conv_id").agg(F.min_by(F.struct(*_KEY), "depth").alias("shard"))
    )
    shards = max(1, -(-steps.count() // shard_turns))
    lower = scratch.keep(
        _add_up(
            nodes.where(~upper & (F.col("depth") > 0)).join(tops, "conv_id")
            .withColumn("top", F.col("shard") == F.struct(*_KEY))
            .repartition(shards, "shard")
        )
    )

    # Above the shards: sum what each upper node gets from them, then pass totals on to the root.
    given = lower.where("top").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("more")
    )
    above = scratch.keep(
        _add_up(
            uppers.drop("n_children", "n_leaves").join(given, _KEY, "left").fillna(0, ["n_children", "n_leaves", "more"])
            .withColumn("saved_tokens", F.col("saved_tokens") + F.col("more"))
            .withColumn("top", F.col("depth") == 0)
            .repartition(1)
        )
    )
    parents = above.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent"))
    named = size_checked_join(lower.where("top"), parents, ["p1", "p2"], "inner", dim_rows=n_uppers).withColumn("parent_conv_id", F.col("parent"))

    ends = (
        members.where("after = 0")
        .groupBy(*_KEY, F.floor(F.col("conv_id") / CHUNK).alias("chunk"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))
        .repartition(*_KEY)
        .sortWithinPartitions(*_KEY, "chunk")
        .mapInArrow(_digests, "k1 long, k2 long, ends_sha256 string")
    )
    return (
        lower.where("not top").unionByName(above).unionByName(named.drop("parent"))
        .join(ends, _KEY, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
