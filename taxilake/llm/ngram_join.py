"""Exact Jaccard join of documents on word n-grams, by set-relation skipping.

Two steps find the links between documents without comparing all pairs:

1. *Candidate groups.* Each distinct shingle set is cut by hash value into segments, and each
   segment's content is a key. Sets as similar as asked for share a segment with a chance of
   failure below ``MISS`` (the order of a hash clash); sets that merely share a passage do not.
   Sets that share keys form a group, found by connected components. A group above
   ``GROUP_SHINGLES`` is mostly tied by passages that many short texts share. It is divided by
   the rarest shingles of its sets, of which linked sets share at least one (see ``_divide``).
2. *Links within a group.* The group's shingles are indexed. Each index list is cut by the
   shingle's position in the set that holds it, and a lookup skips the part whose positions
   leave too few shingles to reach the threshold. After one set's overlaps with all others are
   known, those of a highly similar set are derived from them through the few shingles in
   which the two differ. Sets are looked up until all that are left are in one component, so
   a group of thousands of near copies needs a few lookups, not all pairs.

Exact copies are reduced to one row before either step. Groups that are still above
``GROUP_SHINGLES`` are split into blocks that are linked by lookups across them (see ``_link_blocks``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.arrays import LOWER, flat, gram_hashes, mix, ranges, release_memory, slices, span_hashes, word_bounds
from taxilake.llm.scratch import Scratch
from taxilake.llm.streams import sorted_groups
from taxilake.operators.graph import connected_components
from taxilake.operators.joins import size_checked_join

#: Highest chance that two linked sets share no key.
MISS = 1e-12
#: Sets up to this size have their rarest hashes as keys, not segments.
SMALL = 64
#: Sizes are banded by this factor; sets of one band are cut alike.
BAND = 1.5
#: Shingles of one group that a task holds; larger groups are split.
GROUP_SHINGLES = 2_000_000
#: Sets of a split group that are compared with all its blocks to tie their components together.
LOOKUPS = 64


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, with each text's bounds."""
    data, offsets = flat(texts)
    starts, ends, first = word_bounds(data, offsets)
    grams, bounds = gram_hashes(span_hashes(LOWER[data], starts, ends), first, n)
    sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


@cache
def _segments(band: int, percent: int) -> int:
    """Fewest segments with which two linked sets of a size band share one, but for ``MISS``."""
    t = percent / 100
    low, high = SMALL * BAND**band, SMALL * BAND ** (band + 1)

    def missed(k: int, size: float) -> float:
        differing, common = size * (1 - t) / t, size * 2 * t / (1 + t)
        return k * math.log1p(-math.exp(-differing / k) * -math.expm1(-common / k))

    k = 8
    while max(missed(k, low), missed(k, high)) > math.log(MISS) and k < low:
        k += max(1, k // 16)
    if max(missed(k, low), missed(k, high)) > math.log(MISS):
        raise ValueError(f"sets that are only {percent} % alike could be missed; ask for a higher similarity")
    return k


def _keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set; linked sets share at least one."""
    size, keys = len(grams), []
    if size * percent <= SMALL * 100:
        prefix = size - -(-size * percent // 100) + 1
        keys.append(mix(grams[:prefix]))
    top = int(math.log(max(size, SMALL) / SMALL) / math.log(BAND))
    for band in range(top, -1, -1):
        if size <= SMALL or (band < top and SMALL * BAND ** (band + 1) < size * percent / 100):
            break
        count = _segments(band, percent)
        segment = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        cuts = np.concatenate([[0], np.flatnonzero(segment[1:] != segment[:-1]) + 1])
        keys.append(mix(np.add.reduceat(mix(grams), cuts) + segment[cuts] * np.uint64(64) + np.uint64(band + 1)))
    return np.concatenate(keys)


def _describe(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, bounds = shingle_sets(part.column("text"), n)
                sets = [grams[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                keys = [_keys(s, percent).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
                prints = [(int(s.sum()), int(mix(s ^ np.uint64(n)).sum())) if len(s) else (0, 0) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(bounds), pa.int64()),
                        *(pa.array(np.array([p[i] for p in prints], np.uint64).view(np.int64)) for i in (0, 1)),
                        pa.ListArray.from_arrays(
                            pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys))
                        ),
                    ],
                    ["doc_id", "n_shingles", "print_a", "print_b", "keys"],
                )

    return run


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key and batch, so that no key gathers a whole group of near copies.

    The other holders of a key are tied to the first one by a key made from its id.
    """
    for batch in batches:
        lists = batch.column("keys")
        ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()))
        keys = lists.flatten().to_numpy()
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        head = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
        leader = ids[np.flatnonzero(head)][np.cumsum(head) - 1] if len(keys) else ids
        ties = np.unique(np.stack([leader[ids != leader], ids[ids != leader]]), axis=1)
        own = np.unique(ties[0])
        name = lambda x: mix(x.astype(np.int64).view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([keys[head], name(ties[0]), name(own)])),
                pa.array(np.concatenate([ids[head], ties[1], own]).astype(np.int64)),
            ],
            ["key", "doc_id"],
        )


def _list_shingles(n: int):
    """A row per shingle, with the size and a number of the set that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, bounds = shingle_sets(part.column("text"), n)
                sizes, sums = np.diff(bounds), np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams)])
                ids = part.column("doc_id").to_numpy()
                sets = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ mix(ids.view(np.uint64)))
                columns = [np.repeat(x, sizes) for x in (ids, sets.view(np.int64), sizes)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(grams.view(np.int64))], ["doc_id", "held_by", "size", "key"])

    return run


def _divide(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Keys of sets by their rarest shingles, as ``(doc_id, key)``; linked sets share at least one.

    With the shingles of all sets in one order, two linked sets share one among the first
    ``size - ceil(size * percent / 100) + 1`` of each. In order of frequency these are a text's own, so a
    passage that many texts share is a key only where it makes up most of the text.
    """
    listed = rows.select("doc_id", "text").distinct().mapInArrow(_list_shingles(n), "doc_id long, held_by long, size long, key long")
    several = listed.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    held = listed.join(several.hint("merge"), "key")
    # Shingles of a single set come first in the order and are no keys.
    found = held.withColumn("several", F.count("*").over(Window.partitionBy("held_by")))
    found = found.where(F.col("several") >= F.ceil(F.col("size") * percent / 100))
    found = found.withColumn("nth", F.row_number().over(Window.partitionBy("held_by").orderBy("sets", "key")))
    return found.where(F.col("nth") <= F.col("several") + 1 - F.ceil(F.col("size") * percent / 100)).select("doc_id", "key")


def _grouped(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """Groups of the ids that are tied by ``(a, b)``: ``doc_id, grp, size``."""
    ends = shared.select(F.col("a").alias("id")).union(shared.select("b")).distinct()
    groups = connected_components(ends, shared).select(F.col("id").alias("doc_id"), F.col("component").alias("grp"))
    return groups.join(sizes.hint("merge"), "doc_id")


def _numbered(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle's number among the distinct ones, and how often each occurs; ``np.unique`` needs twice the memory."""
    order = np.argsort(grams)
    new = np.ones(len(grams), bool)
    new[1:] = np.diff(grams[order]) != 0
    token = np.empty(len(grams), np.int32)
    token[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return token, np.bincount(token)


class SetIndex:
    """Index of a group's shingle sets; ``overlaps`` of one set with all, ``candidates`` of one set."""

    def __init__(self, grams: np.ndarray, bounds: np.ndarray, percent: int):
        self.sizes, self.percent, self.bounds = np.diff(bounds), percent, bounds
        token, count = _numbered(grams)
        # Rare shingles have the lowest numbers and so come first within each set: lookups meet short lists.
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(count, kind="stable")] = np.arange(len(count))
        # Pairs of numbers are packed into one, which sorts in place.
        held = np.repeat(np.arange(len(self.sizes), dtype=np.int64) << 32, self.sizes)
        held |= rank[token]
        del token, rank
        held.sort()
        self.tokens = held.astype(np.int32)
        self.prefix = self.sizes - -(-self.sizes * percent // 100) + 1
        late = np.arange(len(held)) >= np.repeat(bounds[:-1] + self.prefix, self.sizes)
        held >>= 32
        held |= self.tokens.astype(np.int64) << 32
        held |= late.astype(np.int64) << 31
        held.sort()
        self.holders = (held & 0x7FFFFFFF).astype(np.int32)
        held >>= 31
        # List of token t: from at[2t] the sets that hold it early, from at[2t + 1] the others.
        self.at = np.searchsorted(held, np.arange(2 * len(count) + 1))

    def _holders(self, parts: np.ndarray, span: int) -> np.ndarray:
        starts = self.at[parts]
        return self.holders[ranges(starts, self.at[parts + span] - starts)]

    def set(self, i: int) -> np.ndarray:
        return self.tokens[self.bounds[i] : self.bounds[i + 1]]

    def candidates(self, i: int) -> np.ndarray:
        """Sets that may be linked with ``i``: they share a shingle that is early in both."""
        found = np.unique(self._holders(self.set(i)[: self.prefix[i]] * 2, 1))
        low, high = self.sizes[found] * 100, self.sizes[i] * 100
        return found[(low >= self.sizes[i] * self.percent) & (high >= self.sizes[found] * self.percent)]

    def overlaps(self, i: int, known: tuple[int, np.ndarray] | None) -> np.ndarray:
        """Shingles that ``i`` shares with each set, derived from a similar set's where given."""
        count = lambda tokens: np.bincount(self._holders(tokens * 2, 2), minlength=len(self.sizes))
        if known and 2 * known[1][i] > max(self.sizes[i], self.sizes[known[0]]):
            here, there = self.set(i), self.set(known[0])
            return known[1] + count(np.setdiff1d(here, there, True)) - count(np.setdiff1d(there, here, True))
        return count(self.set(i))

    def linked(self, i: int, shared: np.ndarray) -> np.ndarray:
        return np.flatnonzero(100 * shared >= self.percent * (self.sizes + self.sizes[i] - shared))


def link_sets(ids: np.ndarray, grams: np.ndarray, bounds: np.ndarray, percent: int, look_up=None) -> np.ndarray:
    """Component of each set (smallest id reachable by links); ``look_up``: sets whose links are asked for."""
    _, part = np.unique(ids, return_inverse=True)
    index, known = SetIndex(grams, bounds, percent), None
    open_ = np.ones(len(ids), bool) if look_up is None else look_up.copy()
    while open_.any():
        sizes = np.bincount(part)
        todo = open_ & (part != sizes.argmax()) if look_up is None else open_
        if not todo.any():
            break
        # The set most like the last one, so that its overlaps follow from those.
        i = int(np.where(todo, known[1], -1).argmax()) if known else int(todo.argmax())
        open_[i] = False
        if (part[index.candidates(i)] == part[i]).all():
            continue
        known = i, index.overlaps(i, known)
        joined = np.zeros(len(sizes), bool)
        joined[part[index.linked(i, known[1])]] = joined[part[i]] = True
        part[joined[part]] = part[i]
    lowest = np.full(part.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, part, ids)
    return lowest[part]


def _link_groups(n: int, percent: int, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, column):
            rows = rows.combine_chunks()
            grams, bounds = [], [0]
            for part in rows.to_batches():
                for piece in slices(part, "text"):
                    own, cuts = shingle_sets(piece.column("text"), n)
                    grams.append(own)
                    bounds.extend((cuts[1:] + bounds[-1]).tolist())
            ids = rows.column("doc_id").to_numpy()
            asked = rows.column("asked").to_numpy(zero_copy_only=False) if "asked" in rows.column_names else None
            grams = np.concatenate(grams)
            found = link_sets(ids, grams, np.array(bounds), percent, asked)
            moved = found != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(found[moved])], ["a", "b"])
            if len(grams) > 200_000:
                del rows, grams
                release_memory()

    return run


def _links(rows: DataFrame, n: int, percent: int, column: str) -> DataFrame:
    """Each set's id with the smallest id of its component, where they differ; ``column`` names the groups."""
    rows = rows.repartition(column).sortWithinPartitions(column)
    return rows.mapInArrow(_link_groups(n, percent, column), "a long, b long")


def _look_up(rows: DataFrame, asked: DataFrame, n: int, percent: int, group_shingles: int) -> DataFrame:
    """Links of the sets ``asked`` with all sets of their groups.

    They meet every block of their group in parts of a quarter of ``group_shingles``, so a
    task holds little more than one block however many sets are asked.
    """
    probes = size_checked_join(rows.drop("block"), asked, "doc_id", how="inner")
    parts = probes.groupBy("grp").agg(F.ceil(4 * F.sum("size") / group_shingles).alias("parts"))
    parts = parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts"))
    met = rows.select("grp", "block").distinct().join(parts, "grp")
    probes = probes.join(met, "grp").where(F.col("part") == dealt)
    held = rows.join(parts, "grp").withColumn("asked", F.lit(False))
    both = held.unionByName(probes.withColumn("asked", F.lit(True)))
    both = both.select("doc_id", "text", "asked", F.xxhash64("block", "part").alias("meeting"))
    return _links(both, n, percent, "meeting")


def _link_blocks(
    rows: DataFrame, keys: DataFrame, n: int, percent: int, group_shingles: int, scratch: Scratch
) -> DataFrame:
    """Links within groups that no single task should hold, as ``(a, b)``.

    Each block is linked on its own, with ``LOOKUPS`` sets of its group as guests in all
    blocks, which tie the blocks' large components together. A link that is still
    missing joins two components that share a key, and one of them is not the group's
    largest: the sets outside the largest that hold such a key are looked up as well.
    ``keys`` has the groups' keys as ``(doc_id, key)``.
    """
    sets = rows.select("grp", "doc_id").distinct()
    nth = F.row_number().over(Window.partitionBy("grp").orderBy(F.xxhash64("doc_id"), "doc_id"))
    asked = sets.withColumn("nth", nth).where(F.col("nth") <= LOOKUPS).select("doc_id")
    guests = size_checked_join(rows, asked, "doc_id", how="inner").withColumnRenamed("block", "home")
    guests = guests.join(rows.select("grp", "block").distinct(), "grp").where("home != block")
    columns = ["doc_id", "text", "block"]
    links = scratch.keep(_links(rows.select(columns).union(guests.select(columns)), n, percent, "block"))

    parts = connected_components(sets.select(F.col("doc_id").alias("id")), links)
    parts = scratch.keep(sets.join(parts.withColumnRenamed("id", "doc_id"), "doc_id"))
    sizes = parts.groupBy("grp", "component").count()
    main = sizes.groupBy("grp").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    held = size_checked_join(keys, parts, "doc_id", how="inner").select("doc_id", "grp", "component", "key")
    shared = held.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = held.join(F.broadcast(main), "grp").where("component != main")
    rest = size_checked_join(rest, scratch.keep(shared.where("low != high").select("key")), "key", how="semi")
    rest = scratch.keep(rest.select("doc_id").distinct())
    return links if rest.isEmpty() else links.union(_look_up(rows, rest, n, percent, group_shingles))


def ngram_components(
    documents: DataFrame, n: int = 5, percent: int = 80, group_shingles: int = GROUP_SHINGLES
) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with
    fewer than ``n`` words is one shingle; a text without words (or null) has none and is
    linked with nothing. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. Rows with one id count as one
    document with the links of each; a row with a null id is linked with nothing and has a
    null component. Other columns are ignored. A similarity too low to find all links is refused.
    """
    _segments(0, percent)
    scratch = Scratch(documents.sparkSession, "ngram-join")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = scratch.keep(
        texts.mapInArrow(_describe(n, percent), "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>")
    )
    prints = ["n_shingles", "print_a", "print_b"]
    usable = described.where("doc_id is not null and n_shingles > 0")
    firsts = usable.groupBy(*prints).agg(F.min(F.struct("doc_id", "keys")).alias("first"))
    firsts = scratch.keep(firsts.select(*prints, "first.*"))
    held = firsts.select("doc_id", "keys").mapInArrow(_combine, "key long, doc_id long")
    lowest = held.withColumn("low", F.min("doc_id").over(Window.partitionBy("key")))
    shared = scratch.keep(lowest.where("doc_id != low").select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct())
    sizes = firsts.groupBy("doc_id").agg(F.sum("n_shingles").alias("size"))
    groups = scratch.keep(_grouped(shared, sizes))
    above = lambda groups: groups.groupBy("grp").agg(F.sum("size").alias("total")).where(F.col("total") > group_shingles)
    heavy, keys = scratch.keep(above(groups)), None
    if not heavy.isEmpty():
        large = groups.join(F.broadcast(heavy), "grp", "left_semi").select("doc_id")
        keys = scratch.keep(_divide(size_checked_join(texts, large, "doc_id", how="inner", salts=1), n, percent))
        lowest = keys.join(keys.groupBy("key").agg(F.min("doc_id").alias("low")).hint("merge"), "key").where("doc_id != low")
        shared = scratch.keep(lowest.select(F.col("doc_id").alias("a"), F.col("low").alias("b")).distinct())
        groups = groups.join(F.broadcast(heavy), "grp", "left_anti").select("doc_id", "grp", "size")
        groups = scratch.keep(groups.union(_grouped(shared, sizes).select("doc_id", "grp", "size")))
        heavy = scratch.keep(above(groups))

    # Few groups are sent to the documents; with many, both are shuffled once by id.
    members = size_checked_join(texts, groups, "doc_id", how="inner", salts=1)
    light = members.join(F.broadcast(heavy), "grp", "left_anti").select("doc_id", "text", "grp")
    links = scratch.keep(_links(light, n, percent, "grp"))
    first = firsts.select(*prints, F.col("doc_id").alias("first_id"))
    tied = scratch.keep(usable.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    split = not heavy.isEmpty()
    if not split and tied.isEmpty():
        # Each link leads from a set to the smallest id of its component.
        parts = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    else:
        if split:
            dealt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("total") / group_shingles))
            blocks = members.join(F.broadcast(heavy), "grp").withColumn("block", F.xxhash64("grp", dealt)).drop("total")
            blocks = scratch.keep(blocks)
            links = links.union(_link_blocks(blocks, keys, n, percent, group_shingles, scratch))
        # An id with several texts ties the components of those together.
        several = usable.select("doc_id", *prints).join(tied, "doc_id").join(first, prints)
        links = scratch.keep(links.union(several.where("doc_id != first_id").select("doc_id", "first_id")))
        if split:
            scratch.drop(blocks)
        parts = connected_components(links.select(F.col("a").alias("id")).union(links.select("b")).distinct(), links)
    first = first.join(parts.hint("merge"), first["first_id"] == parts["id"], "left").select(
        *prints, F.coalesce("component", "first_id").alias("component_id")
    )
    return described.drop("keys").join(first.hint("merge"), prints, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def keep_first(documents: DataFrame, components: DataFrame) -> DataFrame:
    """The documents whose id is their component's smallest (or null); repeated ids stay one row."""
    ids = components.where("doc_id is not null").groupBy("doc_id")
    ids = ids.agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    # Only ids that lose rows are looked up; the texts of all others stay where they are.
    losing = ids.where("doc_id != first or rows > 1").select("doc_id", (F.col("doc_id") == F.col("first")).alias("_repeated"))
    losing = Scratch(documents.sparkSession, "ngram-join").keep(losing)
    marked = size_checked_join(documents, losing, "doc_id", salts=1)
    kept = marked.where("_repeated is null")
    if not losing.where("_repeated").isEmpty():
        kept = kept.union(marked.where("_repeated").dropDuplicates(["doc_id"]))
    return kept.select(documents.columns)
