"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by random directions; vectors near a split go to
both sides (spill). Vectors that meet in a leaf of any tree are compared exactly. A pair that
meets in several leaves counts in the first only, so link counts add up without a list of pairs.

Splits pass beside large groups of near copies or are left out, since each one through a group
would part more of its pairs. Such a group shares a large leaf, which is compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.scratch import Scratch
from taxilake.llm.streams import sorted_groups
from taxilake.llm.vectors import by_length, usable
from taxilake.operators.graph import connected_components
from taxilake.operators.joins import size_checked_join

TREES = 6
#: Vectors of a leaf for which the depth is chosen, before spill.
LEAF = 512
#: Share of a node's vectors that go to both sides.
SPILL = 0.2
#: Vectors that the splits are fitted on, at most; all vectors go through the trees.
SAMPLE = 20_000
#: Share of a node's pairs that are links, from which on its large groups are kept whole, and the
#: share of these links that a split may part.
DENSE = 0.01
PARTED = 0.02
#: Where a node is split, as shares of its vectors: the first place that parts few links.
PLACES = (0.5, 0.35, 0.65, 0.2, 0.8, 0.1, 0.9)
#: Vectors of a node whose pairs are looked at for that.
PAIRED = 400
#: Vectors that one task compares with each other; a larger leaf is compared in blocks.
BLOCK = 4096


@dataclass
class Forest:
    """``cuts[tree][level]`` holds the thresholds and margins of that level's nodes."""

    depth: int
    cuts: list[list[tuple[np.ndarray, np.ndarray]]]

    @staticmethod
    def direction(tree: int, level: int, size: int) -> np.ndarray:
        way = np.random.default_rng([tree, level, size]).normal(size=size)
        return way / np.linalg.norm(way)

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` for every leaf of every tree that a vector of length 1 reaches."""
        rows, leaves = [], []
        for tree, levels in enumerate(self.cuts):
            row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
            for level, (threshold, margin) in enumerate(levels):
                off = (points @ self.direction(tree, level, points.shape[1]))[row] - threshold[node]
                low, high = off < margin[node], off >= -margin[node]
                row = np.concatenate([row[low], row[high]])
                node = np.concatenate([node[low] * 2, node[high] * 2 + 1])
            rows.append(row)
            leaves.append(node + (tree << 40) + (points.shape[1] << 46))
        return np.concatenate(rows), np.concatenate(leaves)


def _split(points: np.ndarray, along: np.ndarray, cosine: float) -> tuple[float, float]:
    """Threshold and margin of a node: at the median, or else beside its large groups.

    Minus infinity, which sends all vectors one way, if every place parts many links.
    """
    some = along[:PAIRED]
    linked = np.triu(points[:PAIRED] @ points[:PAIRED].T >= cosine, 1)
    links = linked.sum()
    dense = links >= DENSE * len(some) * (len(some) - 1) / 2
    for place in PLACES:
        threshold = np.quantile(along, place)
        margin = np.quantile(np.abs(along - threshold), SPILL)
        low, high = some < threshold - margin, some >= threshold + margin
        if not dense or linked[np.ix_(low, high)].sum() + linked[np.ix_(high, low)].sum() <= PARTED * links:
            return threshold, margin
    return -np.inf, margin


def fit_forest(points: np.ndarray, total: int, cosine: float, trees: int = TREES, leaf: int = LEAF) -> Forest:
    """Thresholds and margins from a sample; nodes that the sample does not reach split at zero."""
    depth = max(0, math.ceil(math.log2(max(total, 1) / leaf)))
    cuts = []
    for tree in range(trees):
        node, levels = np.zeros(len(points), np.int64), []
        for level in range(depth):
            along = points @ Forest.direction(tree, level, points.shape[1])
            threshold, margin = np.zeros(2**level), np.full(2**level, np.quantile(np.abs(along), SPILL))
            order = np.argsort(node, kind="stable")
            bounds = np.searchsorted(node[order], np.arange(2**level + 1))
            for k in np.flatnonzero(np.diff(bounds) >= 16):
                members = order[bounds[k] : bounds[k + 1]]
                threshold[k], margin[k] = _split(points[members], along[members], cosine)
            levels.append((threshold, margin))
            node = node * 2 + (along >= threshold[node])
        cuts.append(levels)
    return Forest(depth, cuts)


def _unit(points: np.ndarray) -> np.ndarray:
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _spread(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in by_length(batch.column("embedding")):
                row, leaf = forest.leaves(_unit(points))
                yield batch.take(pa.array(rows[row])).append_column("leaf", pa.array(leaf))

    return run


def _compare(forest: Forest, cosine: float):
    """Links within a cell: how many vectors each one is linked with, and a smaller id it is tied to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "cell"):
            rows = rows.sort_by("vec_id")
            ((_, points),) = by_length(rows.column("embedding"))
            points, leaf = _unit(points), rows.column("leaf")[0].as_py()
            ids, copies, block = (rows.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
            left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
            linked = np.empty((len(left), len(right)), bool)
            for at in range(0, len(left), 256):
                linked[at : at + 256] = points[left[at : at + 256]] @ points[right].T >= cosine
            if block.min() == block.max():
                np.fill_diagonal(linked, False)
            x, y = linked.any(axis=1), linked.any(axis=0)
            linked, left, right = linked[np.ix_(x, y)], left[x], right[y]
            # Pairs that also share a leaf before this one have been counted there.
            ends = np.union1d(left, right)
            row, met = forest.leaves(points[ends])
            row, met = row[met < leaf], met[met < leaf]
            names, met = np.unique(met, return_inverse=True)
            before = np.zeros((len(points), len(names)), np.float32)
            before[ends[row], met] = 1
            for at in range(0, len(left), 256):
                linked[at : at + 256] &= before[left[at : at + 256]] @ before[right].T == 0
            links = np.zeros(len(points), np.int64)
            links[left] = linked @ copies[right]
            links[right] = copies[left] @ linked
            # The smallest label among linked vectors spreads until nothing changes.
            x, y = linked.any(axis=1), linked.any(axis=0)
            linked, left, right = linked[np.ix_(x, y)], left[x], right[y]
            low, last = np.arange(len(points)), None
            while linked.size and (last is None or (low != last).any()):
                last = low.copy()
                low[right] = np.minimum(low[right], np.where(linked, low[left][:, None], len(points)).min(axis=0))
                low[left] = np.minimum(low[left], np.where(linked, low[right], len(points)).min(axis=1))
            kept = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[kept]), pa.array(links[kept].astype(np.int64)), pa.array(ids[low[kept]])], ["vec_id", "links", "tied"]
            )

    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``cosine`` or more and that meet in a leaf.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that is its own).
    Equal vectors are always linked. A vector that is null, empty, zero or holds null or
    non-finite components is linked with nothing, and so are vectors of different lengths. A
    row with a null id counts as a link of others but has a null component. Other columns are
    ignored.
    """
    scratch = Scratch(vectors.sparkSession, "forest")
    fits = usable("embedding") & F.exists("embedding", lambda x: x != 0)
    prints = [F.when(fits, F.xxhash64("embedding")).alias("print_a"), F.when(fits, F.xxhash64(F.lit(1), "embedding")).alias("print_b")]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", *prints)
    by = ["print_a", "print_b"]
    distinct = rows.where("print_a is not null").groupBy(*by).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = scratch.keep(distinct)
    named = distinct.where("vec_id is not null")
    sample = named.orderBy("print_a", "print_b").limit(SAMPLE).select("embedding").toArrow().column("embedding")
    sizes = by_length(sample) if len(sample) else [(None, np.ones((1, 1)))]
    forest = fit_forest(_unit(max(sizes, key=lambda s: len(s[1]))[1]), named.count(), cosine, trees, leaf)

    fields = "vec_id long, copies long, embedding array<double>, leaf long"
    wide = named.select("vec_id", "copies", F.col("embedding").cast("array<double>").alias("embedding"))
    spread = wide.mapInArrow(_spread(forest), fields)
    heavy = spread.groupBy("leaf").count().where(F.col("count") > BLOCK)
    heavy = scratch.keep(heavy.select("leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    dealt = size_checked_join(spread, heavy, "leaf").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # Each block of a leaf meets itself and every other block in a cell of their own.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("leaf", F.least("block", "other"), F.greatest("block", "other"))
    cells = dealt.select("vec_id", "copies", "embedding", "leaf", "block", cell.alias("cell"))
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _compare(forest, cosine), "vec_id long, links long, tied long"
    )
    found = scratch.keep(found)
    ties = found.where("vec_id != tied").select(F.col("vec_id").alias("a"), F.col("tied").alias("b"))
    parts = connected_components(ties.select(F.col("a").alias("id")).union(ties.select("b")).distinct(), ties)
    answers = (
        distinct.drop("embedding")
        .join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            *by,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return (
        rows.drop("embedding")
        .join(answers, by, "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
