"""Exact top-k by integer inner product, with a ball tree per shard and branch and bound.

Vectors are halved again and again into balls. No vector of a ball can score more with a query
than its centre does plus the query's length times the radius. The top of the tree, fitted on a
bounded sample, deals vectors into regions of near ones; a region is one shard or, where it is
crowded, several. Each shard's own tree is built once and stored, one row per node.

A query first visits the shard that holds its own vector. Its k-th score there decides which
regions it is sent to next, and within a shard nodes are opened in the order of their bounds
until none can reach the k-th score found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.scratch import Scratch
from taxilake.llm.streams import sorted_groups
from taxilake.llm.vectors import by_length, usable

#: Vectors of a shard, queries that meet it at once, and vectors of a ball at the bottom of the tree.
SHARD, QUERIES, BALL = 8192, 8192, 128
#: Vectors, about, that the top of the tree is fitted on, and how often they are halved at most.
SAMPLE, HALVINGS = 8192, 10
#: Queries that walk a tree together.
TOGETHER = 128

_NODE = "shard string, node int, radius double, centre array<double>, ids array<long>, vectors array<double>"


def spread(points: np.ndarray) -> np.ndarray:
    """The direction between two points far apart: the farthest from the centre, and the farthest from that one."""
    one = points[np.square(points - points.mean(axis=0)).sum(axis=1).argmax()]
    return points[np.square(points - one).sum(axis=1).argmax()] - one


def upper_bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """The most that any vector of each ball can score with each query, rounding errors included."""
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    return queries @ centres.T + lengths * radii + 1e-9 * lengths * (np.linalg.norm(centres, axis=1) + radii) + 1e-6


class Regions:
    """The top of the tree over vectors of one length: a full binary tree of cuts, with a centre per region."""

    def __init__(self, points: np.ndarray, halvings: int):
        count, self.size, self.halvings = 2**halvings, points.shape[1], halvings
        self.directions, self.cuts = np.zeros((count, self.size)), np.zeros(count)
        held = {1: points}
        for node in range(1, count):
            own = held.pop(node)
            right = np.zeros(len(own), bool)
            if len(own):
                self.directions[node] = spread(own)
                along = own @ self.directions[node]
                self.cuts[node] = np.median(along)
                right = along > self.cuts[node]
            held[2 * node], held[2 * node + 1] = own[~right], own[right]
        self.centres = np.array([held[count + i].mean(axis=0) if len(held[count + i]) else np.zeros(self.size) for i in range(count)])

    def place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's region and its distance to the region's centre."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.halvings):
            node = 2 * node + ((points * self.directions[node]).sum(axis=1) > self.cuts[node])
        region = node - 2**self.halvings
        return region, np.linalg.norm(points - self.centres[region], axis=1)


def ball_tree(points: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
    """``(node, rows, centre, radius)`` of every ball; node n is halved into 2n and 2n + 1, and only bottom balls list rows."""
    open_ = [(1, np.arange(len(points)))]
    while open_:
        node, rows = open_.pop()
        own = points[rows]
        centre = own.mean(axis=0)
        bottom = len(rows) <= size
        yield node, rows if bottom else rows[:0], centre, float(np.linalg.norm(own - centre, axis=1).max())
        if not bottom:
            order = np.argsort(own @ spread(own), kind="stable")
            open_ += [(2 * node, rows[order[: len(rows) // 2]]), (2 * node + 1, rows[order[len(rows) // 2 :]])]


def _build_trees(size: int):
    types = [pa.string(), pa.int32(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.int64()), pa.list_(pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in sorted_groups(batches, "shard"):
            ids = rows.column("vec_id").to_numpy()
            ((_, points),) = by_length(rows.column("vector"))
            nodes, members, centres, radii = zip(*ball_tree(points, size))
            columns = [[shard] * len(nodes), nodes, radii, centres, [ids[m] for m in members], [points[m].ravel() for m in members]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["shard", "node", "radius", "centre", "ids", "vectors"]
            )

    return run


def walk(
    bounds: np.ndarray, place: dict[int, int], balls: dict[int, tuple[np.ndarray, np.ndarray]], asked: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(query, id, score)`` of rows that reached a query's k-th score when they were met.

    ``bounds`` holds a column per node, ``place`` each node's column, ``balls`` the ids and vectors of bottom balls.
    """
    best = np.repeat(floor[:, None], k, axis=1)
    waiting = [(-bounds[:, place[1]].max(), 1, np.arange(len(queries)))]
    while waiting:
        _, node, near = heapq.heappop(waiting)
        near = near[bounds[near, place[node]] >= best[near, 0]]
        if not len(near):
            continue
        if node not in balls:
            for child in (2 * node, 2 * node + 1):
                heapq.heappush(waiting, (-bounds[near, place[child]].max(), child, near))
            continue
        ids, points = balls[node]
        # Products are exact in doubles up to 2^53; beyond that, 64-bit integers are used.
        largest = np.abs(points).max() * np.abs(queries).max() * points.shape[1]
        kind = np.float64 if largest < 2**53 else np.int64
        scores = queries[near].astype(kind) @ points.astype(kind).T
        other = asked[near][:, None] != ids
        q, r = np.nonzero(other & (scores >= best[near, :1]))
        yield near[q], ids[r], scores[q, r].astype(np.int64)
        both = np.concatenate([best[near], np.where(other, scores.astype(np.float64), -np.inf)], axis=1)
        best[near] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)


def _search_cells(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, "cell"):
            rows = rows.combine_chunks()
            node = rows.column("node").to_numpy()
            ((_, centres),) = by_length(rows.column("centre"))
            radii, is_query = rows.column("radius").to_numpy(), node == 0
            asked = np.array([i[0] for i in rows.column("ids").filter(pa.array(is_query)).to_pylist()], np.int64)
            queries, floor = centres[is_query], radii[is_query]
            held = rows.filter(pa.array(~is_query))
            place = {int(n): i for i, n in enumerate(node[~is_query])}
            balls = {}
            for n, i in place.items():
                ids = held.column("ids")[i].values.to_numpy()
                if len(ids):
                    balls[n] = ids, held.column("vectors")[i].values.to_numpy().reshape(len(ids), -1)
            bottom = [place[n] for n in balls]
            bounds = upper_bounds(queries, centres[~is_query], radii[~is_query])
            # Queries that look for the same ball walk together.
            order = np.argsort(bounds[:, bottom].argmax(axis=1), kind="stable")
            for start in range(0, len(order), TOGETHER):
                own = order[start : start + TOGETHER]
                found = list(walk(bounds[own], place, balls, asked[own], queries[own], floor[own], k))
                if not found:
                    continue
                query, ids, score = map(np.concatenate, zip(*found))
                sort = np.lexsort((ids, -score, query))
                query, ids, score = query[sort], ids[sort], score[sort]
                top = np.arange(len(query)) - np.searchsorted(query, query) < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[own][query[top]]), pa.array(ids[top]), pa.array(score[top])], ["query_id", "vec_id", "score"]
                )

    return run


def _place_rows(regions: Regions):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Other lengths than the usual one are a region each.
            region, reach = -np.asarray(batch.column("vector").value_lengths()).astype(np.int64), np.zeros(len(batch))
            for rows, points in by_length(batch.column("vector")):
                if points.shape[1] == regions.size:
                    region[rows], reach[rows] = regions.place(points)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region), pa.array(reach)], [*batch.schema.names, "region", "reach"])

    return run


def _reachable(regions: Regions, radii: np.ndarray):
    """A row for each query and region that may hold one of its best; ``radii`` is negative for empty regions."""
    filled = np.flatnonzero(radii >= 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, floor = batch.column("region").to_numpy(), batch.column("floor").to_numpy()
            for rows, points in by_length(batch.column("vector")):
                query, region = rows, own[rows]
                if points.shape[1] == regions.size:
                    near, at = np.nonzero(upper_bounds(points, regions.centres[filled], radii[filled]) >= floor[rows][:, None])
                    query, region = rows[near], filled[at]
                found = batch.take(pa.array(query))
                yield found.set_column(found.schema.get_field_index("region"), "region", pa.array(region.astype(np.int64)))

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Each component x counts as ``floor(scale * x)``, in double precision. Queries are the rows
    for which ``is_query`` holds, candidates all rows with another id; ties go to the smaller
    id. Returns ``query_id, rank, vec_id, score``; fewer than ``k`` rows if there are fewer
    candidates. Vectors that are null, empty or hold null or non-finite components, and null
    ids, take no part; vectors only meet those of their own length. Of several query rows with
    one id the smallest vector is asked; repeated candidates each count. Scores must fit 64 bits.
    """
    scratch = Scratch(vectors.sparkSession, "topk")
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), is_query.alias("ask"))
    count = rows.count()
    sample = by_length(rows.select("vector").sample(min(1.0, SAMPLE / max(count, 1)), seed=7).toArrow().column("vector"))
    usual = max((points for _, points in sample), key=len, default=np.zeros((0, 1)))
    regions = Regions(usual, min(HALVINGS, max(0, (count - 1) // SHARD).bit_length()))

    placed = scratch.keep(rows.mapInArrow(_place_rows(regions), "vec_id long, vector array<double>, ask boolean, region long, reach double"))
    sizes = scratch.keep(placed.groupBy("region").agg(F.ceil(F.count("*") / SHARD).alias("parts"), F.max("reach").alias("reach")))
    name = lambda part: F.concat_ws(":", "region", part.cast("string"))
    # The row number deals even equal rows of a crowded region evenly.
    placed = placed.select("*", F.col("_metadata.row_index").alias("row")).join(sizes.select("region", "parts"), "region")
    placed = placed.withColumn("shard", name(F.pmod("row", "parts")))
    trees = placed.select("shard", "vec_id", "vector").repartition("shard").sortWithinPartitions("shard")
    trees = scratch.keep(trees.mapInArrow(_build_trees(BALL), _NODE))
    asked = placed.where("ask").groupBy("vec_id").agg(F.min(F.struct("vector", "region", "shard")).alias("own"))
    asked = scratch.keep(asked.select("vec_id", "own.*"))

    def look_up(asks: DataFrame) -> DataFrame:
        """Search each query's ``shard``; a shard with many queries is read once for each block of them."""
        loads = asks.groupBy("shard").agg(F.ceil(F.count("*") / QUERIES).alias("blocks"))
        held = trees.join(loads, "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        # A query travels as node 0: its vector is the centre, its k-th score so far the radius.
        asks = asks.join(loads, "shard").select(
            "shard",
            F.lit(0).alias("node"),
            F.col("floor").alias("radius"),
            F.col("vector").alias("centre"),
            F.array("vec_id").alias("ids"),
            F.array().cast("array<double>").alias("vectors"),
            F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"),
        )
        cells = held.drop("blocks").unionByName(asks).withColumn("cell", F.concat_ws(":", "shard", "block")).drop("shard", "block")
        cells = cells.repartition("cell").sortWithinPartitions("cell")
        return cells.mapInArrow(_search_cells(k), "query_id long, vec_id long, score long")

    first = scratch.keep(look_up(asked.withColumn("floor", F.lit(float("-inf")))))
    ranked = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("low"))
    floors = ranked.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") >= k, F.col("low")).alias("low"))
    rest = asked.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("low", F.lit(float("-inf")))).drop("low")
    radii = np.full(len(regions.centres), -1.0)
    for region, reach in sizes.where("region >= 0").select("region", "reach").collect():
        radii[region] = reach
    rest = rest.withColumnRenamed("shard", "home").select("vec_id", "vector", "region", "home", "floor")
    rest = rest.mapInArrow(_reachable(regions, radii), rest.schema).join(sizes.select("region", "parts"), "region")
    rest = rest.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    rest = rest.withColumn("shard", name(F.col("part"))).where("shard != home")
    found = first.union(look_up(rest.select("vec_id", "vector", "floor", "shard")))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
