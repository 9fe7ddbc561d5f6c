"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep one row per node and one row per distinct edge; trips are reduced to
weighted edges before the first iteration. Each iteration is a join of the edges with the
current node values followed by a grouped aggregate. Lineage is cut every step by writing
the step's small state as Parquet under the session's ``spark.checkpoint.dir`` (a shared
folder on a cluster) and reading it back, so a lost executor recomputes at most one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.joins import MAX_BROADCAST_ROWS


# Node state written per step is split into files of at most this many rows.
ROWS_PER_FILE = 1_000_000


class Stash:
    """Writes iteration state as Parquet under the session's checkpoint folder and reads it back.

    This cuts lineage like ``checkpoint()``, and the re-read DataFrame's size estimate comes
    from the files. (A checkpointed DataFrame keeps the estimate of the plan it came from;
    joins multiply estimates, so across iterations the estimate grows without bound.)
    """

    def __init__(self, spark: SparkSession):
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running graph iterations")
        if spark.sparkContext.getCheckpointDir() is None:
            # The setting was made after start-up; give checkpoint() the same folder.
            spark.sparkContext.setCheckpointDir(base)
        self.spark = spark
        self.root = f"{base.rstrip('/')}/taxilake-graph-{uuid.uuid4().hex}"
        self.count = 0

    def __call__(self, df: DataFrame, rows: int | None = None) -> DataFrame:
        """Write ``df`` and read it back; ``rows`` (an upper bound, if known) sizes the files."""
        self.count += 1
        path = f"{self.root}/{self.count:05d}"
        if rows is not None:
            df = df.coalesce(max(1, -(-rows // ROWS_PER_FILE)))
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 500,
) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, weight)``; returns ``(id, rank)``.

    Nodes are every id seen as ``src`` or ``dst``. A node with no outgoing weight spreads its
    rank evenly over all nodes, every node receives ``(1 - damping) / N``, and ranks add up
    to 1. Iterates until the L1 change of the ranks is below ``tol``.

    Each step joins the edges with the current ranks (broadcast when the node count is under
    the size bound), stacks the products with one row per node carrying its previous rank,
    and sums per node. The step is checkpointed, so plans stay one step deep; because it is
    a union rather than a second join, Spark's size estimate for it grows by a constant
    factor per step instead of squaring. The rank held by dangling nodes and the change since
    the previous step come back to the driver as two numbers per step.
    """
    stash = Stash(edges.sparkSession)
    w = stash(edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight")))
    out = w.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    trans = stash(w.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))
    nodes = stash(
        w.select(F.col("src").alias("id"))
        .union(w.select(F.col("dst").alias("id")))
        .distinct()
        .join(out.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left")
        .select("id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    small = n <= MAX_BROADCAST_ROWS
    ranks = stash(nodes.select("id", "dangling", F.lit(1.0 / n).alias("rank")), n)
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))).first()[0]
    for _ in range(max_iter):
        sources = ranks.select(F.col("id").alias("src"), "rank")
        pushed = trans.join(F.broadcast(sources) if small else sources, "src").select(
            F.col("dst").alias("id"),
            (F.col("rank") * F.col("p")).alias("c"),
            F.lit(None).cast("double").alias("prev"),
            F.lit(None).cast("boolean").alias("dangling"),
        )
        own = ranks.select("id", F.lit(0.0).alias("c"), F.col("rank").alias("prev"), "dangling")
        spread = (1.0 - damping) / n + damping * dangling_mass / n
        step = (
            pushed.union(own)
            .groupBy("id")
            .agg(F.sum("c").alias("c"), F.max("prev").alias("prev"), F.max("dangling").alias("dangling"))
            .select("id", "dangling", (F.lit(spread) + F.lit(damping) * F.col("c")).alias("rank"), "prev")
            .checkpoint()
        )
        stats = step.agg(
            F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks = step.select("id", "dangling", "rank")
        dangling_mass = stats["dangling_mass"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps")
    return ranks.select("id", "rank")


def connected_components(nodes: DataFrame, links: DataFrame, max_iter: int = 200) -> DataFrame:
    """Label every node with the smallest id reachable from it through undirected ``links``.

    ``nodes`` has an ``id`` column; ``links`` has ``(a, b)`` pairs. Uses the alternating
    large-star / small-star rounds of Kiveris et al. ("Connected Components in MapReduce and
    Beyond", 2014): each round links every node's larger neighbours to the smallest node of
    its neighbourhood, then links every node and its smaller neighbours to the smallest of
    them. Each round moves a number of edges linear in the graph, needs O(log^2 n) rounds in
    the worst case (not the diameter), and ends with one star per component rooted at its
    smallest id. Nodes without links are their own component. Returns ``(id, component)``.

    All joins are merge joins: a table with a row per node may look small enough to broadcast
    when it is compressed, and each round would build it anew in the driver's memory.
    """
    stash = Stash(nodes.sparkSession)

    def canonical(df: DataFrame, a: str, b: str) -> DataFrame:
        return (
            df.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
            .distinct()
        )

    edges = stash(canonical(links, "a", "b"))
    size = edges.count()
    for _ in range(max_iter):
        # Large star: each node's larger neighbours attach to the minimum of its closed neighbourhood.
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = canonical(both.where(F.col("v") > F.col("u")).join(low.hint("merge"), "u").select("v", "m"), "v", "m")
        # Small star: each node and its smaller neighbours attach to the minimum of them.
        lowest = large.groupBy(F.col("v").alias("hi")).agg(F.min("u").alias("m"))
        members = large.select(F.col("v").alias("hi"), F.col("u").alias("x")).union(
            large.select(F.col("v").alias("hi"), F.col("v").alias("x"))
        )
        nxt = stash(canonical(members.join(lowest.hint("merge"), "hi").select("x", "m"), "x", "m"))
        nxt_size = nxt.count()
        unchanged = nxt_size == size and nxt.join(edges.hint("merge"), ["u", "v"], "left_anti").limit(1).count() == 0
        edges, size = nxt, nxt_size
        if unchanged:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds")
    # At the fixed point every edge joins a component's root (u) to one of its members (v).
    roots = edges.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("component"))
    return (
        nodes.select("id")
        .distinct()
        .join(roots.hint("merge"), "id", "left")
        .select("id", F.coalesce("component", F.col("id")).alias("component"))
    )
