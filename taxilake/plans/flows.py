"""The zone-flow graph: zones are nodes, trips are weighted links from pickup to dropoff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators.graph import Stash, connected_components, pagerank


def zone_edges(zone_trips: DataFrame) -> DataFrame:
    """Trips between zones as weighted edges ``(src, dst, weight)``; trips with a NULL id are left out."""
    return (
        zone_trips.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def zone_flow_pagerank(zone_trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the trip-flow graph (self-loops included), ranks adding up to 1."""
    ranks = pagerank(zone_edges(zone_trips), damping=damping)
    return ranks.select(F.col("id").cast("int").alias("location_id"), "rank")


def zone_flow_components(zone_trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Clusters of zones joined by regular traffic.

    Two different zones are linked when the trips between them, both directions added,
    number at least ``min_trips``. Every zone seen in a trip is a node; its component id is
    the smallest zone id reachable from it (a zone without links is its own component).
    """
    # Trips are read once; links and nodes both come from the stored edges.
    all_edges = Stash(zone_trips.sparkSession)(zone_edges(zone_trips))
    edges = all_edges.where(F.col("src") != F.col("dst"))
    undirected = edges.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight"
    ).groupBy("a", "b").agg(F.sum("weight").alias("weight"))
    links = undirected.where(F.col("weight") >= min_trips).select("a", "b")
    nodes = all_edges.select(F.col("src").alias("id")).union(all_edges.select(F.col("dst").alias("id"))).distinct()
    comps = connected_components(nodes, links)
    return comps.select(F.col("id").cast("int").alias("location_id"), F.col("component").cast("int").alias("component_id"))
