"""Graph jobs against brute-force versions computed in plain Python / numpy."""

import os

import duckdb
import numpy as np
import pytest

from taxilake.operators.graph import connected_components, pagerank
from taxilake.plans import reports


def brute_pagerank(edges, damping=0.85):
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.maximum(out, 1e-300)[:, None], 1.0 / n)
    g = damping * p.T + (1 - damping) / n
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = g @ r
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return {v: r[ix[v]] for v in ids}


def brute_components(nodes, links):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_pagerank_small_graph_with_dangling_node_and_self_loop(spark):
    # Edges made up for the test. Node 4 only receives trips (dangling); node 1 has a
    # self-loop; repeated edges add up.
    edges = [(1, 1, 2), (1, 2, 3), (2, 3, 1), (3, 1, 5), (3, 4, 1), (2, 4, 2), (1, 2, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, weight long")
    got = {r["id"]: r["rank"] for r in pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_components_small_graph(spark):
    nodes = [1, 2, 3, 4, 5, 6, 7]
    links = [(2, 5), (5, 7), (3, 4)]
    got = connected_components(
        spark.createDataFrame([(v,) for v in nodes], "id int"), spark.createDataFrame(links, "a int, b int")
    )
    assert {r["id"]: r["component"] for r in got.collect()} == brute_components(nodes, links)


ZONE_EDGES = """
SELECT PULocationID AS u, DOLocationID AS v, count(*) AS w FROM (
  SELECT PULocationID, DOLocationID FROM read_parquet('{d}/green_tripdata.parquet')
  WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
  UNION ALL
  SELECT PULocationID, DOLocationID FROM read_parquet('{d}/yellow_tripdata.parquet')
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance >= 0
) t WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_flow_pagerank_matches_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    edges = duckdb.sql(ZONE_EDGES.format(d=tables)).fetchall()
    want = brute_pagerank(edges)
    got = {r["location_id"]: r["rank"] for r in reports.zone_flow_pagerank(spark, tables).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_flow_components_match_union_find(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    edges = duckdb.sql(ZONE_EDGES.format(d=tables)).fetchall()
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    both = {}
    for u, v, w in edges:
        if u != v:
            key = (min(u, v), max(u, v))
            both[key] = both.get(key, 0) + w
    links = [k for k, w in both.items() if w >= 5]
    got = {r["location_id"]: r["component_id"] for r in reports.zone_flow_components(spark, tables).collect()}
    assert got == brute_components(nodes, links)


def test_components_on_a_long_path_and_a_random_graph(spark):
    import random

    rng = random.Random(5)
    path_nodes = list(range(1, 301))
    order = path_nodes[:]
    rng.shuffle(order)
    path_links = list(zip(order, order[1:]))
    other_nodes = list(range(1000, 1400))
    other_links = [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(300)]
    nodes, links = path_nodes + other_nodes, path_links + other_links
    got = connected_components(
        spark.createDataFrame([(v,) for v in nodes], "id int"), spark.createDataFrame(links, "a int, b int")
    )
    assert {r["id"]: r["component"] for r in got.collect()} == brute_components(nodes, links)


def test_components_are_joined_without_the_driver(spark):
    """However small a graph looks, no table of its nodes is gathered in the driver to be broadcast."""
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 4)], "a long, b long")
    found = connected_components(spark.range(1, 7), links)
    assert {r.id: r.component for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
