"""Vector and archive operators against brute force and exact round trips."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilake.llm import forest, topk, warc


def odd_rows(points, first=0):
    """Vectors as rows, with a null, an empty, a zero and two broken ones added."""
    rows = [(i + first, p.tolist()) for i, p in enumerate(points)]
    size = points.shape[1]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] * size, [1.0]]
    return rows + [(10_000 + i, v) for i, v in enumerate(odd)]


def test_forest_finds_the_links_of_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    points = np.concatenate([centres, *(centres[:20] + rng.normal(scale=0.12, size=(20, 16)) for _ in range(8)), centres[:5]])
    frame = spark.createDataFrame(odd_rows(points), "vec_id long, embedding array<float>").withColumn("links", F.lit(0))
    rows = {r.vec_id: r for r in forest.near_duplicates(frame, 0.9, leaf=32).collect()}
    unit = points.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    part, last = np.arange(len(points)), None
    while last is None or (part != last).any():
        last, part = part, np.where(linked, part, len(points)).min(axis=1)
    count = linked.sum(axis=1) - 1
    found = np.array([rows[i].n_links for i in range(len(points))])
    assert (found <= count).all() and found.sum() >= 0.97 * count.sum()
    assert np.mean([rows[i].component_id == part[i] for i in range(len(points))]) > 0.97
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(10_000, 10_006))
    assert forest.near_duplicates(frame.limit(0)).count() == 0


def test_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 16))
    points[::3] = points[0] + rng.normal(scale=0.25, size=(300, 16))
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in forest.near_duplicates(frame, 0.9, leaf=16).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    count = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert all(found[i] <= count[i] for i in range(900)) and sum(found.values()) >= 0.99 * count.sum()


@pytest.mark.parametrize("shard", [topk.SHARD, 60])
def test_top_products_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(topk, "SHARD", shard)
    monkeypatch.setattr(topk, "QUERIES", 8)
    monkeypatch.setattr(topk, "BALL", 10)
    points = np.round(np.random.default_rng(2).normal(size=(300, 5)), 1).astype(np.float32)
    points[50:80] = points[0]
    frame = spark.createDataFrame(odd_rows(points), "vec_id long, embedding array<float>").withColumn("score", F.lit(0))
    rows = topk.top_products(frame, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = np.concatenate([np.floor(64 * points.astype(float)), np.zeros((1, 5))]).astype(int)
    ids = np.array([*range(300), 10_002])
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        got = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert got == [(k + 1, ids[i], scores[i]) for k, i in enumerate(best)]


def test_archive_round_trip(spark, scratch_dir):
    big, other = "<p>é</p>" * 30, "x" * 200
    pages = [(4, "http://a/é b", big), (2, "u", big), (9, None, big), (7, "v", other), (1, "w", "tiny"), (3, "w", "tiny"), (5, "x", None), (None, "n", big)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    first = warc.write_warc(frame, f"{scratch_dir}/one", shard_bytes=900, file_bytes=500)
    assert first == warc.write_warc(frame.repartition(5), f"{scratch_dir}/two", shard_bytes=900, file_bytes=500) and len(first) > 2
    rows = {r.page_id: r for r in warc.read_warc(spark, f"{scratch_dir}/one").collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = html == big and page != 2
        assert (rows[page].record_type, rows[page].refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert revisit or bytes(rows[page].payload) == data
    with pytest.raises(FileExistsError):
        warc.write_warc(frame, f"{scratch_dir}/one")
    assert warc.write_warc(frame.limit(0), f"{scratch_dir}/none") == [] and warc.read_warc(spark, f"{scratch_dir}/none").count() == 0


def test_far_off_null_and_frequent_ids_do_not_fill_one_shard(spark, scratch_dir):
    html = F.concat(F.lit("<p>"), F.sha2(F.col("n").cast("string"), 256), F.lit("</p>"))
    pages = spark.range(3000).withColumnRenamed("id", "n").select(
        F.when(F.col("n") == 0, F.lit(10**15)).when(F.col("n") % 3 == 1, F.lit(7)).when(F.col("n") % 3 == 2, F.col("n")).alias("page_id"),
        F.lit("http://example.org").alias("url"), html.alias("html"), F.lit("own").alias("shard"),
    )
    files = warc.write_warc(pages, f"{scratch_dir}/skewed", shard_bytes=60_000)
    assert sum(f["records"] for f in files) == 3000
    assert len(files) > 25 and max(f["records"] for f in files) <= 110
    assert warc.read_warc(spark, f"{scratch_dir}/skewed").select("page_id", "payload_digest").distinct().count() == 3000
