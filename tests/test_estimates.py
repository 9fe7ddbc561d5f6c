"""Approximate reports stay within their stated error bounds of the exact answers."""

import datetime
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from taxilake.plans import estimates, reports, silver
from taxilake.plans.sql import load_sql
from taxilake.sources.files import RawTables
from tests.compare import duckdb_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def rank_ok(sorted_values, value, q, slack):
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - q * n) <= slack * n + 1 for p in positions)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distance_quantiles_within_rank_error(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    _, rows = duckdb_rows(f"SELECT service_type, trip_distance FROM ({load_sql('all_trips')}) t", tables)
    values = {}
    for s, d in rows:
        values.setdefault(s, []).append(d)
    for r in reports.approx_distance_quantiles(spark, tables).collect():
        vals = sorted(values[r["service_type"]])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vals, r[name], q, 0.01), (r, name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_is_a_sub_bag_of_the_right_size(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    sample = reports.stratified_trip_sample(spark, tables)
    trips = reports.all_trips(spark, tables)
    assert sample.columns == trips.columns
    assert sample.exceptAll(trips).count() == 0
    sizes = dict(trips.groupBy("service_type").count().collect())
    drawn = dict(sample.groupBy("service_type").count().collect())
    for s, n in sizes.items():
        assert abs(drawn.get(s, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    again = reports.stratified_trip_sample(spark, tables)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_summaries_answer_any_range(spark, data_dir, folder, scratch_dir):
    raw = RawTables(spark, os.path.join(data_dir, folder))
    trips = silver.zone_trips(raw.green(), raw.yellow())
    estimates.zone_day_summaries(trips).write.parquet(f"{scratch_dir}/summaries")
    stored = spark.read.parquet(f"{scratch_dir}/summaries")
    first, last = datetime.date(2024, 1, 3), datetime.date(2024, 1, 17)
    found = {r.pickup_location_id: r for r in estimates.summarize_range(stored.where(F.col("trip_date").between(first, last)), "pickup_location_id").collect()}
    rows = defaultdict(list)
    for r in trips.where(F.col("trip_date").between(first, last)).collect():
        rows[r.pickup_location_id].append(r)
    assert found.keys() == rows.keys()
    for zone, own in rows.items():
        zones, totals = len({r.dropoff_location_id for r in own}), sorted(r.total_amount for r in own)
        assert found[zone].trips == len(own)
        assert abs(found[zone].dropoff_zones - zones) <= max(1, 0.05 * zones)
        assert rank_ok(totals, found[zone].p50_total, 0.5, 0.03)
        assert rank_ok(totals, found[zone].p95_total, 0.95, 0.03)
